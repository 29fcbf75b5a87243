"""Removal of byte strings that an earlier document already has, by suffix order.

In the sorted order of suffixes, the longest match of a suffix with earlier text (its longest previous factor) is
with its previous or its next neighbour of smaller position. Equal strings have equal anchors, so only suffixes that may
be repeated are sorted, each in the task of its anchor, and positions are documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import repeats
from strata.llm.buffers import text_slices
from strata.llm.hashing import ragged
from strata.llm.staging import Staging

#: Bytes whose hashes choose a window's anchor.
GRAM = 16


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Each document without the bytes in strings of ``length`` bytes that a document with a smaller key has too.

    Matches never cross documents and are judged on the input. Returns the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_text`` (binary, as a cut may fall inside a character).
    NULL texts count as empty and a NULL key as the smallest. Keys are whole numbers. Rows that repeat a key are one document:
    they lose nothing to each other, and what is removed from one is removed at the same place in the others.
    """
    staging = Staging(docs.sparkSession, "suffix-dedup")
    texts = docs.select(F.col(key).alias("_key"), repeats.document_order(key).alias("_doc"), F.col(text).alias("text"))
    anchors = texts.select("_doc", "text").mapInArrow(_anchors(length), "_doc bigint, anchor bigint")
    shared = staging.keep(repeats.shared_anchors(anchors, within_document=False), "shared")
    suffixes = repeats.with_marks(texts.select("_doc", "text"), shared).mapInArrow(
        _suffixes(length), "anchor bigint, _doc bigint, start bigint, suffixes binary"
    )
    found = suffixes.repartition("anchor").sortWithinPartitions("anchor", "_doc")
    spans = staging.keep(found.mapInArrow(_earlier_matches(length), "_doc bigint, start bigint, end bigint"), "spans")
    staging.drop("shared")
    kind = docs.schema[key].dataType.simpleString()
    return (
        repeats.with_marks(texts, spans)
        .mapInArrow(_cut, f"_key {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_text binary")
        .withColumnRenamed("_key", key)
    )


def _anchors(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 19):
            text, _, _, anchor = repeats.anchor_runs(data.astype(np.uint64), offsets, length, GRAM)
            doc = rows.column("_doc").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(anchor.view(np.int64))], names=["_doc", "anchor"])

    return read


def _suffixes(length: int):
    """For each run of windows with a shared anchor, the bytes that they cover."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, mark_doc, (mark_anchor,) in repeats.marked_texts(batches, ["anchor"]):
            if not len(mark_doc):
                continue
            text, start, number, anchor = repeats.anchor_runs(data.astype(np.uint64), offsets, length, GRAM)
            doc, anchor = rows.column("_doc").to_numpy()[text], anchor.view(np.int64)
            own = np.flatnonzero(repeats.marked(doc, anchor, mark_doc, mark_anchor))
            for part in np.array_split(own, len(own) // 50_000 + 1):
                sizes = number[part] + length - 1
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                content = data[ragged(start[part], sizes)]
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(content)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part]), pa.array(doc[part]), pa.array(start[part] - offsets[text[part]]), binary],
                    names=["anchor", "_doc", "start", "suffixes"],
                )

    return read


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest one before it with a smaller value, or -1."""
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int32)
    least = [ranks]  # least[k][i] is the least of the 2**k values from i on
    while 2 << (len(least) - 1) <= len(ranks):
        width = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-width], least[-1][width:]))
    found = np.arange(len(ranks)) - 1
    for k in reversed(range(len(least))):
        start = found - (1 << k) + 1
        inside = np.flatnonzero(start >= 0)
        found[inside[least[k][start[inside]] >= ranks[inside]]] -= 1 << k
    return found


def longest_previous_factors(suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
    """How many first bytes each suffix has in common with one of smaller position, at most.

    ``suffixes`` are byte strings of one length in suffix order. The longest match of each is with its previous or its next
    neighbour of smaller position.
    """
    count = len(suffixes)
    content = suffixes.view(np.uint8).reshape(count, -1)
    longest = np.zeros(count, np.int64)
    for neighbour in (previous_smaller(position), count - 1 - previous_smaller(position[::-1])[::-1]):
        own = np.flatnonzero((neighbour >= 0) & (neighbour < count))
        for part in np.array_split(own, len(own) // 100_000 + 1):
            differs = content[part] != content[neighbour[part]]
            common = np.where(differs.any(axis=1), differs.argmax(axis=1), content.shape[1])
            longest[part] = np.maximum(longest[part], common)
    return longest


def _earlier_matches(length: int):
    """Sort the suffixes of each anchor and tell those that an earlier document has in full.

    Rows arrive by anchor and document. Of an anchor that goes on in the next batch, only the rows
    that brought something new are carried on.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch, _, _ in text_slices(batches, "suffixes", 1 << 21):
            old = held.num_rows if held is not None else 0
            table = pa.concat_batches([held, batch]) if old else batch
            anchor, doc, start = (table.column(n).to_numpy() for n in ("anchor", "_doc", "start"))
            column = table.column("suffixes")
            first = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2], np.uint8)
            number = np.diff(first) - length + 1
            row = np.repeat(np.arange(len(number)), number)
            places = ragged(first[:-1].astype(np.int64), number)
            strings = np.lib.stride_tricks.sliding_window_view(data, length)[places].reshape(-1).view(f"S{length}")
            order = np.argsort(strings, kind="stable")  # suffix order; equal ones by document
            ranked = strings[order]
            later = np.empty(len(order), bool)
            later[order] = longest_previous_factors(ranked, doc[row[order]]) == length
            # Runs of matched suffixes within a row become spans.
            bounds = np.concatenate([[0], np.cumsum(number)])[:-1]
            opens, closes = later.copy(), later.copy()
            inner = np.ones(len(later), bool)
            inner[bounds] = False
            opens[1:] &= ~(later[:-1] & inner[1:])
            closes[:-1] &= ~(later[1:] & inner[1:])
            a, b = np.flatnonzero(opens), np.flatnonzero(closes)
            a, b = a[row[a] >= old], b[row[b] >= old]
            at = row[a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[at]), pa.array(start[at] + a - bounds[at]), pa.array(start[at] + b - bounds[at] + length)],
                names=["_doc", "start", "end"],
            )
            news = np.add.reduceat((~later).astype(np.int64), bounds) > 0
            held = table.filter(pa.array((anchor == anchor[-1]) & news))

    return match


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets, mark_doc, (start, end) in repeats.marked_texts(batches, ["start", "end"]):
        doc = rows.column("_doc").to_numpy()
        low, high = np.searchsorted(mark_doc, doc), np.searchsorted(mark_doc, doc, "right")
        removed, runs, kept = [], [], []
        for a, b, i, j in zip(offsets[:-1], offsets[1:], low, high):
            if i == j:
                removed.append(0)
                runs.append(0)
                kept.append(data[a:b].tobytes())
                continue
            gone = repeats.covered(b - a, np.minimum(start[i:j], b - a), np.minimum(end[i:j], b - a))
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1])))
            kept.append(data[a:b][~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column("_key"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["_key", "n_bytes", "n_removed", "n_spans", "kept_text"],
        )
