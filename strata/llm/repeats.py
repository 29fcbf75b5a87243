"""Finding the stretches that documents may share, before any of them is compared exactly.

Every window of consecutive values (bytes or words) has an anchor: the least hash
of the short runs in it. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a corpus has far fewer anchors than windows. Only windows
whose anchor occurs more than once can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.hashing import mixed, sliding_minimum, span_hashes

#: Windows of one anchor that follow each other are split after so many.
LONGEST_RUN = 4096
MISSING_KEY = -(1 << 63)


def document_order(key: str) -> Column:
    """The key as a number; a NULL key comes before all others."""
    return F.coalesce(F.col(key).cast("long"), F.lit(MISSING_KEY))


def anchor_runs(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, start, number of windows, anchor.

    ``values[offsets[i]:offsets[i + 1]]`` is text i; starts count from the first value of all.
    """
    anchors = sliding_minimum(span_hashes(values, gram), window - gram + 1)
    windows = np.maximum(np.diff(offsets) - window + 1, 0)
    filled = np.flatnonzero(windows)
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    new[offsets[filled]] = True
    ends = offsets[filled] + windows[filled]
    new[ends] = True
    for text in filled[windows[filled] > LONGEST_RUN]:
        new[offsets[text] : offsets[text] + windows[text] : LONGEST_RUN] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts, "right") - 1
    text = np.minimum(text, len(windows) - 1)
    valid = starts < offsets[text] + windows[text]
    lengths = np.diff(starts, append=len(anchors))
    return text[valid], starts[valid], lengths[valid], anchors[starts[valid]]


def shared_anchors(anchors: DataFrame, within_document: bool) -> DataFrame:
    """The distinct rows (``_doc``, ``anchor``) whose anchor another document has too.

    With ``within_document``, also those that a document has twice. An anchor of very many
    documents streams through its task in order; its rows are never held together.
    """
    return (
        anchors.repartition("anchor")
        .sortWithinPartitions("anchor", "_doc")
        .mapInArrow(_shared(within_document), "_doc bigint, anchor bigint")
    )


def _shared(within_document: bool):
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last pair of a batch is carried on, since the next batch may go on with its anchor.
        anchor, doc, count, linked = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in chain(batches, [None]):
            if batch is not None:
                anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
                doc = np.concatenate([doc, batch.column("_doc").to_numpy()])
                count = np.concatenate([count, np.ones(batch.num_rows, np.int64)])
            if not len(anchor):
                continue
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
            anchor, doc, count = anchor[new], doc[new], np.add.reduceat(count, new)
            same = anchor[1:] == anchor[:-1]
            found = np.concatenate([[linked], same]) | np.concatenate([same, [False]])
            linked = bool(found[-1])
            if within_document:
                found = found | (count > 1)
            if batch is not None:
                found[-1] = False
            yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(anchor[found])], names=["_doc", "anchor"])
            anchor, doc, count = anchor[-1:], doc[-1:], count[-1:]

    return shared


def with_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``texts`` (``_doc``, ``text`` and others) each after the rows of ``marks`` with its ``_doc``.

    For ``marked_texts``, which reads them in that order without gathering a document's marks in a row.
    """
    whole = texts.withColumn("text", F.coalesce("text", F.lit("")))
    return whole.unionByName(marks, allowMissingColumns=True).repartition("_doc").sortWithinPartitions("_doc", "text")


def marked_texts(
    batches: Iterator[pa.RecordBatch], marks: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Runs of documents with the marks of each: rows, text bytes, offsets, and the marks' documents and columns."""
    names = ["_doc", *marks]
    held = [np.zeros(0, np.int64) for _ in names]
    for batch in batches:
        is_text = batch.column("text").is_valid()
        own = batch.filter(pc.invert(is_text))
        held = [np.concatenate([h, own.column(n).to_numpy(zero_copy_only=False).astype(np.int64)]) for h, n in zip(held, names)]
        rows = batch.filter(is_text)
        if rows.num_rows:
            for part, data, offsets in text_slices(iter([rows]), "text"):
                docs = part.column("_doc").to_numpy()
                low, high = np.searchsorted(held[0], docs[0]), np.searchsorted(held[0], docs[-1], "right")
                yield part, data, offsets, held[0][low:high], [h[low:high] for h in held[1:]]
        if batch.num_rows:
            last = np.searchsorted(held[0], batch.column("_doc")[-1].as_py())
            held = [h[last:] for h in held]


def marked(doc: np.ndarray, anchor: np.ndarray, mark_doc: np.ndarray, mark_anchor: np.ndarray) -> np.ndarray:
    """Which of the pairs (document, anchor) are among the marks."""
    join = lambda d, a: mixed(d.view(np.uint64)) ^ a.view(np.uint64)
    return np.isin(join(doc, anchor), join(mark_doc, mark_anchor))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
