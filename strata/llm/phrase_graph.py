"""Removal of long repeated word sequences through a de Bruijn graph of the corpus.

Every window of k words is an edge, from its first k - 1 words to its last. Edges that follow
each other in a document and have one anchor form a path. Equal paths are
compacted into one, with the coordinates of its first source. Only where compacted paths may branch off
each other, or run through an edge twice, are their edges read again at these coordinates and compared one by one. The
first source of a path or edge then tells which of its other occurrences repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import repeats
from strata.llm.buffers import text_slices
from strata.llm.hashing import mixed, ragged, sliding_minimum, span_hashes, words
from strata.llm.staging import Staging

#: Words whose hashes choose a window's anchor.
GRAM = 8


def remove_repeated_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Each document without the words in sequences of ``length`` words that also start earlier.

    Earlier is in a document with a smaller key, or before in the same one; sequences are judged
    on the input. Words are separated by ASCII white space and compared unchanged. Returns the
    key, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space. NULL texts have no words and a NULL
    key is the smallest. Keys are whole numbers; rows that repeat a key are one document: what is removed from one
    is removed at the same place in the others.
    """
    staging = Staging(docs.sparkSession, "phrase-graph")
    texts = docs.select(F.col(key).alias("_key"), repeats.document_order(key).alias("_doc"), F.col(text).alias("text"))
    anchors = texts.select("_doc", "text").mapInArrow(_anchors(length), "_doc bigint, anchor bigint")
    shared = staging.keep(repeats.shared_anchors(anchors, within_document=True), "shared")
    paths = staging.keep(
        repeats.with_marks(texts.select("_doc", "text"), shared).mapInArrow(
            _paths(length), "anchor bigint, path bigint, size int, loops boolean, _doc bigint, start bigint"
        ),
        "paths",
    )
    staging.drop("shared")
    same = ["anchor", "path", "size"]
    compacted = staging.keep(
        paths.groupBy(same).agg(F.min(F.struct("_doc", "start")).alias("source"), F.first("loops").alias("loops")).select(*same, "loops", "source.*"),
        "compacted",
    )
    edges = staging.keep(
        repeats.with_marks(texts.select("_doc", "text"), _branching(compacted)).mapInArrow(
            _edges(length), "anchor bigint, edge bigint, _doc bigint, start bigint"
        ),
        "edges",
    )
    copies = _later_places(paths, compacted, same, F.col("start") + F.col("size") + length - 1)
    firsts = edges.groupBy("anchor", "edge").agg(F.min(F.struct("_doc", "start")).alias("source"), F.count("edge").alias("n"))
    met = _later_places(edges, firsts.filter("n > 1").select("anchor", "edge", "source.*"), ["anchor", "edge"], F.col("start") + length)
    spans = staging.keep(copies, "copied-paths").unionByName(staging.keep(met, "copied-edges"))
    staging.drop("paths", "compacted", "edges")
    kind = docs.schema[key].dataType.simpleString()
    return (
        repeats.with_marks(texts, spans)
        .mapInArrow(_cut, f"_key {kind}, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("_key", key)
    )


def _branching(compacted: DataFrame) -> DataFrame:
    """The compacted paths that may share edges with another one, or go through an edge twice."""
    crossed = compacted.groupBy("anchor").agg(F.count("path").alias("n"), F.max("loops").alias("loops")).filter("n > 1 OR loops")
    return compacted.join(crossed.select("anchor"), "anchor", "left_semi").select("_doc", "start", "size", "anchor")


def _later_places(places: DataFrame, sources: DataFrame, same: list[str], end: Column) -> DataFrame:
    """The spans of words (``_doc``, ``start``, ``end``) of all places but the first of each group."""
    first = sources.select(*same, F.col("_doc").alias("first_doc"), F.col("start").alias("first_start"))
    return places.join(first, same).filter("_doc != first_doc OR start != first_start").select("_doc", "start", end.alias("end"))


def _loops(edges: np.ndarray, run: np.ndarray, runs: int) -> np.ndarray:
    """Which runs of edges go through one of them twice."""
    own = edges ^ mixed(run.astype(np.uint64))
    order = np.argsort(own)
    again = order[1:][own[order[1:]] == own[order[:-1]]]
    result = np.zeros(runs, bool)
    result[run[again]] = True
    return result


def _anchors(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            hashes, _, _, first = words(data, offsets)
            text, start, number, anchor = repeats.anchor_runs(hashes, first, length, GRAM)
            # A run that holds the same window twice counts as two.
            run = np.repeat(np.arange(len(number)), number)
            times = 1 + _loops(span_hashes(hashes, length)[ragged(start, number)], run, len(number))
            doc = rows.column("_doc").to_numpy()[text].repeat(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(anchor.view(np.int64).repeat(times))], names=["_doc", "anchor"]
            )

    return read


def _paths(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, mark_doc, (mark_anchor,) in repeats.marked_texts(batches, ["anchor"]):
            if not len(mark_doc):
                continue
            hashes, _, _, first = words(data, offsets)
            text, start, number, anchor = repeats.anchor_runs(hashes, first, length, GRAM)
            doc, anchor = rows.column("_doc").to_numpy()[text], anchor.view(np.int64)
            own = repeats.marked(doc, anchor, mark_doc, mark_anchor)
            text, start, number, anchor, doc = (x[own] for x in (text, start, number, anchor, doc))
            if not len(number):
                continue
            edges = span_hashes(hashes, length)[ragged(start, number)]
            run = np.repeat(np.arange(len(number)), number)
            bounds = np.cumsum(number) - number
            step = (np.arange(len(edges)) - bounds[run]).astype(np.uint64)
            path = np.add.reduceat(mixed(edges + mixed(step + np.uint64(1))), bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor),
                    pa.array(path.view(np.int64)),
                    pa.array(number.astype(np.int32)),
                    pa.array(_loops(edges, run, len(number))),
                    pa.array(doc),
                    pa.array(start - first[text]),
                ],
                names=["anchor", "path", "size", "loops", "_doc", "start"],
            )

    return read


def _edges(length: int):
    """The edges of marked paths, each with its place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, mark_doc, (start, size, anchor) in repeats.marked_texts(batches, ["start", "size", "anchor"]):
            if not len(mark_doc):
                continue
            hashes, _, _, first = words(data, offsets)
            edges = span_hashes(hashes, length).view(np.int64)
            anchors = sliding_minimum(span_hashes(hashes, GRAM), length - GRAM + 1).view(np.int64)
            doc = rows.column("_doc").to_numpy()
            low, high = np.searchsorted(mark_doc, doc), np.searchsorted(mark_doc, doc, "right")
            text, mark = np.repeat(np.arange(len(doc)), high - low), ragged(low, high - low)
            # Of rows that repeat a key, only those with the path at this place count.
            fits = start[mark] + size[mark] + length - 1 <= np.diff(first)[text]
            text, mark = text[fits], mark[fits]
            own = anchors[first[text] + start[mark]] == anchor[mark]
            text, mark = text[own], mark[own]
            for part in np.array_split(np.arange(len(mark)), len(mark) // 50_000 + 1):
                t, m = text[part], mark[part]
                places = ragged(first[t] + start[m], size[m])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[m].repeat(size[m])),
                        pa.array(edges[places]),
                        pa.array(doc[t].repeat(size[m])),
                        pa.array(places - first[t].repeat(size[m])),
                    ],
                    names=["anchor", "edge", "_doc", "start"],
                )

    return read


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets, mark_doc, (start, end) in repeats.marked_texts(batches, ["start", "end"]):
        _, opens, closes, first = words(data, offsets)
        number = np.diff(first)
        doc = rows.column("_doc").to_numpy()
        low, high = np.searchsorted(mark_doc, doc), np.searchsorted(mark_doc, doc, "right")
        gone = np.zeros(len(opens), bool)
        for n in np.flatnonzero(high > low):
            own = slice(low[n], high[n])
            gone[first[n] : first[n + 1]] = repeats.covered(
                number[n], np.minimum(start[own], number[n]), np.minimum(end[own], number[n])
            )
        opens, sizes = opens[~gone], (closes - opens)[~gone] + 1
        kept = np.append(data, np.uint8(32))[ragged(opens, sizes)]
        ends = np.cumsum(sizes)
        kept[ends - 1] = 32
        words_before = np.concatenate([[0], np.cumsum(~gone)])[first]
        bytes_before = np.concatenate([[0], ends])[words_before]
        raw = kept.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("_key"),
                pa.array(number),
                pa.array(number - np.diff(words_before)),
                pa.array([raw[a : max(a, b - 1)] for a, b in zip(bytes_before[:-1], bytes_before[1:])], pa.binary()).cast(pa.string()),
            ],
            names=["_key", "n_words", "n_removed", "kept_text"],
        )
