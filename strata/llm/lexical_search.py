"""Ranked lexical search: the best documents for every query, by BM25 in whole numbers.

A term's impact on a document grows with how often it occurs there. The document's sketch folds all its terms, by hash, into a few
coordinates and keeps the highest count in each. Looking up a query's terms in the sketch therefore gives a score that
the document can't exceed. Queries are looked up together. Documents are then scored exactly, from their texts, in descending order of that
bound, until no bound reaches the last of the best scores so far.

Each task keeps the best documents of its own part; Spark merges them. A term is known by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.hashing import ragged, words
from strata.llm.staging import Staging

#: A sketch has at least this many coordinates for each different term of its document.
SPREAD = 4
#: Documents scored between two looks at the bounds.
STEP = 64
#: Entries of the tables of documents by query terms that are in memory at once.
_CELLS = 1 << 21
#: Counts from here on are stored as this one, and taken for the highest possible.
_MANY = 255

# ASCII letters and digits and all other alphabets make up terms; everything else separates them.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = ord(" ")
for _first, _last in ("09", "az"):
    _FOLDED[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term of the texts ``data[offsets[i]:offsets[i + 1]]``, and the offset of each text among them."""
    hashes, _, _, first = words(_FOLDED[data], offsets)
    return hashes, first


def max_sketch(terms: np.ndarray) -> np.ndarray:
    """The highest count of a term in each coordinate. The leading bits of a term's hash choose its coordinate."""
    different, counts = np.unique(terms, return_counts=True)
    bits = max(6, int(SPREAD * len(different) - 1).bit_length())
    sketch = np.zeros(1 << bits, np.uint8)
    np.maximum.at(sketch, (different >> np.uint64(64 - bits)).astype(np.int64), np.minimum(counts, _MANY).astype(np.uint8))
    return sketch


@dataclass
class Queries:
    """Queries with their terms one after the other: each query's different terms, and how often it has them."""

    ids: pa.Array
    first: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(texts: dict[object, str], kind: pa.DataType) -> Queries:
        """Queries that have a term, by id."""
        ids, terms, repeats = [], [], []
        for own, text in texts.items():
            data = np.frombuffer(text.encode(), np.uint8)
            different, counts = np.unique(term_hashes(data, np.array([0, len(data)]))[0], return_counts=True)
            if len(different):
                ids.append(own)
                terms.append(different)
                repeats.append(counts)
        first = np.cumsum([0, *map(len, terms)])
        none = np.zeros(0, np.int64)
        return Queries(pa.array(ids, kind), first, np.concatenate([none.view(np.uint64), *terms]), np.concatenate([none, *repeats]))


@dataclass
class Corpus:
    """Documents with a term, all their terms, and the weight of each term of the queries."""

    documents: int
    terms: int
    weights: np.ndarray


def term_statistics(docs: DataFrame, text: str, queries: Queries) -> Corpus:
    """Count over all documents what scores depend on."""
    vocabulary, place = np.unique(queries.terms, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(vocabulary) + 2, np.int64)
        for _, data, offsets in text_slices(batches, text):
            hashes, first = term_hashes(data, offsets)
            own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            found = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[found] == hashes
            pairs = np.unique(own[known] * len(vocabulary) + found[known])
            holding[:-2] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            holding[-2:] += [np.count_nonzero(np.diff(first)), len(hashes)]
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holding[held])], names=["place", "held"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for r in docs.select(text).mapInArrow(count, "place bigint, held bigint").groupBy("place").agg(F.sum("held").alias("held")).collect():
        totals[r["place"]] = r["held"]
    documents, terms = (int(n) for n in totals[-2:])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in totals[:-2]]
    return Corpus(documents, terms, np.array(weights, np.int64)[place])


def sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_doc``, ``text``, the number of its terms and its ``sketch``, for all documents that have a key and a term."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, first = term_hashes(data, offsets)
            sizes = np.diff(first)
            own = np.flatnonzero(sizes)
            sketches = [max_sketch(hashes[first[n] : first[n + 1]]).tobytes() for n in own]
            kept = rows.take(pa.array(own))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes[own]), pa.array(sketches, pa.binary())], names=["_doc", "text", "terms", "sketch"])

    own = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_doc"), F.col(text).alias("text"))
    return own.mapInArrow(build, "_doc bigint, text string, terms bigint, sketch binary")


class Search:
    """The best documents so far for each query, among those that one task has seen."""

    def __init__(self, queries: Queries, corpus: Corpus, most: int):
        self.queries, self.corpus = queries, corpus
        self.scores = np.zeros((len(queries.ids), most), np.int64)
        self.keys = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def score(self, counts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Scores by document and query, from how often each document has each term of the queries."""
        length = 75 + 25 * terms * self.corpus.documents // self.corpus.terms
        row, column = np.nonzero(counts)
        held = counts[row, column].astype(np.int64)
        parts = np.zeros(counts.shape, np.int64)
        parts[row, column] = 10**9 * held // (1000 * held + 12 * length[row]) * (self.corpus.weights * self.queries.repeats)[column]
        return np.add.reduceat(parts, self.queries.first[:-1], axis=1)

    def bounds(self, sketches: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The highest scores that the documents' sketches allow, by document and query."""
        result = np.zeros((len(terms), len(self.queries.ids)), np.int64)
        sizes = np.diff(offsets)
        step = max(1, _CELLS // len(self.queries.terms))
        for size in np.unique(sizes):
            places = (self.queries.terms >> np.uint64(64 - int(size).bit_length() + 1)).astype(np.int64)
            alike = np.flatnonzero(sizes == size)
            for own in (alike[n : n + step] for n in range(0, len(alike), step)):
                counts = sketches[offsets[own][:, None] + places].astype(np.int64)
                counts[counts == _MANY] = 10**9
                result[own] = self.score(counts, terms[own])
        return result

    def exact(self, data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Scores from the texts themselves, by document and query."""
        hashes, first = term_hashes(data, offsets)
        vocabulary, place = np.unique(self.queries.terms, return_inverse=True)
        found = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[found] == hashes
        own = np.repeat(np.arange(len(terms)), np.diff(first))[known]
        counts = np.bincount(own * len(vocabulary) + found[known], minlength=len(terms) * len(vocabulary))
        return self.score(counts.reshape(len(terms), -1)[:, place], terms)

    def add(self, keys: np.ndarray, terms: np.ndarray, sketches: tuple[np.ndarray, np.ndarray], texts: tuple[np.ndarray, np.ndarray]) -> None:
        """Take in documents whose sketches and texts are given as bytes and offsets."""
        bounds = self.bounds(*sketches, terms)
        data, offsets = texts
        step = max(1, min(STEP, _CELLS // len(self.queries.terms)))
        left = np.argsort(-bounds.max(axis=1), kind="stable")
        while len(left):
            last, last_key = self.scores[:, -1], self.keys[:, -1]
            open_to = (bounds[left] > last) | ((bounds[left] == last) & (last > 0) & (keys[left, None] < last_key))
            left = left[open_to.any(axis=1)]
            own, left = left[:step], left[step:]
            if len(own):
                lengths = offsets[own + 1] - offsets[own]
                found = self.exact(data[ragged(offsets[own], lengths)], np.concatenate([[0], np.cumsum(lengths)]), terms[own])
                self._merge(found.T, keys[own])

    def _merge(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate([self.scores, scores], axis=1)
        keys = np.concatenate([self.keys, np.broadcast_to(keys, (len(scores), len(keys)))], axis=1)
        best = np.lexsort((keys, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores, self.keys = np.take_along_axis(scores, best, 1), np.take_along_axis(keys, best, 1)


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    most: int = 20,
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """The ``most`` documents of highest score for each item: the item's id, ``rank`` from 1, the document's key and ``score``.

    Only scores above 0 count; equal ones go by ascending key. Different texts under one item id are one query. Items without
    a term (NULL, empty) find nothing. Document keys are whole numbers; rows without one count in the statistics, but can't be found. Repeated
    rows are documents of their own. Items are taken in blocks of about ``block_bytes``, each of which is a pass over the documents.
    """
    staging = Staging(docs.sparkSession, "lexical-search")
    index = staging.keep(sketched(docs, key, text), "sketches")
    asked = items.select(F.col(item).alias("id"), F.col(item_text).alias("t")).filter(F.col("t").isNotNull()).distinct()
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // block_bytes))
    item_type = items.schema[item].dataType.simpleString()
    kind = items.select(item).limit(0).toArrow().schema.field(0).type
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, _doc bigint, score bigint")
    for block in range(blocks):
        texts: dict[object, str] = {}
        for r in asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "t").collect():
            texts[r["id"]] = f"{texts[r['id']]} {r['t']}" if r["id"] in texts else r["t"]
        queries = Queries.of(texts, kind)
        if len(queries.ids):
            corpus = term_statistics(docs, text, queries)
            found = found.union(index.mapInArrow(_searched(queries, corpus, most), found.schema))
    order = [F.desc("score"), F.asc("_doc")]
    # Every task gives its best. They meet in two steps, so that no task gets those of all others for an item.
    part = Window.partitionBy("item", F.pmod(F.xxhash64("_doc"), F.lit(64)))
    near = found.withColumn("place", F.row_number().over(part.orderBy(*order))).filter(F.col("place") <= most)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item), "rank", F.col("_doc").cast(docs.schema[key].dataType).alias(key), "score")


def _searched(queries: Queries, corpus: Corpus, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(queries, corpus, most)
        for rows, data, offsets in text_slices(batches, "text"):
            sketches = rows.column("sketch")
            starts = np.frombuffer(sketches.buffers()[1], np.int32)[sketches.offset : sketches.offset + len(sketches) + 1].astype(np.int64)
            keys, terms = (rows.column(c).to_numpy() for c in ("_doc", "terms"))
            best.add(keys, terms, (np.frombuffer(sketches.buffers()[2], np.uint8), starts), (data, offsets))
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(query)), pa.array(best.keys[query, place]), pa.array(best.scores[query, place])], names=["item", "_doc", "score"]
        )

    return search
