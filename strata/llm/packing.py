"""Packing documents into training sequences with related neighbours.

Documents are tokenized and sorted by the rarest token ids they share with others, so that
related ones come into the same retrieval shard, whose size is bounded. In
each shard a BM25 inverted index over the token ids, weighted by all documents, finds, for the document at
the head of a window, the most similar documents that are still unused; they fill the
window in turn. A document that crosses the end of a window goes on in the next
one and is its seed, so only a shard's last window is not full.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import Staging

#: How byte_bpe_50k splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without runs of white space before a word; without the look-ahead it is faster.
PLAIN_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
_RUN = re.compile(r"\s\s\S")

END_MARK = "<|endoftext|>"

K1, B = 1.2, 0.75
#: Rarest terms of a document, by which it is sorted into shards.
RARE_TERMS = 8
#: An id is common if more than one in so many documents of a shard has it.
COMMON = 16


@lru_cache(1)
def _encoders(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return [tiktoken.Encoding("byte-bpe", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PLAIN_SPLIT, SPLIT)]


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """The text's ids in the byte-level vocabulary. None are added, but an end mark in the text has its own id, the one after all others."""
    plain, full = _encoders(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    if END_MARK in text:
        first, *others = (token_ids(part, tokenizer_dir) for part in text.split(END_MARK))
        mark = np.array([full.n_vocab], np.uint32)
        return np.concatenate([first, *(ids for other in others for ids in (mark, other))])
    return np.array((full if _RUN.search(text) else plain).encode_ordinary(text), np.uint32)


def distinct_terms(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The different token ids of a document, in no order. ``place`` is working space with an entry for each id."""
    steps = np.arange(len(ids), dtype=place.dtype)
    place[ids] = steps
    return ids[place[ids] == steps]


class NeighbourIndex:
    """A BM25 inverted index over the token ids of a shard's documents.

    ``idf`` has the weight of each token id and ``mean_length`` the mean length, both over all shards. Ids that
    many documents have are kept as columns of a matrix, which sums them faster than their posting lists would.
    Once ``use`` has been told of half of the documents, the others are indexed anew.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms, counts = zip(*(np.unique(d, return_counts=True) for d in documents))
        norm = (K1 * (1 - B + B * np.array([len(d) for d in documents]) / mean_length)).astype(np.float32)
        self.weights = [idf[t] * n * np.float32(K1 + 1) / (n + k) for t, n, k in zip(self.terms, counts, norm)]
        self.unused = np.ones(len(documents), bool)
        self.left = len(documents)
        self._index()

    def _index(self) -> None:
        self.members = np.flatnonzero(self.unused)
        sizes = [len(self.terms[m]) for m in self.members]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        every = np.concatenate([self.terms[m] for m in self.members])
        weight = np.concatenate([self.weights[m] for m in self.members])
        spread = np.bincount(every)
        common = np.flatnonzero(spread * COMMON > len(sizes))
        self.column = np.full(len(spread), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[every]
        dense = column >= 0
        self.matrix = np.zeros((len(sizes), len(common)), np.float32)
        self.matrix[owner[dense], column[dense]] = weight[dense]
        every, owner, weight = every[~dense], owner[~dense], weight[~dense]
        order = np.argsort(every, kind="stable")
        self.first = np.searchsorted(every[order], np.arange(len(spread) + 1))
        self.owner, self.weight = owner[order], weight[order].astype(np.float64)

    def use(self, document: int) -> None:
        self.unused[document] = False
        self.left -= 1
        if self.left and 2 * self.left <= len(self.members):
            self._index()

    def scores(self, seed: int) -> np.ndarray:
        """Each document's similarity to ``seed``, over all terms of it; 0 for used ones that are no longer indexed."""
        terms = self.terms[seed]
        terms = terms[terms < len(self.column)]
        column = self.column[terms]
        chosen = np.zeros(self.matrix.shape[1], np.float32)
        chosen[column[column >= 0]] = 1
        rare = terms[column < 0]
        spans = [slice(a, b) for a, b in zip(self.first[rare].tolist(), self.first[rare + 1].tolist()) if a < b]
        own = (self.matrix @ chosen).astype(np.float64)
        if spans:
            own += np.bincount(np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(own))
        result = np.zeros(len(self.unused))
        result[self.members] = own
        return result


def pack_shard(documents: list[np.ndarray], window: int, idf: np.ndarray, mean_length: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset), each document whole and once."""
    index = NeighbourIndex(documents, idf, mean_length)
    following, sequence, offset, ranked = 0, 0, 0, None
    current = 0
    while True:
        index.use(current)
        start, left = 0, len(documents[current])
        while left:
            length = min(left, window - offset)
            yield current, start, length, sequence, offset
            start, left, offset = start + length, left - length, offset + length
            if offset == window:
                sequence, offset, ranked = sequence + 1, 0, None
        if ranked is None:  # the document that opened this window, or closed the last one, is the seed
            ranked = index.scores(current)
        ranked[~index.unused] = -1
        current = int(ranked.argmax())
        if ranked[current] <= 0:
            while following < len(documents) and not index.unused[following]:
                following += 1
            if following == len(documents):
                return
            current = following


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = 1024,
    shard_bytes: int = 8 << 20,
    shard_rows: int = 8192,
) -> DataFrame:
    """Pieces of all documents in sequences of ``window`` tokens; only a shard's last sequence is shorter.

    Every document is its text's ids and an end id 0; a NULL text counts as empty. One row per
    piece: the key, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Rows with equal
    keys are packed as documents of their own; an empty input gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    tokens = docs.select(key, text, F.octet_length(text).alias("_bytes")).mapInArrow(
        _tokenizer(key, text, tokenizer_dir), f"`{key}` {kind}, _bytes int, _length int, _ids binary"
    )
    tokens = Staging(docs.sparkSession, "packing").keep(tokens, "tokens")
    size, rows, length = tokens.agg(F.sum("_bytes"), F.count(F.lit(1)), F.sum("_length")).first()
    shards = max(1, -(-(size or 0) // shard_bytes), -(-rows // shard_rows))
    found = tokens.select("_ids").mapInArrow(_document_counts, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect()
    spread = np.zeros(max((r.term for r in found), default=0) + 1, np.int64)
    for term, count in found:
        spread[term] = count
    idf = np.log1p((rows - spread + 0.5) / (spread + 0.5)).astype(np.float32)
    return (
        tokens.mapInArrow(_sorter(spread), f"`{key}` {kind}, _bytes int, _length int, _ids binary, _rare binary")
        .repartitionByRange(shards, "_rare", key)
        .sortWithinPartitions("_rare", key, "_ids")
        .mapInArrow(
            _packer(key, window, idf, (length or 0) / max(rows, 1), 2 * shard_bytes, 2 * shard_rows),
            f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
    )


def _tokenizer(key: str, text: str, tokenizer_dir: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.zeros(1, np.uint32)
        for batch in batches:
            ids = [np.concatenate([token_ids(t or "", tokenizer_dir), end]) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    batch.column("_bytes").fill_null(0),
                    pa.array([len(i) for i in ids], pa.int32()),
                    pa.array([i.tobytes() for i in ids], pa.binary()),
                ],
                names=[key, "_bytes", "_length", "_ids"],
            )

    return tokenize


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each token id."""
    counts, place = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("_ids").to_pylist():
            ids = np.frombuffer(ids, np.uint32)
            if (most := int(ids.max())) >= len(counts):
                counts, place = (np.pad(x, (0, most + 1 - len(x))) for x in (counts, place))
            counts[distinct_terms(ids, place)] += 1
    terms = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(counts[terms])], names=["term", "docs"])


def _sorter(spread: np.ndarray):
    # The place of each term from the rarest on, as bytes that sort like numbers. Terms of one document relate it to none.
    place = np.empty(len(spread), np.uint32)
    place[np.argsort(spread, kind="stable")] = np.arange(len(spread))
    seen = np.zeros(len(spread), np.int64)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = []
            for ids in batch.column("_ids").to_pylist():
                terms = distinct_terms(np.frombuffer(ids, np.uint32), seen)
                ranks = place[terms[spread[terms] > 1]]
                if len(ranks) > RARE_TERMS:
                    ranks = np.partition(ranks, RARE_TERMS)[:RARE_TERMS]
                rare.append(np.sort(ranks).astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rare, pa.binary())], names=[*batch.schema.names, "_rare"])

    return sort


def _packer(key: str, window: int, idf: np.ndarray, mean_length: float, most_bytes: int, most_rows: int):
    def flush(first: int, keys: list, documents: list[np.ndarray], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        pieces = np.array(list(pack_shard(documents, window, idf, mean_length)), np.int64)
        for part in np.array_split(pieces, -(-len(pieces) // 4096)):
            doc, start, length, sequence, offset = part.T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[d] for d in doc], kind),
                    pa.array(start),
                    pa.array(length),
                    pa.array([documents[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(documents[d]) for d in doc], pa.int64()),
                    pa.array(first + sequence),
                    pa.array(offset),
                ],
                names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition is one shard, or several if its documents are much longer than others.
        first = TaskContext.get().partitionId() << 32
        keys, documents, size, kind = [], [], 0, None
        for batch in batches:
            kind = batch.column(key).type
            for doc_key, length, ids in zip(*(batch.column(c).to_pylist() for c in (key, "_bytes", "_ids"))):
                if documents and (size + length > most_bytes or len(documents) == most_rows):
                    yield from flush(first, keys, documents, kind)
                    first += sum(map(len, documents)) // window + 1
                    keys, documents, size = [], [], 0
                keys.append(doc_key)
                documents.append(np.frombuffer(ids, np.uint32))
                size += length
        if documents:
            yield from flush(first, keys, documents, kind)

    return pack
