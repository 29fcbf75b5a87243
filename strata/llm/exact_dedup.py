"""Exact deduplication of long documents by content-defined chunk recipes.

A rolling hash cuts each text into chunks where its content says so, so equal
stretches give equal chunks wherever they stand. Each distinct chunk moves
through one shuffle, in which its identifier is verified to stand for one
content only. Documents are then compared by their recipes, the ordered lists
of chunk identifiers, which are a few hundredths of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.staging import Staging, unused_name

WINDOW = 32
#: A cut where the hash's highest 12 bits are zero: chunks of 4 KiB on average.
CUT_BITS = 12
#: Texts without natural cuts are cut after so many bytes.
LONGEST_CHUNK = 1 << 16
_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def chunk_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each text ``data[start:end]``, the positions in ``data`` where its chunks end.

    A cut depends on the 32 bytes before it only, all of the same text.
    """
    h = _GEAR[data]
    span = 1
    while span < WINDOW:
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    cuts = np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1
    found = []
    for start, end in zip(starts, ends):
        own = cuts[np.searchsorted(cuts, start + WINDOW) : np.searchsorted(cuts, end)]
        own = np.append(own, end) if end > start else own[:0]
        gaps = np.diff(own, prepend=start)
        if len(own) and gaps.max() > LONGEST_CHUNK:
            forced = [np.arange(e - g + LONGEST_CHUNK, e, LONGEST_CHUNK) for e, g in zip(own, gaps) if g > LONGEST_CHUNK]
            own = np.sort(np.concatenate([own, *forced]))
        found.append(own)
    return found


def _chunked(data: np.ndarray, offsets: np.ndarray, seed: int) -> Iterator[tuple[bytes, list[bytes], list[bytes]]]:
    """The normalised text, its chunks and their identifiers, for each text in ``data``."""
    data = _LOWER[data]
    raw = data.tobytes()
    salt = seed.to_bytes(8, "little")
    for start, end, cuts in zip(offsets[:-1], offsets[1:], chunk_ends(data, offsets[:-1], offsets[1:])):
        chunks = [raw[a:b] for a, b in zip([start, *cuts[:-1]], cuts)]
        yield raw[start:end], chunks, [hashlib.blake2b(c, digest_size=16, salt=salt).digest() for c in chunks]


def _recipes(key: str, text: str, seed: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, text):
            digests, recipes = [], []
            for whole, _, ids in _chunked(data, offsets, seed):
                digests.append(hashlib.sha256(whole).hexdigest())
                recipes.append(b"".join(ids))
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), pa.array(digests, pa.string()), pa.array(recipes, pa.binary())],
                names=[key, "text_sha256", "recipe"],
            )

    return read


def _chunks(text: str, seed: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, text):
            distinct = {c: i for _, chunks, ids in _chunked(data, offsets, seed) for c, i in zip(chunks, ids)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.values(), pa.binary()), pa.array(distinct.keys(), pa.binary())], names=["id", "chunk"]
            )

    return read


def duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts: one row per document with the id that stays, the largest of its group.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Returns the key,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Repeated
    rows with the same key each get a row and are all kept or all dropped. A NULL key stays only if
    its group has no other.
    """
    staging = Staging(docs.sparkSession, "exact-dedup")
    source = docs.select(key, text)
    kind = docs.schema[key].dataType.simpleString()
    seed = 0
    while _some_id_is_shared(source.select(text), text, seed):
        seed += 1
    recipes = staging.keep(
        source.mapInArrow(_recipes(key, text, seed), f"`{key}` {kind}, text_sha256 string, recipe binary"), "recipes"
    )
    groups = recipes.groupBy("recipe").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _some_id_is_shared(texts: DataFrame, text: str, seed: int) -> bool:
    """Whether two different chunks have the same identifier under ``seed``."""
    distinct = texts.mapInArrow(_chunks(text, seed), "id binary, chunk binary").distinct()
    return not distinct.groupBy("id").count().filter("count > 1").isEmpty()


def drop_duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose text also has a larger key; keys must be unique."""
    stays = unused_name(docs, "_kept_id")
    kept = duplicate_texts(docs, key, text).filter("kept").select(F.col(key).alias(stays))
    return docs.join(kept, docs[key].eqNullSafe(F.col(stays)), "left_semi")
