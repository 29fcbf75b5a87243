"""Near-duplicate texts by SimHash fingerprints, matched through the binary Golay code.

Texts that share most of their three-word shingles get 64-bit fingerprints that differ in few bits. To find pairs
that differ in two bits at most, a fingerprint is cut into three segments. One segment is then equal in both, and
each other segment differs in two bits at most. The Golay code makes equal keys of such segments: every word
of 23 bits has one to six codewords within distance 4, and two words that differ in two bits or fewer always share one
of them. So a key is an equal segment together with a codeword near the next one. Fingerprints that share a key are joined and verified.

Where very many different fingerprints share a key, comparing them in pairs would take the square of their number. They are linked
through the points next to them instead: two fingerprints differ in two bits or fewer exactly if some value is within one
bit of both. No such point has more than 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.hashing import words
from strata.llm.staging import Staging
from strata.operators.components import connected_components

SHINGLE = 3
#: First bit and length of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Keys with more fingerprints than this are crowded.
CROWDED = 65
#: Generator polynomial of the binary Golay code of length 23.
_GOLAY = 0b110001110101
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials on division by the generator. Codewords leave none."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, _GOLAY << (bit - 11), 0)
    return values


@cache
def _nearby() -> np.ndarray:
    """By remainder, the one or six errors of up to four bits that leave it. Empty places repeat the first error."""
    errors = np.zeros(1, np.int64)
    single = 1 << np.arange(23)
    for _ in range(4):
        errors = np.unique(np.concatenate([errors, (errors[:, None] ^ single).reshape(-1)]))
    errors = errors[np.argsort(_remainders(errors), kind="stable")]
    owner = _remainders(errors)
    place = np.arange(len(errors)) - np.searchsorted(owner, owner)
    table = np.repeat(errors[np.searchsorted(owner, np.arange(2048))][:, None], 6, axis=1)
    table[owner, place] = errors
    return table


def codewords_near(segments: np.ndarray) -> np.ndarray:
    """The numbers (0 to 4095) of the codewords within distance 4 of each 23-bit segment: six columns, some repeated."""
    return (segments[:, None] ^ _nearby()[_remainders(segments)]) >> 11


def segment_keys(fingerprints: np.ndarray) -> np.ndarray:
    """18 keys of each fingerprint, some repeated. Two that differ in at most two bits share one."""
    parts = [(fingerprints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64) for low, size in SEGMENTS]
    keys = [
        (n << 34 | parts[n] << 12)[:, None] | codewords_near(parts[(n + 1) % len(parts)])
        for n in range(len(parts))
    ]
    return np.concatenate(keys, axis=1)


def text_fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text ``data[offsets[i]:offsets[i + 1]]``; 0 without words.

    A bit is set if more than half of the shingles' hashes have it. A text of one or two words is one shingle.
    """
    _, starts, ends, first = words(data, offsets)
    # The words again, each followed by one space.
    lengths = ends - starts + 1
    stops = np.cumsum(lengths)
    text = np.full(stops[-1] if len(stops) else 0, ord(" "), np.uint8)
    inside = np.ones(len(text), bool)
    inside[stops - 1] = False
    text[inside] = _LOWER[data[np.repeat(starts - (stops - lengths), lengths)[inside] + np.flatnonzero(inside)]]
    text, begins = text.tobytes(), (stops - lengths).tolist()
    stops = (stops - 1).tolist()
    result = np.zeros(len(offsets) - 1, np.uint64)
    digest = xxhash.xxh64_intdigest
    for n, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if a < b:
            width = min(SHINGLE, b - a)
            hashes = np.array([digest(text[i:j], 42) for i, j in zip(begins[a : b - width + 1], stops[a + width - 1 : b])], "<u8")
            set_bits = sum(
                np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for part in np.array_split(hashes, len(hashes) // 65536 + 1)
            )
            result[n] = np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0]
    return result


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``fingerprint`` (a signed 64-bit number) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            found = text_fingerprints(data, offsets).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(found)], names=["doc", "fingerprint"])

    own = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return own.mapInArrow(compute, f"doc {docs.schema[key].dataType.simpleString()}, fingerprint bigint")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 16):
            own = batch.column("fingerprint").slice(start, 1 << 16).to_numpy()
            keys = np.sort(segment_keys(own), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(own[np.nonzero(new)[0]])], names=["key", "fingerprint"])


def _next_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with all values within one bit of it."""
    steps = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0)).view(np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 14):
            own = batch.column("fingerprint").slice(start, 1 << 14).to_numpy()
            points = (own[:, None] ^ steps).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(own.repeat(len(steps)))], names=["point", "fingerprint"])


def fingerprint_links(distinct: DataFrame, staging: Staging, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints differing in at most two bits.

    ``distinct`` has each ``fingerprint`` once. Members of a key with more than ``crowded`` fingerprints are linked
    through the points next to them, all others directly.
    """
    keyed = staging.keep(distinct.select("fingerprint").mapInArrow(_with_keys, "key bigint, fingerprint bigint"), "keys")
    sizes = staging.keep(keyed.groupBy("key").agg(F.count("key").alias("size")).filter("size > 1"), "sizes")
    members = keyed.join(sizes.filter(F.col("size") <= crowded), "key")
    one, other = (members.select("key", F.col("fingerprint").alias(name)) for name in "ab")
    close = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    direct = one.join(other, "key").filter(close).select("a", "b")

    among_many = keyed.join(sizes.filter(F.col("size") > crowded), "key", "left_semi").select("fingerprint").distinct()
    points = among_many.mapInArrow(_next_points, "point bigint, fingerprint bigint")
    least = points.groupBy("point").agg(F.min("fingerprint").alias("b"), F.count("fingerprint").alias("around")).filter("around > 1")
    return direct.union(points.join(least, "point").filter("fingerprint > b").select("fingerprint", "b")).distinct()


def similar_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Each row's key, ``fingerprint`` and ``component_id``.

    Rows are linked if their fingerprints differ in at most two bits. A component is all that links reach, named by its least
    key; only components of rows without a key have none. Words are separated by ASCII white space and compared
    without the case of A to Z. Texts without words (NULL, empty) have fingerprint 0 and are linked like any other.
    Repeated rows each give their own.
    """
    staging = Staging(docs.sparkSession, "simhash")
    marked = staging.keep(fingerprints(docs, key, text), "fingerprints")
    distinct = staging.keep(marked.groupBy("fingerprint").agg(F.min("doc").alias("least")), "distinct")
    links = staging.keep(fingerprint_links(distinct, staging, crowded), "links")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    placed = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("doc").alias(key), "fingerprint", "component_id")
