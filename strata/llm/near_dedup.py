"""Near-duplicate documents by order MinHash and banded alignment.

A document's k-mers are its runs of five words, each labelled with how often it occurred
before. An order MinHash sketch takes the few k-mers with the least hashes and keeps them
in text order, so two documents share a sketch when they share k-mers in the same order: it follows
edit similarity, not only shared content. Documents with a sketch in common are candidates. An alignment
of their k-mer sequences, within the band that the required similarity leaves, decides.

Many copies of one text share a sketch, and aligning each with a single one of them joins most into one class. What
is left of a sketch is aligned in pairs if few texts have it. Where many different texts do, as with a passage that many documents
quote, they are compared by their rarest k-mers instead: similar texts must have one of these in common, texts that only quote the same don't.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.hashing import mixed, span_hashes, words
from strata.llm.repeats import document_order
from strata.llm.staging import Staging, unused_name
from strata.operators.components import connected_components

K = 5
SKETCHES = 32
#: K-mers per sketch. Documents of similarity 0.8 share at least one of the sketches with probability 0.9999.
KMERS = 6
#: The same for texts of up to SHORT k-mers. An edit changes a large part of their k-mers, and six at once seldom agree.
SHORT_KMERS = 3
SHORT = 20
#: Texts of a sketch that are aligned in pairs.
FEW = 16
#: Times that the texts of a sketch are all aligned with one of them.
HUBS = 2
#: Texts whose k-mers a task counts, at least.
TEXTS_PER_TASK = 10_000
#: Counters, as a power of two, that tell rare k-mers from frequent ones, and those of a single text from shared ones.
COUNTER_BITS = 22
#: Bits, as a power of two, that tell which texts are compared at all.
MARK_BITS = 24
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def kmer_hashes(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's hashed runs of K words; a shorter text is one run, one without words has none."""
    hashes, _, _, first = words(data, offsets)
    grams = span_hashes(hashes, K)
    return [
        grams[a : b - K + 1] if b - a >= K else mixed(span_hashes(hashes[a:b], b - a)) if b > a else hashes[:0]
        for a, b in zip(first[:-1], first[1:])
    ]


def labelled(kmers: np.ndarray) -> np.ndarray:
    """K-mers made distinct by the number of equal ones before them."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return kmers
    place = np.arange(len(kmers))
    before = np.empty(len(kmers), np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return kmers + before * np.uint64(0x9E3779B97F4A7C15)


def order_sketches(kmers: np.ndarray, count: int) -> np.ndarray:
    """One hash per sketch of its ``count`` least k-mers in text order."""
    own = labelled(kmers)
    result = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 21) // len(own))
    for low in range(0, SKETCHES, step):
        order = (own ^ (own >> np.uint64(32))) * _SEEDS[low : low + step, None]
        order ^= order >> np.uint64(32)
        least = np.argpartition(order, count - 1, axis=1)[:, :count] if len(own) > count else np.tile(np.arange(len(own)), (len(order), 1))
        least.sort(axis=1)
        picked = np.zeros(len(least), np.uint64)
        for column in own[least].T:
            picked = mixed(picked * np.uint64(31) + column)
        result[low : low + step] = picked
    return result


def all_sketches(kmers: np.ndarray) -> np.ndarray:
    """The sketches that a text is found by.

    Those somewhat shorter than SHORT have both kinds, as they may be similar to shorter and to longer texts.
    """
    counts = [SHORT_KMERS] * (len(kmers) <= SHORT) + [KMERS] * (len(kmers) > 0.8 * SHORT)
    # The number of a sketch goes into its hash, so that only sketches of one number meet.
    return np.concatenate([mixed(order_sketches(kmers, count) + _SEEDS) for count in counts]).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Matched k-mers of the best alignment, as a share of all k-mers of both; 0 if it is below ``least``.

    At that similarity no more than ``band`` k-mers are unmatched, so no match is further off the diagonal.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(a) < least * len(b):
        return 0.0
    total = len(a) + len(b)
    if len(a) == len(b) and np.array_equal(a, b):
        return 1.0
    same = np.flatnonzero(a != b[: len(a)])
    front = int(same[0]) if len(same) else len(a)
    a, b = a[front:], b[front:]
    same = np.flatnonzero(a[::-1] != b[len(b) - len(a) :][::-1])
    back = int(same[0]) if len(same) else len(a)
    a, b = a[: len(a) - back], b[: len(b) - back]
    if len(a) and (front + back + np.isin(a, b).sum()) * (1 + least) < least * total * (1 - 1e-9):
        return 0.0
    band = int(total - 2 * least / (1 + least) * total) + 1
    matched = front + back + (_banded_matches(a.tolist(), b.tolist(), band) if len(a) and len(b) else 0)
    similarity = matched / (total - matched)
    return similarity if similarity >= least else 0.0


def _banded_matches(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence with no match further than ``band`` off the diagonal, bit-parallel."""
    places: dict[int, int] = {}
    for i, value in enumerate(b):
        places[value] = places.get(value, 0) | 1 << i
    every = (1 << len(b)) - 1
    near = (1 << (2 * band + 1)) - 1
    row = every
    for i, value in enumerate(a):
        here = places.get(value)
        if here:
            here &= near << (i - band) if i >= band else near >> (band - i)
            hit = row & here
            row = ((row + hit) | (row - hit)) & every
    return len(b) - row.bit_count()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per distinct key: the key, ``class_id`` (the least key of its class) and ``links``.

    Classes are the connected components of documents whose aligned five-word runs agree by
    ``similarity`` or more, without regard to case; ``links`` counts a document's verified links. Texts without words
    (NULL, empty) are classes of their own. Keys are whole numbers; NULL keys are left out and rows that repeat a
    key are one document, of the least text.
    """
    staging = Staging(docs.sparkSession, "near-dedup")
    keyed = docs.filter(F.col(key).isNotNull())
    texts = keyed.select(document_order(key).alias("_doc"), F.lower(text).alias("text"))
    sketches = staging.keep(texts.mapInArrow(_sketches, "_doc bigint, content bigint, kmers int, number int, sketch bigint"), "sketches")
    copies = staging.keep(_copies(sketches), "copies")
    members = staging.keep(_members(sketches.withColumn("rest", F.col("kmers"))), "members")
    # Equal k-mers are a link without another look at the texts, unless a key has several rows, of which only the least text counts.
    repeated = texts.groupBy("_doc").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("_doc")
    doubtful = copies.join(repeated, "_doc", "left_semi").union(copies.join(repeated.withColumnRenamed("_doc", "other"), "other", "left_semi").select("_doc", "other"))
    doubtful = staging.keep(doubtful.distinct(), "doubtful-copies")
    met = members.select("_doc").union(doubtful.select("_doc")).union(doubtful.select("other")).distinct()
    met = staging.keep(met, "met")
    staging.drop("sketches")
    compared = staging.keep(_probably_in(texts, met).join(met, "_doc").groupBy("_doc").agg(F.min("text").alias("text")), "compared")

    linking = _Linking(staging, compared, similarity, copies, doubtful)
    many = linking.join_members(members, FEW, "sketch")
    size = many.count()
    if size:
        # A k-mer that many texts of a task have is handed on once.
        quoting = compared.join(many, "_doc", "left_semi").coalesce(max(8, size // TEXTS_PER_TASK))
        counts = _kmer_counts(quoting)
        rarest = quoting.mapInArrow(_rarest(counts, similarity), "_doc bigint, content bigint, kmers int, rest int, sketch bigint")
        linking.join_members(staging.keep(_members(staging.keep(rarest, "rarest")), "rare-members"), None, "rare")
    links, classes = linking.links, linking.classes
    ends = links.select("_doc").union(links.select("other"))
    classes = classes.join(ends.groupBy("_doc").agg(F.count("_doc").alias("links")), "_doc")
    kind = docs.schema[key].dataType
    return (
        keyed.select(document_order(key).alias("_doc"))
        .distinct()
        .join(classes, "_doc", "left")
        .select(
            F.col("_doc").cast(kind).alias(key),
            F.coalesce("class_id", "_doc").cast(kind).alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        )
    )


def _probably_in(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` and a few others, found without moving any text.

    Each document marks one of 2 ** MARK_BITS bits by its hash, so what is broadcast doesn't grow with the input.
    """
    mark = F.pmod(F.xxhash64("_doc"), F.lit(1 << MARK_BITS))
    bit = (mark % 64).cast("int")
    marks = docs.select(F.shiftright(mark, 6).alias("_word"), bit.alias("bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_bits"))
    found = texts.join(F.broadcast(marks), F.shiftright(mark, 6) == F.col("_word"))
    return found.filter(F.getbit("_bits", bit) == 1).select(*texts.columns)


def _copies(sketches: DataFrame) -> DataFrame:
    """Pairs (``_doc``, ``other``) of each document with the first one of the same k-mers."""
    copies = sketches.filter("number = 0").select("_doc", "content")
    firsts = copies.groupBy("content").agg(F.min("_doc").alias("other"))
    return copies.join(firsts, "content").filter("_doc != other").select("_doc", "other").distinct()


def _members(sketches: DataFrame) -> DataFrame:
    """The different texts of every sketch that has several, by their first documents.

    ``rest`` is how many k-mers such a text may have in common with another.
    ``weight`` adds up how many texts each sketch of a document has. The original of many edited copies has the most.
    """
    different = sketches.groupBy("sketch", "content").agg(F.min("_doc").alias("_doc"), F.first("kmers").alias("kmers"), F.first("rest").alias("rest"))
    shared = different.groupBy("sketch").agg(F.count("_doc").alias("texts")).filter("texts > 1")
    weight = F.sum("texts").over(Window.partitionBy("_doc"))
    return different.join(shared, "sketch").select("sketch", "_doc", "kmers", "rest", weight.alias("weight"))


def _classes(links: DataFrame) -> DataFrame:
    found = connected_components(links, "_doc", "other")
    return found.select(F.col("node").alias("_doc"), F.col("component").alias("class_id"))


class _Linking:
    """Verified links between documents, and the classes they make, while candidates are aligned."""

    def __init__(self, staging: Staging, compared: DataFrame, similarity: float, copies: DataFrame, doubtful: DataFrame):
        self.staging, self.compared, self.similarity = staging, compared, similarity
        self.links, self.done = copies, copies
        if not doubtful.isEmpty():
            certain = copies.join(doubtful, ["_doc", "other"], "left_anti")
            self.links = staging.keep(certain.union(self._verified(doubtful, "doubtful-links")), "links")
        self.classes = _classes(self.links)

    def _verified(self, pairs: DataFrame, name: str) -> DataFrame:
        others = self.compared.select(F.col("_doc").alias("other"), F.col("text").alias("other_text"))
        both = pairs.join(self.compared, "_doc").join(others, "other")
        return self.staging.keep(both.mapInArrow(_verified(self.similarity), "_doc bigint, other bigint"), name)

    def _align(self, candidates: DataFrame, name: str) -> None:
        """Align candidates (``a``, ``b``) unless they have been."""
        pairs = candidates.select(F.greatest("a", "b").alias("_doc"), F.least("a", "b").alias("other")).distinct()
        pairs = self.staging.keep(pairs.join(self.done, ["_doc", "other"], "left_anti"), f"{name}-pairs")
        if pairs.isEmpty():
            return
        self.done = self.done.union(pairs)
        links = self._verified(pairs, f"{name}-links")
        if not links.isEmpty():
            self.links = self.links.union(links)
            self.classes = _classes(self.links)

    def _may_agree(self, ours: str, theirs: str) -> Column:
        """Whether what is left of two texts from a common k-mer on is enough for the similarity."""
        both = F.col(f"{ours}.kmers") + F.col(f"{theirs}.kmers")
        return F.least(f"{ours}.rest", f"{theirs}.rest") >= F.lit(self.similarity / (1 + self.similarity) - 1e-9) * both

    def _unsettled(self, members: DataFrame, name: str) -> DataFrame:
        """The members, with their class, of sketches that still have several classes."""
        classed = members.join(self.classes, "_doc", "left").withColumn("class_id", F.coalesce("class_id", "_doc"))
        several = classed.groupBy("sketch").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"), F.count("_doc").alias("texts"))
        return self.staging.keep(classed.join(several.filter("a < b").select("sketch", "texts"), "sketch"), name)

    def join_members(self, members: DataFrame, few: int | None, name: str) -> DataFrame:
        """Align the texts of each sketch until all are compared or in one class.

        Sketches of more than ``few`` texts are left after they were aligned with their hubs; returns their documents.
        """
        columns = ["sketch", "_doc", "kmers", "rest", "weight"]
        left = members
        for turn in range(HUBS):
            left = self._unsettled(left.select(columns), f"{name}-left-{turn}")
            # The original of many edited copies has the most weight.
            hub = left.groupBy("sketch").agg(F.max(F.struct("weight", "_doc", "kmers", "rest", "class_id")).alias("hub"))
            left = left.alias("own").join(hub, "sketch").filter("own.class_id != hub.class_id")
            self._align(left.filter(self._may_agree("own", "hub")).select(F.col("own._doc").alias("a"), F.col("hub._doc").alias("b")), f"{name}-hub-{turn}")
        left = self._unsettled(members.select(columns), f"{name}-left")
        small = left if few is None else left.filter(F.col("texts") <= few)
        # The shorter text of a similar pair has the common k-mer so far ahead that most of the text is left.
        shorter = small.filter(F.col("rest") >= F.lit(2 * self.similarity / (1 + self.similarity) - 1e-9) * F.col("kmers"))
        pairs = shorter.alias("own").join(
            small.alias("other"),
            (F.col("own.sketch") == F.col("other.sketch"))
            & (F.struct("own.kmers", "own._doc") < F.struct("other.kmers", "other._doc"))
            & (F.col("own.class_id") != F.col("other.class_id"))
            & self._may_agree("own", "other"),
        )
        self._align(pairs.select(F.col("own._doc").alias("a"), F.col("other._doc").alias("b")), f"{name}-few")
        return left.limit(0) if few is None else left.filter(F.col("texts") > few).select("_doc").distinct()


def _kmer_counts(texts: DataFrame) -> np.ndarray:
    """About how often each k-mer occurs, by the leading bits of its hash. Some share a counter, so none occurs more often than it says."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, data, offsets in text_slices(batches, "text", 1 << 20):
            total += np.bincount(_counter(np.concatenate(kmer_hashes(data, offsets))), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "seen"])

    counts = np.ones(1 << COUNTER_BITS, np.int32)
    seen = texts.select("text").mapInArrow(count, "counter bigint, seen bigint").groupBy("counter").agg(F.sum("seen").alias("seen"))
    found = seen.filter("seen > 1").select(F.col("counter").cast("int"), F.least("seen", F.lit(2**31 - 1)).cast("int").alias("seen")).toPandas()
    counts[found["counter"].to_numpy()] = found["seen"].to_numpy()
    return counts


def _counter(kmers: np.ndarray) -> np.ndarray:
    return (kmers >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shared_rarest(kmers: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of a text's rarest k-mers that may occur again, after their places by rarity."""
    own, seen = labelled(kmers), counts[_counter(kmers)]
    rarest = np.lexsort((own, seen))[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1]
    places = np.flatnonzero(seen[rarest] > 1)
    return places, own[rarest[places]]


def _rarest(counts: np.ndarray, similarity: float):
    """Each text's rarest k-mers, so many that any similar text has one of them among its own rarest.

    Those that occur only once in all texts are left out, as no pair can have them in common.
    ``rest`` counts the k-mers from there on. A pair whose first common k-mer leaves too few can't be similar.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            found = kmer_hashes(data, offsets)
            shared = [_shared_rarest(kmers, counts, similarity) for kmers in found]
            sizes = [len(places) for places, _ in shared]
            content = np.array([_content(kmers) for kmers in found], np.int64)
            length = np.array([len(kmers) for kmers in found], np.int32).repeat(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("_doc").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(content.repeat(sizes)),
                    pa.array(length),
                    pa.array(length - np.concatenate([places for places, _ in shared]).astype(np.int32)),
                    pa.array(np.concatenate([rarest for _, rarest in shared]).view(np.int64)),
                ],
                names=["_doc", "content", "kmers", "rest", "sketch"],
            )

    return choose


def _content(kmers: np.ndarray) -> int:
    """A number that only equal sequences of k-mers share."""
    return int.from_bytes(hashlib.blake2b(kmers.tobytes(), digest_size=8).digest(), "little", signed=True)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that of the least key; rows without a key stay."""
    goes = unused_name(docs, "_dropped")
    dropped = near_duplicates(docs, key, text).filter(F.col(key) != F.col("class_id")).select(F.col(key).alias(goes))
    return docs.join(dropped, docs[key] == F.col(goes), "left_anti")


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches, "text", 1 << 20):
        kmers = kmer_hashes(data, offsets)
        own = [n for n, k in enumerate(kmers) if len(k)]
        if own:
            found = [all_sketches(kmers[n]) for n in own]
            counts = [len(f) for f in found]
            content = [_content(kmers[n]) for n in own]
            doc = rows.column("_doc").to_numpy()[own].repeat(counts)
            size = np.array([len(kmers[n]) for n in own], np.int32).repeat(counts)
            number = np.concatenate([np.arange(c, dtype=np.int32) for c in counts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(np.repeat(content, counts)), pa.array(size), pa.array(number), pa.array(np.concatenate(found))],
                names=["_doc", "content", "kmers", "number", "sketch"],
            )


def _verified(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            own = kmer_hashes(data, offsets)
            others = []
            for _, data, offsets in text_slices(iter([rows]), "other_text"):
                others += kmer_hashes(data, offsets)
            similar = pa.array([aligned_similarity(a, b, similarity) > 0 for a, b in zip(own, others)], pa.bool_())
            yield rows.select(["_doc", "other"]).filter(similar)

    return verify
