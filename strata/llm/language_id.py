"""Language identification with one Bloom filter per language, stored bit-sliced.

Every slot of the table is a bit mask of languages, so one lookup tells all
languages that contain an n-gram. A text's n-grams are counted per language, the
counts are corrected for the filters' false positives, and the highest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.staging import unused_name

#: Bytes of an n-gram.
N = 5
HASHES = 3
SLOT_BITS = 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: ASCII characters that are not letters count as spaces.
_LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def ngrams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte but the last ones, as a number."""
    wide = _LETTERS[data].astype(np.uint64)
    size = max(0, len(wide) - N + 1)
    grams = np.zeros(size, np.uint64)
    for i in range(N):
        grams = (grams << np.uint64(8)) | wide[i : i + size]
    return grams


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for odd in _ODD[:HASHES]:
        yield (grams * odd) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilters:
    """Bloom filters of many languages; ``table`` has a word of 64 language bits per slot, or several."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = sorted(grams)
        table = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), np.uint64)
        filled = []
        for n, language in enumerate(languages):
            bit = np.uint64(1 << (n % 64))
            for slots in _slots(grams[language]):
                table[n // 64][slots] |= bit
            filled.append(np.count_nonzero(table[n // 64] & bit) / table.shape[1])
        return cls(languages, table, np.array(filled) ** HASHES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text in ``data`` and each language, the share of the text's n-grams that it contains."""
        grams = ngrams(data)
        starts = np.minimum(offsets[:-1], len(grams))
        ends = np.maximum(np.minimum(offsets[1:] - N + 1, len(grams)), starts)
        number = ends - starts
        slots = list(_slots(grams))
        result = np.zeros((len(starts), len(self.languages)))
        for word, table in enumerate(self.table):
            masks = table[slots[0]]
            for s in slots[1:]:
                masks &= table[s]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                result[:, 64 * word + bit] = hits[ends] - hits[starts]
        expected = number[:, None] * self.false_rate
        return np.clip((result - expected) / np.maximum(number[:, None] - expected, 1), 0, 1)


def _frequent_ngrams(text: str, lang: str, top: int):
    def count(group: pa.Table) -> pa.Table:
        grams = [np.zeros(0, np.uint64)]
        for _, data, offsets in text_slices(iter(group.combine_chunks().to_batches()), text):
            grams += [ngrams(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        found, counts = np.unique(np.concatenate(grams), return_counts=True)
        if len(found) > top:
            found = found[np.argpartition(-counts, top)[:top]]
        return pa.table({"lang": group.column(lang)[:1], "grams": pa.array([found.astype("<u8").tobytes()], pa.binary())})

    return count


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 1000, top: int = 12_000
) -> LanguageFilters:
    """Learn each language's ``top`` most frequent n-grams from at most ``sample`` of its texts.

    Rows without a language or text are left out. The sample is by hash of the text, so it does not
    depend on the order or partitioning of the rows.
    """
    order = Window.partitionBy(lang).orderBy(F.xxhash64(text), text)
    drawn = (
        labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.lower(text).alias(text), lang)
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= sample)
        .drop("_rank")
    )
    learned = drawn.groupBy(lang).applyInArrow(_frequent_ngrams(text, lang, top), "lang string, grams binary")
    return LanguageFilters.build({r["lang"]: np.frombuffer(r["grams"], "<u8") for r in learned.toLocalIterator()})


def predict_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's n-grams found in that language.

    A text that is NULL or has no letter gets ``und`` and 0. Columns of these names are replaced; all others and all rows stay.
    """
    docs = docs.drop("lang_pred", "score")
    best = F.arrow_udf(_best(filters), "struct<lang_pred: string, score: double>")
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(filters.languages))
    own = unused_name(docs, "_best")
    found = docs.withColumn(own, best(F.lower(text)))
    return found.select(
        *docs.columns,
        F.when(has_letter, F.col(own)["lang_pred"]).otherwise("und").alias("lang_pred"),
        F.when(has_letter, F.col(own)["score"]).otherwise(0.0).alias("score"),
    )


def _best(filters: LanguageFilters):
    languages = np.array([*filters.languages, "und"], object)

    def best(texts: pa.Array) -> pa.Array:
        names, scores = [np.zeros(0, object)], [np.zeros(0)]
        for _, data, offsets in text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            shares = filters.shares(data, offsets) if filters.languages else np.zeros((len(offsets) - 1, 1))
            names.append(languages[shares.argmax(axis=1)])
            scores.append(shares.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], names=["lang_pred", "score"]
        )

    return best
