"""SimHash components against a comparison of all pairs. All texts here are made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import simhash
from strata.llm.staging import Staging


def expected_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(values: dict[int, int]) -> dict[int, int]:
    root = {n: n for n in values}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sorted(values), 2):
        if (values[a] ^ values[b]).bit_count() <= 2:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {n: find(n) for n in values}


def test_words_within_two_bits_share_a_codeword():
    segments = np.arange(0, 1 << 23, 7919)
    near = simhash.codewords_near(segments)
    assert near.min() >= 0 and near.max() < 4096
    changes = [0, *(1 << i for i in range(23)), *(1 << i | 1 << j for i, j in combinations(range(23), 2))]
    for change in changes:
        other = simhash.codewords_near(segments ^ change)
        assert (near[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_fingerprints_within_two_bits_share_a_key():
    values = np.random.default_rng(1).integers(0, 1 << 63, 50, dtype=np.uint64)
    keys = simhash.segment_keys(values)
    for i, j in combinations(range(64), 2):
        other = simhash.segment_keys(values ^ np.uint64(1 << i | 1 << j))
        assert (keys[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("crowded", [1, 4, 65])
def test_components_agree_with_all_pairs(spark, crowded):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{n}" for n in range(300)] + ["É", "naïve", "ΑΒΓ"]
    base = rng.choice(vocabulary, 400).tolist()
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE  two", "one two three", "x" * 100_000, " ".join(rng.choice(vocabulary, 20_000))]
    for _ in range(120):
        edited = list(base)
        edited[rng.integers(len(base))] = "changed"
        texts.append(" ".join(edited))
    texts += [" ".join(rng.choice(vocabulary, n)) for n in range(1, 60)]
    df = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(5)
    got = {r["doc_id"]: r for r in simhash.similar_fingerprints(df, crowded=crowded).collect()}
    values = {n: expected_fingerprint(t) for n, t in enumerate(texts)}
    assert {n: r["fingerprint"] % (1 << 64) for n, r in got.items()} == values
    assert {n: r["component_id"] for n, r in got.items()} == expected_components(values)


def test_links_of_dense_fingerprints_connect_the_same_groups(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 1 << 62))
    values = {centre ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False))) for _ in range(600)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.fingerprint_links(distinct, Staging(spark, "test"), crowded=20)
    found = simhash.connected_components(links, "a", "b")
    got = {}
    for r in found.collect():
        got.setdefault(r["component"], set()).add(r["node"] % (1 << 64))
    expected = {}
    for v, c in expected_components({v: v for v in values}).items():
        expected.setdefault(c, set()).add(v)
    assert {frozenset(g) for g in got.values()} == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_empty_table_repeated_rows_and_rows_without_a_key(spark):
    schema = "doc_id long, text string"
    assert simhash.similar_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "other words here"), (3, "A b  c d")]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, schema)).groupBy("doc_id", "component_id").agg(F.count("*")).collect()
    assert {tuple(r) for r in got} == {(5, 3, 2), (None, 3, 1), (None, None, 1), (3, 3, 1)}
