"""Classes of near-duplicates against a comparison of all pairs. All texts here are made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from strata.llm import near_dedup
from strata.llm.buffers import text_slices

WORDS = np.array([f"w{n}" for n in range(3000)])


def runs(text: str) -> list[str]:
    words = text.lower().split()
    return [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def similarity(a: list[str], b: list[str]) -> float:
    """Matched runs of the best alignment, as a share of all runs of both."""
    common = (Counter(a) & Counter(b)).total()
    if common < 0.8 * (len(a) + len(b) - common) - 1e-9:
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def edited(rng, words, changes):
    words = list(words)
    for place in rng.choice(len(words), changes, replace=False):
        words[place] = str(rng.choice(WORDS))
    return words


def test_texts_that_quote_one_passage_are_compared_in_few_steps(spark):
    rng = np.random.default_rng(1)
    passage = rng.choice(WORDS, 160).tolist()
    texts = [" ".join(passage + rng.choice(WORDS, 60).tolist()) for _ in range(200)]
    texts += [" ".join(edited(rng, t.split(), 2)) for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {n: n - 200 if n >= 200 else n for n in range(220)}


def test_every_similar_pair_shares_a_class(spark):
    rng = np.random.default_rng(2)
    passage = rng.choice(WORDS, 70).tolist()
    texts = []
    for size in (8, 10, 15, 30, 60, 120):
        for _ in range(5):
            base = rng.choice(WORDS, size).tolist()
            texts.append(base)
            texts += [edited(rng, base, max(1, size // 60)) for _ in range(3)] + [base + ["end"], base[1:]]
    texts += [passage + rng.choice(WORDS, int(n)).tolist() for n in rng.integers(5, 40, 80)]
    middle = passage + passage[:40]
    texts += [edited(rng, middle, 2) for _ in range(20)] + [middle] + [edited(rng, middle, 2) for _ in range(20)]
    joined = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string").repartition(4)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    kmers = [runs(t) for t in joined]
    similar = [(a, b) for a, b in combinations(range(len(texts)), 2) if similarity(kmers[a], kmers[b]) >= 0.8]
    found = sum(classes[a] == classes[b] for a, b in similar)
    assert len(similar) > 200 and found >= 0.99 * len(similar)

    # No class holds more than its links connect.
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in similar:
            root[a] = root[b] = min(root[a], root[b])
    assert all(root[c] == root[n] for n, c in classes.items())


def test_only_kmers_of_several_texts_are_compared(spark):
    rng = np.random.default_rng(3)
    passage = rng.choice(WORDS, 100).tolist()
    texts = [" ".join(passage + rng.choice(WORDS, 60).tolist()) for _ in range(50)]
    texts += [" ".join(edited(rng, t.split(), 2)) for t in texts[:5]]
    counts = near_dedup._kmer_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    batch = pa.RecordBatch.from_pydict({"_doc": list(range(len(texts))), "text": texts})
    rows = [row for found in near_dedup._rarest(counts, 0.8)(iter([batch])) for row in found.to_pylist()]
    _, data, offsets = next(text_slices(iter([batch]), "text"))
    holders = Counter(k for kmers in near_dedup.kmer_hashes(data, offsets) for k in kmers.view(np.int64).tolist())
    assert {row["_doc"] for row in rows} == {*range(5), *range(50, 55)}
    assert min(holders[row["sketch"]] for row in rows) == 2


def test_texts_that_meet_no_other_are_not_moved(spark):
    texts = spark.range(-5000, 5000).selectExpr("id AS _doc", "'text ' || id AS text")
    docs = spark.range(-5000, 5000, 100).selectExpr("id AS _doc")
    found = {row["_doc"] for row in near_dedup._probably_in(texts, docs).collect()}
    assert found >= set(range(-5000, 5000, 100)) and len(found) < 110


def test_copies_of_a_repeated_key_count_by_its_least_text(spark):
    rng = np.random.default_rng(4)
    first, second = (" ".join(rng.choice(WORDS, 40)) for _ in range(2))
    rows = [(1, "a " + first), (1, "b " + second), (2, "b " + second), (3, "a " + first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
