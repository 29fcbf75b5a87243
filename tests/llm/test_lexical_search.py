"""Ranked search against scoring every document for every query. All texts here are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from strata.llm import lexical_search
from strata.llm.lexical_search import best_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(_TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def expected(docs, items, most):
    held = [(key, terms(text)) for key, text in docs]
    held = [(key, c, c.total()) for key, c in held if c]
    documents, length = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    result = {}
    for item, text in items:
        scores = []
        for key, c, n in held:
            m = 75 + 25 * n * documents // length
            score = sum(
                repeats * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, repeats in terms(text).items() if c[t]
            )
            if score and key is not None:
                scores.append((-score, key))
        result |= {(item, rank): (key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)}
    return result


def found(df):
    rows = df.collect()
    result = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(result) == len(rows)
    return result


def test_best_documents_agree_with_scoring_all(spark):
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"t{n}" for n in range(900)] + ["Ärger", "O'Neil", "naïve", "日本", "x_y"])
    weights = 1 / np.arange(1, len(vocabulary) + 1)

    def prose(n):
        return " ".join(rng.choice(vocabulary, n, p=weights / weights.sum()))

    texts = [prose(n) for n in rng.integers(1, 120, 400)] + [None, "", "--- !", prose(20_000), "t5 " * 700]
    texts += [texts[7]] * 60
    docs = [(n, t) for n, t in enumerate(texts)] + [(None, texts[3])]
    items = [(n, prose(k)) for n, k in enumerate(rng.integers(1, 40, 30))] + [(50, None), (51, ""), (52, "?!"), (53, "unseen"), (54, texts[7])]
    documents = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(6)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for most, block in ((7, 1 << 18), (3, 400)):
        assert found(best_documents(documents, asked, most=most, block_bytes=block)) == expected(docs, items, most)


def test_bounds_are_never_below_scores():
    rng = np.random.default_rng(9)
    texts = [" ".join(rng.choice([f"t{n}" for n in range(80)], n)).encode() for n in rng.integers(1, 3000, 60)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    hashes, first = lexical_search.term_hashes(data, offsets)
    queries = lexical_search.Queries.of({1: "t1 t2 t3 t3", 2: "t70 none"}, lexical_search.pa.int64())
    search = lexical_search.Search(queries, lexical_search.Corpus(60, len(hashes), np.full(len(queries.terms), 500)), 5)
    sketches = [lexical_search.max_sketch(hashes[a:b]) for a, b in zip(first, first[1:])]
    sizes = np.diff(first)
    bounds = search.bounds(np.concatenate(sketches), np.cumsum([0, *map(len, sketches)]), sizes)
    assert (bounds >= search.exact(data, offsets, sizes)).all()


def test_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "red hen"), (2, "red hen")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (1, "hen"), (None, "fox")], "item_id long, text string")
    got = best_documents(docs, items)
    assert sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in got.collect()) == [("1", 1, 1), ("1", 2, 2), ("1", 3, 2), ("None", 1, 1)]
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
