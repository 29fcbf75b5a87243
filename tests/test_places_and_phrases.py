"""Robust centres, spellings and complaint phrases against brute force. Points, names and reviews are made up, but for the stored tables."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from strata.operators.centres import geometric_medians
from strata.operators.spellings import plain_form
from strata.plans import review_phrases, zip_places

ZIP = "geolocation_zip_code_prefix"


def mean_distance(points, at):
    return float(np.hypot(*(points - at).T).mean())


def smallest_mean_distance(points):
    """By a search on ever finer grids, and at every point, as the best place is often one of them."""
    best = min({tuple(p) for p in points[:2000]}, key=lambda p: mean_distance(points, p))
    width = max(np.ptp(points, axis=0).max(), 1e-12)
    while width > 1e-9:
        steps = np.linspace(-width, width, 9)
        best = min([best, *((best[0] + a, best[1] + b) for a in steps for b in steps)], key=lambda p: mean_distance(points, p))
        width /= 2
    return mean_distance(points, best)


def check_centres(rows, result):
    groups = defaultdict(list)
    for key, x, y in rows:
        groups[key] += [(x, y)] if x is not None and y is not None else []
    got = {r[0]: r[1:] for r in result.collect()}
    assert got.keys() == groups.keys()
    for key, points in groups.items():
        x, y, count, distance = got[key]
        assert count == len(points)
        if not points:
            assert (x, y, distance) == (None, None, None)
            continue
        points = np.array(points)
        assert distance == pytest.approx(mean_distance(points, (x, y)), rel=1e-6, abs=1e-12)
        assert distance <= smallest_mean_distance(points) * 1.001 + 1e-12
    return got


def test_centres_of_awkward_groups(spark):
    rng = np.random.default_rng(3)
    cloud = rng.normal(size=(300, 2))
    groups = {
        1: cloud,
        2: np.concatenate([cloud[:99] / 100, [[80.0, -170.0]]]),
        3: [[1.5, 2.5]] * 7,
        4: [[0.0, 1.0], [1.0, 0.0]],
        5: [[t, 3 * t - 1] for t in rng.normal(size=41)],
        6: [[5.0, 5.0]] * 60 + list(cloud[:40]),
        7: [[0.0, 0.0], [10.0, 0.1], [-10.0, 0.1]],
        8: np.concatenate([cloud * 10.0**-k + k for k in range(6)]),
        9: [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]],
        None: cloud[:5],
    }
    rows = [(k, float(x), float(y)) for k, points in groups.items() for x, y in points]
    rows += [(1, None, 3.0), (10, 1.0, None), (10, None, None)]
    frame = spark.createDataFrame(rows, "k int, x double, y double")
    got = check_centres(rows, geometric_medians(frame, "k", "x", "y"))
    assert got[3] == (1.5, 2.5, 7, 0.0)
    assert np.hypot(*got[2][:2]) < 0.01
    assert geometric_medians(frame.limit(0), "k", "x", "y").count() == 0
    endless = spark.createDataFrame([(1, float("inf"), 1.0), (1, 2.0, 2.0)], frame.schema)
    assert geometric_medians(endless, "k", "x", "y").first()["points"] == 2


def near(a, b):
    """Whether at most one inserted, deleted or replaced character separates two texts."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :]


def expected_cities(rows):
    by_zip = defaultdict(Counter)
    for zip_code, city, state in rows:
        by_zip[zip_code][city, state] += 1
    last = lambda text: (text is None, text or "")
    for zip_code, counts in by_zip.items():
        places = []
        for pair in counts:
            plain = plain_form(pair[0])
            linked = [
                p
                for p in places
                if any(s == pair[1] and (c is None) == (plain is None) and (plain is None or near(plain_form(c), plain)) for c, s in p)
            ]
            places = [p for p in places if p not in linked] + [[pair, *(q for p in linked for q in p)]]
        named = []
        for place in places:
            city, state = min(place, key=lambda p: (-counts[p], last(p[0])))
            total = sum(counts[p] for p in place)
            named.append((-total, last(city), last(state), city, state, sum(c is not None for c, _ in place), total))
        best = min(named, key=lambda n: n[:3])
        yield (zip_code, *best[3:], sum(counts.values()))


def check_cities(points):
    rows = [tuple(r) for r in points.select(ZIP, "geolocation_city", "geolocation_state").collect()]
    assert Counter(map(tuple, zip_places.name_cities(points).collect())) == Counter(expected_cities(rows))


def test_cities_by_all_their_spellings(spark):
    rows = [(1, c, "SP") for c in ["São Paulo", "sao paulo", "SAO  PAULO ", "sao pauo", "sap pauo"] + ["campinas"] * 4]
    rows += [(2, c, "RJ") for c in ("ab", "ba", "ab", "ba", None, None)] + [(2, "ab", "SP")]
    rows += [(3, None, None), (3, None, "SP"), (None, "x", "SP"), (None, "", "SP"), (4, "é", None), (4, "zz", None), (4, "e", None)]
    rows += [(5, '["a","b"]', "SP"), (5, "a", '"b'), (5, "🙂a", "SP"), (5, "a", "SP")]
    points = spark.createDataFrame(rows, f"{ZIP} int, geolocation_city string, geolocation_state string")
    check_cities(points)
    first = zip_places.name_cities(points).filter(f"{ZIP} = 1").first()
    assert (first["spellings"], first["place_rows"], first["zip_rows"]) == (5, 5, 9)
    assert zip_places.name_cities(points.limit(0)).count() == 0


def test_cities_near_each_other_by_chance(spark):
    rng = np.random.default_rng(8)
    rows = [(int(z), "".join(rng.choice(list("abÀ "), rng.integers(0, 6))), "SP") for z in rng.integers(0, 40, 600)]
    check_cities(spark.createDataFrame(rows, f"{ZIP} int, geolocation_city string, geolocation_state string"))


def check_phrases(reviews):
    once = {(r["review_id"], int(r["review_score"]), r["review_comment_title"], r["review_comment_message"])
            for r in reviews.collect() if (r["review_score"] or "").strip() in {"1", "2", "4", "5"}}
    bad, good = Counter(), Counter()
    for _, score, *texts in once:
        held = set()
        for text in texts:
            text = unicodedata.normalize("NFC", text or "").lower()
            words = list(regex.finditer(r"[\p{L}\p{M}\p{Nd}]+", text))
            for i in range(len(words)):
                for n in range(1, 4):
                    run = words[i : i + n]
                    if len(run) == n and all(text[a.end() : b.start()].isspace() for a, b in zip(run, run[1:])):
                        held.add(" ".join(w.group() for w in run))
        (bad if score <= 2 else good).update(held)
    share = sum(r[1] <= 2 for r in once) / max(len(once), 1)
    want = {p: (bad[p], good[p]) for p in bad | good if bad[p] + good[p] >= 5}
    got = {r["phrase"]: r for r in review_phrases.phrases_by_score(reviews).collect()}
    assert {p: (r["bad_reviews"], r["good_reviews"]) for p, r in got.items()} == want
    for p, r in got.items():
        assert r["lift"] == (pytest.approx(want[p][0] / sum(want[p]) / share) if share else None)
    return got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_of_the_stored_reviews(spark, request, folder):
    assert check_phrases(spark.read.parquet(f"{request.getfixturevalue(folder)}/order_reviews.parquet"))


def test_phrases_end_at_punctuation(spark):
    schema = "review_id string, order_id string, review_score string, review_comment_title string, review_comment_message string"
    text = "NÃO chegou.  Não chegou\nno prazo, prazo2 ruim"
    rows = [(str(i), "o", "1" if i < 4 else "5", "não", text) for i in range(6)] + [("0", "p", "1", "não", text), ("9", "o", None, "x", None)]
    got = check_phrases(spark.createDataFrame(rows, schema))
    assert "não chegou no" in got and "prazo prazo2" not in got and got["não"]["bad_reviews"] == 4
    only_good = spark.createDataFrame([(str(i), "o", "5", "bom", "") for i in range(5)], schema)
    assert check_phrases(only_good)["bom"]["lift"] is None
    assert not check_phrases(only_good.limit(0))
