"""Monthly drift from sketches against the exact distributions. Amounts are made up for the tests, but for those of the stored tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from strata.plans import drift


def exact(rows):
    months = defaultdict(lambda: defaultdict(list))
    for table, column, month, value in rows:
        months[table, column][month].append(value)
    for column, by_month in months.items():
        before = np.zeros(0)
        for month in sorted(by_month):
            own = np.sort(by_month[month])
            every = np.concatenate([own, before])
            share = lambda values: np.searchsorted(values, every, "right") / len(values)
            yield (*column, month), own, abs(share(own) - share(before)).max() if len(before) else None
            before = np.sort(every)


def check(amounts, result):
    got = {(r["table_name"], r["column_name"], r["month"]): r for r in result.collect()}
    rows = [(r["table_name"], r["column_name"], r["month"], r["value"]) for r in amounts.collect()]
    expected = list(exact(rows))
    assert len(got) == len(expected) > 0
    for key, own, difference in expected:
        r = got[key]
        assert r["value_count"] == len(own) and r["median"] in own
        assert np.mean(own < r["median"]) <= 0.51 and np.mean(own > r["median"]) <= 0.51
        assert r["drift"] is None if difference is None else abs(r["drift"] - difference) <= 0.02


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_of_the_stored_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    check(drift.monthly_amounts(spark, root), drift.monthly_value_drift(spark, root))


def test_drift_of_shifted_and_repeated_amounts(spark):
    rng = np.random.default_rng(5)
    rows = [("t", "c", f"2020-{m:02d}", float(v)) for m in range(1, 6) for v in np.round(rng.lognormal(3 + (m == 4), 1, 20_000), 1)]
    rows += [("t", "c", "2020-06", 20.0)] * 500 + [("t", "c", "2020-07", 1e9)]
    amounts = spark.createDataFrame(rows, "table_name string, column_name string, month string, value double").repartition(7)
    check(amounts, drift.compare_months(drift.summarise_months(amounts)))
    assert drift.compare_months(drift.summarise_months(amounts.limit(0))).count() == 0
