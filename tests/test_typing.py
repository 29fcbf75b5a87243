"""The typing rule: what each target type accepts, independent of session settings."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import cast_fails, half_up_percent, instant_literal, typed
from strata.operators.transform import apply_types


def _typed(spark, values, target):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(typed(F.col("v"), target)).collect()]


def test_int_accepts_spaces_sign_and_leading_zeros(spark):
    values = ["01037", " 7 ", "+7", "-12", "4.0", "", "abc", "2147483648", "\t7", "1,250", "NA", None]
    assert _typed(spark, values, "int") == [1037, 7, 7, -12, None, None, None, None, None, None, None, None]


def test_double_takes_decimal_and_exponent_only(spark):
    values = ["58.90", "1e3", ".5", "5.", "-2.5E-2", "12,50", "1.5d", "0x1p3", "NaN", "Infinity", "NA"]
    assert _typed(spark, values, "double") == [58.9, 1000.0, 0.5, 5.0, -0.025, None, None, None, None, None, None]


def test_timestamp_needs_a_real_date_and_time_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        values = [
            "2018-01-02",
            "2018-01-02 03:04:05",
            "2018-01-02T03:04:05.25",
            "2018-02-30 11:20:05",
            "31/05/2018 10:20",
            "0000-00-00 00:00:00",
            "2018-1-2 03:04:05",
            "2018-01-02 24:00:00",
            "2018-01-02 03:04:05+02:00",
            "NA",
        ]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        micros = [r[0] for r in df.select(F.unix_micros(typed(F.col("v"), "timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1514851200_000000  # 2018-01-02 00:00:00 UTC
    assert micros == [base, base + 11045_000000, base + 11045_250000] + [None] * 7


def test_cast_fails_only_for_non_null_values(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(cast_fails("v", "int")).collect()] == [False, True, False]


def test_apply_types_keeps_order_and_other_columns(spark):
    df = spark.createDataFrame([("a", "1", "x")], "k string, n string, t string")
    out = apply_types(df, {"n": "int"})
    assert out.columns == ["k", "n", "t"]
    assert out.first() == ("a", 1, "x")


def test_strict_mode_raises_naming_the_column(spark):
    df = spark.createDataFrame([("1",), ("4.0",)], "n string")
    with pytest.raises(ValueError, match="n"):
        apply_types(df, {"n": "int"}, on_error="fail")


def test_strict_mode_does_not_depend_on_ansi(spark):
    df = spark.createDataFrame([("1",), ("bad",)], "n string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r[0] for r in apply_types(df, {"n": "int"}).collect()] == [1, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert [r[0] for r in apply_types(df, {"n": "int"}).collect()] == [1, None]


def test_half_up_percent_is_exact(spark):
    rows = [(1, 8), (1, 20001), (1, 3), (1, 200), (0, 0), (201, 20000)]
    df = spark.createDataFrame(rows, "p long, w long")
    assert [r[0] for r in df.select(half_up_percent("p", "w")).collect()] == [12.5, 0.0, 33.33, 0.5, None, 1.01]


def test_instant_literal_is_zone_free(spark):
    at = datetime.fromisoformat("2024-01-01T00:00:00+00:00")
    assert spark.range(1).select(F.unix_micros(instant_literal(at))).first()[0] == 1704067200_000000
