"""Typing, clock and date-part expressions on rows built here, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wharfline.functions.clock import cycle_of, wall_time
from wharfline.functions.coercion import coerce_field, field_is_valid
from wharfline.schemas import DATE, DIGIT, KEY, MONEY


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_money_rounds_half_away_from_zero(spark):
    got = _one(spark, ["2.5", "-2.5", "711.56", "-0.4", " 7 ", "+3.49", "0005.5"], lambda c: coerce_field(c, MONEY))
    assert got == [Decimal(3), Decimal(-3), Decimal(712), Decimal(0), Decimal(7), Decimal(3), Decimal(6)]


def test_invalid_numbers(spark):
    bad = ["", "n/a", "N/A", "1,234.50", "#VALUE!", "ORD-12", ".5", "1e3", "9" * 40]
    assert _one(spark, bad, lambda c: coerce_field(c, MONEY)) == [None] * len(bad)
    assert _one(spark, bad + [None], lambda c: field_is_valid(c, MONEY)) == [False] * len(bad) + [True]


def test_key_must_fit_bigint(spark):
    assert _one(spark, ["9223372036854775807", "9223372036854775808"], lambda c: coerce_field(c, KEY)) == [
        9223372036854775807,
        None,
    ]


def test_ship_priority_is_one_digit(spark):
    assert _one(spark, ["9", "-9", "10", "9.5"], lambda c: field_is_valid(c, DIGIT)) == [True, True, False, False]


def test_dates_must_be_real(spark):
    got = _one(spark, ["2000-02-29", "1995-02-30", "2024-11-31", "1995", "2024/03/01", " 2024-01-01"], lambda c: coerce_field(c, DATE))
    assert got == [dt.date(2000, 2, 29), None, None, None, None, None]


def test_cycle_is_next_minute_of_utc_plus_seven(spark):
    ts = dt.datetime(2025, 1, 6, 10, 34, 16, 748931, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(wall_time(F.col("ts")).alias("w"), cycle_of(F.col("ts")).alias("c")).first()
    assert row.w == dt.datetime(2025, 1, 6, 17, 34, 16, 748931)
    assert row.c == dt.datetime(2025, 1, 6, 17, 35)


def test_cycle_does_not_depend_on_session_zone(spark):
    ts = dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = df.select(cycle_of(F.col("ts"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(cycle_of(F.col("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.datetime(2025, 2, 1, 7, 0)
