from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    format_minute, local_timestamp, merchant_key, minor_to_major, month_start, review_notice,
)


def test_wall_clock_is_two_hours_ahead_without_daylight_saving(spark):
    df = spark.createDataFrame([(1704060000,), (1719792000,)], "t bigint")
    got = [r.dt for r in df.select(format_minute(local_timestamp("t")).alias("dt")).collect()]
    assert got == ["2024-01-01 00:00", "2024-07-01 02:00"]


def test_money_is_exact_hundredths(spark):
    df = spark.createDataFrame([(-12345,), (1,), (None,)], "m bigint")
    got = [r.v for r in df.select(minor_to_major("m").alias("v")).collect()]
    assert got == [Decimal("-123.45"), Decimal("0.01"), None]


def test_month_start_uses_the_month_before_as_of(spark):
    df = spark.createDataFrame([(1705320000,), (1735689600,)], "a bigint")
    got = [r.s for r in df.select(month_start(F.col("a")).alias("s")).collect()]
    assert got == [1704067200, 1733011200]


def test_merchant_key_merges_spacing_and_case(spark):
    df = spark.createDataFrame([("  Draqui\t Магазин ",), ("DRAQUI МАГАЗИН",), ("   ",), (None,)], "d string")
    got = [r.k for r in df.select(merchant_key("d").alias("k")).collect()]
    assert got == ["draqui магазин", "draqui магазин", None, None]


def test_notice_prints_missing_text_as_none(spark):
    df = spark.createDataFrame([("2024-01-01 00:00", Decimal("-5.00"), "Shop", None, None)],
                               "dt string, a decimal(19,2), d string, g string, s string")
    got = df.select(review_notice("dt", "a", "d", "g", "s").alias("n")).first().n
    assert got == "2024-01-01 00:00 -5.00 Shop, None (None)"
