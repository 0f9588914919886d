"""Column functions: white-space clean-up, finiteness, decimal percentages, dates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from riskbars.functions import (
    exact_mean, is_finite, local_date, local_time_of_day_micros, normalize_ticker, pct, price,
    strip_ws, utc_date,
)


def test_normalize_ticker_strips_unicode_white_space(spark):
    df = spark.createDataFrame([(" aaa\t",), (" bbb.sw  ",), ("CCC",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize_ticker("t")).collect()]
    assert got == ["AAA", "BBB.SW", "CCC", None]


def test_strip_keeps_inner_spaces_and_case(spark):
    df = spark.createDataFrame([("  Gencørdor  Pharma AG\t",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == "Gencørdor  Pharma AG"


def test_is_finite_and_price(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    rows = df.select(is_finite("x").alias("f"), price("x").alias("p")).collect()
    assert [r.f for r in rows] == [True, False, False, False, False]
    assert rows[0].p == Decimal("1.500000000")
    assert all(r.p is None for r in rows[1:])


def test_documented_return(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("98"))], "c decimal(20,9), p decimal(20,9)")
    got = df.select(pct(F.col("c") - F.col("p"), F.col("p"), 4)).first()[0]
    assert got == Decimal("2.0408")


def test_pct_rounds_half_away_from_zero_and_nulls_zero_divisor(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00005"), Decimal("100")), (Decimal("-1.00005"), Decimal("100")), (Decimal("1"), Decimal("0"))],
        "a decimal(20,9), b decimal(20,9)")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [Decimal("1.0001"), Decimal("-1.0001"), None]


def test_pct_rounds_quotient_to_nine_places_first(spark):
    # 1/3 -> 0.333333333 (9 places) -> 33.3333333 -> 33.33 at 2 places
    df = spark.createDataFrame([(Decimal("1"), Decimal("3"))], "a decimal(20,9), b decimal(20,9)")
    assert df.select(pct(F.col("a"), F.col("b"), 2)).first()[0] == Decimal("33.33")


def test_exact_mean_breaks_ties_exactly(spark):
    # mean of 0.0001 and 0.0002 is 0.00015 exactly; rounds half up to 0.0002
    df = spark.createDataFrame([(0.0001,), (0.0002,), (None,)], "v double")
    assert float(df.agg(exact_mean("v", 4)).first()[0]) == 0.0002


def test_local_date_of_exchange_midnight(spark):
    utc = dt.timezone.utc
    # A Zurich bar of 2024-03-05 is stamped 2024-03-04 23:00 UTC; a Tokyo bar of 2024-03-05 at 15:00 UTC the day before.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 23, 0, tzinfo=utc), "Europe/Zurich"),
         (dt.datetime(2024, 3, 4, 15, 0, tzinfo=utc), "Asia/Tokyo"),
         (dt.datetime(2024, 3, 5, 5, 0, tzinfo=utc), "America/New_York"),
         (dt.datetime(2024, 3, 5, 6, 0, tzinfo=utc), "America/New_York")],
        "ts timestamp, tz string")
    rows = df.select(local_date("ts", "tz").alias("d"), local_time_of_day_micros("ts", "tz").alias("m"),
                     utc_date("ts").alias("u")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 3, 5)] * 3 + [dt.date(2024, 3, 5)]
    assert [r.m for r in rows] == [0, 0, 0, 3_600_000_000]
    assert rows[0].u == dt.date(2024, 3, 4)


def test_local_date_independent_of_session_zone(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 0, tzinfo=utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(local_date("ts", F.lit("Europe/Zurich"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2024, 3, 5)


def test_pct_matches_decimal_arithmetic_on_random_values(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(5)
    nine = Decimal("0.000000001")
    rows = []
    for _ in range(400):
        a = Decimal(rng.randint(-10**13, 10**13)) * nine
        b = Decimal(rng.randint(1, 10**13)) * nine
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a decimal(20,9), b decimal(20,9)")
    got = df.select("a", "b", pct(F.col("a"), F.col("b"), 4).alias("p4"), pct(F.col("a"), F.col("b"), 2).alias("p2")).collect()

    def expected(a, b, places):
        q = (a / b).quantize(nine, rounding=ROUND_HALF_UP) if b else None
        return None if q is None else (q * 100).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)

    import decimal
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        for r in got:
            assert (r.p4, r.p2) == (expected(r.a, r.b, 4), expected(r.a, r.b, 2))
