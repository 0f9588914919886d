"""Reports over a lake of a few bars, against values worked out by hand.

AAA and the main index double and then lose a quarter over 365 days, so both grow 50% a year.
BBB stands still and has no sector.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators import quality
from riskbars.plans import jobs
from tests.conftest import UTC, index_rows, load_time, stock_rows

A, B, C, Z = dt.date(2023, 1, 3), dt.date(2023, 1, 4), dt.date(2023, 1, 5), dt.date(2024, 1, 3)
# Two log returns, 69.3147 and -28.7682: their sample deviation times the root of 252.
VOL = round((69.3147 + 28.7682) * 126 ** 0.5, 4)
NOW = dt.datetime(2024, 1, 6, 18, tzinfo=UTC)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    stocks = [(d, "AAA", "Alpha", p, p, p, p, 1, load_time(d)) for d, p in ((A, 100.0), (B, 200.0), (Z, 150.0))]
    stocks += [(d, "bbb ", "beta", 10.0, 10.0, 10.0, 10.0, 1, load_time(d)) for d in (A, C)]
    midnight = dt.datetime(2024, 1, 3, 23, tzinfo=UTC)
    feed = [(midnight, 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, t, n, dt.datetime(2024, 1, 4, 17, tzinfo=UTC))
            for t, n in (("AAA", 1), ("AAA", 1), ("NEW", 2))]
    tables = {
        "raw_daily_prices": stock_rows(spark, stocks),
        "raw_benchmark_prices": index_rows(spark, [(A, "^ALPX", 1000.0), (B, "^ALPX", 2000.0), (Z, "^ALPX", 1500.0), (B, "^NMX5", 50.0)]),
        "feed_bars": spark.createDataFrame(feed, schemas.FEED_BARS),
        "universe": spark.createDataFrame(
            [("AAA", "Alpha", "stock", "Europe/Zurich"), ("BBB", "Beta", "stock", "Europe/Zurich"),
             ("NEW", "New", "stock", "Europe/Zurich"), ("^ALPX", "Index", "index", "Europe/Zurich")], schemas.UNIVERSE),
        "sectors": spark.createDataFrame([("AAA", "Alpha Ltd", "Tech", "Software", "CH", "CHF")], schemas.SECTORS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


EXPECTED = {
    "benchmark_base": {("main_index", "^ALPX", A, 1000, A), ("us_index", "^NMX5", A, None, B)},
    "benchmark_closes_by_date": {(A, 1000, None), (B, 2000, 50), (Z, 1500, None)},
    "benchmark_date_gaps": {("main_index", C, 1), ("us_index", C, 1), ("us_index", Z, 1)},
    "current_risk_snapshot": {("AAA", Z, VOL, -25, 1), ("BBB", C, None, 0, 2)},
    "index_rolling_metrics": {
        (B, "^ALPX", "Index ^ALPX", 2000, 100, 69.3147, None, None, None, 2000, 2000, 2000, 0),
        (Z, "^ALPX", "Index ^ALPX", 1500, -25, -28.7682, VOL, VOL, VOL, 1750, 1750, 2000, -25)},
    "kpi_summary": {(2, 25.0, VOL, -25)},
    "missing_weekday_bars": {("AAA", C, "Europe/Zurich"), ("BBB", B, "Europe/Zurich")},
    "name_mismatches": {("BBB", 1, "Beta", None)},
    "risk_return_profile": {("AAA", "Alpha Ltd", "Tech", 50.0, VOL, round(50 / VOL, 4), 1), ("BBB", None, None, 0.0, None, None, 2)},
    "sector_daily_returns": {("Tech", B, 1, 100), ("Tech", Z, 1, -25), (None, C, 1, 0)},
    "sector_summary": {("Tech", 1, 50.0, VOL, -25), (None, 1, 0.0, None, 0)},
    "universe_coverage": {("AAA", "stock", 2, 3, A, Z, "ok"), ("BBB", "stock", 0, 2, A, C, "no_data"),
                          ("NEW", "stock", 1, 0, None, None, "not_loaded"), ("^ALPX", "index", 0, 3, A, Z, "no_data")},
    "volatility_heatmap": {("AAA", A.replace(day=1), None, 1), ("AAA", Z.replace(day=1), VOL, 1), ("BBB", A.replace(day=1), None, 1)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, lake, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, lake).collect()]
    assert len(rows) == len(EXPECTED[name]) and set(rows) == EXPECTED[name]


def test_index_summary(spark, lake):
    rows = jobs.index_risk_return_summary(spark, lake, as_of=dt.date(2024, 1, 4)).collect()
    assert [tuple(r) for r in rows] == [
        ("^ALPX", "Index ^ALPX", A, Z, 1000, 1500, 365, 50.0, VOL, -25, -25, 2, round(50 / VOL, 4), None, None, 0)]


def test_freshness_turns_after_three_and_seven_days(spark, lake):
    got = {r["ticker"]: (r["latest_date"], r["age_hours"], r["status"]) for r in jobs.freshness_by_symbol(spark, lake, now=NOW).collect()}
    assert got == {"AAA": (Z, 73.0, "warn"), "BBB": (C, 366 * 24 + 1.0, "error")}


def test_load_report_counts_a_repeated_delivery_once(spark, lake):
    rows = jobs.load_report(spark, lake, as_of=dt.date(2024, 1, 8), load_time=NOW).collect()
    assert {tuple(r) for r in rows} == {("AAA", 1, True, 2, 2), ("BBB", 0, False, 2, 2), ("NEW", 1, True, 2, 2)}


def test_invariants_count_faulty_rows(spark, lake):
    perf, summary, bars = jobs.stock_performance(spark, lake), jobs.risk_return_summary(spark, lake), jobs.stock_bars(spark, lake)

    def violations(perf, summary):
        return {r["invariant"]: (r["violations"], r["status"]) for r in quality.mart_invariant_checks(perf, summary, bars).collect()}

    assert set(violations(perf, summary).values()) == {(0, "pass")}
    # Values no mart can hold, made up for the test.
    faulty = perf.withColumns({"drawdown_from_52w_high_pct": F.lit(Decimal(1)), "golden_cross": F.lit(1), "death_cross": F.lit(1)})
    assert violations(faulty, summary.withColumn("trading_days", F.lit(2))) == {
        "drawdown_not_positive": (3, "fail"), "crosses_exclusive": (7, "fail"),
        "trading_days_is_bars_minus_one": (1, "fail"), "index_rows_without_metrics": (4, "fail")}
