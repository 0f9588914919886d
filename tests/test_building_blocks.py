"""Generic checks, bar ranking, endpoints and the approximate landing report."""

import datetime as dt
from collections import Counter

import duckdb

from riskbars.operators import quality
from riskbars.operators.cleaning import deduplicated_prices
from riskbars.operators.summary import price_endpoints, rank_bars
from riskbars.plans import jobs
from tests.conftest import stock_rows, weekdays

D = dt.date


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (-1, "a"), (None, "b")], "v int, k string")
    assert {r.column_name: r.nulls for r in quality.check_not_null(df, ["v", "k"]).collect()} == {"v": 1, "k": 1}
    assert [(r.k, r["count"]) for r in quality.check_unique(df, ["k"]).collect()] == [("a", 2)]
    assert [r.v for r in quality.check_between(df, "v", 0, strictly=True).collect()] == [-1]
    assert quality.check_between(df, "v", -1, 2).count() == 0


def test_rank_bars_and_endpoints(spark):
    days = weekdays(D(2024, 1, 1), 5)
    bars = deduplicated_prices(stock_rows(spark, [(d, "R", 10.0 + i) for i, d in enumerate(days)]))
    ranked = {r.date: (r.rn_asc, r.rn_desc, r.total_rows) for r in rank_bars(bars).collect()}
    assert ranked[days[0]] == (1, 5, 5) and ranked[days[-1]] == (5, 1, 5)
    e = price_endpoints(bars).first()
    assert (e.first_date, e.last_date, float(e.first_close), float(e.last_close), e.days_in_period) == (
        days[0], days[-1], 10.0, 14.0, (days[-1] - days[0]).days)


def test_approx_load_report_within_tolerance(spark, data_dir):
    for folder in ("sf0.01", "sf0.1", "odd"):
        got = {r.landing_date: (r.row_count, r.approx_tickers)
               for r in jobs.approx_load_report(spark, f"{data_dir}/{folder}").collect()}
        exact = duckdb.sql(
            "SELECT CAST(timezone('UTC', fetched_at) AS DATE), count(*), count(DISTINCT ticker) "
            f"FROM read_parquet('{data_dir}/{folder}/feed_bars.parquet') GROUP BY 1").fetchall()
        assert set(got) == {d for d, _, _ in exact}
        errors = Counter()
        for day, rows, tickers in exact:
            approx_rows, approx = got[day]
            assert approx_rows == rows
            rel = abs(approx - tickers) / tickers
            assert rel <= 0.15
            errors["over5"] += rel > 0.05
        assert errors["over5"] <= 0.05 * len(exact)
