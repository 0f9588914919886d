"""Falls of the market, stocks that move together, figures changed by later loads and summaries by level, each
against a plain computation in Python."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbars.operators import cleaning, reports, risk
from riskbars.plans import jobs
from riskbars.sources import read_table, table_path
from tests.conftest import UTC, index_rows, stock_rows

D = dt.date


def percentage(x, y):
    ratio = (x / y).quantize(Decimal("1e-9"), ROUND_HALF_UP)
    return (ratio * 100).quantize(Decimal("1e-4"), ROUND_HALF_UP)


def falls_by_hand(index, stocks, least):
    """``index`` and the values of ``stocks`` are lists of (date, close) in date order."""
    found = {}
    for i, (peak_date, peak) in enumerate(index[:-1]):
        if any(c > peak for _, c in index[:i]) or index[i + 1][1] >= peak:
            continue
        fall = []
        for day, close in index[i + 1:]:
            if close >= peak:
                break
            fall.append((close, day))
        trough, trough_date = min(fall)
        change = percentage(trough - peak, peak)
        if change > -least:
            continue
        for ticker, bars in stocks.items():
            start = [b for b in bars if b[0] <= peak_date][-1:]
            end = [b for b in bars if b[0] <= trough_date][-1:]
            if start and end[0][0] > start[0][0]:
                found[peak_date, trough_date, change, ticker] = percentage(end[0][1] - start[0][1], start[0][1])
    return found


def series(df):
    found = defaultdict(list)
    for r in df.orderBy("ticker", "date").collect():
        found[r.ticker].append((r.date, r.close_price))
    return found


def check_falls(bars, indices, least):
    found = {tuple(r)[:4]: r[4] for r in risk.market_falls(bars, risk.index_falls(indices, "^ALPX", least)).collect()}
    expected = falls_by_hand(series(indices).get("^ALPX", []), series(bars), least)
    assert found == expected
    return found


def test_falls_with_ties_gaps_and_delisted_stocks(spark):
    start, closes = D(2024, 1, 1), [100, 100, 95, 80, 80, 99, 100, 70, 60, 100.5, 101, 90, 95]
    indices = cleaning.deduplicated_benchmarks(index_rows(spark, [(start + dt.timedelta(2 * i), "^ALPX", float(c)) for i, c in enumerate(closes)]))
    rng = np.random.default_rng(3)
    rows = [(start + dt.timedelta(i), t, float(p)) for t, days in {
        "ALL": range(-3, 30), "GAPS": [0, 5, 7, 20], "LATE": range(8, 30), "GONE": [-9, 1, 4], "OLD": [-50]}.items()
        for i, p in zip(days, rng.uniform(5, 9, 40).round(2))]
    bars = cleaning.deduplicated_prices(stock_rows(spark, rows))
    found = check_falls(bars, indices, 10)
    assert {k[0] for k in found} == {D(2024, 1, 3), D(2024, 1, 13), D(2024, 1, 21)}
    assert {k[3] for k in found} == {"ALL", "GAPS", "LATE", "GONE"}
    assert check_falls(bars, indices, 50) == {}
    assert check_falls(bars, indices.limit(0), 10) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_falls_over_the_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check_falls(jobs.stock_bars(spark, root), jobs.index_bars(spark, root), 5)


def returns_table(spark, table):
    """One row per value of ``table`` (days x stocks); NaN stands for a day without a bar."""
    rows = [(D(2020, 1, 1) + dt.timedelta(int(i)), f"S{j:02d}", Decimal(str(round(float(v), 4))))
            for (i, j), v in np.ndenumerate(table) if not np.isnan(v)]
    return spark.createDataFrame(rows, "date date, ticker string, daily_return_pct decimal(20,4)")


def groups_by_hand(table, least, days):
    count = table.shape[1]
    group = list(range(count))
    for a in range(count):
        for b in range(a):
            both = ~np.isnan(table[:, a]) & ~np.isnan(table[:, b])
            x, y = table[both, a], table[both, b]
            if both.sum() >= days and np.ptp(x) > 0 and np.ptp(y) > 0 and np.corrcoef(x, y)[0, 1] >= least:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {f"S{i:02d}": (f"S{g:02d}", group.count(g)) for i, g in enumerate(group)}


def test_changed_figures_equal_comparing_rebuilt_marts(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    moments = [dt.datetime(y, 6, 30, 18, tzinfo=UTC) for y in (2024, 2025, 2026)]
    editions = []
    for moment in moments:
        folder = f"{scratch}/{moment.year}"
        for name in ("raw_daily_prices", "raw_benchmark_prices"):
            read_table(spark, root, name).where(F.col("ingested_at") <= F.lit(moment)).write.parquet(table_path(folder, name))
        read_table(spark, root, "sectors").write.parquet(table_path(folder, "sectors"))
        rows = jobs.stock_performance(spark, folder).where("row_type = 'stock'").collect()
        editions.append({(r.ticker, r.date): r.asDict() for r in rows})
    expected = defaultdict(list)
    for moment, before, now in zip(moments[1:], editions, editions[1:]):
        for key in before.keys() & now.keys():
            for column, value in now[key].items():
                old = before[key][column]
                near = isinstance(value, float) and isinstance(old, float) and abs(value - old) <= 0.00015
                if value != old and not near:
                    expected[moment.replace(tzinfo=None), key[0], column].append(key[1])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.mart_changes(spark, root, moments).collect()}
    assert found == {k: (len(days), min(days), max(days)) for k, days in expected.items()} and found


def test_only_stocks_with_revised_bars_are_rebuilt(spark, scratch, monkeypatch):
    """Of two stocks, one gets a bar restated by the second load; the other only new bars.  An index level is restated, too."""
    def load(tickers, days, year, close):
        return [(dt.date(2024, 1, day), ticker, ticker, *[close] * 4, 10, dt.datetime(year, 2, 1, tzinfo=UTC)) for ticker in tickers for day in days]

    columns = "date date, ticker string, {} string, open double, high double, low double, close double, volume bigint, ingested_at timestamp"
    stocks = load("AB", range(1, 6), 2024, 10.0) + load("A", [3], 2025, 20.0) + load("AB", [8, 9], 2025, 10.0)
    indices = load(["^ALPX"], range(1, 9), 2024, 100.0) + load(["^ALPX"], [4], 2025, 110.0)
    sectors = [("A", "A", "Tech", "Chips", "US", "USD"), ("B", "B", "Tech", "Chips", "US", "USD")]
    for name, rows, schema in (("raw_daily_prices", stocks, columns.format("company_name")), ("raw_benchmark_prices", indices, columns.format("index_name")),
                               ("sectors", sectors, "ticker string, company_name string, sector string, industry string, country string, currency string")):
        spark.createDataFrame(rows, schema).write.parquet(table_path(scratch, name))
    rebuilt, build = [], jobs.marts.stock_rows
    monkeypatch.setattr(jobs.marts, "stock_rows", lambda bars, *rest: rebuilt.append({r.ticker for r in bars.collect()}) or build(bars, *rest))
    found = {tuple(r)[1:] for r in jobs.mart_changes(spark, str(scratch), [dt.datetime(y, 6, 30, tzinfo=UTC) for y in (2024, 2025, 2026)]).collect()}
    assert rebuilt == [{"A"}, {"A"}]
    third, fourth = dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    assert {r for r in found if r[0] == "B"} == {("B", f"main_index_{c}", 1, fourth, fourth) for c in ("close", "normalized")}
    assert {("A", "close_price", 1, third, third), ("A", "daily_return_pct", 2, third, fourth), ("A", "main_index_close", 1, fourth, fourth)} <= found


def test_levels_equal_separate_summaries(spark):
    rows = [("Tech", "Chips", 1.0, 20.0, Decimal(-5)), ("Tech", "Software", 2.0, 30.0, Decimal(-9)), ("Tech", None, None, None, None),
            (None, None, 4.5, 10.0, Decimal(-1)), ("Banks", "Banks", -3.0, 15.5, Decimal(-40))]
    summary = spark.createDataFrame(rows, "sector string, industry string, cagr_pct double, avg_volatility_30d double, max_drawdown_pct decimal(20,4)")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.summary_by_level(summary).collect()}
    expected = {("total", None, None): tuple(reports.kpi_summary(summary).first())}
    expected |= {("sector", r[0], None): tuple(r)[1:] for r in reports.sector_summary(summary).collect()}
    for sector, industry in {r[:2] for r in rows}:
        one = summary.where(F.col("sector").eqNullSafe(sector) & F.col("industry").eqNullSafe(industry))
        expected["industry", sector, industry] = tuple(reports.kpi_summary(one).first())
    assert found == expected and len(found) == 9
