"""Returns, rolling metrics, crossovers and the two marts on small hand-made series.

The expected values follow the formulas the library documents, worked by hand.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskbars.operators.cleaning import deduplicated_benchmarks, deduplicated_prices
from riskbars.operators.returns import daily_returns
from riskbars.operators.rolling import rolling_metrics
from riskbars.operators.signals import crossover_signals, with_crossovers
from riskbars.operators.summary import risk_return_summary
from riskbars.plans.marts import stock_performance
from tests.conftest import by_key, index_rows, sectors_rows, stock_rows, weekdays

D = dt.date
AS_OF = D(2024, 1, 4)
ALIASES = {"IDXA": "a", "IDXB": "b"}


@pytest.fixture(scope="module")
def example(spark):
    stocks = stock_rows(spark, [
        (D(2023, 12, 28), "AAA", 100.0), (D(2023, 12, 29), "AAA", 110.0), (D(2024, 1, 2), "AAA", 99.0),
        (D(2024, 1, 3), "AAA", 99.0), (D(2024, 1, 4), "AAA", 108.9),
        (D(2023, 1, 3), "BBB", 200.0), (D(2023, 6, 1), "BBB", 100.0), (D(2024, 1, 3), "BBB", 150.0),
        (D(2024, 1, 2), "CCC", 10.0),
    ])
    indices = index_rows(spark, [
        (D(2023, 12, 28), "IDXA", 1000.0), (D(2023, 12, 29), "IDXA", 1010.0), (D(2024, 1, 3), "IDXA", 990.0),
        (D(2023, 12, 29), "IDXB", 50.0), (D(2024, 1, 2), "IDXB", 55.0),
    ])
    return deduplicated_prices(stocks), deduplicated_benchmarks(indices), sectors_rows(spark, ["AAA", "BBB", "CCC"])


def test_worked_example_rolling_metrics(example):
    bars, _, _ = example
    got = by_key(rolling_metrics(bars), "ticker", "date")
    assert (("AAA", D(2023, 12, 28)) not in got) and (("CCC", D(2024, 1, 2)) not in got)
    a = got[("AAA", D(2024, 1, 2))]
    assert a["daily_return_pct"] == Decimal("-10.0000")
    assert a["log_return_pct"] == -10.5361
    assert a["volatility_30d"] == 225.2526
    assert a["sma_30d"] == Decimal("104.5000")
    assert a["high_52w"] == Decimal("110.000000000")
    assert a["drawdown_from_52w_high_pct"] == Decimal("-10.0000")
    last = got[("AAA", D(2024, 1, 4))]
    assert (last["volatility_30d"], last["sma_90d"], last["drawdown_from_52w_high_pct"]) == (
        151.8532, Decimal("104.2250"), Decimal("-1.0000"))
    assert got[("AAA", D(2023, 12, 29))]["volatility_30d"] is None
    b = got[("BBB", D(2024, 1, 3))]
    assert (b["daily_return_pct"], b["log_return_pct"], b["volatility_60d"], b["sma_30d"]) == (
        Decimal("50.0000"), 40.5465, 1233.1889, Decimal("125.0000"))
    assert got[("BBB", D(2023, 6, 1))]["drawdown_from_52w_high_pct"] == Decimal("0.0000")


def test_worked_example_summary(example):
    bars, _, sectors = example
    got = by_key(risk_return_summary(bars, sectors, AS_OF), "ticker")
    assert set(got) == {("AAA",), ("BBB",)}
    a, b = got[("AAA",)], got[("BBB",)]
    assert (a["days_in_period"], a["cagr_pct"], a["avg_volatility_30d"], a["sharpe_proxy"]) == (
        7, 8425.8845, 178.8167, 47.1202)
    assert (a["max_drawdown_pct"], a["trading_days"], a["return_1m_pct"], a["return_ytd_pct"]) == (
        Decimal("-10.0000"), 4, None, Decimal("10.00"))
    assert (b["days_in_period"], b["cagr_pct"], b["avg_volatility_30d"], b["sharpe_proxy"]) == (
        365, -25.0, 1233.1889, -0.0203)
    assert (b["max_drawdown_pct"], b["trading_days"], b["return_3m_pct"], b["return_ytd_pct"]) == (
        Decimal("0.0000"), 2, None, Decimal("0.00"))
    assert a["company_name"] == "Co AAA" and a["sector"] == "Tech"


def test_worked_example_daily_mart(example):
    bars, index_bars, sectors = example
    perf = stock_performance(bars, index_bars, sectors, ALIASES)
    rows = perf.collect()
    assert len(rows) == 11
    assert sum(r.row_type == "stock" for r in rows) == 6
    idx = {(r.ticker, r.date): r for r in rows if r.row_type == "benchmark"}
    assert [idx[("IDXA", d)].normalized_price for d in (D(2023, 12, 28), D(2023, 12, 29), D(2024, 1, 3))] == [
        Decimal("100.0000"), Decimal("101.0000"), Decimal("99.0000")]
    assert [idx[("IDXB", d)].normalized_price for d in (D(2023, 12, 29), D(2024, 1, 2))] == [
        Decimal("100.0000"), Decimal("110.0000")]
    assert all(r.sector == "Benchmark" and r.golden_cross == 0 and r.volatility_30d is None
               for r in idx.values())
    stock = {(r.ticker, r.date): r for r in rows if r.row_type == "stock"}
    assert all(r.b_normalized is None for r in stock.values())
    first = stock[("AAA", D(2023, 12, 29))]
    assert (first.a_close, first.a_normalized) == (Decimal("1010.000000000"), Decimal("101.0000"))
    assert stock[("AAA", D(2024, 1, 2))].a_close is None
    assert stock[("BBB", D(2023, 6, 1))].normalized_price == Decimal("50.0000")


def cross_series(spark):
    days = weekdays(D(2020, 1, 1), 130)
    closes = [100.0 + i if i < 60 else 218.0 - i for i in range(130)]
    return deduplicated_prices(stock_rows(spark, [(d, "XX", c) for d, c in zip(days, closes)])), days


def test_crossovers_signal_once_each(spark):
    bars, days = cross_series(spark)
    signals = crossover_signals(rolling_metrics(bars)).collect()
    assert [(s.date, s.signal) for s in signals] == [(days[31], "golden"), (days[97], "death")]
    flags = with_crossovers(rolling_metrics(bars)).agg(
        F.count_if((F.col("golden_cross") == 1) & (F.col("death_cross") == 1))).first()[0]
    assert flags == 0


def test_lookback_returns(spark):
    bars, _ = cross_series(spark)
    s = risk_return_summary(bars, sectors_rows(spark, ["XX"]), D(2020, 6, 1)).first()
    assert (s.return_1m_pct, s.return_3m_pct) == (Decimal("-19.09"), Decimal("-41.45"))


@pytest.mark.parametrize("n,has_1m,has_3m", [(21, False, False), (22, True, False), (63, True, False), (64, True, True)])
def test_short_history(spark, n, has_1m, has_3m):
    days = weekdays(D(2021, 1, 4), n)
    bars = deduplicated_prices(stock_rows(spark, [(d, "SH", 10.0 + i) for i, d in enumerate(days)]))
    s = risk_return_summary(bars, sectors_rows(spark, ["SH"]), D(2021, 6, 1)).first()
    assert (s.return_1m_pct is not None, s.return_3m_pct is not None) == (has_1m, has_3m)


def test_peak_expires_after_252_rows(spark):
    days = weekdays(D(2015, 1, 1), 300)
    closes = [200.0 if i == 1 else 100.0 for i in range(300)]
    bars = deduplicated_prices(stock_rows(spark, [(d, "PK", c) for d, c in zip(days, closes)]))
    got = {r.date: r.drawdown_from_52w_high_pct for r in rolling_metrics(bars).collect()}
    assert all(got[days[i]] == Decimal("-50.0000") for i in range(2, 253))
    assert all(got[days[i]] == Decimal("0.0000") for i in range(253, 300))


def test_flat_series(spark):
    days = weekdays(D(2022, 1, 3), 40)
    bars = deduplicated_prices(stock_rows(spark, [(d, "FL", 50.0) for d in days]))
    metrics = rolling_metrics(bars).orderBy("date").collect()
    assert metrics[0].volatility_30d is None
    assert all(r.volatility_30d == 0.0 for r in metrics[1:])
    assert crossover_signals(rolling_metrics(bars)).count() == 0
    s = risk_return_summary(bars, sectors_rows(spark, ["FL"]), D(2022, 3, 1)).first()
    assert s.sharpe_proxy is None and s.cagr_pct == 0.0


def test_stale_data_has_no_ytd(spark):
    days = weekdays(D(2022, 1, 3), 30)
    bars = deduplicated_prices(stock_rows(spark, [(d, "ST", 10.0 + i) for i, d in enumerate(days)]))
    s = risk_return_summary(bars, sectors_rows(spark, ["ST"]), D(2024, 1, 4)).first()
    assert s.return_ytd_pct is None


def test_unknown_ticker_keeps_rows_without_labels(spark):
    days = weekdays(D(2022, 1, 3), 5)
    bars = deduplicated_prices(stock_rows(spark, [(d, "UNK", 10.0 + i) for i, d in enumerate(days)]))
    s = risk_return_summary(bars, sectors_rows(spark, ["OTHER"]), D(2022, 3, 1)).first()
    assert (s.ticker, s.company_name, s.sector, s.industry) == ("UNK", None, None, None)


def test_no_indices_keeps_stock_rows(spark, example):
    bars, index_bars, sectors = example
    empty = index_bars.limit(0)
    perf = stock_performance(bars, empty, sectors, ALIASES).collect()
    assert len(perf) == 6 and all(r.a_close is None and r.a_normalized is None for r in perf)


def test_returns_span_dropped_rows(spark):
    nan = float("nan")
    raw = stock_rows(spark, [
        (D(2024, 1, 2), "GP", "Gap", 10.0, 10.0, 10.0, 10.0, 1, dt.datetime(2024, 1, 2, 17, tzinfo=dt.timezone.utc)),
        (D(2024, 1, 3), "GP", "Gap", 11.0, 11.0, 11.0, nan, 1, dt.datetime(2024, 1, 3, 17, tzinfo=dt.timezone.utc)),
        (D(2024, 1, 4), "GP", "Gap", 12.0, 12.0, 12.0, 12.0, 1, dt.datetime(2024, 1, 4, 17, tzinfo=dt.timezone.utc)),
    ])
    rows = daily_returns(deduplicated_prices(raw)).collect()
    assert [(r.date, r.prev_close_price, r.daily_return_pct) for r in rows] == [
        (D(2024, 1, 4), Decimal("10.000000000"), Decimal("20.0000"))]


def test_drawdown_episodes(spark):
    from riskbars.operators.reports import drawdown_episodes

    days = weekdays(D(2021, 1, 4), 12)
    closes = [10, 11, 12, 9, 8, 10, 13, 13, 12, 11, 11, 12]
    bars = deduplicated_prices(stock_rows(spark, [(d, "EP", float(c)) for d, c in zip(days, closes)]))
    got = [tuple(r) for r in drawdown_episodes(rolling_metrics(bars)).orderBy("episode").collect()]
    assert [(e[2], e[3], e[4], e[5], e[6], e[7]) for e in got] == [
        (days[2], days[4], days[5], 4, Decimal("-33.3333"), True),
        (days[7], days[9], days[11], 5, Decimal("-15.3846"), False)]
