"""Candles, losses, standing against the index, crossovers followed, sector correlations,
readjusted history and the pair of marts, on small series with hand-worked values."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from riskbars import schemas
from riskbars.operators.adjustment import readjust_history
from riskbars.operators.cleaning import clean_prices, deduplicated_benchmarks, deduplicated_prices
from riskbars.operators.periods import period_bars, unusual_activity
from riskbars.operators.returns import daily_returns
from riskbars.operators.risk import relative_performance, sector_correlations, sector_returns, value_at_risk
from riskbars.operators.signals import backtest_crossovers
from riskbars.plans import jobs
from riskbars.sources import versions
from tests.conftest import by_key, index_rows, load_time, stock_rows, weekdays

D = dt.date


def test_candles_run_across_year_ends_and_skip_impossible_extremes(spark):
    at = load_time(D(2025, 1, 10))
    bars = deduplicated_prices(stock_rows(spark, [
        (D(2024, 12, 30), "AAA", "A", 10.0, 12.0, -3.0, 11.0, None, at),
        (D(2025, 1, 3), "AAA", "A", 11.0, 9.0, 9.5, 12.5, 40, at),
        (D(2025, 1, 20), "AAA", "A", 20.0, 26.0, 19.0, 25.0, None, at)]))
    got = by_key(period_bars(bars), "period", "period_start")
    assert set(got) == {("week", D(2024, 12, 30)), ("week", D(2025, 1, 20)), ("month", D(2024, 12, 1)), ("month", D(2025, 1, 1))}
    week = got["week", D(2024, 12, 30)]
    assert [week[c] for c in ("open_price", "high_price", "low_price", "close_price", "volume", "bars", "return_pct")] == [
        10, Decimal("12.5"), 9, Decimal("12.5"), 40, 2, None]
    assert got["week", D(2025, 1, 20)]["return_pct"] == 100
    assert got["week", D(2025, 1, 20)]["volume"] is None
    assert got["month", D(2025, 1, 1)]["return_pct"] == Decimal("127.2727")


def test_unusual_days_exceed_the_multiple_strictly(spark):
    days = weekdays(D(2024, 1, 1), 6)
    shape = [(100, 1.0), (None, 1.0), (200, 2.01), (300, 3.02), (801, 9.0), (5000, 0.0)]
    rows = [(d, "AAA", "A", 100.0, 100.0 + r, 100.0, 100.0, v, load_time(d)) for d, (v, r) in zip(days, shape)]
    got = by_key(unusual_activity(deduplicated_prices(stock_rows(spark, rows)), window=2, multiple=2), "date")
    # The third day has exactly twice the usual volume; the last has no range.
    assert set(got) == {(days[4],)}
    assert (got[days[4],]["usual_volume"], got[days[4],]["usual_range_pct"]) == (250.0, 2.515)


def test_value_at_risk_counts_days_rounded_up(spark):
    returns = [Decimal(r) for r in (-5, -4, -4, *range(18))]
    df = spark.createDataFrame([("AAA", r) for r in returns] + [("BBB", Decimal(1)), ("BBB", None), ("CCC", None)],
                               "ticker string, daily_return_pct decimal(20,4)")
    got = by_key(value_at_risk(df), "ticker")
    assert set(got) == {("AAA",), ("BBB",)}
    assert tuple(got["AAA",].values()) == ("AAA", 21, -4, -5, Decimal("-4.5"), -5)
    assert tuple(got["BBB",].values()) == ("BBB", 1, 1, 1, 1, 1)


def test_relative_performance_uses_the_latest_index_close(spark):
    stocks = deduplicated_prices(stock_rows(spark, [
        (D(2024, 1, 1), "AAA", 7.0), (D(2024, 1, 3), "AAA", 10.0), (D(2024, 1, 5), "AAA", 12.0), (D(2024, 2, 1), "AAA", 5.0),
        (D(2024, 1, 1), "OLD", 7.0)]))
    index = deduplicated_benchmarks(index_rows(spark, [(D(2024, 1, 2), "IDX", 50.0), (D(2024, 1, 5), "IDX", 40.0), (D(2024, 1, 3), "ELSE", 1.0)]))
    got = [tuple(r)[1:] for r in relative_performance(stocks, index, "IDX").orderBy("date").collect()]
    assert got == [(D(2024, 1, 3), D(2024, 1, 2), 100, 100, 100), (D(2024, 1, 5), D(2024, 1, 5), 120, 80, 150),
                   (D(2024, 2, 1), D(2024, 1, 5), 50, 80, Decimal("62.5"))]
    assert relative_performance(stocks, index, "NONE").count() == 0


def test_crossovers_are_followed_from_the_next_row(spark):
    fast = [1, 3, 3, 1, 1, 3, 3]
    closes = [10, 20, 40, 20, 10, 10, 5]
    rows = [("AAA", d, Decimal(f), Decimal(2), Decimal(c), Decimal(p))
            for d, f, c, p in zip(weekdays(D(2024, 1, 1), 7), fast, closes, [0, *closes])]
    df = spark.createDataFrame(rows, "ticker string, date date, sma_30d decimal(20,4), sma_90d decimal(20,4), "
                                     "close_price decimal(20,9), prev_close_price decimal(20,9)")
    # Held on the third and fourth rows (40/20, 20/40) and on the last (5/10).
    assert [tuple(r) for r in backtest_crossovers(df).collect()] == [("AAA", 2, 3, 7, 0.5, 0.5)]


def test_sector_correlations_over_common_dates(spark):
    days = weekdays(D(2024, 1, 1), 4)
    series = {"UP": (100, 110, 132, 118.8), "TWIN": (10, 11, 13.2, 11.88), "DOWN": (100, 90, 72, 79.2), "FLAT": (5, 5, 5, 5)}
    bars = deduplicated_prices(stock_rows(spark, [(d, t, float(p)) for t, ps in series.items() for d, p in zip(days, ps)]))
    sectors = spark.createDataFrame([(t, "Co", s, None, "CH", "CHF") for t, s in
                                     (("UP", "a"), ("TWIN", "a "), ("DOWN", "B"), ("FLAT", "c"), ("GONE", "d"))], schemas.SECTORS)
    got = by_key(sector_correlations(sector_returns(daily_returns(bars), sectors)), "sector_a", "sector_b")
    assert set(got) == {("B", "a"), ("B", "a "), ("B", "c"), ("a", "a "), ("a", "c"), ("a ", "c")}
    assert got["a", "a "]["correlation"] == pytest.approx(1) and got["B", "a"]["correlation"] == pytest.approx(-1)
    assert got["a", "c"]["correlation"] is None and got["a", "c"]["common_days"] == 3


def replayed(loads):
    """Factor of each held date after taking the loads of one ticker in turn."""
    held = {}
    for load in loads:
        shared = sorted(set(load) & set(held))
        if len(shared) > 1 and all(load[d] and held[d][0] for d in shared[:2]):
            a, b = (load[d] / held[d][0] for d in shared[:2])
            if abs(a / b - 1) <= 0.001:
                held |= {d: (c * a, f * a) for d, (c, f) in held.items() if d < shared[0]}
        held |= {d: (c, 1.0) for d, c in load.items()}
    return held


@pytest.mark.parametrize("seed", range(3))
def test_readjusted_history_equals_a_replay_of_the_loads(spark, seed):
    pick, days, rows, want = random.Random(seed), weekdays(D(2024, 1, 1), 30), [], {}
    for ticker in ("AAA", "BBB", "CCC", "DDD"):
        loads, basis = [], 1.0
        for n in range(8):
            basis *= pick.choice((1, 0.5, 0.9, 3))
            start = pick.randrange(25)
            noise = pick.choice((0, 0, 0.1))
            loads.append({d: round((10 + i) * basis * (1 + noise * pick.random()), 6)
                          for i, d in enumerate(days) if start <= i < start + pick.choice((1, 4, 12)) and pick.random() < 0.9})
            rows += [(d, ticker, "N", c, c, c, c, 1, load_time(days[n], 18)) for d, c in loads[-1].items()]
        want |= {(ticker, d): v for d, v in replayed(loads).items()}
    got = by_key(readjust_history(clean_prices(stock_rows(spark, rows + rows[:5]))), "ticker", "date")
    assert set(got) == set(want)
    assert any(f != 1 for _, f in want.values())
    for key, (close, factor) in want.items():
        assert (got[key]["close_price"], got[key]["factor"]) == pytest.approx((close, factor), rel=1e-9)


def test_both_marts_switch_together_or_not_at_all(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    first = [tuple(r) for r in jobs.publish_marts(spark, root, scratch).orderBy("mart").collect()]
    assert first[0][2:] == first[1][2:]
    assert {r[0]: r[1] for r in first} == {"stock_performance": jobs.stock_performance(spark, root).count(),
                                           "risk_return_summary": jobs.risk_return_summary(spark, root).count()}
    before = versions.current_parts(spark, f"{scratch}/marts")
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.publish_marts(spark, root, scratch)
    assert versions.current_parts(spark, f"{scratch}/marts") == before
    assert [tuple(r) for r in jobs.publish_marts(spark, root, scratch).orderBy("mart").collect()] == first
