"""Holding periods, weighted volatility, stored quantiles, unbeaten stocks and changes of activity, row by row in Python."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbars.operators import outlook, periods
from riskbars.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def series(df, *columns):
    """Rows of each ticker in date order."""
    found = defaultdict(list)
    for r in df.select("ticker", "date", *columns).orderBy("ticker", "date").collect():
        found[r.ticker].append(tuple(r)[1:])
    return found


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_weighted_volatility_follows_the_recurrence(spark, decay):
    """Over 10,000 rows, some without a return."""
    rng, start = np.random.default_rng(1), dt.date(1980, 1, 1)
    rows = [("A", start + dt.timedelta(i), None if i < 3 or i % 50 == 9 else float(x)) for i, x in enumerate(rng.normal(0, 2, 10_000))]
    rows += [("B", start + dt.timedelta(i), (-1.0) ** i * 3) for i in range(500)] + [("C", start, None)]
    found = series(outlook.weighted_volatility(spark.createDataFrame(rows, "ticker string, date date, log_return_pct double"), decay),
                   "log_return_pct", "weighted_volatility")
    assert sum(map(len, found.values())) == len(rows)
    for ticker, days in found.items():
        variance = None
        for _, r, volatility in days:
            if r is not None:
                variance = r * r if variance is None else decay * variance + (1 - decay) * r * r
            assert (volatility is None) if variance is None else abs(volatility - math.sqrt(variance * 252)) < 1e-9


def test_holding_periods(spark, root):
    bars = series(jobs.stock_bars(spark, root), "close_price")
    found = {(r.ticker, r.horizon): r for r in jobs.holding_period_returns(spark, root).collect()}
    expected = {(t, h) for t, days in bars.items() for h, n in outlook.HORIZONS.items() if len(days) > n}
    assert set(found) == expected
    for (ticker, horizon), r in found.items():
        closes, n = [float(c) for _, c in bars[ticker]], outlook.HORIZONS[horizon]
        earned = sorted((b / a - 1) * 100 for a, b in zip(closes, closes[n:]))
        assert r.purchases == len(earned)
        assert np.allclose([float(r.worst_pct), float(r.median_pct), float(r.best_pct)], [earned[0], earned[(len(earned) - 1) // 2], earned[-1]], atol=0.0051)
        assert abs(r.loss_share - sum(x < -0.005 for x in earned) / len(earned)) <= sum(abs(x) <= 0.006 for x in earned) / len(earned) + 1e-12


def test_quantiles_from_stored_months(spark, root, scratch):
    returns = jobs.daily_returns(spark, root)
    first, more = (outlook.monthly_return_sketches(returns.filter(c)) for c in ("date < '2024-06-01'", "date >= '2024-06-01'"))
    first.write.parquet(f"{scratch}/months")
    more.write.mode("append").parquet(f"{scratch}/months")
    found = outlook.return_quantiles(spark.read.parquet(f"{scratch}/months"), "2022-01", "2026-12").collect()
    known = series(returns.filter("date >= '2022-01-01' AND date < '2027-01-01' AND daily_return_pct IS NOT NULL"), "daily_return_pct")
    assert {r.ticker: r.return_days for r in found} == {t: len(days) for t, days in known.items()}
    for r in found:
        values = np.array([float(x) for _, x in known[r.ticker]])
        for name, q in outlook.QUANTILES.items():
            assert (values < r[name]).mean() <= q + 0.01 and (values <= r[name]).mean() >= q - 0.01
    assert jobs.stored_return_quantiles(spark, root).count() > 0


def test_unbeaten_stocks(spark):
    rng = np.random.default_rng(2)
    rows = [(f"T{i}", None, float(a), float(b), -float(c)) for i, (a, b, c) in enumerate(rng.integers(0, 12, (400, 3)))]
    rows += [("N", "x", None, 0.0, 0.0)]
    summary = spark.createDataFrame(rows, "ticker string, company_name string, cagr_pct double, avg_volatility_30d double, drawdown double")
    summary = summary.withColumn("max_drawdown_pct", F.col("drawdown").cast("decimal(20,4)")).repartition(7)
    figures = {t: (-a, b, -c) for t, _, a, b, c in rows if a is not None}
    expected = {t for t, x in figures.items() if not any(y != x and all(p <= q for p, q in zip(y, x)) for y in figures.values())}
    found = outlook.efficient_stocks(summary).collect()
    assert len(found) == len(expected) > 1 and {r.ticker for r in found} == expected
    assert outlook.efficient_stocks(summary.limit(0)).count() == 0


def test_activity_changes(spark, root):
    bars = jobs.stock_bars(spark, root)
    expected = []
    for ticker, days in series(bars.filter("volume > 0"), "volume").items():
        for direction, sign in (("rise", 1), ("fall", -1)):
            score, run = 0.0, []
            for i in range(90, len(days) + 1):
                if i < len(days):
                    past = [math.log(v) for _, v in days[i - 90:i]]
                    z = (math.log(days[i][1]) - statistics.fmean(past)) / statistics.stdev(past) if len(set(past)) > 1 else 0.0
                    score = max(0.0, score + sign * z - 0.5)
                if i == len(days) or score <= 1e-12:
                    over = [d for d, s in run if s > 5]
                    if over:
                        expected.append((ticker, direction, run[0][0], over[0], run[-1][0], max(s for _, s in run)))
                    run = []
                else:
                    run.append((days[i][0], score))
    found = sorted(tuple(r) for r in periods.activity_changes(bars).collect())
    assert len(found) == len(expected) > 0
    for one, other in zip(found, sorted(expected)):
        assert one[:5] == other[:5] and abs(one[5] - other[5]) < 1e-6
