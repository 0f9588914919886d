"""Rolling beta and correlation against an index, checked with exact fractions."""

import datetime as dt
import math
import random
from fractions import Fraction

from riskbars.operators.beta import rolling_beta
from riskbars.operators.cleaning import deduplicated_benchmarks, deduplicated_prices
from riskbars.operators.returns import daily_returns
from tests.conftest import index_rows, stock_rows, weekdays


def brute(pairs, window):
    out = []
    for i in range(len(pairs)):
        part = pairs[max(0, i - window + 1): i + 1]
        n = len(part)
        xs = [Fraction(round(x * 10000)) for x, _ in part]
        ys = [Fraction(round(y * 10000)) for _, y in part]
        cov = n * sum(a * b for a, b in zip(xs, ys)) - sum(xs) * sum(ys)
        vx = n * sum(a * a for a in xs) - sum(xs) ** 2
        vy = n * sum(b * b for b in ys) - sum(ys) ** 2
        beta = round(float(cov / vy), 4) if n >= 2 and vy > 0 else None
        corr = round(float(cov) / math.sqrt(float(vx * vy)), 4) if n >= 2 and vx > 0 and vy > 0 else None
        out.append((beta, corr))
    return out


def test_rolling_beta_matches_brute_force(spark):
    rng = random.Random(11)
    days = weekdays(dt.date(2023, 1, 2), 90)
    index_days = [d for i, d in enumerate(days) if i % 9 != 4]      # index holidays
    s, m, stock, index = 50.0, 1000.0, [], []
    for d in days:
        s *= math.exp(rng.gauss(0, 0.02))
        stock.append((d, "S1", round(s, 4)))
        if d in index_days:
            m *= math.exp(rng.gauss(0, 0.01))
            index.append((d, "^M", round(m, 2)))
    bars = deduplicated_prices(stock_rows(spark, stock))
    ibars = deduplicated_benchmarks(index_rows(spark, index))
    got = rolling_beta(bars, ibars, "^M", window=20).orderBy("date").collect()
    stock_ret = {r.date: r.log_return_pct for r in daily_returns(bars).collect()}
    index_ret = {r.date: r.log_return_pct for r in daily_returns(ibars.withColumnRenamed("index_name", "company_name")).collect()}
    dates = sorted(set(stock_ret) & set(index_ret))
    assert [r.date for r in got] == dates
    expected = brute([(stock_ret[d], index_ret[d]) for d in dates], 20)
    assert [(r.beta_20d, r.correlation_20d) for r in got] == expected
