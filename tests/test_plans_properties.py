"""Plan shape and properties: no Python in the plans, one exchange by ticker for the
whole window chain, filters pushed to the scan, and results that depend neither on
input order nor on the other tickers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskbars.operators.cleaning import deduplicated_prices
from riskbars.operators.ranking import global_rank, top_k
from riskbars.operators.rolling import rolling_metrics
from riskbars.operators.signals import with_crossovers
from riskbars.operators.summary import risk_return_summary
from riskbars.plans import jobs
from tests.conftest import sectors_rows, stock_rows, weekdays


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_chain_uses_one_exchange_by_ticker(spark, data_dir):
    plan = plan_text(jobs.rolling_metrics(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2      # the dedupe by (ticker, date), then the windows by ticker
    assert sum("hashpartitioning(ticker" in line and ", date" not in line for line in exchanges) == 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_summary_aggregates_on_the_window_partitioning(spark, data_dir):
    plan = plan_text(jobs.risk_return_summary(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2


def test_ticker_filter_reaches_the_scan(spark, data_dir):
    df = jobs.rolling_metrics(spark, f"{data_dir}/sf0.001").where(F.col("ticker") == "ABC")
    assert "PushedFilters" in plan_text(df)


def test_column_pruning_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.duplicate_bar_keys(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema"):]
    assert "company_name" not in read_schema and "volume" not in read_schema


@pytest.fixture(scope="module")
def random_bars(spark):
    rng = random.Random(7)
    rows = []
    for ticker in ("AA", "BB", "CC"):
        price = 50.0
        for day in weekdays(dt.date(2022, 1, 3), 300):
            price = max(1.0, price * (1 + rng.gauss(0, 0.03)))
            rows.append((day, ticker, round(price, 4)))
    return rows


def test_results_ignore_input_order_and_partitioning(spark, random_bars):
    a = rolling_metrics(deduplicated_prices(stock_rows(spark, random_bars)))
    shuffled = list(random_bars)
    random.Random(1).shuffle(shuffled)
    b = rolling_metrics(deduplicated_prices(stock_rows(spark, shuffled).repartition(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tickers_do_not_affect_each_other(spark, random_bars):
    together = rolling_metrics(deduplicated_prices(stock_rows(spark, random_bars))).where("ticker = 'BB'")
    alone = rolling_metrics(deduplicated_prices(stock_rows(spark, [r for r in random_bars if r[1] == "BB"])))
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_mart_laws(spark, random_bars):
    bars = deduplicated_prices(stock_rows(spark, random_bars))
    metrics = with_crossovers(rolling_metrics(bars))
    assert metrics.where(F.col("drawdown_from_52w_high_pct") > 0).count() == 0
    assert metrics.where((F.col("golden_cross") == 1) & (F.col("death_cross") == 1)).count() == 0
    summary = risk_return_summary(bars, sectors_rows(spark, ["AA", "BB", "CC"]), dt.date(2023, 2, 1))
    assert {r.trading_days for r in summary.collect()} == {299}


def test_global_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(f"T{i:04d}", rng.choice([None, 1.0, 2.0, 2.0, 3.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, v double").repartition(5)
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("ticker").asc()]).collect()
    brute = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.ticker, r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        (t, i + 1) for i, (t, _) in enumerate(brute)]


def test_top_k_keeps_k_rows(spark):
    df = spark.createDataFrame([(f"T{i}", float(i % 7)) for i in range(50)], "ticker string, v double")
    got = top_k(df, [F.col("v").desc(), F.col("ticker").asc()], 4).collect()
    assert [(r.ticker, r["rank"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        ("T13", 1), ("T20", 2), ("T27", 3), ("T34", 4)]


@pytest.mark.parametrize("name", ["rolling_metrics", "stock_performance", "risk_return_summary", "top_movers",
                                  "missing_weekday_bars", "load_history", "beta_to_index"])
def test_no_window_spans_the_whole_table(spark, data_dir, name):
    import re

    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        # WindowExec prints: Window [expressions], [partition keys], [order keys]
        parts = re.findall(r"\], \[([^\]]*)\]", line)
        assert parts and parts[0].strip(), line


def test_top_k_windows_limit_rows_before_the_shuffle(spark, data_dir):
    from riskbars.operators.incremental import extend_rolling_metrics

    root = f"{data_dir}/sf0.001"
    movers = plan_text(jobs.top_movers(spark, root))
    # a partial limit before the exchange and a final one after it, per direction
    assert movers.count("WindowGroupLimit") == 4
    bars = jobs.stock_bars(spark, root)
    extend = plan_text(extend_rolling_metrics(bars, jobs.rolling_metrics(spark, root).limit(0), dt.date(2026, 12, 31)))
    assert extend.count("WindowGroupLimit") == 2


def test_dedupe_collapses_copies_before_the_shuffle(spark, data_dir):
    plan = plan_text(jobs.stock_bars(spark, f"{data_dir}/sf0.001"))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(ticker" in line)
    assert any("partial_max" in line for line in lines[exchange:])   # the plan prints children below parents
