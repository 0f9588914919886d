"""The weekday refresh: load stocks, then indices, rebuild both marts, then grade
freshness and run the data tests.

Inputs (feed, universe, sectors) are read from ``inputs_root``; the raw tables
live in the writable lake folder ``lake_root``; marts and check results are
published under ``out``.  Readers get both new marts at once, or both old ones
(``read_together(spark, f"{out}/marts")``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbars.operators import ingest, quality
from riskbars.operators.cleaning import clean_benchmarks, clean_prices, deduplicated_prices
from riskbars.operators.returns import daily_returns
from riskbars.operators.rolling import rolling_metrics
from riskbars.plans import marts
from riskbars.sources import read_table, table_path
from riskbars.sources.sinks import materialize
from riskbars.sources.versions import read_together, replace_together


def daily_refresh(spark: SparkSession, inputs_root: str, lake_root: str, out: str, as_of: dt.date,
                  load_time: dt.datetime, now: dt.datetime) -> DataFrame:
    """Run the whole refresh and return one row per step with the rows it produced and a status."""
    feed = read_table(spark, inputs_root, "feed_bars")
    universe = read_table(spark, inputs_root, "universe")
    sectors = read_table(spark, inputs_root, "sectors")
    stock_path = table_path(lake_root, "raw_daily_prices")
    index_path = table_path(lake_root, "raw_benchmark_prices")
    stocks = ingest.incremental_load(spark, feed, universe, stock_path, as_of, load_time, "stock")
    indices = ingest.incremental_load(spark, feed, universe, index_path, as_of, load_time, "index")

    # What readers of the raw tables see now: a merge or a resumed load may have replaced their files.
    tables = {name: read_table(spark, lake_root, name) for name in ("raw_daily_prices", "raw_benchmark_prices")}
    raw = tables["raw_daily_prices"]
    bars = materialize(deduplicated_prices(raw))
    replace_together({
        "stock_performance": marts.stock_performance(bars, clean_benchmarks(tables["raw_benchmark_prices"]), sectors),
        "risk_return_summary": marts.risk_return_summary(bars, sectors, as_of),
    }, f"{out}/marts")
    published = read_together(spark, f"{out}/marts")
    performance, summary = published["stock_performance"], published["risk_return_summary"]

    freshness = quality.check_freshness(spark, tables, now)
    freshness.write.mode("overwrite").parquet(f"{out}/source_freshness")
    tests = quality.run_data_tests({
        "prices": clean_prices(raw), "daily_returns": daily_returns(bars),
        "rolling_metrics": rolling_metrics(bars), "stock_performance": performance,
        "risk_return_summary": summary,
    })
    tests.write.mode("overwrite").parquet(f"{out}/data_test_results")
    freshness = spark.read.parquet(f"{out}/source_freshness")
    tests = spark.read.parquet(f"{out}/data_test_results")

    def step(name: str, df: DataFrame, failed=None) -> DataFrame:
        bad = F.lit(0) if failed is None else F.count_if(failed)
        return df.agg(F.count(F.lit(1)).alias("rows"), bad.alias("_bad")).select(
            F.lit(name).alias("step"), "rows",
            F.when(F.col("_bad") == 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))

    return (step("load_stocks", stocks)
            .unionByName(step("load_indices", indices))
            .unionByName(step("stock_performance", performance))
            .unionByName(step("risk_return_summary", summary))
            .unionByName(step("source_freshness", freshness, F.col("status") == "error"))
            .unionByName(step("data_tests", tests, F.col("status") == "fail")))
