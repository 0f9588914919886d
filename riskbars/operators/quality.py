"""Data-quality checks: the declared data tests, their failing rows, source freshness
and the invariants the marts must keep.

Each dataset is scanned once: all of its tests are conditional counts in one
aggregation, and the per-test counts are then unpivoted into rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import hours_between


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``test`` is 'not_null', 'positive' or 'unique'."""

    dataset: str
    column: str
    test: str


PRICE_COLUMNS = ("date", "ticker", "company_name", "open_price", "high_price", "low_price",
                 "close_price", "volume", "ingested_at")

# The project's declared tests, in declaration order.
DECLARED_TESTS: tuple[DataTest, ...] = (
    *[DataTest("prices", c, "not_null") for c in PRICE_COLUMNS],
    DataTest("prices", "open_price", "positive"),
    DataTest("prices", "close_price", "positive"),
    DataTest("daily_returns", "date", "not_null"),
    DataTest("daily_returns", "ticker", "not_null"),
    DataTest("daily_returns", "daily_return_pct", "not_null"),
    DataTest("rolling_metrics", "date", "not_null"),
    DataTest("rolling_metrics", "ticker", "not_null"),
    DataTest("stock_performance", "date", "not_null"),
    DataTest("stock_performance", "ticker", "not_null"),
    DataTest("stock_performance", "sector", "not_null"),
    DataTest("stock_performance", "normalized_price", "not_null"),
    DataTest("risk_return_summary", "ticker", "not_null"),
    DataTest("risk_return_summary", "ticker", "unique"),
)

RESULT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()), T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def violation(test: DataTest) -> Column:
    """Row-level condition that a row fails a not_null or positive test (NULL passes 'positive')."""
    c = F.col(test.column)
    if test.test == "not_null":
        return c.isNull()
    if test.test == "positive":
        return F.coalesce(c <= 0, F.lit(False))
    raise ValueError(f"no row-level condition for {test.test}")


def status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _dataset_results(name: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Failure counts of all tests of one dataset from a single pass."""
    row_tests = [t for t in tests if t.test != "unique"]
    parts = []
    if row_tests:
        counts = df.agg(*[F.count_if(violation(t)).alias(f"_t{i}") for i, t in enumerate(row_tests)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test"),
                     F.col(f"_t{i}").alias("failures"))
            for i, t in enumerate(row_tests)]))
        parts.append(counts.select(stacked.alias("r")).select(
            F.lit(name).alias("dataset"), "r.column_name", "r.test", "r.failures"))
    for t in tests:
        if t.test == "unique":
            dup = (df.where(F.col(t.column).isNotNull()).groupBy(t.column).count()
                   .agg(F.count_if(F.col("count") > 1).alias("failures")))
            parts.append(dup.select(F.lit(name).alias("dataset"), F.lit(t.column).alias("column_name"),
                                    F.lit(t.test).alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_data_tests(datasets: Mapping[str, DataFrame],
                   tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """One row per test with its failure count and 'pass' or 'fail'.

    Every test is evaluated, whatever the others give.  For 'unique' the count is
    the number of distinct non-NULL values that occur more than once.
    """
    results = None
    for name in dict.fromkeys(t.dataset for t in tests):
        part = _dataset_results(name, datasets[name], [t for t in tests if t.dataset == name])
        results = part if results is None else results.unionByName(part)
    failures = F.col("failures").cast("bigint")
    return results.select("dataset", "column_name", "test", failures.alias("failures"),
                          status(failures).alias("status"))


def data_test_failures(datasets: Mapping[str, DataFrame],
                       tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """The rows behind every failing test: dataset, column, test, ticker and date.

    Summary rows have no date.  A 'unique' failure lists every row whose value
    occurs more than once.
    """
    parts = []
    for name in dict.fromkeys(t.dataset for t in tests):
        df, own = datasets[name], [t for t in tests if t.dataset == name]
        date = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
        columns = [F.lit(name).alias("dataset"), F.col("failed.column_name"), F.col("failed.test"),
                   F.col("ticker").cast("string").alias("ticker"), date.alias("date")]
        named = {t: F.struct(F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test")) for t in own}
        # All row-level tests of a dataset in one pass.
        failed = [F.when(violation(t), named[t]) for t in own if t.test != "unique"]
        if failed:
            parts.append(df.withColumn("failed", F.explode(F.array_compact(F.array(*failed)))).select(*columns))
        for t in (t for t in own if t.test == "unique"):
            repeated = (df.where(F.col(t.column).isNotNull()).groupBy(t.column).count()
                        .where(F.col("count") > 1).select(t.column))
            parts.append(df.join(repeated, t.column, "left_semi").withColumn("failed", named[t]).select(*columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness_status(age_hours: Column, warn_days: int = 3, error_days: int = 7) -> Column:
    """'error' past ``error_days``, 'warn' past ``warn_days``, else 'pass'; unknown age is 'error'."""
    return (F.when(age_hours.isNull() | (age_hours > error_days * 24.0), F.lit("error"))
            .when(age_hours > warn_days * 24.0, F.lit("warn"))
            .otherwise(F.lit("pass")))


def check_freshness(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                    now: dt.datetime, warn_days: int = 3, error_days: int = 7) -> DataFrame:
    """One row per raw table grading the age of its newest ``ingested_at``.

    A missing table (None) or an empty one has no newest load and is an error.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            latest = spark.range(1).select(F.lit(None).cast("timestamp").alias("latest_ingested_at"))
        else:
            latest = df.agg(F.max("ingested_at").alias("latest_ingested_at"))
        parts.append(latest.select(F.lit(name).alias("source_table"), "latest_ingested_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = hours_between(F.lit(now).cast("timestamp"), F.col("latest_ingested_at"))
    return out.select("source_table", "latest_ingested_at", age.alias("age_hours"),
                      freshness_status(age, warn_days, error_days).alias("status"))


def mart_invariant_checks(performance: DataFrame, summary: DataFrame, bars: DataFrame) -> DataFrame:
    """Four laws of the marts with their violation counts and 'pass' or 'fail'.

    ``drawdown_not_positive``: stock rows with a positive drawdown.
    ``crosses_exclusive``: rows flagged golden and death at once.
    ``trading_days_is_bars_minus_one``: summary rows whose trading days differ from the
    ticker's deduplicated bars minus one.
    ``index_rows_without_metrics``: index rows carrying any return or rolling metric.
    """
    stock = F.col("row_type") == "stock"
    bench = F.col("row_type") == "benchmark"
    metric_cols = ["daily_return_pct", "volatility_30d", "volatility_60d", "volatility_90d",
                   "sma_30d", "sma_90d", "high_52w", "drawdown_from_52w_high_pct"]
    any_metric = F.lit(False)
    for c in metric_cols:
        any_metric = any_metric | F.col(c).isNotNull()
    perf_counts = performance.agg(
        F.count_if(stock & F.coalesce(F.col("drawdown_from_52w_high_pct") > 0, F.lit(False)))
        .alias("drawdown_not_positive"),
        F.count_if((F.col("golden_cross") == 1) & (F.col("death_cross") == 1)).alias("crosses_exclusive"),
        F.count_if(bench & any_metric).alias("index_rows_without_metrics"))
    bar_counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_bars"))
    days = (summary.join(bar_counts, "ticker", "left")
            .agg(F.count_if(~F.coalesce(F.col("trading_days") == F.col("_bars") - 1, F.lit(False)))
                 .alias("trading_days_is_bars_minus_one")))
    order = ["drawdown_not_positive", "crosses_exclusive", "trading_days_is_bars_minus_one",
             "index_rows_without_metrics"]
    rows = _unpivot(perf_counts, [order[0], order[1], order[3]]).unionByName(_unpivot(days, [order[2]]))
    return rows.withColumn("status", status(F.col("violations")))


def _unpivot(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn the named count columns of a one-row DataFrame into (invariant, violations) rows."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("invariant"), F.col(n).cast("bigint").alias("violations")) for n in names
    ])).alias("r")).select("r.invariant", "r.violations")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL counts of the given columns, one row per column, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns
    ])).alias("r")).select("r.column_name", "r.nulls")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (without NULLs) that occur more than once, with their count."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*keys).count().where(F.col("count") > 1)


def check_between(df: DataFrame, column: str, min_value=None, max_value=None, strictly: bool = False) -> DataFrame:
    """Rows whose value lies outside the range; NULL values pass."""
    c = F.col(column)
    inside = F.lit(True)
    if min_value is not None:
        inside = inside & ((c > min_value) if strictly else (c >= min_value))
    if max_value is not None:
        inside = inside & ((c < max_value) if strictly else (c <= max_value))
    return df.where(c.isNotNull() & ~inside)
