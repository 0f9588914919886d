"""Named jobs over a lake folder.

Each job takes a session and the lake folder ``root`` holding the input tables
(``<root>/<name>.parquet``) and returns a DataFrame.  Jobs that publish a table
write it under ``out`` (by default a fresh run folder in the shared checkpoint
area) and return what they read back.  The date parameters default to the run
date of the bundled daily load; pass them explicitly for any other run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators import (
    audit, cleaning, feed as feeds, groups, history, ingest, names, outlook, periods, quality, reports, risk, signals,
)
from riskbars.operators.adjustment import readjust_history
from riskbars.operators.benchmarks import DEFAULT_ALIASES, benchmark_base as base_rows, closes_by_date
from riskbars.operators.returns import daily_returns as returns_of, with_returns
from riskbars.operators.rolling import rolling_metrics as rolling_of, with_rolling
from riskbars.operators.signals import crossover_signals
from riskbars.operators.summary import index_risk_return_summary as index_summary_of
from riskbars.plans import marts
from riskbars.session import run_folder
from riskbars.sources import publish_view, read_optional, read_sectors_csv, read_table, table_path
from riskbars.sources.sinks import materialize, write_out
from riskbars.sources.versions import read_together, replace_together

UTC = dt.timezone.utc
AS_OF = dt.date(2027, 1, 8)
LOAD_TIME = dt.datetime(2027, 1, 8, 18, 0, tzinfo=UTC)
NOW = dt.datetime(2027, 1, 8, 18, 0, tzinfo=UTC)


# ---------------------------------------------------------------- inputs

def raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_daily_prices")


def raw_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_benchmark_prices")


def stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """Valid, normalized stock bars, one per ticker and date, the latest load winning."""
    return cleaning.deduplicated_prices(raw_prices(spark, root))


def index_bars(spark: SparkSession, root: str) -> DataFrame:
    """Valid, normalized index bars, one per ticker and date, the latest load winning."""
    return cleaning.deduplicated_benchmarks(raw_benchmarks(spark, root))


def _publish(df: DataFrame, out: str | None, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite table ``name`` under ``out`` (a fresh run folder if None) and read it back."""
    folder = out or run_folder(df.sparkSession, name)
    path = f"{folder}/{name}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- staging

def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of stock bars: valid rows, normalized symbols and names, decimal prices."""
    return cleaning.clean_prices(raw_prices(spark, root))


def clean_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of index bars: rows with a positive close, normalized, decimal prices."""
    return cleaning.clean_benchmarks(raw_benchmarks(spark, root))


def dedupe_raw_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one valid stock bar per ticker and date (latest load wins) as a table."""
    return _publish(stock_bars(spark, root), out, "prices_deduplicated")


def readjust_price_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each stock's bars on one adjustment basis as a table; the raw table stays as it is."""
    return _publish(readjust_history(clean_prices(spark, root)), out, "prices_readjusted")


def bars_as_known(spark: SparkSession, root: str, moments: Sequence[dt.datetime] | None = None,
                  out: str | None = None) -> DataFrame:
    """The deduplicated stock bars as they were known at each of ``moments`` (by default the evenings of
    the last days of 2019 to 2026), answered from a table of all versions of each bar, which is written first."""
    chosen = moments if moments is not None else [dt.datetime(y, 12, 31, 18, tzinfo=UTC) for y in range(2019, 2027)]
    return history.known_at(_publish(history.bar_versions(clean_prices(spark, root)), out, "price_versions"), chosen)


def quarantine_invalid_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stock rows the staging filter drops, with the reason, to their own table."""
    return _publish(cleaning.quarantine_invalid_bars(raw_prices(spark, root)), out, "quarantined_bars")


def price_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Kept stock rows with a non-positive low or a high below the low."""
    return cleaning.price_range_violations(clean_prices(spark, root))


def publish_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Register prices, benchmarks, daily_returns and rolling_metrics as SQL views and
    report each view's row count, read through SQL."""
    publish_view(clean_prices(spark, root), "prices")
    publish_view(clean_benchmarks(spark, root), "benchmarks")
    publish_view(daily_returns(spark, root), "daily_returns")
    publish_view(rolling_metrics(spark, root), "rolling_metrics")
    return spark.sql(
        "SELECT 'prices' AS view_name, count(*) AS row_count FROM prices "
        "UNION ALL SELECT 'benchmarks', count(*) FROM benchmarks "
        "UNION ALL SELECT 'daily_returns', count(*) FROM daily_returns "
        "UNION ALL SELECT 'rolling_metrics', count(*) FROM rolling_metrics")


def load_sectors_seed(spark: SparkSession, root: str, out: str | None = None, csv: str | None = None) -> DataFrame:
    """Publish the sector dimension, every column a string and unchanged.

    It is read from the CSV file ``csv``, as which it is kept by hand, or else from the lake folder.
    """
    return _publish(read_sectors_csv(spark, csv) if csv else read_table(spark, root, "sectors"), out, "sectors")


# ---------------------------------------------------------------- metrics

def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log daily returns per stock, without each stock's first bar."""
    return returns_of(stock_bars(spark, root))


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rolling volatility, moving averages, 52-week high and drawdown per stock and day."""
    return rolling_of(stock_bars(spark, root))


def sma_crossover_signals(spark: SparkSession, root: str) -> DataFrame:
    """Every golden and death cross of the 30-row over the 90-row moving average."""
    return crossover_signals(rolling_metrics(spark, root))


def benchmark_closes_by_date(spark: SparkSession, root: str,
                             aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Closes of the chosen indices side by side per date."""
    return closes_by_date(clean_benchmarks(spark, root), aliases)


def benchmark_base(spark: SparkSession, root: str,
                   aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """The shared base date and each chosen index's close on it."""
    return base_rows(spark, clean_benchmarks(spark, root), aliases)


def stock_performance(spark: SparkSession, root: str,
                      aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """The daily mart, not stored."""
    return marts.stock_performance(stock_bars(spark, root), clean_benchmarks(spark, root),
                                   read_table(spark, root, "sectors"), aliases)


def risk_return_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The per-stock summary, not stored."""
    return marts.risk_return_summary(stock_bars(spark, root), read_table(spark, root, "sectors"), as_of)


def build_stock_performance(spark: SparkSession, root: str, out: str | None = None,
                            aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Rebuild and overwrite the daily mart."""
    return _publish(stock_performance(spark, root, aliases), out, "stock_performance")


def build_risk_return_summary(spark: SparkSession, root: str, out: str | None = None,
                              as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild and overwrite the per-stock risk and return summary."""
    return _publish(risk_return_summary(spark, root, as_of), out, "risk_return_summary")


def publish_marts(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild both marts from one state of the raw tables and switch readers to both at once.

    Returns row count, stock count and last stock date of each mart as readers see it now.
    Read the marts with ``read_together(spark, f"{out}/marts")``.
    """
    path = f"{out or run_folder(spark, 'publish_marts')}/marts"
    # Both marts share these frames, and with them one listing of the raw files.
    bars, sectors = stock_bars(spark, root), read_table(spark, root, "sectors")
    replace_together({"stock_performance": marts.stock_performance(bars, clean_benchmarks(spark, root), sectors),
                      "risk_return_summary": marts.risk_return_summary(bars, sectors, as_of)}, path)
    now = read_together(spark, path)
    daily, summary = now["stock_performance"], now["risk_return_summary"]
    is_stock = F.col("row_type") == "stock"
    return daily.select(
        F.lit("stock_performance").alias("mart"), F.when(is_stock, F.col("ticker")).alias("ticker"),
        F.when(is_stock, F.col("date")).alias("date"),
    ).unionByName(summary.select(F.lit("risk_return_summary").alias("mart"), "ticker", F.col("last_date").alias("date"))
    ).groupBy("mart").agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("ticker").alias("stock_tickers"),
                          F.max("date").alias("last_date"))


def index_risk_return_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The risk and return summary of the market indices."""
    return index_summary_of(index_bars(spark, root), as_of)


def risk_summary_as_of(spark: SparkSession, root: str,
                       at: dt.datetime = dt.datetime(2024, 6, 28, 18, 0, tzinfo=UTC)) -> DataFrame:
    """The per-stock summary as it stood at ``at``, from the rows loaded by then."""
    loaded = raw_prices(spark, root).where(F.col("ingested_at") <= F.lit(at))
    as_of = at.astimezone(UTC).date()
    summary = marts.risk_return_summary(cleaning.deduplicated_prices(loaded),
                                        read_table(spark, root, "sectors"), as_of)
    return summary.select("ticker", "first_date", "last_date", "last_close", "cagr_pct",
                          "avg_volatility_30d", "max_drawdown_pct", "current_drawdown_pct",
                          "trading_days", "sharpe_proxy", "return_ytd_pct")


def export_stock_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily mart as an extract folder with one sub-folder per calendar year."""
    rows = stock_performance(spark, root).select(
        "ticker", "date", "row_type", "close_price", "normalized_price",
        F.year("date").alias("year"))
    back = _publish(rows, out, "stock_performance_extract", partition_by=["year"])
    return back.select("ticker", "date", "row_type", "close_price", "normalized_price",
                       F.col("year").cast("int"))


# ---------------------------------------------------------------- reports

def performance_comparison(spark: SparkSession, root: str, tickers: Sequence[str] | None = None,
                           start: dt.date = dt.date(2026, 1, 1),
                           end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Rebased series of chosen stocks and indices over a date range."""
    return reports.performance_comparison(stock_performance(spark, root), tickers, start, end)


def top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k best and k worst stock daily returns of each date."""
    return reports.top_movers(daily_returns(spark, root), k)


def return_ranking(spark: SparkSession, root: str, k: int = 10, as_of: dt.date = AS_OF) -> DataFrame:
    """Top k stocks by 1-month, 3-month and year-to-date return."""
    return reports.return_ranking(materialize(risk_return_summary(spark, root, as_of)), k)


def kpi_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row of headline figures over all stocks."""
    return reports.kpi_summary(risk_return_summary(spark, root, as_of))


def sector_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Headline figures per sector."""
    return reports.sector_summary(risk_return_summary(spark, root, as_of))


def summary_by_level(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Headline figures per industry, per sector and over all stocks."""
    return reports.summary_by_level(risk_return_summary(spark, root, as_of))


def volatility_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean 30-row volatility per stock and calendar month."""
    return reports.volatility_heatmap(rolling_metrics(spark, root))


def risk_return_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Growth against volatility for every stock, ranked by the Sharpe proxy."""
    return reports.risk_return_profile(risk_return_summary(spark, root, as_of))


def drawdown_ranking(spark: SparkSession, root: str, k: int = 10, as_of: dt.date = AS_OF) -> DataFrame:
    """The k stocks with the deepest maximum drawdown."""
    return reports.drawdown_ranking(risk_return_summary(spark, root, as_of), k)


def stock_detail(spark: SparkSession, root: str, ticker: str | None = None,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One stock's daily rows of the daily mart (the busiest stock by default)."""
    chosen = ticker if ticker is not None else reports.busiest_stock(stock_bars(spark, root))
    return reports.stock_detail(stock_performance(spark, root), chosen, start, end)


def current_risk_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Which stocks are most volatile now, and how far each sits below its 52-week high."""
    return reports.current_risk_snapshot(rolling_metrics(spark, root))


def benchmark_date_gaps(spark: SparkSession, root: str,
                        aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Stock trading dates on which a chosen index has no bar (its mart columns turn NULL)."""
    stock_days = (stock_performance(spark, root, aliases).where(F.col("row_type") == "stock")
                  .groupBy("date").agg(F.count(F.lit(1)).alias("stock_rows")))
    bench = clean_benchmarks(spark, root)
    parts = []
    for ticker, alias in aliases.items():
        days = bench.where(F.col("ticker") == ticker).select("date").distinct()
        parts.append(stock_days.join(days, "date", "left_anti")
                     .select(F.lit(alias).alias("alias"), "date", "stock_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- quality

def _test_datasets(spark: SparkSession, root: str, as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "prices": clean_prices(spark, root),
        "daily_returns": daily_returns(spark, root),
        "rolling_metrics": rolling_metrics(spark, root),
        "stock_performance": stock_performance(spark, root),
        "risk_return_summary": risk_return_summary(spark, root, as_of),
    }


def run_data_tests(spark: SparkSession, root: str, out: str | None = None,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Run the 22 declared data tests and write one result row per test."""
    results = quality.run_data_tests(_test_datasets(spark, root, as_of))
    return _publish(results, out, "data_test_results")


def data_test_failures(spark: SparkSession, root: str, out: str | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Write the rows behind each failing data test beside the test results (both tables in
    one folder) and return the failing rows."""
    folder = out or run_folder(spark, "data_tests")
    datasets = _test_datasets(spark, root, as_of)
    _publish(quality.run_data_tests(datasets), folder, "data_test_results")
    return _publish(quality.data_test_failures(datasets), folder, "data_test_failures")


def check_source_freshness(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Grade how recently each raw table was loaded."""
    tables = {name: read_optional(spark, table_path(root, name), schemas.TABLE_SCHEMAS[name])
              for name in ("raw_daily_prices", "raw_benchmark_prices")}
    return quality.check_freshness(spark, tables, now)


def mart_invariant_checks(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check the laws the two marts must keep."""
    return quality.mart_invariant_checks(stock_performance(spark, root),
                                         risk_return_summary(spark, root, as_of),
                                         stock_bars(spark, root))


# ---------------------------------------------------------------- audits

def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended per load day to each raw table, with re-appended bars."""
    return audit.load_history(raw_prices(spark, root), "raw_daily_prices").unionByName(
        audit.load_history(raw_benchmarks(spark, root), "raw_benchmark_prices"))


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stock (ticker, date) keys that occur more than once after clean-up."""
    return audit.duplicate_bar_keys(clean_prices(spark, root))


def restated_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock bars loaded more than once with different closes."""
    return audit.restated_history(clean_prices(spark, root))


def name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Stocks whose display names disagree between loads and the symbol list."""
    return audit.name_mismatches(clean_prices(spark, root), read_table(spark, root, "universe"),
                                 read_table(spark, root, "sectors"))


def stock_name_matches(spark: SparkSession, root: str, legal_forms: Sequence[str] = names.LEGAL_FORMS) -> DataFrame:
    """Stocks and sector entries of different tickers whose company names are alike."""
    stocks = read_table(spark, root, "universe").where(F.col("asset_class") == "stock")
    companies = read_table(spark, root, "sectors").select("ticker", F.col("company_name").alias("name"))
    return names.name_matches(stocks, companies, legal_forms)


def null_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts of every column of both raw tables."""
    return audit.null_counts_by_column(raw_prices(spark, root), "raw_daily_prices").unionByName(
        audit.null_counts_by_column(raw_benchmarks(spark, root), "raw_benchmark_prices"))


def symbol_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol last loaded date and its lag behind the table-wide mark."""
    return audit.symbol_marks(raw_prices(spark, root))


def freshness_by_symbol(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Freshness grade of each stock's most recent load."""
    return audit.freshness_by_symbol(raw_prices(spark, root), now)


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and loaded rows of every requested symbol."""
    return audit.universe_coverage(read_table(spark, root, "universe"), read_table(spark, root, "feed_bars"),
                                   raw_prices(spark, root), raw_benchmarks(spark, root))


def symbols_without_sector(spark: SparkSession, root: str) -> DataFrame:
    """Stocks with bars but no sector entry."""
    return audit.symbols_without_sector(stock_bars(spark, root), read_table(spark, root, "sectors"))


def missing_weekday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Days inside a stock's range on which its exchange traded but it has no bar."""
    return audit.missing_weekday_bars(stock_bars(spark, root), read_table(spark, root, "universe"))


# ---------------------------------------------------------------- feed

def stage_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every landed delivery as loader-shaped bars with exchange-local dates."""
    staged = feeds.stage_feed(read_table(spark, root, "feed_bars"), read_table(spark, root, "universe"))
    return _publish(staged, out, "staged_feed")


def validate_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write landed rows that cannot be loaded as they stand to a quarantine table."""
    flagged = feeds.validate_feed(read_table(spark, root, "feed_bars"), read_table(spark, root, "universe"))
    return _publish(flagged, out, "feed_quarantine")


def feed_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars the vendor delivered more than once with different values."""
    return feeds.feed_revisions(read_table(spark, root, "feed_bars"), read_table(spark, root, "universe"))


def approx_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing volume: delivered rows and approximate distinct symbols."""
    return feeds.approx_load_report(read_table(spark, root, "feed_bars"))


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered bars the table-wide marks have already passed without loading them."""
    staged = feeds.staged_bars(read_table(spark, root, "feed_bars"), read_table(spark, root, "universe"))
    return audit.late_bars(staged, raw_prices(spark, root), "stock").unionByName(
        audit.late_bars(staged, raw_benchmarks(spark, root), "index"))


def load_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Report the stock batch an incremental load would append, per requested symbol."""
    target = read_optional(spark, table_path(root, "raw_daily_prices"), schemas.RAW_DAILY_PRICES)
    start, end = ingest.load_window(ingest.high_water_mark(target), as_of)
    universe = read_table(spark, root, "universe")
    batch = (ingest.select_batch(read_table(spark, root, "feed_bars"), universe, "stock", start, end, load_time)
             if start < end else ingest.empty_batch(spark, "stock"))
    return feeds_load_report(batch, universe)


def feeds_load_report(batch: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows per requested stock in a batch, with batch totals repeated on every row."""
    per = batch.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    batch_rows = per.select(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()
    batch_tickers = per.select(F.count("ticker")).scalar()
    rows = (universe.where(F.col("asset_class") == "stock").select("ticker")
            .join(per, "ticker", "left"))
    bar_rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return rows.select("ticker", bar_rows.alias("bar_rows"), (bar_rows > 0).alias("has_data"),
                       batch_rows.cast("bigint").alias("batch_rows"),
                       batch_tickers.cast("bigint").alias("batch_tickers"))


def first_load_prices(spark: SparkSession, root: str, out: str | None = None,
                      as_of: dt.date = AS_OF, load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Create an empty-start stock table and load the first 730 days of delivered history."""
    target = f"{out or run_folder(spark, 'first_load')}/raw_daily_prices"
    return ingest.incremental_load(spark, read_table(spark, root, "feed_bars"),
                                   read_table(spark, root, "universe"), target, as_of, load_time, "stock")


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, root: str, out: str | None, name: str, returns: bool, metrics: bool):
    from riskbars.streaming.bars import BarStreamTargets, run_bar_stream

    folder = out or run_folder(spark, name)
    targets = BarStreamTargets(prices=f"{folder}/prices",
                               returns=f"{folder}/daily_returns" if returns else None,
                               metrics=f"{folder}/rolling_metrics" if metrics else None)
    query = run_bar_stream(spark, table_path(root, "feed_bars"), read_table(spark, root, "universe"),
                           targets, checkpoint=f"{folder}/_checkpoint")
    query.awaitTermination()
    return targets


def stream_feed_to_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream every landed delivery into a stock price table, latest delivery winning."""
    from riskbars.streaming.bars import read_month_table

    targets = _stream(spark, root, out, "stream_prices", returns=False, metrics=False)
    return read_month_table(spark, targets.prices, schemas.RAW_DAILY_PRICES)


def stream_daily_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep daily returns current as deliveries stream in; returns the final table."""
    from riskbars.streaming.bars import read_month_table

    targets = _stream(spark, root, out, "stream_returns", returns=True, metrics=False)
    return read_month_table(spark, targets.returns, daily_returns(spark, root).schema)


def stream_rolling_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep rolling metrics current as deliveries stream in; returns the final table."""
    from riskbars.streaming.bars import read_month_table

    targets = _stream(spark, root, out, "stream_metrics", returns=False, metrics=True)
    return read_month_table(spark, targets.metrics, rolling_metrics(spark, root).schema)


def stream_stale_symbols(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alerts for symbols whose deliveries stop, kept current as deliveries stream in; returns the final alerts."""
    from riskbars.streaming.silence import run_silence_stream

    folder = out or run_folder(spark, "stream_silence")
    run_silence_stream(spark, table_path(root, "feed_bars"), f"{folder}/silence", f"{folder}/_checkpoint").awaitTermination()
    return read_together(spark, f"{folder}/silence")["alerts"]


def beta_to_index(spark: SparkSession, root: str, index_ticker: str = "^ALPX", window: int = 60) -> DataFrame:
    """Rolling beta and correlation of each stock's log returns against the main index's."""
    from riskbars.operators.beta import rolling_beta

    return rolling_beta(stock_bars(spark, root), index_bars(spark, root), index_ticker, window)


INDEX_ROLLING_COLUMNS = [
    "date", "ticker", "index_name", "close_price", "daily_return_pct", "log_return_pct",
    "volatility_30d", "volatility_60d", "volatility_90d", "sma_30d", "sma_90d", "high_52w",
    "drawdown_from_52w_high_pct",
]


def index_rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rolling volatility, averages, 52-week high and drawdown of each market index, by the
    same rules as for stocks (each index's first bar never enters a window)."""
    return with_rolling(with_returns(index_bars(spark, root))).select(*INDEX_ROLLING_COLUMNS)


def sector_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted mean daily return per sector and trading date over the daily mart's stock
    rows (exact mean, 4 places); unknown tickers form the NULL sector."""
    from riskbars.functions import decimal_type, exact_mean

    rows = stock_performance(spark, root).where(
        (F.col("row_type") == "stock") & F.col("daily_return_pct").isNotNull())
    return (rows.groupBy("sector", "date")
            .agg(F.count(F.lit(1)).alias("stocks"),
                 exact_mean("daily_return_pct", 4).cast(decimal_type(4)).alias("mean_daily_return_pct")))


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's drawdown episodes between trailing 52-week highs, with trough and depth."""
    return reports.drawdown_episodes(rolling_metrics(spark, root))


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly candles per stock."""
    return periods.period_bars(stock_bars(spark, root))


def unusual_activity(spark: SparkSession, root: str, window: int = 30, multiple: float = 2) -> DataFrame:
    """Days on which a stock's volume and price range were both far above their usual level."""
    return periods.unusual_activity(stock_bars(spark, root), window, multiple)


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """How much each stock loses on its bad days, at 95% and 99%."""
    return risk.value_at_risk(daily_returns(spark, root))


def relative_performance(spark: SparkSession, root: str, index_ticker: str = "^ALPX") -> DataFrame:
    """Each stock's level against the main index's, both 100 on the same date."""
    return risk.relative_performance(stock_bars(spark, root), index_bars(spark, root), index_ticker)


def sector_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely each two sectors' daily returns move together."""
    daily = risk.sector_returns(daily_returns(spark, root), read_table(spark, root, "sectors"))
    return risk.sector_correlations(materialize(daily))


def backtest_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """What following the golden and death crosses would have earned on each stock."""
    return signals.backtest_crossovers(with_rolling(with_returns(stock_bars(spark, root))))


def activity_changes(spark: SparkSession, root: str, window: int = 90, slack: float = 0.5, limit: float = 5) -> DataFrame:
    """When trading in a stock rose or fell for a while, even if no single day stood out."""
    return periods.activity_changes(stock_bars(spark, root), window, slack, limit)


def weighted_volatility(spark: SparkSession, root: str, decay: float = 0.94) -> DataFrame:
    """Volatility per stock and day that weighs recent days most."""
    return outlook.weighted_volatility(daily_returns(spark, root), decay)


def holding_period_returns(spark: SparkSession, root: str, horizons: Mapping[str, int] = outlook.HORIZONS) -> DataFrame:
    """What buying a stock on any day and holding it for a while would have returned."""
    return outlook.holding_period_returns(stock_bars(spark, root), horizons)


def stored_return_quantiles(spark: SparkSession, root: str, from_month: str = "2024-01", to_month: str = "2026-12",
                            out: str | None = None) -> DataFrame:
    """Usual, good and bad daily returns per stock over a range of months, from stored monthly summaries."""
    stored = _publish(outlook.monthly_return_sketches(daily_returns(spark, root)), out, "monthly_return_sketches")
    return outlook.return_quantiles(stored, from_month, to_month)


def efficient_stocks(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The stocks that no other stock beats in growth, volatility and drawdown at once."""
    return outlook.efficient_stocks(risk_return_summary(spark, root, as_of))


def market_falls(spark: SparkSession, root: str, index_ticker: str = "^ALPX", min_fall_pct: float = 10) -> DataFrame:
    """How each stock held up while the main index fell by a tenth or more."""
    return risk.market_falls(stock_bars(spark, root), materialize(risk.index_falls(index_bars(spark, root), index_ticker, min_fall_pct)))


def stock_groups(spark: SparkSession, root: str, min_correlation: float = 0.7, min_days: int = 252) -> DataFrame:
    """Which stocks move together, so that holding several of them spreads no risk."""
    return groups.stock_groups(daily_returns(spark, root), min_correlation, min_days)


def mart_changes(spark: SparkSession, root: str, moments: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Figures of the daily mart that later loads changed, between its editions of ``moments`` (by default the
    evenings of 30 June, 2019 to 2026), each holding what is built from the rows loaded by then."""
    chosen = sorted(set(moments if moments is not None else [dt.datetime(y, 6, 30, 18, tzinfo=UTC) for y in range(2019, 2027)]))
    folder, sectors = run_folder(spark, "mart_editions"), read_table(spark, root, "sectors")
    loads = write_out(history.loads_by_edition(clean_prices(spark, root), chosen))
    staged = write_out(clean_benchmarks(spark, root))
    indices = [staged.where(F.col("ingested_at") <= F.lit(moment)) for moment in chosen]

    # Index levels are the same for all stocks, so they are compared once a date.  Each edition's are written by
    # themselves: their bases are nested subqueries, and those of many editions at once would block each other.
    for k, known in enumerate(indices):
        marts.index_levels(known).write.parquet(f"{folder}/levels/edition={k}")
    levels = spark.read.parquet(f"{folder}/levels")
    days = staged.select("date").distinct().crossJoin(spark.range(len(chosen)).select(F.col("id").cast("int").alias("edition")))
    level_changes = write_out(history.changed_columns(days.join(levels, ["edition", "date"], "left"), by=["date"]))

    # A stock's own figures are rebuilt and compared where an edition revised its bars.
    revised = write_out(history.revised_series(loads))
    rebuilt = {k for edition, in revised.select("edition").distinct().collect() for k in (edition - 1, edition)}
    for k in sorted(rebuilt or {0}):
        tickers = revised.where(F.col("edition").isin(k, k + 1)).select(F.col("ticker").alias("revised"))
        bars = loads.where(F.col("edition") <= k).join(tickers, F.col("ticker").eqNullSafe(F.col("revised")), "left_semi")
        marts.stock_rows(cleaning.dedupe_bars(bars), indices[k], sectors).write.parquet(f"{folder}/marts/edition={k}")
    own_changes = history.changed_columns(spark.read.parquet(f"{folder}/marts"), ignored=["row_type", *[c for c in levels.columns if c != "date"]])

    changes = history.changed_figures(own_changes.union(history.rows_with_changed_levels(loads, level_changes)))
    times = F.array(*[F.lit(m) for m in chosen]).cast("array<timestamp>")
    return changes.withColumn("edition", F.get(times, F.col("edition")))
