"""The streaming load and metrics equal a batch rebuild over everything landed, through
late, restated and withdrawn bars and across restarts."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators.cleaning import clean_prices
from riskbars.operators.feed import stage_feed
from riskbars.operators.returns import DAILY_RETURN_COLUMNS, daily_returns
from riskbars.operators.rolling import ROLLING_COLUMNS, rolling_metrics
from riskbars.sources.versions import current_parts
from riskbars.streaming.bars import BarStreamTargets, read_month_table, run_bar_stream
from tests.conftest import UTC, weekdays

UNIVERSE = [("AAA", "Alpha", "stock", "UTC"), ("BBB", "Beta", "stock", "UTC"), ("^IX", "Index", "index", "UTC")]


def deliveries(days, ticker, seed, fetch_id, landed, scale=1.0):
    rng = random.Random(seed)
    price, rows = 100.0, []
    for day in days:
        price *= math.exp(rng.gauss(0, 0.02))
        p = round(price * scale, 6)
        rows.append((dt.datetime.combine(day, dt.time(), UTC), p, p * 1.01, p * 0.99, p, 1000,
                     0.0, 0.0, ticker, fetch_id, landed))
    return rows


def expected(spark, landed_feed, universe):
    staged = stage_feed(landed_feed, universe).where(F.col("asset_class") == "stock")
    prices = staged.select("date", "ticker", F.col("name").alias("company_name"), "open", "high", "low",
                           "close", "volume", F.col("fetched_at").alias("ingested_at"))
    bars = clean_prices(prices)
    return prices, daily_returns(bars), rolling_metrics(bars)


def same(a, b, cols):
    """True when both hold the same rows; otherwise the rows only one side holds."""
    got, want = a.select(*cols), b.select(*cols)
    extra, missing = got.exceptAll(want).collect(), want.exceptAll(got).collect()
    return True if not extra and not missing else (extra[:3], missing[:3], len(extra), len(missing))


def test_stream_matches_batch_through_revisions_and_restarts(spark, scratch):
    universe = spark.createDataFrame(UNIVERSE, schemas.UNIVERSE)
    days = weekdays(dt.date(2023, 1, 2), 320)
    t1 = dt.datetime(2024, 3, 1, 17, tzinfo=UTC)
    t2 = dt.datetime(2024, 3, 4, 17, tzinfo=UTC)
    first = (deliveries(days[:300], "AAA", 1, 1, t1) + deliveries(days[:120], "BBB", 2, 2, t1)
             + deliveries(days[:300], "^IX", 3, 3, t1))
    later = (deliveries(days[40:60], "AAA", 1, 4, t2, scale=0.5)          # restated history
             + deliveries(days[300:], "AAA", 5, 5, t2)                     # new days
             + deliveries(days[120:125], "BBB", 6, 6, t2))                 # late bars
    nan = float("nan")
    withdrawn = [(dt.datetime.combine(days[10], dt.time(), UTC), nan, nan, nan, nan, 0, 0.0, 0.0, "BBB", 7, t2)]
    landing = f"{scratch}/landing"
    spark.createDataFrame(first, schemas.FEED_BARS).coalesce(1).write.parquet(f"{landing}/part=1")
    targets = BarStreamTargets(prices=f"{scratch}/prices", returns=f"{scratch}/returns", metrics=f"{scratch}/metrics")
    checkpoint = f"{scratch}/checkpoint"

    def run_and_check(landed_rows):
        run_bar_stream(spark, f"{landing}/", universe, targets, checkpoint, max_files_per_trigger=1).awaitTermination()
        prices, returns, metrics = expected(spark, spark.createDataFrame(landed_rows, schemas.FEED_BARS), universe)
        assert same(read_month_table(spark, targets.prices, schemas.RAW_DAILY_PRICES), prices,
                    schemas.RAW_DAILY_PRICES.fieldNames()) is True
        assert same(read_month_table(spark, targets.returns, returns.schema), returns, DAILY_RETURN_COLUMNS) is True
        assert same(read_month_table(spark, targets.metrics, metrics.schema), metrics, ROLLING_COLUMNS) is True

    run_and_check(first)
    spark.createDataFrame(later, schemas.FEED_BARS).coalesce(1).write.parquet(f"{landing}/part=2")
    spark.createDataFrame(withdrawn, schemas.FEED_BARS).coalesce(1).write.parquet(f"{landing}/part=3")
    run_and_check(first + later + withdrawn)
    run_and_check(first + later + withdrawn)


def test_stream_recovers_from_a_batch_that_failed_half_applied(spark, scratch, monkeypatch):
    import riskbars.streaming.bars as bars_module

    universe = spark.createDataFrame(UNIVERSE, schemas.UNIVERSE)
    days = weekdays(dt.date(2023, 1, 2), 200)
    t1 = dt.datetime(2024, 3, 1, 17, tzinfo=UTC)
    rows = deliveries(days, "AAA", 8, 1, t1) + deliveries(days[:150], "BBB", 9, 2, t1)
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, schemas.FEED_BARS).coalesce(1).write.parquet(f"{landing}/part=1")
    targets = BarStreamTargets(prices=f"{scratch}/prices", returns=f"{scratch}/returns", metrics=f"{scratch}/metrics")
    checkpoint = f"{scratch}/checkpoint"

    original = bars_module.upsert_from_dates

    def fail_after_prices(*args, **kwargs):
        raise RuntimeError("stopped while applying the batch")

    monkeypatch.setattr(bars_module, "upsert_from_dates", fail_after_prices)
    query = run_bar_stream(spark, f"{landing}/", universe, targets, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    monkeypatch.setattr(bars_module, "upsert_from_dates", original)
    run_bar_stream(spark, f"{landing}/", universe, targets, checkpoint).awaitTermination()

    prices, returns, metrics = expected(spark, spark.createDataFrame(rows, schemas.FEED_BARS), universe)
    assert same(read_month_table(spark, targets.prices, schemas.RAW_DAILY_PRICES), prices,
                schemas.RAW_DAILY_PRICES.fieldNames()) is True
    assert same(read_month_table(spark, targets.returns, returns.schema), returns, DAILY_RETURN_COLUMNS) is True
    assert same(read_month_table(spark, targets.metrics, metrics.schema), metrics, ROLLING_COLUMNS) is True


def test_a_late_bar_rewrites_its_month_and_an_emptied_month_disappears(spark, scratch):
    universe = spark.createDataFrame(UNIVERSE, schemas.UNIVERSE)
    days = weekdays(dt.date(2023, 1, 30), 60)
    landing, targets = f"{scratch}/landing", BarStreamTargets(f"{scratch}/prices", returns=f"{scratch}/returns")

    def land(part, rows):
        spark.createDataFrame(rows, schemas.FEED_BARS).coalesce(1).write.parquet(f"{landing}/part={part}")
        run_bar_stream(spark, f"{landing}/", universe, targets, f"{scratch}/checkpoint").awaitTermination()
        return current_parts(spark, targets.prices), current_parts(spark, targets.returns)

    t = [dt.datetime(2024, 3, d, 17, tzinfo=UTC) for d in (1, 4, 5)]
    prices, returns = land(1, deliveries(days, "AAA", 1, 1, t[0]))
    assert {"2023-01", "2023-04"} <= set(returns)
    later, _ = land(2, deliveries(days[5:6], "AAA", 2, 2, t[1]))
    assert [m for m in prices if prices[m] != later[m]] == ["2023-02"]
    nan = float("nan")
    gone = [d for d in days if d.month == 1]
    _, left = land(3, [(dt.datetime.combine(d, dt.time(), UTC), nan, nan, nan, nan, 0, 0.0, 0.0, "AAA", 3, t[2]) for d in gone])
    assert set(returns) - set(left) == {"2023-01"}
