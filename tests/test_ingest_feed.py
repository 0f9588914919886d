"""Feed staging and the incremental load on a small made-up feed: first load,
increment, rerun, empty batch, late bars, interrupted load, merge and backfill."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators import audit, feed as feeds, ingest
from riskbars.sources import append_table, read_optional
from tests.conftest import UTC

D = dt.date
ZURICH = ZoneInfo("Europe/Zurich")


def zurich_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), ZURICH).astimezone(UTC)


def fetched(day: dt.date, hour: int = 17) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), UTC)


@pytest.fixture(scope="module")
def universe(spark):
    return spark.createDataFrame([
        ("AAA.SW", "Alpha AG", "stock", "Europe/Zurich"),
        ("BBB.SW", "Beta AG", "stock", "Europe/Zurich"),
        ("NEW.SW", "Newcomer AG", "stock", "Europe/Zurich"),
        ("^IDX", "Index One", "index", "Europe/Zurich"),
    ], schemas.UNIVERSE)


def bar(day, ticker, close, fetch_id, fetched_at, **kw):
    ts = kw.get("ts", zurich_midnight(day))
    return (ts, close, close, close, close, 100, 0.0, 0.0, ticker, fetch_id, fetched_at)


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for i, day in enumerate([D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)]):
        rows.append(bar(day, "AAA.SW", 10.0 + i, 1, fetched(D(2024, 1, 4))))
        rows.append(bar(day, "^IDX", 100.0 + i, 2, fetched(D(2024, 1, 4))))
    rows.append(rows[0])                                                         # same delivery landed twice
    rows.append(bar(D(2024, 1, 2), "AAA.SW", 9.0, 3, fetched(D(2024, 1, 5))))     # restated re-fetch
    rows.append(bar(D(2024, 1, 3), "BBB.SW", 20.0, 4, fetched(D(2024, 1, 9))))    # late bar
    rows.append(bar(D(2023, 6, 1), "NEW.SW", 5.0, 5, fetched(D(2024, 1, 9))))     # late joiner's history
    rows.append(bar(D(2024, 1, 4), "ZZZ.SW", 1.0, 6, fetched(D(2024, 1, 4))))     # not requested
    rows.append(bar(D(2024, 1, 4), "AAA.SW", 11.0, 7, fetched(D(2024, 1, 4)),
                    ts=zurich_midnight(D(2024, 1, 4)) + dt.timedelta(hours=3)))   # not local midnight
    return spark.createDataFrame(rows, schemas.FEED_BARS)


def test_stage_feed_picks_latest_delivery(feed, universe):
    staged = {(r.ticker, r.date): r for r in feeds.stage_feed(feed, universe).collect()}
    first = staged[("AAA.SW", D(2024, 1, 2))]
    assert (first.close, first.deliveries, first.fetched_at.day) == (9.0, 3, 5)
    assert ("ZZZ.SW", D(2024, 1, 4)) not in staged
    assert staged[("AAA.SW", D(2024, 1, 4))].deliveries == 2


def test_validate_feed_rules(feed, universe):
    got = sorted((r.ticker, r.rule) for r in feeds.validate_feed(feed, universe).collect())
    assert got == [("AAA.SW", "not_local_midnight"), ("ZZZ.SW", "unknown_ticker")]


def test_feed_revisions(feed, universe):
    rev = feeds.feed_revisions(feed, universe).collect()
    assert sorted((r.ticker, r.date, r.deliveries, r.versions) for r in rev) == [
        ("AAA.SW", D(2024, 1, 2), 3, 2), ("AAA.SW", D(2024, 1, 4), 2, 2)]


def test_approx_load_report_counts_rows(feed):
    got = {r.landing_date: (r.row_count, r.approx_tickers) for r in feeds.approx_load_report(feed).collect()}
    assert got[D(2024, 1, 4)] == (9, 3)


def test_first_load_increment_rerun(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    assert ingest.load_window(None, D(2024, 1, 4)) == (D(2022, 1, 4), D(2024, 1, 5))
    first = ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 3), fetched(D(2024, 1, 3), 18))
    assert sorted((r.ticker, r.date) for r in first.collect()) == [
        ("AAA.SW", D(2024, 1, 2)), ("AAA.SW", D(2024, 1, 3)), ("BBB.SW", D(2024, 1, 3)), ("NEW.SW", D(2023, 6, 1))]
    assert ingest.load_window(D(2024, 1, 2), D(2024, 1, 4)) == (D(2024, 1, 3), D(2024, 1, 5))
    second = ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 4), fetched(D(2024, 1, 4), 18))
    assert [(r.ticker, r.date) for r in second.collect()] == [("AAA.SW", D(2024, 1, 4))]
    again = ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 4), fetched(D(2024, 1, 4), 18))
    assert again.count() == 0
    assert spark.read.parquet(target).count() == 5
    assert ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 2), fetched(D(2024, 1, 2))).count() == 0


def landed(feed, by: dt.datetime):
    """The deliveries that had landed by ``by``."""
    return feed.where(F.col("fetched_at") <= F.lit(by))


def test_late_bar_is_reported_not_loaded(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    for day in (D(2024, 1, 2), D(2024, 1, 4)):
        stamp = fetched(day, 18)
        ingest.incremental_load(spark, landed(feed, stamp), universe, target, day, stamp)
    loaded = spark.read.schema(schemas.RAW_DAILY_PRICES).parquet(target)
    assert ("BBB.SW", D(2024, 1, 3)) not in {(r.ticker, r.date) for r in loaded.collect()}
    late = audit.late_bars(feeds.staged_bars(feed, universe), loaded, "stock").collect()
    assert [(r.ticker, r.date, r.lag_days) for r in late if r.ticker == "BBB.SW"] == [("BBB.SW", D(2024, 1, 3), 6)]
    stamp = fetched(D(2024, 1, 9), 18)
    assert ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 9), stamp).where(
        F.col("ticker") == "BBB.SW").count() == 0


def test_index_load(spark, feed, universe, scratch):
    target = f"{scratch}/raw_benchmark_prices"
    batch = ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 4), fetched(D(2024, 1, 4), 18), "index")
    assert batch.columns == schemas.RAW_BENCHMARK_PRICES.fieldNames()
    assert sorted(r.close for r in batch.collect()) == [100.0, 101.0, 102.0]


def test_resume_after_partial_doubled_write(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    earlier = fetched(D(2024, 1, 2), 18)
    ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 2), earlier)
    stamp = fetched(D(2024, 1, 4), 18)
    batch = ingest.select_batch(feed, universe, "stock", D(2024, 1, 3), D(2024, 1, 5), stamp)
    partial = batch.where(F.col("ticker") == "AAA.SW")
    append_table(partial.unionAll(partial), target, schemas.RAW_DAILY_PRICES)
    before = spark.read.parquet(target).where(F.col("ingested_at") == F.lit(earlier)).collect()
    resumed = ingest.resume_incremental_load(spark, feed, universe, target, D(2024, 1, 4), stamp)
    expected = sorted((r.ticker, r.date) for r in batch.collect())
    assert sorted((r.ticker, r.date) for r in resumed.collect()) == expected
    table = read_optional(spark, target, schemas.RAW_DAILY_PRICES)
    assert sorted(table.where(F.col("ingested_at") == F.lit(earlier)).collect()) == sorted(before)
    rows_after = table.count()
    assert rows_after == len(before) + len(expected)
    again = ingest.resume_incremental_load(spark, feed, universe, target, D(2024, 1, 4), stamp)
    assert again.count() == len(expected) and read_optional(spark, target, schemas.RAW_DAILY_PRICES).count() == rows_after


def test_upsert_replaces_keys_and_keeps_others(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    old = fetched(D(2023, 1, 1))
    append_table(spark.createDataFrame([
        (D(2024, 1, 2), " aaa.sw", "Alpha", 1.0, 1.0, 1.0, 1.0, 1, old),
        (D(2024, 1, 2), "AAA.SW", "Alpha", 1.0, 1.0, 1.0, 1.0, 1, old),
        (D(2020, 1, 2), "old.sw ", "Old", 2.0, 2.0, 2.0, 2.0, 1, old),
        (D(2020, 1, 2), "old.sw ", "Old", 2.0, 2.0, 2.0, 2.0, 1, old),
    ], schemas.RAW_DAILY_PRICES), target, schemas.RAW_DAILY_PRICES)
    stamp = fetched(D(2024, 1, 9), 18)
    merged = ingest.upsert_feed(spark, feed, universe, target, stamp).collect()
    keys = [(r.ticker, r.date) for r in merged]
    assert keys.count(("AAA.SW", D(2024, 1, 2))) == 1
    assert keys.count(("old.sw ", D(2020, 1, 2))) == 2
    replaced = [r for r in merged if r.ticker == "AAA.SW" and r.date == D(2024, 1, 2)][0]
    assert (replaced.close, replaced.ingested_at.day) == (9.0, 9)
    rerun = ingest.upsert_feed(spark, feed, universe, target, stamp)
    assert sorted(rerun.collect()) == sorted(merged)


def test_backfill_new_symbols(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    ingest.incremental_load(spark, feed.where(F.col("ticker") != "NEW.SW"), universe, target,
                            D(2024, 1, 4), fetched(D(2024, 1, 4), 18))
    stamp = fetched(D(2024, 1, 9), 18)
    got = ingest.backfill_new_symbols(spark, feed, universe, target, stamp).collect()
    assert [(r.ticker, r.date, r.company_name) for r in got] == [("NEW.SW", D(2023, 6, 1), "Newcomer AG")]
    assert ingest.backfill_new_symbols(spark, feed, universe, target, stamp).count() == 0


def test_stage_feed_matches_brute_force_on_random_deliveries(spark):
    import random

    rng = random.Random(21)
    zones = {"T1": "Europe/Zurich", "T2": "America/New_York", "T3": "Asia/Tokyo"}
    universe = spark.createDataFrame([(t, f"Name {t}", "stock", z) for t, z in zones.items()], schemas.UNIVERSE)
    rows = []
    for _ in range(600):
        ticker = rng.choice(list(zones) + ["UNKNOWN"])
        day = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        zone = ZoneInfo(zones.get(ticker, "UTC"))
        ts = dt.datetime.combine(day, dt.time(), zone).astimezone(UTC)
        fetch = rng.randint(1, 40)
        # rows equal in Date and fetch_id are copies, as landed deliveries are
        landed = dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(hours=fetch % 6)
        pick = random.Random(hash((fetch, day.toordinal())))
        close = pick.choice([None, float("nan"), round(pick.uniform(1, 100), 3)])
        rows.append((ts, close, close, close, close, fetch % 10, 0.0, 0.0, ticker, fetch, landed))
    hot = rows[0]
    rows += [hot] * 2000                            # one bar delivered many times over
    feed = spark.createDataFrame(rows, schemas.FEED_BARS)
    got = {(r.ticker, r.date): (r.fetched_at, r.deliveries, r.close) for r in feeds.stage_feed(feed, universe).collect()}

    groups = {}
    for r in rows:
        if r[8] not in zones:
            continue
        local = r[0].astimezone(ZoneInfo(zones[r[8]])).date()
        groups.setdefault((r[8], local), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        best = max(members, key=lambda r: (r[10], r[9]))
        fetched_at, deliveries, close = got[key]
        assert deliveries == len(members)
        assert fetched_at.replace(tzinfo=UTC) == best[10]
        assert (close is None and best[4] is None) or (close != close and best[4] != best[4]) or close == best[4]


def test_resume_without_leftovers_appends_the_batch(spark, feed, universe, scratch):
    target = f"{scratch}/raw_daily_prices"
    ingest.incremental_load(spark, feed, universe, target, D(2024, 1, 2), fetched(D(2024, 1, 2), 18))
    before = spark.read.parquet(target).count()
    stamp = fetched(D(2024, 1, 4), 18)
    resumed = ingest.resume_incremental_load(spark, feed, universe, target, D(2024, 1, 4), stamp)
    plain = ingest.select_batch(feed, universe, "stock", D(2024, 1, 3), D(2024, 1, 5), stamp)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, plain.collect()))
    assert spark.read.parquet(target).count() == before + plain.count()
