"""Bars known at past moments, compacted files, names that are alike, restated index bases and merged tables."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators import cleaning, history, ingest, layout, names
from riskbars.plans import jobs, marts
from riskbars.plans.refresh import daily_refresh
from riskbars.sources import append_table, read_table, table_path
from riskbars.sources.versions import current_parts, read_together
from tests.conftest import UTC, index_rows, load_time, sectors_rows, stock_rows

D = dt.date


def test_known_bars_equal_deduplicating_the_rows_loaded_by_then(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "raw_daily_prices")
    loads = [r[0].replace(tzinfo=UTC) for r in raw.select(F.date_trunc("month", "ingested_at")).distinct().collect()]
    moments = [dt.datetime(2015, 1, 1, tzinfo=UTC), *loads[::12], *loads[:1], dt.datetime(2030, 1, 1, tzinfo=UTC)]
    found = history.known_at(history.bar_versions(cleaning.clean_prices(raw)), moments)
    rows = {}
    for r in found.collect():
        rows.setdefault(r.known_at, []).append(tuple(r)[1:])
    for moment in set(moments):
        expected = cleaning.deduplicated_prices(raw.filter(F.col("ingested_at") <= F.lit(moment)))
        expected = sorted(map(str, map(tuple, expected.select(*found.columns[1:]).collect())))
        assert sorted(map(str, rows.get(moment.replace(tzinfo=None), []))) == expected


def test_compaction_keeps_rows_and_lets_scans_skip_files(spark, scratch):
    path, rng = f"{scratch}/prices", np.random.default_rng(1)
    rows = [(D(2024, 1, 1) + dt.timedelta(int(i) % 90), f"{t}{i % 40:02d} ", float(i + 1)) for i, t in enumerate(rng.choice(["AB", "ab"], 3600))]
    raw = stock_rows(spark, [*rows, *rows[:50], (D(2024, 1, 1), "AB00", float("nan"))])
    raw.repartition(30).write.parquet(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = layout.compact(spark, path, schemas.RAW_DAILY_PRICES)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    same = [F.col(c).cast("string") for c in raw.columns]
    assert table.select(same).exceptAll(raw.select(same)).isEmpty() and table.count() == raw.count()
    assert 2 <= len(table.inputFiles()) <= 4
    one_stock = table.filter(F.upper(F.trim("ticker")) == "AB07").select(F.input_file_name()).distinct()
    assert one_stock.count() <= 2
    before = current_parts(spark, path)
    assert sorted(layout.compact(spark, path, schemas.RAW_DAILY_PRICES).inputFiles()) == sorted(table.inputFiles())
    assert current_parts(spark, path) == before
    append_table(stock_rows(spark, [(D(2024, 6, 1), "AA00", 5.0)]), path, schemas.RAW_DAILY_PRICES)
    again = layout.compact(spark, path, schemas.RAW_DAILY_PRICES)
    assert again.count() == raw.count() + 1 and current_parts(spark, path) != before


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_matches_equal_comparing_all_pairs(spark):
    # Made-up company names with typing errors.
    rng, words = np.random.default_rng(2), ["Zürich", "Alpen", "Bahn", "Énergie", "Nord", "holding", "Werke", "a"]
    plain = [" ".join(rng.choice(words, rng.integers(1, 6))) for _ in range(70)]
    ours = [(f"A{i}", n + rng.choice(["", " AG", " SE", " k.k."])) for i, n in enumerate(plain)]
    theirs = [(f"{'A' if i % 2 else 'B'}{i}", n[:5] + rng.choice(["", "x", "yz"]) + n[5 + i % 3:]) for i, n in enumerate(plain)]
    ours, theirs = ours + [("N1", None), ("N2", " AG ")], theirs + [("N3", None), ("N4", ""), ("N5", "ag")]
    found = names.name_matches(*(spark.createDataFrame(x, "ticker string, name string") for x in (ours, theirs))).collect()
    expected, listed = set(), {t for t, _ in theirs}
    for t, n in ours:
        for u, m in theirs:
            a, b = names.prepare_name(n), names.prepare_name(m)
            if t != u and a and b and edits(a, b) * 10 <= max(len(a), len(b)):
                expected.add((t, u, n, m, edits(a, b), t in listed))
    assert len(found) == len(expected) > 30 and {tuple(r) for r in found} == expected
    assert names.prepare_name(" É  Nord  AG") == "e nord" and names.prepare_name("ag") == ""


def test_index_levels_are_rebased_to_the_least_close_of_the_base_date(spark):
    """The base date was loaded twice, with 100 and then with 200."""
    days = [D(2024, 1, 2), D(2024, 1, 3)]
    staged = cleaning.clean_benchmarks(index_rows(spark, [
        (days[0], "^ALPX", 100.0),
        (days[0], "^ALPX", "Index ^ALPX", 200.0, 200.0, 200.0, 200.0, 0, load_time(days[1], 20)), (days[1], "^ALPX", 300.0)]))
    bars = cleaning.deduplicated_prices(stock_rows(spark, [(d, "AAA", 10.0) for d in days]))
    mart = marts.stock_performance(bars, staged, sectors_rows(spark, ["AAA"])).filter("row_type = 'stock'").first()
    assert (mart.main_index_close, mart.main_index_normalized) == (Decimal(300), Decimal(300))


def test_refresh_after_a_merge_equals_a_rebuild(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for name in ("raw_daily_prices", "raw_benchmark_prices", "sectors", "universe"):
        read_table(spark, root, name).write.parquet(table_path(scratch, name))
    feed, universe = read_table(spark, root, "feed_bars"), read_table(spark, root, "universe")
    merged = ingest.upsert_feed(spark, feed, universe, table_path(scratch, "raw_daily_prices"), jobs.LOAD_TIME)
    daily_refresh(spark, root, scratch, f"{scratch}/out", jobs.AS_OF, jobs.LOAD_TIME, jobs.NOW)
    published = read_together(spark, f"{scratch}/out/marts")
    assert published["risk_return_summary"].agg(F.max("last_date")).first()[0] == merged.agg(F.max("date")).first()[0]
    for name, rebuilt in (("stock_performance", jobs.stock_performance(spark, scratch)),
                          ("risk_return_summary", jobs.risk_return_summary(spark, scratch))):
        assert rebuilt.count() == published[name].count() and rebuilt.exceptAll(published[name]).isEmpty()


def test_sectors_are_published_from_csv(spark, scratch):
    with open(f"{scratch}/hand.csv", "w") as f:
        f.write('ticker,company_name,sector,industry,country,currency\nAAA," Alpha ""A"", Ltd\nZug",Tech,,CH,CHF\nBBB,Beta,,"",CH,CHF\n')
    rows = jobs.load_sectors_seed(spark, "", out=scratch, csv=f"{scratch}/hand.csv").orderBy("ticker").collect()
    assert [tuple(r) for r in rows] == [("AAA", ' Alpha "A", Ltd\nZug', "Tech", None, "CH", "CHF"), ("BBB", "Beta", None, None, "CH", "CHF")]
