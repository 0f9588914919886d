"""Staging filters, quarantine, deduplication, data tests, freshness and audits on
small tables that include every kind of fault the raw data can carry."""

import datetime as dt
from decimal import Decimal

from riskbars.operators import audit, cleaning, quality
from riskbars.operators.returns import daily_returns
from riskbars.operators.rolling import rolling_metrics
from riskbars.operators.summary import risk_return_summary
from riskbars.plans.marts import stock_performance
from tests.conftest import UTC, index_rows, load_time, sectors_rows, stock_rows

D = dt.date
NAN, INF = float("nan"), float("inf")


def faulty_stock_rows(spark):
    t1, t2 = load_time(D(2024, 1, 5)), load_time(D(2024, 1, 8))
    return stock_rows(spark, [
        (D(2024, 1, 2), " aaa\t", " Alpha AG ", 10.0, 11.0, 9.0, 10.5, 100, t1),
        (D(2024, 1, 3), "AAA", "Alpha AG", 10.5, 11.0, 9.0, 11.0, 100, t1),
        (D(2024, 1, 3), "AAA", "Alpha AG", 10.5, 11.0, 9.0, 12.0, 100, t2),   # later restatement wins
        (D(2024, 1, 4), "AAA", "Alpha AG", 11.0, 10.0, 12.0, 11.5, None, t1),  # high below low, NULL volume
        (D(2024, 1, 5), "AAA", "Alpha AG", 11.0, 12.0, -1.0, 11.2, 100, t1),   # negative low
        (D(2024, 1, 8), "AAA", "Alpha AG", NAN, 12.0, 10.0, 11.0, 100, t1),    # NaN price
        (D(2024, 1, 9), "AAA", "Alpha AG", 11.0, INF, 10.0, 11.0, 100, t1),    # infinite price
        (D(2024, 1, 10), "AAA", "Alpha AG", 0.0, 12.0, 10.0, 11.0, 100, t1),   # zero open
        (D(2024, 1, 11), "AAA", "Alpha AG", 11.0, 12.0, 10.0, -2.0, 100, t1),  # negative close
        (D(2024, 1, 12), "AAA", None, None, None, None, None, 0, t1),          # holiday row
        (D(2024, 1, 2), "BBB", "Beta", 5.0, 5.0, 5.0, 5.0, 10, t1),
        (D(2024, 1, 2), "BBB", "Beta", 5.0, 5.0, 5.0, 5.0, 10, t1),            # exact repeat
        (D(2024, 1, 3), "BBB", "Beta", 6.0, 6.0, 6.0, 6.0, 10, t1),
    ])


def test_clean_prices_filters_and_normalizes(spark):
    raw = faulty_stock_rows(spark)
    clean = cleaning.clean_prices(raw).collect()
    assert len(clean) == 8
    first = [r for r in clean if r.date == D(2024, 1, 2) and r.ticker == "AAA"][0]
    assert (first.ticker, first.company_name, first.close_price) == ("AAA", "Alpha AG", Decimal("10.500000000"))
    assert any(r.volume is None for r in clean)


def test_quarantine_complements_staging(spark):
    raw = faulty_stock_rows(spark)
    q = cleaning.quarantine_invalid_bars(raw).collect()
    assert sorted((r.date.day, r.reason) for r in q) == [
        (8, "missing_price"), (9, "missing_price"), (10, "non_positive_open"), (11, "non_positive_close"),
        (12, "missing_price")]
    assert len(q) + cleaning.clean_prices(raw).count() == raw.count()


def test_dedupe_prefers_latest_load(spark):
    bars = cleaning.deduplicated_prices(faulty_stock_rows(spark))
    keys = [(r.ticker, r.date) for r in bars.collect()]
    assert len(keys) == len(set(keys)) == 6
    assert bars.where("ticker = 'AAA' AND date = '2024-01-03'").first().close_price == Decimal("12.000000000")


def test_dedupe_ties_prefer_greater_close_volume_then_name(spark):
    t = load_time(D(2024, 1, 5))
    raw = stock_rows(spark, [
        (D(2024, 1, 2), "TT", "B", 1.0, 1.0, 1.0, 2.0, None, t),
        (D(2024, 1, 2), "TT", "A", 1.0, 1.0, 1.0, 2.0, 5, t),
        (D(2024, 1, 2), "TT", None, 1.0, 1.0, 1.0, 2.0, 5, t),
        (D(2024, 1, 2), "TT", "Z", 1.0, 1.0, 1.0, 1.0, 9, t),
    ])
    row = cleaning.deduplicated_prices(raw).first()
    assert (row.close_price, row.volume, row.company_name) == (Decimal("2.000000000"), 5, "A")


def test_price_range_violations(spark):
    got = cleaning.price_range_violations(cleaning.clean_prices(faulty_stock_rows(spark))).collect()
    assert sorted((r.date.day, r.rule) for r in got) == [(4, "high_below_low"), (5, "low_not_positive")]


def test_index_filter_keeps_null_open(spark):
    raw = index_rows(spark, [
        (D(2024, 1, 2), "^idx ", "  Index One ", None, None, None, 100.0, None, load_time(D(2024, 1, 2))),
        (D(2024, 1, 3), "^IDX", "Index One", 1.0, 1.0, 1.0, NAN, 0, load_time(D(2024, 1, 3))),
        (D(2024, 1, 4), "^IDX", "Index One", NAN, 1.0, 1.0, 101.0, 0, load_time(D(2024, 1, 4))),
    ])
    rows = cleaning.clean_benchmarks(raw).orderBy("date").collect()
    assert [(r.ticker, r.index_name, r.open_price) for r in rows] == [
        ("^IDX", "Index One", None), ("^IDX", "Index One", None)]


def datasets(spark, raw, sectors):
    bars = cleaning.deduplicated_prices(raw)
    return {
        "prices": cleaning.clean_prices(raw),
        "daily_returns": daily_returns(bars),
        "rolling_metrics": rolling_metrics(bars),
        "stock_performance": stock_performance(bars, cleaning.deduplicated_benchmarks(
            index_rows(spark, [(D(2024, 1, 2), "^ALPX", 100.0)])), sectors),
        "risk_return_summary": risk_return_summary(bars, sectors, D(2024, 1, 12)),
    }


def test_data_tests_report_all_22_and_catch_faults(spark):
    raw = faulty_stock_rows(spark)
    results = quality.run_data_tests(datasets(spark, raw, sectors_rows(spark, ["AAA"])))
    got = {(r.dataset, r.column_name, r.test): (r.failures, r.status) for r in results.collect()}
    assert len(got) == 22
    assert got[("prices", "volume", "not_null")] == (1, "fail")
    assert got[("stock_performance", "sector", "not_null")] == (1, "fail")   # BBB has no sector
    assert got[("prices", "open_price", "positive")] == (0, "pass")
    assert got[("risk_return_summary", "ticker", "unique")] == (0, "pass")
    failing = quality.data_test_failures(datasets(spark, raw, sectors_rows(spark, ["AAA"]))).collect()
    assert sorted((r.dataset, r.column_name, r.ticker) for r in failing) == [
        ("prices", "volume", "AAA"), ("stock_performance", "sector", "BBB")]


def test_unique_test_counts_repeated_values(spark):
    summary = spark.createDataFrame([("A",), ("A",), ("B",), (None,), ("C",), ("C",), ("C",)], "ticker string")
    res = quality.run_data_tests({"risk_return_summary": summary}, [
        quality.DataTest("risk_return_summary", "ticker", "not_null"),
        quality.DataTest("risk_return_summary", "ticker", "unique")]).collect()
    assert {(r.test, r.failures) for r in res} == {("not_null", 1), ("unique", 2)}
    rows = quality.data_test_failures({"risk_return_summary": summary}, [
        quality.DataTest("risk_return_summary", "ticker", "unique")]).collect()
    assert sorted(r.ticker for r in rows) == ["A", "A", "C", "C", "C"] and all(r.date is None for r in rows)


def test_freshness_grades(spark):
    now = dt.datetime(2024, 1, 10, 18, 0, tzinfo=UTC)
    tables = {f"t{days}": stock_rows(spark, [(D(2024, 1, 1), "X", "X", 1.0, 1.0, 1.0, 1.0, 1,
                                              now - dt.timedelta(days=days))]) for days in (2, 4, 8)}
    tables["missing"] = None
    got = {r.source_table: r.status for r in quality.check_freshness(spark, tables, now).collect()}
    assert got == {"t2": "pass", "t4": "warn", "t8": "error", "missing": "error"}


def test_duplicate_keys_and_restatements(spark):
    clean = cleaning.clean_prices(faulty_stock_rows(spark))
    dups = {(r.ticker, r.date): (r.copies, r.distinct_closes) for r in audit.duplicate_bar_keys(clean).collect()}
    assert dups == {("AAA", D(2024, 1, 3)): (2, 2), ("BBB", D(2024, 1, 2)): (2, 1)}
    rest = audit.restated_history(clean).collect()
    assert [(r.ticker, r.earliest_close, r.latest_close, r.change_pct) for r in rest] == [
        ("AAA", Decimal("11.000000000"), Decimal("12.000000000"), Decimal("9.0909"))]


def test_load_history_counts_reloads(spark):
    t1, t2 = load_time(D(2024, 1, 5)), load_time(D(2024, 1, 8))
    raw = stock_rows(spark, [
        (D(2024, 1, 2), "A", "A", 1.0, 1.0, 1.0, 1.0, 1, t1), (D(2024, 1, 3), "A", "A", 1.0, 1.0, 1.0, 1.0, 1, t1),
        (D(2024, 1, 2), " a", "A", 1.0, 1.0, 1.0, 1.1, 1, t2), (D(2024, 1, 8), "A", "A", 1.0, 1.0, 1.0, 1.0, 1, t2),
        (D(2024, 1, 8), "A", "A", 1.0, 1.0, 1.0, 1.0, 1, t2),
    ])
    got = {r.load_date: (r.row_count, r.tickers, r.reloaded_rows) for r in audit.load_history(raw, "raw").collect()}
    assert got == {D(2024, 1, 5): (2, 1, 0), D(2024, 1, 8): (3, 1, 1)}


def test_null_counts_separate_nan(spark):
    got = {r.column_name: (r.row_count, r.nulls, r.nans)
           for r in audit.null_counts_by_column(faulty_stock_rows(spark), "raw").collect()}
    assert got["open"] == (13, 1, 1) and got["volume"] == (13, 1, 0) and got["company_name"] == (13, 1, 0)


def test_symbols_without_sector_and_marks(spark):
    raw = faulty_stock_rows(spark)
    bars = cleaning.deduplicated_prices(raw)
    missing = audit.symbols_without_sector(bars, sectors_rows(spark, ["AAA"])).collect()
    assert [(r.ticker, r.bars) for r in missing] == [("BBB", 2)]
    marks = {r.ticker: r.behind_days for r in audit.symbol_marks(raw).collect()}
    assert marks == {"AAA": 0, "BBB": 9}
