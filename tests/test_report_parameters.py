"""Report parameters: chosen tickers and date ranges, an explicit stock, and k."""

import datetime as dt

from pyspark.sql import functions as F

from riskbars.plans import jobs


def test_performance_comparison_filters_tickers_and_dates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    perf = jobs.stock_performance(spark, root)
    stock = perf.where("row_type = 'stock'").select("ticker").first().ticker
    rows = jobs.performance_comparison(spark, root, tickers=[f" {stock.lower()} ", "^ALPX"],
                                       start=dt.date(2025, 3, 1), end=dt.date(2025, 3, 31)).collect()
    assert rows and {r.ticker for r in rows} == {stock, "^ALPX"}
    assert all(dt.date(2025, 3, 1) <= r.date <= dt.date(2025, 3, 31) for r in rows)


def test_stock_detail_for_an_explicit_stock_and_range(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    perf = jobs.stock_performance(spark, root).where("row_type = 'stock'")
    stock = perf.select("ticker").first().ticker
    start, end = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    rows = jobs.stock_detail(spark, root, ticker=stock, start=start, end=end)
    expected = perf.where((F.col("ticker") == stock) & F.col("date").between(start, end))
    assert rows.count() == expected.count() > 0


def test_rankings_respect_k(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ranking = jobs.return_ranking(spark, root, k=2).collect()
    assert all(r["rank"] <= 2 for r in ranking) and {r.horizon for r in ranking} <= {"1m", "3m", "ytd"}
    assert [r["rank"] for r in jobs.drawdown_ranking(spark, root, k=3).orderBy("rank").collect()] == [1, 2, 3]
    movers = jobs.top_movers(spark, root, k=1)
    assert movers.groupBy("date", "direction").count().where("count > 1").count() == 0
