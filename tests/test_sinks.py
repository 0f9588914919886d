"""Sector CSV reader, the year-partitioned extract and the staging views."""

import os

from pyspark.sql import functions as F

from riskbars.plans import jobs
from riskbars.sources import read_sectors_csv


def test_read_sectors_csv_keeps_values_as_strings(spark, scratch):
    path = f"{scratch}/sectors.csv"
    with open(path, "w") as f:
        f.write("ticker,company_name,sector,industry,country,currency\n")
        f.write("AAA.SW,Alpha , Health,,CH,CHF\n")
    rows = read_sectors_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("AAA.SW", "Alpha ", " Health", None, "CH", "CHF")]


def test_export_is_split_by_year_and_replaced_on_rerun(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = jobs.export_stock_performance(spark, root, out=scratch)
    folder = f"{scratch}/stock_performance_extract"
    years = sorted(d for d in os.listdir(folder) if d.startswith("year="))
    assert years == sorted(f"year={r.year}" for r in first.select("year").distinct().collect())
    for d in years:
        part = spark.read.parquet(f"{folder}/{d}")
        year = int(d.split("=")[1])
        assert part.where(F.year("date") != year).count() == 0
    total = first.count()
    assert total == jobs.stock_performance(spark, root).count()
    again = jobs.export_stock_performance(spark, root, out=scratch)
    assert again.count() == total


def test_staging_views_are_queryable(spark, data_dir):
    counts = {r.view_name: r.row_count for r in jobs.publish_staging_views(spark, f"{data_dir}/sf0.001").collect()}
    assert set(counts) == {"prices", "benchmarks", "daily_returns", "rolling_metrics"}
    assert spark.sql("SELECT count(*) FROM rolling_metrics").first()[0] == counts["rolling_metrics"]
