"""A stored table is replaced all at once or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.operators.cleaning import clean_prices
from riskbars.operators.reports import drawdown_episodes
from riskbars.operators.returns import daily_returns
from riskbars.sources import append_table, read_optional, replace_table, versions
from tests.conftest import by_key, stock_rows, weekdays


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch, monkeypatch):
    path, schema = f"{scratch}/table", schemas.RAW_DAILY_PRICES
    first = stock_rows(spark, [(dt.date(2024, 1, 2), "AAA", 1.0), (dt.date(2024, 1, 3), "AAA", 2.0)])
    append_table(first, path, schema)
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            replace_table(first.where("close > 1"), path, schema)
    assert read_optional(spark, path, schema).count() == 2
    replace_table(read_optional(spark, path, schema).where("close > 1"), path, schema)
    append_table(first.where("close = 1"), path, schema)
    append_table(first.where("close = 1"), path, schema)
    assert sorted(r.close for r in read_optional(spark, path, schema).collect()) == [1.0, 1.0, 2.0]
    for _ in range(3):
        replace_table(read_optional(spark, path, schema), path, schema)
    assert read_optional(spark, path, schema).count() == 3


def test_a_tiny_price_gives_no_log_return_and_harms_no_other_row(spark):
    days = weekdays(dt.date(2024, 1, 1), 4)
    bars = clean_prices(stock_rows(spark, [(d, "AAA", p) for d, p in zip(days, (10.0, 1e-10, 10.0, 11.0))]))
    rows = by_key(daily_returns(bars), "date")
    assert rows[days[2],]["log_return_pct"] is None
    assert rows[days[3],]["log_return_pct"] == pytest.approx(9.531)


def test_a_close_just_under_the_high_is_no_new_peak(spark):
    days = weekdays(dt.date(2024, 1, 1), 4)
    closes = ["100000", "99999.9", "90000", "100001"]
    metrics = spark.createDataFrame(list(zip(days, closes, ["100000"] * 3 + ["100001"], ["0", "0", "-10", "0"])),
                                    "date date, close string, high string, drawdown string").select(
        F.lit("AAA").alias("ticker"), "date", F.col("close").cast("decimal(20,9)").alias("close_price"),
        F.col("high").cast("decimal(20,9)").alias("high_52w"),
        F.col("drawdown").cast("decimal(20,4)").alias("drawdown_from_52w_high_pct"))
    (episode,) = drawdown_episodes(metrics).collect()
    assert (episode.peak_date, episode.trough_date, episode.rows, episode.recovered) == (days[0], days[2], 3, True)
