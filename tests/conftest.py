"""Shared fixtures: one local Spark session and helpers that build small bar tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from riskbars import schemas
from riskbars.session import build_session

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {}
    if not SparkSession.getActiveSession():
        scratch = tempfile.mkdtemp(prefix="riskbars-tests-")
        conf["spark.checkpoint.dir"] = os.environ.get("SPARK_CHECKPOINT_DIR", f"{scratch}/checkpoints")
    session = build_session("riskbars-tests", master="local[4]", shuffle_partitions=4, **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="riskbars-case-")


def load_time(day: dt.date, hour: int = 17) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), UTC)


def stock_rows(spark: SparkSession, rows) -> DataFrame:
    """raw_daily_prices rows from (date, ticker, close) or full 9-tuples.

    A 3-tuple sets open, high and low equal to the close, volume 1000, the name
    'Name <ticker>' and a load time on the bar's own day.
    """
    full = []
    for r in rows:
        if len(r) == 3:
            day, ticker, close = r
            full.append((day, ticker, f"Name {ticker}", close, close, close, close, 1000, load_time(day)))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, schemas.RAW_DAILY_PRICES)


def index_rows(spark: SparkSession, rows) -> DataFrame:
    """raw_benchmark_prices rows from (date, ticker, close) or full 9-tuples."""
    full = []
    for r in rows:
        if len(r) == 3:
            day, ticker, close = r
            full.append((day, ticker, f"Index {ticker}", close, close, close, close, 0, load_time(day)))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, schemas.RAW_BENCHMARK_PRICES)


def sectors_rows(spark: SparkSession, tickers) -> DataFrame:
    return spark.createDataFrame(
        [(t, f"Co {t}", "Tech", "Software", "CH", "CHF") for t in tickers], schemas.SECTORS)


def weekdays(start: dt.date, count: int) -> list[dt.date]:
    days, day = [], start
    while len(days) < count:
        if day.weekday() < 5:
            days.append(day)
        day += dt.timedelta(days=1)
    return days


def by_key(df: DataFrame, *keys: str) -> dict:
    return {tuple(row[k] for k in keys): row.asDict() for row in df.collect()}
