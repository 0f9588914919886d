"""Fixed schemas of every input table.

Inputs are always read under these schemas, never inferred, so a changed file
layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

FEED_BARS = T.StructType([
    T.StructField("Date", T.TimestampType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("Splits", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def raw_bars(name_field: str) -> T.StructType:
    """Schema of a raw bar table; ``name_field`` is ``company_name`` or ``index_name``."""
    return T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField(name_field, T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ])


RAW_DAILY_PRICES = raw_bars("company_name")
RAW_BENCHMARK_PRICES = raw_bars("index_name")

UNIVERSE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange_tz", T.StringType()),
])

SECTORS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("ticker", "company_name", "sector", "industry", "country", "currency")
])

TABLE_SCHEMAS = {
    "feed_bars": FEED_BARS,
    "raw_daily_prices": RAW_DAILY_PRICES,
    "raw_benchmark_prices": RAW_BENCHMARK_PRICES,
    "universe": UNIVERSE,
    "sectors": SECTORS,
}

# The name column of each raw table.
NAME_FIELD = {"raw_daily_prices": "company_name", "raw_benchmark_prices": "index_name"}
