"""Staging of raw bars: validity filters, symbol and name clean-up, decimal prices,
the rows the filters drop, and deduplication to one bar per ticker and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbars.functions import is_finite, normalize_ticker, price, strip_ws

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_COLUMNS = ("date", "ticker", "{name}", "open_price", "high_price", "low_price",
               "close_price", "volume", "ingested_at")


def bar_columns(name_field: str = "company_name") -> list[str]:
    """Column order of a staged bar table."""
    return [c.format(name=name_field) for c in BAR_COLUMNS]


def all_prices_finite() -> Column:
    """All four raw prices are present, not NaN and not infinite."""
    cond = is_finite("open")
    for field in PRICE_FIELDS[1:]:
        cond = cond & is_finite(field)
    return cond


def valid_stock_bar() -> Column:
    """A stock bar the staging keeps: four finite prices, open > 0 and close > 0.

    High/low order and volume are not checked.
    """
    return all_prices_finite() & (F.col("open") > 0) & (F.col("close") > 0)


def valid_index_bar() -> Column:
    """An index bar the staging keeps: a finite close > 0; nothing else is checked."""
    return is_finite("close") & (F.col("close") > 0)


def standardize_bars(raw: DataFrame, name_field: str = "company_name") -> DataFrame:
    """Normalize the symbol, strip the name and type the prices as ``decimal(20, 9)``.

    A non-finite price becomes NULL.  Date, volume and load time pass unchanged.
    """
    return raw.select(
        F.col("date"),
        normalize_ticker("ticker").alias("ticker"),
        strip_ws(name_field).alias(name_field),
        *[price(f).alias(f"{f}_price") for f in PRICE_FIELDS],
        F.col("volume"),
        F.col("ingested_at"),
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Staging view of stock bars: valid rows only, one output row per input row."""
    return standardize_bars(raw.where(valid_stock_bar()), "company_name")


def clean_benchmarks(raw: DataFrame) -> DataFrame:
    """Staging view of index bars: rows with a positive close, one output row per input row."""
    return standardize_bars(raw.where(valid_index_bar()), "index_name")


def quarantine_reason() -> Column:
    """The first rule a raw stock bar fails, or NULL for a valid bar."""
    return (F.when(~all_prices_finite(), F.lit("missing_price"))
            .when(F.col("open") <= 0, F.lit("non_positive_open"))
            .when(F.col("close") <= 0, F.lit("non_positive_close")))


def quarantine_invalid_bars(raw: DataFrame) -> DataFrame:
    """The raw stock rows the staging filter drops, values as stored, with the reason."""
    return raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def price_range_violations(clean: DataFrame) -> DataFrame:
    """Kept stock rows with an impossible intraday range, one row per failed rule."""
    rules = F.array(
        F.when(F.col("low_price") <= 0, F.lit("low_not_positive")),
        F.when(F.col("high_price") < F.col("low_price"), F.lit("high_below_low")),
    )
    return (clean
            .select("ticker", "date", F.explode(F.array_compact(rules)).alias("rule"),
                    "open_price", "high_price", "low_price", "close_price"))


def dedupe_bars(clean: DataFrame, name_field: str = "company_name",
                by: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """One bar per key (ticker and date, unless ``by`` says otherwise): the row of the latest load.

    Ties go to the greater close, then the greater volume, then the greater name
    (NULL lowest), then the remaining prices, so the choice never depends on input
    order.  The choice is a ``max`` over a struct, which Spark pre-aggregates on the
    map side: repeated copies of a bar collapse before the shuffle, so a bar loaded
    many times never lands whole in one task.
    """
    pick = F.max(F.struct(
        "ingested_at", "close_price", "volume", name_field,
        "open_price", "high_price", "low_price",
    )).alias("pick")
    columns = bar_columns(name_field)
    return (clean.groupBy(*by).agg(pick)
            .select(*[F.col(c) if c in by else F.col(f"pick.{c}").alias(c) for c in columns],
                    *[c for c in by if c not in columns]))


def deduplicated_prices(raw: DataFrame) -> DataFrame:
    """Valid, normalized stock bars, one per ticker and date, the latest load winning."""
    return dedupe_bars(clean_prices(raw), "company_name")


def deduplicated_benchmarks(raw: DataFrame) -> DataFrame:
    """Valid, normalized index bars, one per ticker and date, the latest load winning."""
    return dedupe_bars(clean_benchmarks(raw), "index_name")
