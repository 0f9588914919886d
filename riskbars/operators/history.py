"""Bars as they were known at past moments, and what later loads changed in published figures.

Of the rows loaded by some moment, a bar is the one of the latest load.  So each load of a bar is the known
version from its own load time until the next one that brought the bar again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.operators.cleaning import dedupe_bars
from riskbars.operators.returns import series_window


def bar_versions(clean: DataFrame) -> DataFrame:
    """Every version of every staged bar with the time span in which it was the known one.

    ``known_until`` is exclusive, and NULL for the version that still holds.
    """
    by_load = Window.partitionBy("ticker", "date").orderBy("ingested_at")
    versions = dedupe_bars(clean, by=("ticker", "date", "ingested_at"))
    return versions.withColumns({"known_from": F.col("ingested_at"), "known_until": F.lead("ingested_at").over(by_load)})


def known_at(versions: DataFrame, moments: Iterable[dt.datetime]) -> DataFrame:
    """The bars known at each moment, as ``known_at`` and the columns of a bar.

    A version is held against the list of moments, which costs about as much as the rows it gives:
    a bar is known at every moment after its first load.
    """
    chosen = F.array(*[F.lit(m) for m in sorted(set(moments))]).cast("array<timestamp>")
    held = F.filter(chosen, lambda m: (m >= F.col("known_from")) & (F.col("known_until").isNull() | (m < F.col("known_until"))))
    bars = [c for c in versions.columns if c not in ("known_from", "known_until")]
    return versions.select(F.explode(held).alias("known_at"), *bars)


def loads_by_edition(clean: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The staged bars by the edition that first held them: the one of the first of the sorted ``moments`` not before their load.

    Of the loads of a bar that fall to one edition, the latest is kept.  ``known_since`` is the edition that first had
    any version of the bar, and ``revises`` says whether this version is the first one or has other prices or volume
    than the one before.
    """
    chosen = F.array(*[F.lit(m) for m in moments]).cast("array<timestamp>")
    edition = F.size(F.filter(chosen, lambda m: m < F.col("ingested_at")))
    loaded = clean.where(F.col("ingested_at") <= F.lit(moments[-1])).withColumn("edition", edition)
    by_edition = Window.partitionBy("ticker", "date").orderBy("edition")
    figures = F.struct("open_price", "high_price", "low_price", "close_price", "volume")
    return dedupe_bars(loaded, by=("ticker", "date", "edition")).withColumns({
        "known_since": F.first("edition").over(by_edition), "revises": ~figures.eqNullSafe(F.lag(figures).over(by_edition))})


def revised_series(loads: DataFrame) -> DataFrame:
    """The tickers of which an edition added or changed bars up to the last date known before (ticker, edition).

    A stock's own figures depend on its bars up to their date, so they are the same as before for all other tickers.
    """
    date = F.coalesce("date", F.lit("0001-01-01").cast("date"))
    spans = loads.groupBy("ticker", "edition").agg(F.min(F.when(F.col("revises"), date)).alias("first"), F.max(date).alias("last"))
    before = Window.partitionBy("ticker").orderBy("edition").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("known", F.max("last").over(before)).where("first <= known").select("ticker", "edition")


def rows_with_changed_levels(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes of figures that all stocks share on a date (edition, date, column_name), for each stock row that the edition before had.

    A stock has rows from its second bar on.
    """
    bars = loads.where(F.col("edition") == F.col("known_since")).select("ticker", "date", "known_since")
    earlier = F.min("known_since").over(series_window().rowsBetween(Window.unboundedPreceding, -1))
    rows = bars.withColumn("earlier", earlier).where("earlier IS NOT NULL")
    return (rows.join(F.broadcast(changes), "date").where(F.col("edition") > F.greatest("known_since", "earlier"))
            .select("edition", "ticker", "date", "column_name"))


def changed_columns(editions: DataFrame, by: Sequence[str] = ("ticker", "date"), ignored: Iterable[str] = ("row_type",),
                    tolerance: float = 0.00015) -> DataFrame:
    """Which columns of a row changed from one edition to the next: edition, the key ``by``, column_name.

    ``editions`` holds every edition's rows, unique by their key, with its number (``edition``).  Rows that
    the edition before didn't have are new, not changed.  Doubles count as changed if more than ``tolerance`` apart.
    """
    figures = [f for f in editions.schema if f.name not in ("edition", *by, *ignored)]
    by_edition = Window.partitionBy(*by).orderBy("edition")
    before = F.lag(F.struct("edition", *[f.name for f in figures])).over(by_edition)

    def changed(field: T.StructField):
        now, then = F.col(field.name), F.col(f"before.{field.name}")
        if field.dataType != T.DoubleType():
            return ~now.eqNullSafe(then)
        return (now.isNull() != then.isNull()) | F.coalesce(F.abs(now - then) > tolerance, F.lit(False))

    names = F.array_compact(F.array(*[F.when(changed(f), F.lit(f.name)) for f in figures]))
    return (editions.withColumn("before", before).where(F.col("before.edition") == F.col("edition") - 1)
            .select("edition", *by, F.explode(names).alias("column_name")))


def changed_figures(changes: DataFrame) -> DataFrame:
    """Changes of single rows (edition, ticker, date, column_name), summed up per edition, ticker and column."""
    return (changes.groupBy("edition", "ticker", "column_name")
            .agg(F.count("*").alias("changed_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
