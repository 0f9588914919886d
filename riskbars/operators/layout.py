"""File layout of the price table.

Every load adds small files that hold a bit of every stock.  Compaction stores the same rows
anew, sorted by stock and date, in files of the size that adaptive execution aims at.  The
lowest and highest ticker and date that Parquet keeps for each file and row group then let a scan of one
stock, or of a few dates of it, skip nearly all others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskbars.functions import normalize_ticker
from riskbars.sources.versions import file_system, read_current, replace_all


def _note(table: DataFrame, path: str) -> str:
    """Where it is noted that exactly the table's present files are compacted."""
    files = "\n".join(sorted(table.inputFiles()))
    return f"{path}/_compacted-{hashlib.sha256(files.encode()).hexdigest()[:32]}"


def compact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Store a bar table anew in few files, sorted by normalized ticker and date, and return it.

    Values and repeats stay as they are.  Readers are switched over at once.  Nothing is rewritten when no
    file was added since the last run.  No other job may write to the table meanwhile.
    """
    table = read_current(spark, path, schema)
    files, note = file_system(spark, _note(table, path))
    if files.exists(note):
        return table
    order = [normalize_ticker("ticker"), "date", "ingested_at"]
    replace_all(table.repartitionByRange(*order).sortWithinPartitions(*order), path)
    table = read_current(spark, path, schema)
    files.create(file_system(spark, _note(table, path))[1]).close()
    return table
