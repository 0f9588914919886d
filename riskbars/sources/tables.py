"""Readers for the tables of a lake folder.

A lake folder holds one Parquet table per name at ``<root>/<name>.parquet``; a
table may be one file or a folder of files.  Every read applies the table's fixed
schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskbars import schemas
from riskbars.sources.versions import read_current


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside lake folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named table of a lake folder under its fixed schema."""
    return read_current(spark, table_path(root, name), schemas.TABLE_SCHEMAS[name])


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet table, or return None when the path does not exist."""
    try:
        return read_current(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def read_sectors_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sector dimension from a CSV file with a header row, every column a string.

    A quoted value may hold commas, line breaks and doubled quotes; an empty one is NULL.
    """
    return spark.read.schema(schemas.SECTORS).options(header=True, multiLine=True, escape='"').csv(path)
