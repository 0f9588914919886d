"""Table sinks.

Plain Parquet has no transactions, so each sink says what a failure leaves
behind.  Appends add new files and never touch existing ones.  A replacement writes
the new content beside the old and then switches readers over (see ``versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskbars.session import ensure_checkpoint_dir, run_folder
from riskbars.sources.versions import append_path, read_current, replace_all


def append_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Append rows to a Parquet table, creating it if absent.

    ``schema`` fixes the column order and types of what is written.  The caller
    decides whether an empty batch is written at all.
    """
    out = df.to(schema) if schema is not None else df
    out.write.mode("append").parquet(append_path(df.sparkSession, path))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and return it read back.

    This cuts the lineage, so later steps neither recompute it nor depend on the
    files it was read from, and it survives the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_out(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a folder of its own in the shared work area and return it read back.

    Loops need this in place of ``materialize``: a checkpoint keeps Spark's estimate of its size, and estimates
    of joins multiply with every round until planning itself runs out of memory.  Files have a known size.
    """
    path = run_folder(df.sparkSession, "written")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace a table by ``df``, which may read it, all at once; return the new table."""
    replace_all(df.to(schema), path)
    return read_current(df.sparkSession, path, schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a dataset to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
