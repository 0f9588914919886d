"""Stored tables that are replaced all at once or not at all.

New content is written to a folder of its own inside the table's folder.  Readers follow the
newest version file, which lists the folders that make up the table, one for each part (a month,
or the whole table).  The switch is one rename of a finished version file, so a stop at any time leaves
either the old table or the new one.  A part without rows is left out of the list.

A table without version files is plain Parquet.  Read replaced tables with ``read_current``
(``read_table`` and ``read_optional`` do): Spark alone would see the files from before.
Folders that this process wrote are removed once two later versions no longer list them, so a reader of
the version before is not disturbed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "_version-"
_made: dict[str, int] = {}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _newest(spark: SparkSession, path: str) -> int | None:
    """Number of the newest version of a table; None for a plain or absent one."""
    files, where = file_system(spark, path)
    if not files.exists(where) or files.getFileStatus(where).isFile():
        return None
    names = [s.getPath().getName() for s in files.listStatus(where)]
    return max((int(n.removeprefix(_VERSION)) for n in names if n.startswith(_VERSION)), default=None)


def current_parts(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Folder of each part of the current version; None for a plain or absent table."""
    version = _newest(spark, path)
    if version is None:
        return None
    files, where = file_system(spark, f"{path}/{_VERSION}{version:012d}")
    stream = files.open(where)
    try:
        listed = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return {part: f"{path}/{folder}" for part, folder in listed.items()}


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current version of a table under ``schema``; a plain table is read as it is."""
    parts = current_parts(spark, path)
    if parts is None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)


def append_path(spark: SparkSession, path: str) -> str:
    """Where files are to be added so that readers of the table see them."""
    return (current_parts(spark, path) or {}).get("", path)


def _switch(spark: SparkSession, path: str, parts: dict[str, str]) -> None:
    """Make ``parts`` the current version."""
    version = (_newest(spark, path) or 0) + 1
    files, draft = file_system(spark, f"{path}/_draft-{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps({p: f.removeprefix(f"{path}/") for p, f in parts.items()}).encode()))
    stream.close()
    if not files.rename(draft, file_system(spark, f"{path}/{_VERSION}{version:012d}")[1]):
        raise RuntimeError(f"another writer replaced {path} at the same time")
    for folder in [f for f in _made if f.startswith(f"{path}/")]:
        if folder in parts.values():
            _made[folder] = version
        elif _made[folder] < version - 1:
            files.delete(file_system(spark, folder)[1], True)
            del _made[folder]


def replace_all(df: DataFrame, path: str) -> None:
    """Replace a whole table by ``df``, which may read the table it replaces."""
    folder = f"{path}/_data-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    _made[folder] = 0
    _switch(df.sparkSession, path, {"": folder})


def replace_together(tables: dict[str, DataFrame], path: str) -> None:
    """Replace several tables that belong together; readers get all the new ones or all the old.

    Each table is a part of ``path`` under its own name and may have its own columns.
    """
    folder = f"{path}/_data-{uuid.uuid4().hex}"
    written = {name: f"{folder}/{name}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(written[name])
    _made.update(dict.fromkeys(written.values(), 0))
    _switch(df.sparkSession, path, written)


def read_together(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that ``replace_together`` last stored under ``path``, all of one version."""
    return {name: spark.read.parquet(folder) for name, folder in (current_parts(spark, path) or {}).items()}


def replace_parts(df: DataFrame, path: str, part: Column, replaced: list[str]) -> None:
    """Replace the parts named in ``replaced`` by the rows of ``df``, dealt out by ``part``.

    ``df`` may read the table it changes.  A replaced part for which it has no row disappears.
    """
    spark, folder = df.sparkSession, f"{path}/_data-{uuid.uuid4().hex}"
    df.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    files, where = file_system(spark, folder)
    written = {n.removeprefix("part="): f"{folder}/{n}" for s in files.listStatus(where) if (n := s.getPath().getName()).startswith("part=")}
    _made.update(dict.fromkeys(written.values(), 0))
    kept = {p: f for p, f in (current_parts(spark, path) or {}).items() if p not in replaced}
    _switch(spark, path, kept | written)
