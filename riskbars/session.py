"""Spark session helpers and the shared work area.

Jobs that write intermediate tables or checkpoints put them in the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all executors,
so a lost executor never loses a materialized stage.  A local session without the
setting gets a fresh temporary folder, which is only acceptable in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "riskbars", master: str | None = None,
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC, adaptive execution is on so Spark can coalesce
    small shuffle partitions, split skewed ones and turn joins into broadcasts at
    run time, and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder.  On a cluster the
    setting is required, because a machine-local folder is not visible to the
    other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="riskbars-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of one job inside the shared work area."""
    return f"{checkpoint_root(spark)}/riskbars-runs/{name}-{uuid.uuid4().hex[:12]}"
