"""Spark session helpers and the shared work folder.

Every job that materialises an intermediate table (bronze, silver, gold, models,
stream checkpoints) writes below one root folder.  On a cluster that root is the
shared folder named by ``spark.checkpoint.dir``; the library only invents a
folder of its own when the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Settings every session of this library wants: UTC so calendar days are UTC days,
#: adaptive execution for runtime partition sizing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage between steps; let Spark remove the ones it wrote
    # once nothing refers to them, so long-running streams do not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "barforge",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write intermediate tables to.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs locally, a fresh temporary folder is created
    and registered as the checkpoint folder; on a cluster a missing setting is
    an error, because a machine-local folder would not be seen by executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="barforge-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
