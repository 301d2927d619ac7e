"""Spark session settings and the shared checkpoint folder.

The jobs in this package are plain DataFrame plans; the settings here only make
local runs behave like a cluster run: adaptive execution on, UTC timestamps, Arrow
batches for the few Python steps, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local runs read a few single-file tables; a low per-file open cost lets Spark
# split such a file by row group across the cores instead of reading it in one
# task. Cluster sessions keep their own file-split settings.
LOCAL_CONF = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "glyphmill", checkpoint: str | None = None
) -> SparkSession:
    """A local session for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**SESSION_CONF, **LOCAL_CONF}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _local_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set to shared storage, and a missing setting is an
    error: a folder on one machine is not visible to the other executors. Only a
    local-mode session with the setting unset, as in a test, gets a fresh local
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _local_path(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="glyphmill-ckpt-")
    sc.setCheckpointDir(configured)
    return _local_path(sc.getCheckpointDir() or configured)


def fresh_path(spark: SparkSession, name: str) -> str:
    """As :func:`scratch_path`, with a name that no other run or job uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's own files."""
    return os.path.join(checkpoint_dir(spark), name)
