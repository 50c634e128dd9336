"""Spark session defaults for herd analytics jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run
# time (broadcasts small aggregated sides, splits skewed partitions such as
# the large cooperative farm) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing, and scan split size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep days of visits to drop repeats: on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Do not record the Python call site of every column expression (several
    # JVM round trips each); plans build several times faster, errors point
    # at the failing expression without the Python line.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "herdspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Jobs that cut lineage or keep streaming state write below this folder;
    it must be on storage every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; fail loudly when the cluster names none."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, below the shared checkpoint folder.

    Without a configured folder this only works on a local master, where a
    temporary folder of this machine is used.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/herdspark-runs/{name}-{uuid.uuid4().hex[:12]}"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return tempfile.mkdtemp(prefix=f"herdspark-{name}-")


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder (a temporary one when local)."""
    configured = checkpoint_dir(spark)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="herdspark-ckpt-"))
