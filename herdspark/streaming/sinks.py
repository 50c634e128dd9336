"""Idempotent micro-batch sinks for ``foreachBatch``.

Additive results are stored as one partition of partial aggregates per
micro-batch (``epoch=<batch id>``), written with dynamic partition
overwrite: a batch replayed after a restart rewrites its own partition
instead of adding twice, and late records simply land in a later epoch.
Readers sum the partials per key. No streaming state is needed for the
sums, so lateness has no bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFn = Callable[[DataFrame, int], None]


def write_epoch(partials: DataFrame, path: str, epoch_id: int) -> None:
    """Write one batch's partial aggregates as partition ``epoch=<epoch_id>``.

    A rebalance (not ``coalesce(1)``, which would pull the batch's final
    aggregation into one task) lets adaptive execution size the files.
    """
    (partials.withColumn("epoch", F.lit(epoch_id)).hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partial aggregates written so far (declared schema plus ``epoch``)."""
    return table_or_empty(spark, path, T.StructType.fromDDL(f"{schema}, epoch long"))


def epoch_sink(aggregate: Callable[[DataFrame], DataFrame], path: str) -> BatchFn:
    """A ``foreachBatch`` function that aggregates the batch and writes its epoch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        with kept(batch) as rows:
            write_epoch(aggregate(rows), path, epoch_id)

    return run


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """The micro-batch, computed once however often it is used inside the block."""
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
