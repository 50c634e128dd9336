"""Row positions in a sort order without funnelling a group into one task.

``row_number()`` over a window partitioned by farm sends every row of a
farm to one task; with one cooperative farm holding a tenth of all cows
that task becomes the job's tail, and an unpartitioned window sends
everything to a single task. :func:`position_in_group` instead sorts with
a range partitioning (so a large group spans many tasks), numbers rows
locally, and adds per-partition offsets taken from a small table of
counts, one row per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.session import use_checkpoint_dir


def position_in_group(df: DataFrame, group_cols: list[str], order: list[Column],
                      name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's place within its group.

    ``order`` must make the order total (end it with a unique key), so the
    result is deterministic. The sorted, numbered rows are checkpointed to
    the shared checkpoint folder: that fixes partition ids and row order
    for the two uses below and cuts the lineage.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = (sorted_df.withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    use_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    # At most (partitions + groups) rows: safe to broadcast.
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = numbered.join(F.broadcast(offsets.drop("_n")), ["_pid", *group_cols])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_first", "_offset"))


def position_in_small_group(df: DataFrame, group_cols: list[str], order: list[Column],
                            name: str = "position") -> DataFrame:
    """Window ``row_number`` for groups known to be small (a farm's robots or months)."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
