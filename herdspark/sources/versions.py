"""Tables whose groups of rows are replaced as versions.

A rerun writes its rows as a new version beside the old ones, then lists every
group it covers, those left without rows included. Readers take each group's
newest listed version, so they never see half a rerun, and a group that became
empty keeps no old rows. Rows of other groups are not rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Folders of one column can be large. A rebalance (not a plain repartition)
    lets adaptive execution split a skewed one, such as the large farm's, over
    several tasks and files, and merge small ones, so no single task writes a
    third of a day.

    Folders of several columns, such as a farm's day, are small but many, and
    their number takes the time, not their bytes. A rebalance splits every
    partition that has grown large, and with it each of its folders, into
    several files. So these are repartitioned: one task writes a folder whole.
    """
    if len(columns) == 1:
        return df.hint("rebalance", *columns)
    return df.repartition(*columns)


def _listed(spark: SparkSession, path: str) -> DataFrame | None:
    """The groups written so far with their versions; none before the first write."""
    try:
        return spark.read.parquet(f"{path}/versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def next_version(spark: SparkSession, path: str) -> str:
    """A version name that sorts after all that are listed, whatever the writers' clocks say."""
    listed = _listed(spark, path)
    newest = listed.agg(F.max("version")).first()[0] if listed is not None else None
    number = int(newest.split("-")[0]) + 1 if newest else 0
    return f"{number:012d}-{uuid.uuid4().hex[:8]}"


def written_partitions(spark: SparkSession, path: str, default: list[str]) -> list[str]:
    """The partition columns of the rows already at ``path``, which later versions must share, else ``default``."""
    try:
        # The columns found in folder names follow those of the given schema.
        found = spark.read.schema("value int").parquet(f"{path}/rows").columns[1:]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    return [name for name in found if name != "version"] or default


def write_version(rows: DataFrame, path: str, groups: list[str], partitions: list[str],
                  covered: DataFrame | None = None) -> None:
    """Write ``rows`` as the newest version of their groups.

    ``groups`` names the columns whose values are replaced as one. ``covered``
    lists all groups that this run computed; without it, those in ``rows``. A
    run that stops before it lists them leaves the table as it was.
    """
    write_arranged(rebalanced(rows, partitions), path, groups, partitions, covered)


def write_arranged(rows: DataFrame, path: str, groups: list[str], partitions: list[str],
                   covered: DataFrame | None = None) -> None:
    """:func:`write_version` for rows whose tasks hold few folders each already: they are not shuffled again."""
    version = next_version(rows.sparkSession, path)
    target = f"{path}/rows/version={version}"
    rows.write.partitionBy(*partitions).parquet(target)
    if covered is None:
        covered = rows.sparkSession.read.schema(_declared(rows.schema, partitions)).parquet(target)
    (covered.select(*groups).distinct().withColumn("version", F.lit(version))
     .write.mode("append").parquet(f"{path}/versions"))


def read_newest(spark: SparkSession, path: str, groups: list[str], schema: T.StructType) -> DataFrame:
    """The rows of every group's newest version, with the columns of ``schema``; no rows before the first write.

    The versions that are still some group's newest (at most one per run) reach
    the scan as literals, so the folders of replaced ones are not opened.
    """
    listed = _listed(spark, path)
    if listed is None:
        return spark.createDataFrame([], schema)
    newest = listed.groupBy(*groups).agg(F.max("version").alias("version"))
    live = sorted(r["version"] for r in newest.select("version").distinct().collect())
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())])).parquet(
        f"{path}/rows").where(F.col("version").isin(live))
    same = F.col("rows.version") == F.col("newest.version")
    for column in groups:
        same &= F.col(f"rows.{column}").eqNullSafe(F.col(f"newest.{column}"))
    return rows.alias("rows").join(newest.alias("newest"), same, "left_semi").select(*schema.fieldNames())


def _declared(schema: T.StructType, partitions: list[str]) -> T.StructType:
    """``schema`` with its partition columns last, as a partitioned read returns them."""
    return T.StructType([f for f in schema.fields if f.name not in partitions]
                        + [schema[name] for name in partitions])
