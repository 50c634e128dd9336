"""Read the raw farm tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from herdspark.schemas import RAW_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table, ``<base_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FarmTables:
    """Lazy handles on the raw tables of one data folder.

    Each attribute is a fresh scan, so Catalyst prunes columns and pushes
    filters per use; nothing is read until an action runs.
    """

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def farms(self) -> DataFrame:
        return self.table("farms")

    @property
    def animals(self) -> DataFrame:
        return self.table("animals")

    @property
    def animal_daily(self) -> DataFrame:
        return self.table("animal_daily")

    @property
    def robot_scores(self) -> DataFrame:
        return self.table("robot_scores")

    @property
    def milk_diversions(self) -> DataFrame:
        return self.table("milk_diversions")

    @property
    def milking_robots(self) -> DataFrame:
        return self.table("milking_robots")

    @property
    def robot_visits(self) -> DataFrame:
        return self.table("robot_visits")

    @property
    def robot_states(self) -> DataFrame:
        return self.table("robot_states")

    @property
    def calvings(self) -> DataFrame:
        return self.table("calvings")

    @property
    def robot_alarms(self) -> DataFrame:
        return self.table("robot_alarms")


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches a folder or a glob. A single file (such as
    ``<dir>/robot_visits.parquet``) is matched exactly by a one-file glob
    whose last character is bracketed; folders and globs pass unchanged.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return path.rstrip("/")[:-1] + "[" + path.rstrip("/")[-1] + "]"
    return path
