"""Batch jobs that write tables: ingest, merge, incremental refresh, export, publish.

Tables that later runs change are written as versions (see
:mod:`herdspark.sources.versions`): a run that stops halfway leaves what was
there, and the rerun gives the full result. Load jobs that write a folder of
their own use dynamic partition overwrite, so a rerun replaces its partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.functions.nested import nan_to_null
from herdspark.schemas import (
    ANIMAL_DAILY, COWS_TABLE, DAILY_HISTORY, MONTHLY_PRODUCTION, ROBOT_VISITS, STATE_HISTORY, TRIAGE_BACKFILL,
)
from herdspark.session import use_checkpoint_dir
from herdspark.sources.versions import read_newest, rebalanced, write_arranged, write_version, written_partitions

HISTORY_COLUMNS = [f.name for f in DAILY_HISTORY.fields]
# Column order used to pick one row among same-key rows (greatest wins).
MERGE_ORDER = ["farm_id", "animal_id", "day", "milk_yield", "relative_yield", "milkings", "kickoffs",
               "incompletes", "conductivity", "cell_count", "fat", "protein", "feed", "dry_matter",
               "refusals", "duration_s", "group_id", "lactation", "repro_status", "days_in_milk"]
DAILY_KEY = ["farm_id", "animal_id", "day"]


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet") -> None:
    (rebalanced(df, partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).format(fmt).save(path))


# --- daily history -------------------------------------------------------------------

def clean_daily(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw daily rows into history rows and quarantined keyless rows.

    History rows get ``animal_id`` (basic id, else the alternative id), the
    calendar ``day`` and NaN as NULL in every double; repeats are kept.
    """
    rows = nan_to_null(daily).withColumn("animal_id", F.coalesce("basic_animal_id", "alt_animal_id"))
    history = rows.where(F.col("animal_id").isNotNull()).select(
        "farm_id", "animal_id", F.to_date("day").alias("day"),
        *[c for c in HISTORY_COLUMNS if c not in ("farm_id", "animal_id", "day")])
    quarantine = rows.where(F.col("animal_id").isNull()).drop("animal_id").withColumn(
        "reason", F.lit("no animal id"))
    return history, quarantine


def _with_month(history: DataFrame) -> DataFrame:
    return history.withColumn("month", F.date_format("day", "yyyy-MM"))


#: What a rerun or merge replaces as one; loaded records also have a folder for each.
HISTORY_PARTITION = ["farm_id", "month"]
#: Folders of merged histories: their number, and so the time to write them, does not grow with the farms.
MERGED_PARTITION = ["month"]
HISTORY_TABLE = T.StructType([*DAILY_HISTORY.fields, T.StructField("month", T.StringType())])


def write_daily_history(history: DataFrame, path: str, partitions: list[str] = MERGED_PARTITION,
                        covered: DataFrame | None = None) -> None:
    """Replace the farm-months of ``history`` in the daily history table.

    ``partitions`` names the folders of a new table; an existing one keeps its own.
    ``covered`` lists the farm-months, where that is cheaper than finding them in the files written.
    """
    write_version(_with_month(history), path, HISTORY_PARTITION,
                  written_partitions(history.sparkSession, path, partitions), covered)


def read_daily_history(spark: SparkSession, path: str) -> DataFrame:
    """The daily history table with its declared schema (partition columns included)."""
    return read_newest(spark, path, HISTORY_PARTITION, HISTORY_TABLE)


@dataclass
class IngestResult:
    history_path: str
    quarantine_path: str


def ingest_animal_daily(spark: SparkSession, source_path: str, history_path: str,
                        quarantine_path: str) -> IngestResult:
    """Load raw daily records (declared schema), clean them and write the history.

    Keyless rows go to the quarantine folder with a reason. History is
    partitioned by farm and month; a rerun rewrites the same partitions.
    """
    raw = spark.read.schema(ANIMAL_DAILY).parquet(source_path)
    history, quarantine = clean_daily(raw)
    # Two columns of the raw records tell the farm-months; the history has a file for each, all to be opened.
    write_daily_history(history, history_path, HISTORY_PARTITION, covered=_with_month(history))
    _overwrite_partitions(quarantine, quarantine_path, ["farm_id"])
    return IngestResult(history_path, quarantine_path)


def merge_daily(history: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per (farm, animal, day): batch rows win, then the greatest row.

    Greatest compares the columns in :data:`MERGE_ORDER` with NULL lowest,
    so the result does not depend on arrival order and merging the same
    batch again changes nothing.
    """
    tagged = (history.select(*MERGE_ORDER).withColumn("_side", F.lit(0))
              .unionByName(batch.select(*MERGE_ORDER).withColumn("_side", F.lit(1))))
    best = tagged.groupBy(*DAILY_KEY).agg(F.max(F.struct("_side", *MERGE_ORDER)).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in MERGE_ORDER])


#: Parts of a month, by cow, that :func:`keyed_history` deals to the tasks: each writes a file.
MONTH_PARTS = 16


def _keyed_by_month(rows: DataFrame) -> DataFrame:
    """The greatest row of each (farm, animal, day) with its month, whole parts of a month in each task."""
    parts = (_with_month(rows.select(*MERGE_ORDER))
             .withColumn("_part", F.pmod(F.hash("farm_id", "animal_id"), F.lit(MONTH_PARTS)))
             .repartition("month", "_part"))
    same_day = Window.partitionBy("month", "_part", *DAILY_KEY).orderBy(
        *[F.desc_nulls_last(c) for c in MERGE_ORDER if c not in DAILY_KEY])
    return (parts.withColumn("_place", F.row_number().over(same_day)).where(F.col("_place") == 1)
            .select(*MERGE_ORDER, "month"))


def keyed_history(rows: DataFrame) -> DataFrame:
    """History rows reduced to one row per (farm, animal, day): the greatest."""
    return _keyed_by_month(rows).drop("month")


def start_merged_history(rows: DataFrame, path: str) -> None:
    """Write a new history table for merges from ``rows``, reduced as by :func:`keyed_history`.

    One shuffle serves both the reduction and the folders, a month each.
    """
    write_arranged(_keyed_by_month(rows), path, HISTORY_PARTITION, MERGED_PARTITION)


#: (farm, month) pairs that are broadcast; more are joined as the planner sees fit.
MAX_BROADCAST_PAIRS = 1_000_000


def touched_partitions(history: DataFrame, touched: DataFrame) -> DataFrame:
    """History rows of the (farm, month) pairs in ``touched``, reading no other month.

    The distinct months (a few hundred at most) are literal partition filters;
    the join then keeps each farm's own months.
    """
    months = [r["month"] for r in touched.select("month").distinct().collect()]
    small = touched.count() <= MAX_BROADCAST_PAIRS
    return history.where(F.col("month").isin(months)).join(
        F.broadcast(touched) if small else touched, ["farm_id", "month"], "left_semi")


def upsert_daily_history(spark: SparkSession, history_path: str, batch: DataFrame) -> DataFrame:
    """Merge a synced batch into the keyed history table; returns the touched (farm, month) pairs.

    The table holds one row per (farm, animal, day) (see :func:`keyed_history`).
    Only months the batch touches are read; its farm-months are written anew beside the old ones.
    """
    use_checkpoint_dir(spark)
    batch = _with_month(batch.select(*MERGE_ORDER)).checkpoint()
    touched = batch.select("farm_id", "month").distinct().checkpoint()
    current = touched_partitions(read_daily_history(spark, history_path), touched)
    write_daily_history(merge_daily(current.drop("month"), batch.drop("month")), history_path)
    return touched


# --- monthly production --------------------------------------------------------------

def monthly_from_history(history: DataFrame) -> DataFrame:
    """Monthly production means per cow-day from history rows (already keyed)."""
    return (history.groupBy("farm_id", F.date_format("day", "yyyy-MM").alias("period")).agg(
        F.avg(F.col("milk_yield")).alias("avg_yield"),
        F.avg(F.col("milkings").cast("double")).alias("milkings_per_day"),
        F.avg(F.col("refusals").cast("double")).alias("refusals_per_day"),
        F.avg(F.col("incompletes").cast("double")).alias("incompletes_per_day")))


FARM_MONTH = ["farm_id", "period"]


def write_monthly_production(monthly: DataFrame, path: str, covered: DataFrame | None = None) -> None:
    """Replace farm-months of the monthly production table (see :mod:`herdspark.sources.versions`)."""
    write_version(monthly, path, FARM_MONTH, ["period"], covered)


def read_monthly_production(spark: SparkSession, path: str) -> DataFrame:
    return read_newest(spark, path, FARM_MONTH, MONTHLY_PRODUCTION)


def refresh_monthly_production(spark: SparkSession, history_path: str, monthly_path: str,
                               touched: DataFrame) -> None:
    """Recompute the touched (farm, month) pairs and replace them, and only them, in the monthly table."""
    history = touched_partitions(read_daily_history(spark, history_path), touched)
    write_monthly_production(monthly_from_history(history), monthly_path,
                             touched.select("farm_id", F.col("month").alias("period")))


# --- robot visits --------------------------------------------------------------------

def ingest_robot_visits(spark: SparkSession, source_path: str, visits_path: str,
                        quarantine_path: str) -> None:
    """Load raw visits (declared schema), drop repeated sends, write the visit history.

    Rows without farm or time are quarantined; the rest are written once
    per ``visit_id``, partitioned by farm and day.
    """
    raw = nan_to_null(spark.read.schema(ROBOT_VISITS).parquet(source_path))
    bad = F.col("farm_id").isNull() | F.col("ts").isNull()
    _overwrite_partitions(raw.where(bad).withColumn("reason", F.lit("no farm or time"))
                          .withColumn("part", F.lit("quarantine")), quarantine_path, ["part"])
    good = raw.where(~bad).dropDuplicates(["visit_id"]).withColumn("day", F.to_date("ts"))
    _overwrite_partitions(good, visits_path, ["farm_id", "day"])


VISIT_HISTORY = T.StructType([*ROBOT_VISITS.fields, T.StructField("day", T.DateType())])


def read_visit_history(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(VISIT_HISTORY).parquet(path)
    return rows.select("visit_id", "farm_id", "device_id", "animal_id", "ts", "day", "refused",
                       "litres", "attach_s", "milking_s", "kickoff", "incomplete", "synced_at")


# --- triage list ---------------------------------------------------------------------

def write_cows_table(cows: DataFrame, path: str, farms: DataFrame) -> None:
    """The serving cows table, one partition per farm; a rerun replaces each farm's period.

    ``farms`` lists the farms triaged: one whose list became empty loses its old rows.
    """
    write_version(cows, path, ["farm_id"], ["farm_id"], farms)


def read_cows_table(spark: SparkSession, path: str) -> DataFrame:
    """Every farm's current triage list."""
    return read_newest(spark, path, ["farm_id"], COWS_TABLE)


COW_RECORD = T.StructType([
    T.StructField("farm_id", T.StringType()), T.StructField("animal_id", T.LongType()),
    T.StructField("number", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("registration", T.StringType()), T.StructField("period_start", T.StringType()),
    T.StructField("period_end", T.StringType()), T.StructField("days_with_data", T.LongType()),
    T.StructField("group_id", T.IntegerType()), T.StructField("lactation", T.IntegerType()),
    T.StructField("days_in_milk", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "daily_yield", "relative_yield", "milkings_per_day", "kickoff_pct", "incomplete_pct",
        "conductivity", "cell_count", "fat", "protein", "feed_efficiency", "diverted_milk",
        "adaptability", "robot_rank")],
    T.StructField("priority", T.StringType()), T.StructField("reasons", T.StringType()),
])


def write_records_json(df: DataFrame, path: str, folder_by: str | None = None) -> None:
    """UTF-8 JSON Lines with every field written (NULL as null, NaN as null).

    Dates are ``yyyy-MM-dd`` text and decimals numbers with their scale.
    With ``folder_by`` the records go to one folder per value of that
    column, which is copied to ``folder`` so the records keep it.
    """
    rows = nan_to_null(df)
    writer_rows = rebalanced(rows.withColumn("folder", F.col(folder_by)), ["folder"]) if folder_by else rows
    writer = (writer_rows.write.mode("overwrite").option("ignoreNullFields", "false")
              .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd"))
    (writer.partitionBy("folder") if folder_by else writer).json(path)


def export_cow_records(cows: DataFrame, path: str) -> DataFrame:
    """Write the triage list as JSON Lines, a folder per farm; returns counts per priority."""
    write_records_json(cows, path, folder_by="farm_id")
    return cows.groupBy("priority").agg(F.count(F.lit(1)).alias("cows"))


def read_cow_records(spark: SparkSession, path: str) -> DataFrame:
    """Exported triage records read back with their declared schema."""
    schema = T.StructType([*COW_RECORD.fields, T.StructField("folder", T.StringType())])
    return spark.read.schema(schema).json(path).select(*[f.name for f in COW_RECORD.fields])


# --- serving tables --------------------------------------------------------------------

# Serving tables read one farm at a time and large enough to split by farm.
FARM_PARTITIONED = {"cows": COWS_TABLE}


RUN_LISTING = "number long, run_id string, published_at timestamp_ntz"


def publish_serving_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                           run_id: str | None = None) -> str:
    """Write every serving table of one run, then list the run in ``root/published``.

    Readers take the run listed last, so they see either the previous run or
    this one complete, never a mix and never nothing. Returns the run id.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    for name, df in tables.items():
        if name in FARM_PARTITIONED:
            rebalanced(df, ["farm_id"]).write.partitionBy("farm_id").parquet(f"{root}/runs/{run_id}/{name}")
        else:
            df.write.parquet(f"{root}/runs/{run_id}/{name}")
    last = _last_run(spark, root)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(last.number + 1 if last else 0, run_id, now)], RUN_LISTING)
     .coalesce(1).write.mode("append").json(f"{root}/published"))
    return run_id


def _last_run(spark: SparkSession, root: str) -> Row | None:
    try:
        return spark.read.schema(RUN_LISTING).json(f"{root}/published").orderBy(F.desc("number"), F.desc("run_id")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_run(spark: SparkSession, root: str) -> str:
    """The run that readers are to use; a page looks it up once and reads all its tables from it."""
    last = _last_run(spark, root)
    if last is None:
        raise FileNotFoundError(f"nothing has been published below {root}")
    return last.run_id


def read_serving_table(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """A table of one published run, by default the current one (farm ids read as text)."""
    path = f"{root}/runs/{run_id or current_run(spark, root)}/{name}"
    if name in FARM_PARTITIONED:
        return spark.read.schema(FARM_PARTITIONED[name]).parquet(path)
    return spark.read.parquet(path)


def write_triage_backfill(counts: DataFrame, path: str, months: DataFrame | None = None) -> None:
    """Monthly priority counts, one partition per month; a rerun replaces those months.

    ``months`` lists the months triaged, for those that may have become empty.
    """
    write_version(counts, path, ["month"], ["month"], months)


def read_triage_backfill(spark: SparkSession, path: str) -> DataFrame:
    return read_newest(spark, path, ["month"], TRIAGE_BACKFILL)


def write_state_history(states: DataFrame, path: str, farms: DataFrame) -> None:
    """The cows' state history, one partition per farm; a rerun replaces each farm in ``farms``."""
    write_version(states, path, ["farm_id"], ["farm_id"], farms)


def read_state_history(spark: SparkSession, path: str) -> DataFrame:
    return read_newest(spark, path, ["farm_id"], STATE_HISTORY)


def triage_from_history(spark: SparkSession, history_path: str, animals: DataFrame,
                        scores: DataFrame, diversions: DataFrame,
                        quarantine_path: str | None = None) -> DataFrame:
    """The cow triage read from the farm- and month-partitioned daily history.

    The same result as triaging the raw daily records, but the anchor reads
    only each farm's newest month and the period filter prunes to the
    months it spans.
    """
    from herdspark.operators.period import reporting_period_from_history
    from herdspark.operators.triage import cow_triage

    history = read_daily_history(spark, history_path)
    keyless = (spark.read.schema(T.StructType([*ANIMAL_DAILY.fields, T.StructField("reason", T.StringType())]))
               .parquet(quarantine_path) if quarantine_path else None)
    return cow_triage(history, animals, scores, diversions,
                      periods=reporting_period_from_history(history, keyless=keyless))
