"""Streaming herd tables: diverted-milk alerts, the daily history, the cow triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from herdspark.functions.nested import nan_to_null
from herdspark.operators.period import materialized, period_stats, reporting_period
from herdspark.operators.triage import TRIAGE_COLUMNS, cow_triage
from herdspark.plans.jobs import HISTORY_PARTITION, MERGED_PARTITION, rebalanced, touched_partitions
from herdspark.sources.tables import stream_path
from herdspark.sources.versions import read_newest, write_version, written_partitions
from herdspark.schemas import ANIMAL_DAILY, ANIMALS, COWS_TABLE, MILK_DIVERSIONS, ROBOT_SCORES
from herdspark.session import use_checkpoint_dir
from herdspark.streaming.sinks import epoch_sink, kept, read_epochs, table_or_empty, write_epoch


def _stream(spark: SparkSession, schema: T.StructType, source: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- diverted milk ---------------------------------------------------------------------

def _diversion_partials(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("animal_id").isNotNull())
            .groupBy("farm_id", "animal_id", F.to_date("ts").alias("day"))
            .agg(F.sum(F.coalesce(F.nanvl("diverted_milk", F.lit(None).cast("double")), F.lit(0.0)))
                 .alias("diverted_milk"), F.count(F.lit(1)).alias("events")))


DIVERSION_PARTIALS = "farm_id string, animal_id long, day date, diverted_milk double, events long"


def start_diversion_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the per-cow daily diverted-milk stream (every record counts)."""
    stream = _stream(spark, MILK_DIVERSIONS, source, max_files_per_trigger)
    return _start(stream, epoch_sink(_diversion_partials, sink), checkpoint, available_now)


def diversion_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Cow-days with a positive diverted total, summed over the partials."""
    parts = read_epochs(spark, sink, DIVERSION_PARTIALS)
    agg = parts.groupBy("farm_id", "animal_id", "day").agg(
        F.sum("diverted_milk").alias("diverted_milk"), F.sum("events").cast("long").alias("events"))
    return agg.where(F.col("diverted_milk") > 0)


# --- daily history upsert ------------------------------------------------------------------

UPSERT_COLUMNS = ["farm_id", "animal_id", "day", "milk_yield", "relative_yield", "milkings",
                  "kickoffs", "incompletes", "cell_count"]
UPSERT_SCHEMA = T.StructType([
    T.StructField("animal_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("milk_yield", T.DoubleType()), T.StructField("relative_yield", T.DoubleType()),
    T.StructField("milkings", T.IntegerType()), T.StructField("kickoffs", T.IntegerType()),
    T.StructField("incompletes", T.IntegerType()), T.StructField("cell_count", T.DoubleType()),
    T.StructField("farm_id", T.StringType()), T.StructField("month", T.StringType())])
KEY = ["farm_id", "animal_id", "day"]


def _greatest_per_key(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*KEY).agg(F.max(F.struct(*UPSERT_COLUMNS)).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in UPSERT_COLUMNS])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stream-maintained history with its partition month."""
    return read_newest(spark, path, HISTORY_PARTITION, UPSERT_SCHEMA).select(*UPSERT_COLUMNS, "month")


def _history_merger(history: str, quarantine: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        with kept(batch) as rows:
            merge_rows(rows, epoch_id)

    def merge_rows(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        use_checkpoint_dir(spark)
        rows = nan_to_null(batch).withColumn("animal_id", F.coalesce("basic_animal_id", "alt_animal_id"))
        (rows.where(F.col("animal_id").isNull()).drop("animal_id")
         .withColumn("reason", F.lit("no animal id")).withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(quarantine))
        keyed = rows.where(F.col("animal_id").isNotNull()).withColumn("day", F.to_date("day"))
        fresh = _greatest_per_key(keyed.select(*UPSERT_COLUMNS)).withColumn(
            "month", F.date_format("day", "yyyy-MM")).checkpoint()
        current = touched_partitions(read_history(spark, history), fresh.select("farm_id", "month").distinct())
        merged = _greatest_per_key(current.select(*UPSERT_COLUMNS).unionByName(fresh.select(*UPSERT_COLUMNS)))
        write_version(merged.withColumn("month", F.date_format("day", "yyyy-MM")), history,
                      HISTORY_PARTITION, written_partitions(spark, history, MERGED_PARTITION))

    return merge


def start_daily_history_upsert(spark: SparkSession, source: str, history: str, quarantine: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging synced daily records into the history table.

    Each batch keeps the greatest row per (farm, animal, day) and merges it
    with the touched (farm, month) partitions, so the result does not
    depend on arrival order and a replayed batch changes nothing. Merged months
    are written beside the old ones: a stop at any moment loses no rows.
    """
    stream = _stream(spark, ANIMAL_DAILY, source, max_files_per_trigger)
    return _start(stream, _history_merger(history, quarantine), checkpoint, available_now)


def daily_history(spark: SparkSession, history: str) -> DataFrame:
    """The current history rows, one per (farm, animal, day)."""
    return read_history(spark, history).select(*UPSERT_COLUMNS)


# --- cow triage ------------------------------------------------------------------------------

TRIAGE_SOURCES = {"animal_daily": ANIMAL_DAILY, "robot_scores": ROBOT_SCORES,
                  "milk_diversions": MILK_DIVERSIONS}


NEWEST_DAYS = "farm_id string, day timestamp_ntz"


def _landed(spark: SparkSession, path: str, schema: T.StructType, farms: DataFrame,
            months: tuple[str, str]) -> DataFrame:
    """The farms' landed records of the given months; other months' folders are not read."""
    stored = T.StructType([*schema.fields, T.StructField("month", T.StringType()), T.StructField("epoch", T.LongType())])
    rows = table_or_empty(spark, path, stored).where(F.col("month").between(*months))
    return rows.join(farms, "farm_id", "left_semi").select(*schema.fieldNames())


def _triage_refresher(landing: str, animals_path: str, cows: str):
    def refresh(batch: DataFrame, epoch_id: int) -> None:
        with kept(batch) as rows:
            refresh_farms(rows, epoch_id)

    def refresh_farms(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        for kind, schema in TRIAGE_SOURCES.items():
            part = batch.where(F.col("kind") == kind).select(*schema.fieldNames())
            time = "day" if "day" in schema.fieldNames() else "ts"
            part = part.withColumns({"month": F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")),
                                     "epoch": F.lit(epoch_id)})
            (rebalanced(part, ["month"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "epoch").parquet(f"{landing}/{kind}"))
        write_epoch(batch.where("kind = 'animal_daily'").groupBy("farm_id").agg(F.max("day").alias("day")),
                    f"{landing}/newest", epoch_id)
        touched = batch.select("farm_id").distinct().checkpoint()
        newest = read_epochs(spark, f"{landing}/newest", NEWEST_DAYS).join(touched, "farm_id", "left_semi")
        periods = materialized(reporting_period(newest))
        stats = period_stats(periods)
        if stats is None:
            return
        months = (f"{stats.lo:%Y-%m}", f"{stats.hi:%Y-%m}")
        landed = {kind: _landed(spark, f"{landing}/{kind}", schema, touched, months)
                  for kind, schema in TRIAGE_SOURCES.items()}
        animals = spark.read.schema(ANIMALS).parquet(animals_path).join(touched, "farm_id", "left_semi")
        result = cow_triage(landed["animal_daily"], animals, landed["robot_scores"],
                            landed["milk_diversions"], periods=periods).select(*TRIAGE_COLUMNS)
        (rebalanced(result, ["farm_id"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("farm_id").parquet(cows))
        # Every touched farm's current period, written even when its list is empty.
        (periods.select("farm_id", "period_start").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("farm_id").parquet(f"{landing}/periods"))

    return refresh


def start_cow_triage_stream(spark: SparkSession, daily_source: str, scores_source: str,
                            diversions_source: str, animals_path: str, landing: str, cows: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every farm's attention list current as records arrive.

    The three record streams are unioned by name into one query, with a
    ``kind`` column. Each batch lands its records per month and epoch
    (replays overwrite their own epoch) and each farm's newest day, then
    re-triages only the farms it touched, from the months that their periods
    span, and replaces their partitions of the cows table: a farm's
    period re-anchors on its newest day, so cows drop out when their rows
    leave the period.
    """
    parts = [_stream(spark, schema, source, max_files_per_trigger).withColumn("kind", F.lit(kind))
             for (kind, schema), source in zip(TRIAGE_SOURCES.items(),
                                               (daily_source, scores_source, diversions_source))]
    tagged = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    return _start(tagged, _triage_refresher(landing, animals_path, cows), checkpoint, available_now)


def cows_table(spark: SparkSession, cows: str, landing: str) -> DataFrame:
    """The streaming-maintained cows table: each farm's rows of its current period.

    A farm whose list became empty keeps its last written partition (a
    partition overwrite cannot write nothing); its rows belong to an older
    period and are filtered out here. Landed records are only ever added,
    so within an unchanged period a farm's list can only grow.
    """
    current = spark.read.schema("period_start date, farm_id string").parquet(f"{landing}/periods")
    # Declared: an inferred partition column would read farm "007" as a number.
    rows = spark.read.schema(COWS_TABLE).parquet(cows)
    return rows.join(current, ["farm_id", "period_start"], "left_semi").select(*TRIAGE_COLUMNS)
