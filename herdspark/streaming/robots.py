"""Streaming robot tables: daily litres and daily visit counts, late records included.

Visits arrive in ``synced_at`` order; a record synced more than 7 days
after its visit is ignored. Repeated sends are dropped with
``dropDuplicatesWithinWatermark`` on ``visit_id`` (state kept for the
7-day lateness window, keyed by visit, so no single key grows). The sums
are written as per-batch partials, so a late visit updates an
already-written day when the partials are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdspark.sources.tables import stream_path
from herdspark.schemas import ROBOT_VISITS
from herdspark.streaming.sinks import epoch_sink, read_epochs

LATENESS = "7 days"


def visit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw visit records as a stream, with the declared schema."""
    reader = spark.readStream.schema(ROBOT_VISITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def accepted_visits(visits: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Visits synced within ``lateness`` of their start, each ``visit_id`` once.

    The watermark follows the earlier of start and sync: no visit starts after
    it was synced, so one farm's wrong clock cannot run ahead of the others and
    make their visits look late.
    """
    timely = visits.where(F.col("synced_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))
    # Watermarks need a zone-aware timestamp; the session zone maps it 1:1.
    return (timely.withColumn("event_time", F.least("ts", "synced_at").cast("timestamp"))
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["visit_id"])
            .withColumn("day", F.to_date("ts")))


def _litres_partials(batch: DataFrame) -> DataFrame:
    milk = batch.where(F.col("refused") == F.lit(False))
    litres = [F.sum("litres").alias("litres")]
    per_device = (milk.where(F.col("device_id").isNotNull()).groupBy("farm_id", "device_id", "day")
                  .agg(*litres).withColumn("is_total", F.lit(False)))
    totals = (milk.groupBy("farm_id", "day").agg(*litres)
              .withColumn("device_id", F.lit(None).cast("long")).withColumn("is_total", F.lit(True)))
    return per_device.unionByName(totals)


LITRES_PARTIALS = "farm_id string, day date, litres double, device_id long, is_total boolean"


def start_robot_daily_litres(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily-litres stream (per robot and farm total)."""
    writer = (accepted_visits(visit_stream(spark, source, max_files_per_trigger)).writeStream
              .foreachBatch(epoch_sink(_litres_partials, sink))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def robot_daily_litres(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily litres from the partials: NULL litres skipped, 0 if all NULL."""
    parts = read_epochs(spark, sink, LITRES_PARTIALS)
    return (parts.groupBy("farm_id", "device_id", "day", "is_total")
            .agg(F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"))
            .select("farm_id", "device_id", "day", "litres"))


def _count_partials(batch: DataFrame) -> DataFrame:
    milk = F.col("refused") == F.lit(False)
    return batch.groupBy("farm_id", "device_id", "day").agg(
        F.count_if(milk).alias("milkings"),
        F.count_if(F.col("refused") == F.lit(True)).alias("refusals"),
        F.count_if(milk & (F.col("kickoff") == F.lit(True))).alias("kickoffs"),
        F.count_if(milk & (F.col("incomplete") == F.lit(True))).alias("incompletes"))


COUNT_PARTIALS = ("farm_id string, device_id long, day date, milkings long, refusals long, "
                  "kickoffs long, incompletes long")


def start_robot_day_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the per-robot daily visit counts stream (NULL device is its own group)."""
    writer = (accepted_visits(visit_stream(spark, source, max_files_per_trigger)).writeStream
              .foreachBatch(epoch_sink(_count_partials, sink))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def robot_day_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts per robot and day, summed over the partials."""
    parts = read_epochs(spark, sink, COUNT_PARTIALS)
    return parts.groupBy("farm_id", "device_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("milkings", "refusals", "kickoffs", "incompletes")])


# --- cows that no robot has milked ----------------------------------------------------------

SIGHTINGS = "farm_id string, animal_id long, ts timestamp_ntz"


def _sightings(batch: DataFrame) -> DataFrame:
    """The batch's milkings, and per farm its newest visit of any kind (without a cow)."""
    milkings = batch.where((F.col("refused") == F.lit(False)) & F.col("animal_id").isNotNull()).select(
        "farm_id", "animal_id", "ts").distinct()
    clock = batch.groupBy("farm_id").agg(F.max("ts").alias("ts")).withColumn("animal_id", F.lit(None).cast("long"))
    return milkings.unionByName(clock)


def start_overdue_milkings(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start recording milkings and each farm's clock; records synced over 7 days late are ignored.

    A farm's clock is its newest visit by any cow, so a cow becomes overdue
    without a record of her own. Every batch is stored once, under its number.
    """
    visits = visit_stream(spark, source, max_files_per_trigger)
    timely = visits.where(F.col("synced_at") <= F.col("ts") + F.expr(f"INTERVAL {LATENESS}"))
    writer = timely.writeStream.foreachBatch(epoch_sink(_sightings, sink)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_alerts(spark: SparkSession, sink: str, hours: int = 12) -> DataFrame:
    """One alert per milking that was not followed by another within ``hours``; open ones have no ``milked_at``.

    Alerts follow from the stored milkings alone: late ones split or withdraw
    them, and neither the order of arrival nor a restart changes them.
    """
    seen = read_epochs(spark, sink, SIGHTINGS)
    clock = seen.groupBy("farm_id").agg(F.max("ts").alias("now"))
    following = F.lead("ts").over(Window.partitionBy("farm_id", "animal_id").orderBy("ts"))
    milkings = (seen.where("animal_id is not null").select("farm_id", "animal_id", "ts").distinct()
                .withColumn("milked_at", following).withColumn("due_at", F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS")))
    return milkings.join(clock, "farm_id").where(F.coalesce("milked_at", "now") > F.col("due_at")).select(
        "farm_id", "animal_id", F.col("ts").alias("last_milking"), "due_at", "milked_at")
