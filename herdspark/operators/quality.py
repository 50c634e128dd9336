"""Data-quality views: raw-data problems, freshness, and robot vs herd litres."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.operators.period import MAX_BROADCAST_PERIODS, bounds_filter, materialized
from herdspark.operators.robots import dedupe_visits
from herdspark.operators.triage import ANIMAL_KEY, PLACEHOLDER_NUMBERS, resolve_animal_key


def data_quality_report(daily: DataFrame, animals: DataFrame) -> DataFrame:
    """Per farm: the dirty-data counts the triage absorbs silently.

    ``repeated_rows`` groups by every column (Spark's grouping treats NULL
    as equal to NULL and NaN as equal to NaN), one shuffle of the table.
    """
    doubles = [f.name for f in daily.schema.fields if isinstance(f.dataType, T.DoubleType)]
    nan_cells = sum((F.when(F.isnan(c), 1).otherwise(0) for c in doubles), F.lit(0))
    keyless = F.coalesce("basic_animal_id", "alt_animal_id").isNull()
    # Equal rows are grouped once; every count of rows follows from the group sizes.
    basic = (daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("farm_id").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(F.when(keyless, F.col("_n"))).alias("keyless_rows"), F.sum(nan_cells * F.col("_n")).alias("nan_cells")))
    seen = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id")).select(
        *ANIMAL_KEY).distinct()
    unknown = (seen.join(animals.select(*ANIMAL_KEY), ANIMAL_KEY, "left_anti")
               .groupBy("farm_id").agg(F.count(F.lit(1)).alias("unknown_animals")))
    placeholders = animals.groupBy("farm_id").agg(F.count_if(
        F.col("number").isNull() | F.col("number").isin(*PLACEHOLDER_NUMBERS)).alias("placeholder_animals"))
    out = basic.join(placeholders, "farm_id", "full_outer").join(unknown, "farm_id", "left")
    counts = ["rows", "repeated_rows", "keyless_rows", "nan_cells", "unknown_animals",
              "placeholder_animals"]
    return out.select("farm_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def sync_lag_report(farms: DataFrame, daily: DataFrame, visits: DataFrame) -> DataFrame:
    """Per farm: last sync, newest daily day and visit, and days behind the freshest farm."""
    newest_day = daily.groupBy("farm_id").agg(F.to_date(F.max("day")).alias("newest_day"))
    newest_visit = visits.groupBy("farm_id").agg(F.max("ts").alias("newest_visit"))
    out = (farms.select("farm_id", "last_sync").join(newest_day, "farm_id", "left")
           .join(newest_visit, "farm_id", "left"))
    # One row per farm: the window over all farms stays as small as the farm list.
    freshest = F.max("newest_day").over(Window.partitionBy())
    return out.withColumn("lag_days", F.datediff(freshest, F.col("newest_day")).cast("int")).select(
        "farm_id", "last_sync", "newest_day", "newest_visit", "lag_days")


def yield_reconciliation(visits: DataFrame, daily: DataFrame) -> DataFrame:
    """Per farm and day: robot-recorded litres against the herd records' daily yields.

    Days run from the farm's first to last visit date. Both sides are
    reduced to one row per farm and day before the full outer join.
    """
    v = dedupe_visits(visits.select("visit_id", "farm_id", "ts", "refused", "litres"))
    v = v.withColumn("day", F.to_date("ts"))
    # Repeated sends are exact copies, so first and last dates need no de-duplication.
    span = visits.groupBy("farm_id").agg(F.to_date(F.min("ts")).alias("_first"),
                                         F.to_date(F.max("ts")).alias("_last"))
    # One row per farm: checkpointed once, counted, and broadcast within the period limit, so the
    # daily rows are filtered without being shuffled by farm.
    span = materialized(span)
    stats = span.agg(F.count(F.lit(1)).alias("n"), F.min("_first").alias("lo"),
                     F.max("_last").alias("hi")).first()
    robot = (v.where(F.col("refused") == F.lit(False)).groupBy("farm_id", "day")
             .agg(F.sum(F.nanvl("litres", F.lit(None).cast("double"))).alias("robot_litres")))
    herd_rows = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id", "day",
                                                "milk_yield"))
    if stats["lo"] is not None:
        # The visit window's global bounds reach the daily scan as literal filters.
        herd_rows = herd_rows.where(bounds_filter(herd_rows, "day", stats["lo"],
                                                  stats["hi"] + dt.timedelta(days=1)))
    herd_rows = herd_rows.withColumn("day", F.to_date("day"))
    herd_rows = herd_rows.join(F.broadcast(span) if stats["n"] <= MAX_BROADCAST_PERIODS else span,
                               "farm_id").where(
        (F.col("day") >= F.col("_first")) & (F.col("day") <= F.col("_last")))
    herd = herd_rows.groupBy("farm_id", "day").agg(
        F.sum(F.nanvl("milk_yield", F.lit(None).cast("double"))).alias("herd_yield"))
    both = robot.join(herd, ["farm_id", "day"], "full_outer").join(span, "farm_id").where(
        (F.col("day") >= F.col("_first")) & (F.col("day") <= F.col("_last")))
    both = both.select("farm_id", "day",
                       F.coalesce("robot_litres", F.lit(0.0)).alias("robot_litres"),
                       F.coalesce("herd_yield", F.lit(0.0)).alias("herd_yield"))
    return both.where((F.col("robot_litres") > 0) | (F.col("herd_yield") > 0)).select(
        "farm_id", "day", "robot_litres", "herd_yield",
        (F.col("robot_litres") - F.col("herd_yield")).alias("difference"),
        F.when(F.col("herd_yield") != 0, F.col("robot_litres") / F.col("herd_yield")).alias("ratio"))
