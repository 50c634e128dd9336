"""Cow health over time: treatment episodes and the weeks around calving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.numeric import exact, nan_to_null
from herdspark.operators.period import materialized, sized
from herdspark.operators.triage import ANIMAL_KEY, resolve_animal_key

#: Days before and after an episode over which cell counts are compared.
CELL_DAYS = 7
#: Days before and from calving on that the transition report covers.
TRANSITION_DAYS = 21


def diversion_episodes(diversions: DataFrame, daily: DataFrame) -> DataFrame:
    """Unbroken runs of days with diverted milk per cow: litres lost, cell counts around it, time to the next.

    A cow's days are numbered within the cow; an episode asks the daily records
    only for the fourteen dates around it, by an equality join, so no cow's
    history is multiplied.
    """
    days = (diversions.where(F.col("animal_id").isNotNull())
            .groupBy(*ANIMAL_KEY, F.to_date("ts").alias("date"))
            .agg(F.sum(F.coalesce(exact("diverted_milk"), F.lit(0))).alias("litres")).where("litres > 0"))
    by_day = Window.partitionBy(*ANIMAL_KEY).orderBy("date")
    runs = days.withColumn("run", F.date_sub("date", F.row_number().over(by_day)))
    episodes = runs.groupBy(*ANIMAL_KEY, "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.sum("litres").cast("double").alias("diverted_milk")).drop("run")
    following = F.lead("first_day").over(Window.partitionBy(*ANIMAL_KEY).orderBy("first_day"))
    episodes = materialized(episodes.withColumn("days_to_next", F.datediff(following, "last_day")))
    around = episodes.select(*ANIMAL_KEY, "first_day", F.explode(F.array(
        *[F.struct(F.lit("before").alias("side"), F.date_sub("first_day", n).alias("date")) for n in range(1, CELL_DAYS + 1)],
        *[F.struct(F.lit("after").alias("side"), F.date_add("last_day", n).alias("date")) for n in range(1, CELL_DAYS + 1)],
    )).alias("at")).select(*ANIMAL_KEY, "first_day", "at.side", "at.date")
    counts = resolve_animal_key(daily).select(
        *ANIMAL_KEY, F.to_date("day").alias("date"), nan_to_null("cell_count").alias("cells")).where("cells is not null")

    def mean(side: str):
        own = F.col("side") == side
        return F.avg(F.when(own, F.col("cells"))).alias(f"cells_{side}")

    cells = counts.join(sized(around), [*ANIMAL_KEY, "date"]).groupBy(*ANIMAL_KEY, "first_day").agg(mean("before"), mean("after"))
    return episodes.join(cells, [*ANIMAL_KEY, "first_day"], "left").select(
        *ANIMAL_KEY, "first_day", "last_day", "days", "diverted_milk", "cells_before", "cells_after", "days_to_next")


def transition_cow_report(calvings: DataFrame, daily: DataFrame) -> DataFrame:
    """Per calving, dry-matter intake before and after it and the rise in yield, day by day.

    The calendar is cut into spans as long as the weeks around a calving, which
    then lie in two of them at most. Calvings and daily records meet in an
    equality join on cow and span, so a record can serve two calvings and no
    calving is repeated for each of its dates.
    """
    key = [*ANIMAL_KEY, "calved_on"]

    def span(date: Column) -> Column:
        return F.floor(F.unix_date(date) / (2 * TRANSITION_DAYS))

    once = calvings.groupBy(*key).agg(F.max("lactation").alias("lactation"), F.max("difficulty").alias("difficulty"))
    spans = once.withColumn("span", F.explode(F.array_distinct(F.array(
        span(F.date_sub("calved_on", TRANSITION_DAYS)), span(F.date_add("calved_on", TRANSITION_DAYS - 1))))))
    records = resolve_animal_key(daily).withColumn("date", F.to_date("day")).select(
        *ANIMAL_KEY, "date", span(F.col("date")).alias("span"), "dry_matter", "milk_yield")
    near = (records.join(sized(spans), [*ANIMAL_KEY, "span"]).withColumn("day_offset", F.datediff("date", "calved_on"))
            .where(F.col("day_offset").between(-TRANSITION_DAYS, TRANSITION_DAYS - 1)))
    means = near.groupBy(*key, "lactation", "difficulty", "day_offset").agg(
        F.avg(nan_to_null("dry_matter")).alias("dry_matter"), F.avg(nan_to_null("milk_yield")).alias("milk_yield"))
    before = F.col("day_offset") < 0
    return means.groupBy(*key, "lactation", "difficulty").agg(
        F.avg(F.when(before, F.col("dry_matter"))).alias("dry_matter_before"),
        F.avg(F.when(~before, F.col("dry_matter"))).alias("dry_matter_after"),
        F.avg(F.when(~before, F.col("milk_yield"))).alias("yield_after"),
        F.array_sort(F.collect_list(F.struct("day_offset", "dry_matter", "milk_yield"))).alias("days"))
