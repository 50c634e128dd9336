"""Udder health: treatments and their success, early signs, the tank's cells and contagion at the robots.

All measures of a cow are taken per date, as means over that date's records, so
records that were synced twice change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.numeric import exact, nan_to_null, safe_div
from herdspark.operators.health import diversion_episodes
from herdspark.operators.period import in_period, materialized, reporting_period
from herdspark.operators.triage import ANIMAL_KEY, resolve_animal_key

#: Thousand cells per ml: below it an udder counts as cured, from HIGH_CELLS on as infectious.
LOW_CELLS, HIGH_CELLS = 200, 300
#: Days within which a treatment has to work.
RECOVERY_DAYS = 30
#: Days before a treatment that show the cow's usual yield.
USUAL_DAYS = 7

EPISODE = [*ANIMAL_KEY, "first_day"]


def _mean(measure: str) -> Column:
    return safe_div(F.sum(exact(measure)), F.count(nan_to_null(measure))).alias(measure)


def cow_dates(daily: DataFrame, *measures: str) -> DataFrame:
    """Per cow and ``date``, the mean of each measure over her records, NULL and NaN skipped."""
    return (resolve_animal_key(daily).groupBy(*ANIMAL_KEY, F.to_date("day").alias("date"))
            .agg(*[_mean(m) for m in measures]))


def _days_since(date: str | Column, start: str) -> Column:
    return F.datediff(date, F.col(start)).cast("int")


def treatment_outcome(diversions: DataFrame, daily: DataFrame) -> DataFrame:
    """Per treatment, whether cells fell below 200 within 30 days and how long yield took to come back.

    ``cells_recovered`` is NULL while that cannot be told: the 30 days are not
    over, or no cells were measured in them. A cow's treatments are joined with
    her dates, once to see her usual yield, once to find its return. Both joins
    read the same columns of the dates, so these are computed and shuffled once.
    """
    episodes = diversion_episodes(diversions, daily).select(*EPISODE, "last_day", "cells_before")
    dates = cow_dates(daily, "cell_count", "milk_yield").where("date is not null")
    after, days = F.col("date") > F.col("last_day"), _days_since("date", "last_day")
    usual = F.col("date").between(F.date_sub("first_day", USUAL_DAYS), F.date_sub("first_day", 1))

    seen = episodes.join(dates, ANIMAL_KEY).where(after | usual).groupBy(*EPISODE).agg(
        F.min(F.when(after & (F.col("cell_count") < LOW_CELLS), days)).alias("days_to_low_cells"),
        F.avg(F.when(usual, F.col("milk_yield"))).alias("yield_before"))
    newest = daily.groupBy("farm_id").agg(F.to_date(F.max("day")).alias("newest"))
    treated = episodes.join(seen, EPISODE, "left").join(newest, "farm_id", "left")
    same_cow = [F.col(f"treated.{c}") == F.col(f"dates.{c}") for c in ANIMAL_KEY]
    back = (treated.alias("treated").join(dates.alias("dates"), reduce(Column.__and__, same_cow, after), "left")
            .groupBy(*[F.col(f"treated.{c}").alias(c) for c in treated.columns]).agg(
                F.count_if((days <= RECOVERY_DAYS) & F.col("cell_count").isNotNull()).alias("measured"),
                F.min(F.when(F.round("milk_yield", 3) >= F.round("yield_before", 3), days)).alias("days_to_yield")))
    unknown = (_days_since("newest", "last_day") < RECOVERY_DAYS) | (F.col("measured") == 0)
    recovered = F.when(F.col("days_to_low_cells") <= RECOVERY_DAYS, True).when(~unknown, False)
    return back.select(
        *EPISODE, "last_day", "cells_before", recovered.alias("cells_recovered"), "days_to_low_cells",
        "yield_before", "days_to_yield")


def treatment_recovery_curve(diversions: DataFrame, daily: DataFrame) -> DataFrame:
    """Per farm and day after treatment, the share of high-cell cows cured by then (Kaplan-Meier).

    A cow whose cells have not fallen yet counts as at risk up to her last
    measurement and then leaves the count, so that recent treatments do not
    make a farm look worse.
    """
    episodes = (diversion_episodes(diversions, daily).where(F.col("cells_before") >= LOW_CELLS)
                .select(*EPISODE, "last_day"))
    later = F.col("date") > F.col("last_day")
    days = F.when(later, _days_since("date", "last_day"))
    measured = cow_dates(daily, "cell_count").where("cell_count is not null")
    ends = episodes.join(measured, ANIMAL_KEY, "left").groupBy("farm_id", *EPISODE[1:]).agg(
        F.min(F.when(F.col("cell_count") < LOW_CELLS, days)).alias("cured"), F.max(days).alias("seen"))
    per_day = ends.groupBy("farm_id", F.coalesce("cured", "seen", F.lit(0)).alias("day")).agg(
        F.count("*").alias("leaving"), F.count("cured").alias("recovered"))
    # One row per farm and day: a farm has at most as many as its history has days.
    farm = Window.partitionBy("farm_id")
    at_risk = F.sum("leaving").over(farm.orderBy(F.desc("day")))
    rows = per_day.withColumn("at_risk", at_risk).where("recovered > 0")
    still_ill = F.product(1 - F.col("recovered") / F.col("at_risk")).over(farm.orderBy("day"))
    return rows.select("farm_id", "day", "at_risk", "recovered", (1 - still_ill).alias("share_recovered"))


def mastitis_change_points(daily: DataFrame, slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """Dates on which a cow's conductivity has risen for good, by a cumulative sum over her own standard scores.

    Each date is measured against the 30 days before it. The sum adds what lies
    above ``slack`` standard deviations and never falls below zero; beyond
    ``limit`` it reports and starts again. A cow's scores are folded in date
    order inside one row; a cow has a few thousand dates at most.
    """
    day = F.unix_date("date")
    before = Window.partitionBy(*ANIMAL_KEY).orderBy(day).rangeBetween(-30, -1)
    dates = cow_dates(daily, "conductivity").where("conductivity is not null")
    scored = dates.select(
        *ANIMAL_KEY, "date", "conductivity", F.count("conductivity").over(before).alias("n"),
        F.avg("conductivity").over(before).alias("mean"), F.stddev_samp("conductivity").over(before).alias("spread"))
    scored = scored.where("n >= 10 and spread >= 0.001").select(
        *ANIMAL_KEY, F.struct("date", ((F.col("conductivity") - F.col("mean")) / F.col("spread")).alias("z")).alias("at"))
    found = "array<struct<detected_on:date,changed_on:date,score:double>>"
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("date").alias("rose"), F.array().cast(found).alias("found"))

    def step(state: Column, at: Column) -> Column:
        total = F.greatest(F.lit(0.0), state["total"] + at["z"] - slack)
        rose = F.when(state["total"] > 0, state["rose"]).otherwise(at["date"])
        point = F.struct(at["date"].alias("detected_on"), rose.alias("changed_on"), total.alias("score"))
        return F.when(total > limit, F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("date").alias("rose"),
                                              F.concat(state["found"], F.array(point)).alias("found"))).otherwise(
            F.struct(total.alias("total"), rose.alias("rose"), state["found"].alias("found")))

    folded = scored.groupBy(*ANIMAL_KEY).agg(F.aggregate(F.array_sort(F.collect_list("at")), start, step)["found"].alias("found"))
    return folded.select(*ANIMAL_KEY, F.inline("found"))


def tank_cell_contribution(daily: DataFrame, diversions: DataFrame) -> DataFrame:
    """Per cow, her part of the tank's milk and cells over the reporting period, and the tank without her."""
    periods = materialized(reporting_period(daily))
    dates = cow_dates(in_period(daily, periods, "day"), "milk_yield", "cell_count").where(
        "milk_yield is not null and cell_count is not null")
    diverted = (in_period(diversions, periods, "ts").groupBy(*ANIMAL_KEY, F.to_date("ts").alias("date"))
                .agg(F.sum(F.coalesce(exact("diverted_milk"), F.lit(0))).cast("double").alias("diverted")))
    milk = F.greatest(F.col("milk_yield") - F.coalesce("diverted", F.lit(0.0)), F.lit(0.0))
    cows = dates.join(diverted, [*ANIMAL_KEY, "date"], "left").withColumn("milk", milk).groupBy(*ANIMAL_KEY).agg(
        F.sum("milk").alias("tank_litres"), F.sum(F.col("milk") * F.col("cell_count")).alias("cells")).where("tank_litres > 0")
    farms = cows.groupBy("farm_id").agg(
        F.sum("tank_litres").alias("all_litres"), F.sum("cells").alias("all_cells"), F.count("*").alias("cows"))
    without = F.when(F.col("cows") > 1, F.try_divide(F.col("all_cells") - F.col("cells"), F.col("all_litres") - F.col("tank_litres")))
    return cows.join(farms, "farm_id").select(
        *ANIMAL_KEY, "tank_litres", (F.col("cells") / F.col("tank_litres")).alias("cell_count"),
        F.try_divide(100 * F.col("cells"), F.col("all_cells")).alias("share_pct"),
        (F.col("all_cells") / F.col("all_litres")).alias("tank_cells"), without.alias("tank_cells_without"))


def infection_exposure(visits: DataFrame, daily: DataFrame) -> DataFrame:
    """Cows milked by a robot directly after another cow with high cells: how often, by how many, and when last.

    The order of milkings is kept per robot, whose visits are bounded by what
    one machine can milk. Only the few infectious cow-dates meet the milkings.
    """
    milkings = (visits.where((F.col("refused") == F.lit(False)) & F.col("device_id").isNotNull())
                .select("visit_id", "farm_id", "device_id", "animal_id", "ts").dropDuplicates(["visit_id"]))
    order = Window.partitionBy("farm_id", "device_id").orderBy("ts", "visit_id")
    followed = milkings.select(*ANIMAL_KEY, "ts", F.lag("animal_id").over(order).alias("source"),
                               F.to_date(F.lag("ts").over(order)).alias("source_date")).where("animal_id is not null")
    infectious = cow_dates(daily, "cell_count").where(F.col("cell_count") >= HIGH_CELLS).select(
        "farm_id", F.col("animal_id").alias("source"), F.col("date").alias("source_date"), F.lit(True).alias("high"))
    exposed = F.col("high") & (F.col("source") != F.col("animal_id"))
    return followed.join(infectious, ["farm_id", "source", "source_date"], "left").groupBy(*ANIMAL_KEY).agg(
        F.count("*").alias("milkings"), F.count_if(exposed).alias("exposures"),
        F.count_distinct(F.when(exposed, F.col("source"))).alias("sources"),
        F.max(F.when(exposed, F.col("ts"))).alias("last_exposed")).where("exposures > 0")
