"""Triage at other dates: a chosen day, every month-end, or the previous period.

All variants are one set-based plan, not a loop of jobs. Each fact row is
tagged with the ``end_exclusive`` of every period that contains it (at
most two, since periods are 30 days and month-ends are 28-31 days apart),
and the per-cow aggregates group by ``(farm_id, animal_id, end_exclusive)``.
The work grows with the rows, never with rows times periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.operators.period import (
    MAX_BROADCAST_PERIODS, PERIOD_DAYS, fixed_period, in_fixed_period, materialized, period_stats,
    reporting_period)
from herdspark.operators.triage import (
    ANIMAL_KEY, STATE_COLUMNS, TRIAGE_RULES, cow_period_aggregate, diversion_aggregate,
    resolve_animal_key, score_aggregate, triage_from_aggregates)

PERIOD_KEY = ["end_exclusive"]
Tagger = Callable[[DataFrame, str], DataFrame]

DAILY_INPUT = ["farm_id", "basic_animal_id", "alt_animal_id", "day", *STATE_COLUMNS, "milk_yield",
               "relative_yield", "milkings", "kickoffs", "incompletes", "conductivity", "cell_count",
               "fat", "protein", "feed", "dry_matter"]


def _date_of(time_col: str) -> Column:
    return F.to_date(F.col(time_col))


def tag_as_of(as_of: dt.date | str, days: int = PERIOD_DAYS) -> Tagger:
    """Every farm's period ends before ``as_of`` (literal bounds reach the scan)."""
    start, end = fixed_period(as_of, days)

    def tag(facts: DataFrame, time_col: str) -> DataFrame:
        return in_fixed_period(facts, time_col, start, end).drop("period_start")

    return tag


def month_end_periods(daily: DataFrame) -> DataFrame:
    """``(farm_id, end_exclusive)``: the first day after each month with daily rows."""
    month = F.trunc(F.to_date("day"), "month")
    return (daily.select("farm_id", F.add_months(month, 1).alias("end_exclusive"))
            .where(F.col("end_exclusive").isNotNull()).distinct())


def history_months(daily: DataFrame) -> DataFrame:
    """``month`` (``yyyy-MM``): every month that a monthly triage of ``daily`` covers, those without cows included."""
    return (month_end_periods(daily).select(F.date_format(F.date_sub("end_exclusive", 1), "yyyy-MM").alias("month"))
            .distinct())


def tag_month_ends(periods: DataFrame, days: int = PERIOD_DAYS) -> Tagger:
    """Tag rows with the month-end periods (from :func:`month_end_periods`) holding them.

    The two candidate ends of a row are the first days of the next two
    months; a candidate is kept when the row falls in its 30 days and the
    farm has data in the month before it (a semi-join on a farms x months
    table, broadcast if it is small enough).
    """
    periods = materialized(periods)
    small = periods.count() <= MAX_BROADCAST_PERIODS

    def tag(facts: DataFrame, time_col: str) -> DataFrame:
        d = _date_of(time_col)
        first_next = F.add_months(F.trunc(d, "month"), 1)
        candidates = F.array(first_next, F.add_months(first_next, 1))
        rows = facts.withColumn("end_exclusive", F.explode(candidates))
        rows = rows.where(d >= F.date_sub("end_exclusive", days))
        return rows.join(F.broadcast(periods) if small else periods, ["farm_id", "end_exclusive"], "left_semi")

    return tag


def tag_current_and_previous(periods: DataFrame, days: int = PERIOD_DAYS) -> Tagger:
    """Tag rows with their farm's current period or the one just before it.

    The global bounds of both periods reach the scans as literal filters,
    and the one-row-per-farm period table is broadcast within its size limit.
    """
    stats = period_stats(periods)

    def tag(facts: DataFrame, time_col: str) -> DataFrame:
        d = _date_of(time_col)
        p = periods.select("farm_id", "period_start", F.col("end_exclusive").alias("_end"))
        if stats is not None:
            lo = stats.lo - dt.timedelta(days=days)
            facts = facts.where((F.col(time_col) >= F.lit(lo).cast("timestamp_ntz"))
                                & (F.col(time_col) < F.lit(stats.hi).cast("timestamp_ntz")))
            p = F.broadcast(p) if stats.broadcastable else p
        rows = facts.join(p, "farm_id")
        end = (F.when((d >= F.col("period_start")) & (d < F.col("_end")), F.col("_end"))
               .when((d >= F.date_sub("period_start", days)) & (d < F.col("period_start")),
                     F.col("period_start")))
        return rows.withColumn("end_exclusive", end).where(F.col("end_exclusive").isNotNull()) \
            .drop("period_start", "_end")

    return tag


def triage_for_periods(daily: DataFrame, animals: DataFrame, scores: DataFrame,
                       diversions: DataFrame, tag: Tagger, days: int = PERIOD_DAYS,
                       rules=TRIAGE_RULES) -> DataFrame:
    """Cow triage per ``(farm_id, animal_id, end_exclusive)`` for the tagged periods."""
    daily_rows = resolve_animal_key(tag(daily.select(*DAILY_INPUT), "day"))
    metrics = cow_period_aggregate(daily_rows, PERIOD_KEY).withColumn(
        "period_start", F.date_sub("end_exclusive", days))
    score_rows = tag(scores.select("farm_id", "animal_id", "ts", "adaptability", "robot_rank"), "ts")
    diversion_rows = tag(diversions.select("farm_id", "animal_id", "ts", "diverted_milk"), "ts")
    return triage_from_aggregates(metrics, score_aggregate(score_rows, PERIOD_KEY),
                                  diversion_aggregate(diversion_rows, PERIOD_KEY), animals,
                                  period_keys=PERIOD_KEY, days=days, rules=rules)


AS_OF_COLUMNS = ["farm_id", "animal_id", "period_start", "period_end", "days_with_data",
                 "daily_yield", "priority", "reasons"]


def cow_triage_as_of(daily: DataFrame, animals: DataFrame, scores: DataFrame,
                     diversions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The triage as if ``as_of`` were every farm's newest day."""
    rows = triage_for_periods(daily, animals, scores, diversions, tag_as_of(as_of))
    return rows.select(*AS_OF_COLUMNS)


def triage_backfill_monthly(daily: DataFrame, animals: DataFrame, scores: DataFrame,
                            diversions: DataFrame) -> DataFrame:
    """Priority counts per farm for every month, triaged as of the next month's first day."""
    tag = tag_month_ends(month_end_periods(daily))
    rows = triage_for_periods(daily, animals, scores, diversions, tag)
    month = F.date_format(F.add_months("end_exclusive", -1), "yyyy-MM")
    return (rows.groupBy("farm_id", month.alias("month"), "priority")
            .agg(F.count(F.lit(1)).alias("cows")))


def priority_changes(daily: DataFrame, animals: DataFrame, scores: DataFrame,
                     diversions: DataFrame) -> DataFrame:
    """Cows whose priority differs between the previous and the current period.

    Both periods are triaged in one pass; a cow absent from one side counts
    as NULL there. A grouped pivot replaces a full outer join.
    """
    periods = materialized(reporting_period(daily))
    rows = triage_for_periods(daily, animals, scores, diversions, tag_current_and_previous(periods))
    rows = rows.join(periods.select("farm_id", F.col("end_exclusive").alias("_current")), "farm_id")
    is_current = F.col("end_exclusive") == F.col("_current")
    both = rows.groupBy(*ANIMAL_KEY).agg(
        F.max(F.when(~is_current, F.col("priority"))).alias("previous_priority"),
        F.max(F.when(is_current, F.col("priority"))).alias("current_priority"))
    return both.where(~F.col("previous_priority").eqNullSafe(F.col("current_priority")))


def persistent_alerts(daily: DataFrame, animals: DataFrame, scores: DataFrame,
                      diversions: DataFrame, min_months: int = 2) -> DataFrame:
    """Cows at Alta priority in ``min_months`` or more consecutive month-end triages.

    Runs are found with the gaps-and-islands method over each cow's
    months (a window per cow, at most one row per month), so no cow's
    history is ever gathered in one place beyond its own months.
    """
    tag = tag_month_ends(month_end_periods(daily))
    rows = triage_for_periods(daily, animals, scores, diversions, tag)
    high = rows.where(F.col("priority") == "Alta").select(
        *ANIMAL_KEY, F.add_months("end_exclusive", -1).alias("month_start"))
    index = F.months_between("month_start", F.lit("2000-01-01").cast("date")).cast("int")
    w = Window.partitionBy(*ANIMAL_KEY).orderBy("month_start")
    islands = high.withColumn("_island", index - F.row_number().over(w))
    runs = islands.groupBy(*ANIMAL_KEY, "_island").agg(
        F.count(F.lit(1)).alias("months"), F.min("month_start").alias("first"),
        F.max("month_start").alias("last"))
    best = runs.groupBy(*ANIMAL_KEY).agg(
        F.max(F.struct("months", "last", "first")).alias("_b"),
        F.max("last").alias("_latest"))
    return best.where(F.col("_b.months") >= min_months).select(
        *ANIMAL_KEY, F.col("_b.months").alias("longest_run_months"),
        F.date_format("_b.first", "yyyy-MM").alias("run_start"),
        F.date_format("_b.last", "yyyy-MM").alias("run_end"),
        F.date_format("_latest", "yyyy-MM").alias("last_alta_month"))
