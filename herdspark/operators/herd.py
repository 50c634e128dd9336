"""Herd-level views of the triage list: counts, summaries, filters and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.functions.ordering import position_in_group

ALL_PRIORITIES = "Todas"
ATTENTION_ORDER = {"Alta": 1, "Media": 2}


def priority_counts(cows: DataFrame) -> DataFrame:
    """Per farm and priority, the number of triaged cows."""
    return cows.groupBy("farm_id", "priority").agg(F.count(F.lit(1)).alias("cows"))


def herd_summary(cows: DataFrame) -> DataFrame:
    """Per farm: cows, high and medium counts, the period and mean daily yield.

    The mean counts a missing daily yield as 0 and is rounded half-up to one
    place from the exact decimal sum.
    """
    agg = cows.groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("cows"),
        F.count_if(F.col("priority") == "Alta").alias("high"),
        F.count_if(F.col("priority") == "Media").alias("medium"),
        F.min("period_start").alias("period_start"),
        F.min("period_end").alias("period_end"),
        F.sum(F.coalesce(F.col("daily_yield"), F.lit(0).cast("decimal(10,2)"))).alias("_total"))
    return agg.select(
        "farm_id", "cows", "high", "medium", "period_start", "period_end",
        F.round(F.col("_total") / F.col("cows"), 1).cast("double").alias("mean_daily_yield"))


HERD_MEANS = {
    "kickoff_mean": "kickoff_pct",
    "incomplete_cow_mean": "incomplete_pct",
    "conductivity_mean": "conductivity",
    "cell_count_mean": "cell_count",
    "fat_mean": "fat",
    "protein_mean": "protein",
    "diverted_milk_mean": "diverted_milk",
    "adaptability_mean": "adaptability",
}


def herd_aggregates(cows: DataFrame) -> DataFrame:
    """Per farm: unweighted means of per-cow values, cow and high-priority counts."""
    return cows.groupBy("farm_id").agg(
        *[F.avg(F.col(src).cast("double")).alias(out) for out, src in HERD_MEANS.items()],
        F.count(F.lit(1)).alias("cows"),
        F.count_if(F.col("priority") == "Alta").alias("high_priority_cows"))


def filter_priority(cows: DataFrame, priority: str | None = None) -> DataFrame:
    """Keep one priority; None, empty or ``Todas`` keeps all. Case matters."""
    if priority is None or priority == "" or priority == ALL_PRIORITIES:
        return cows
    return cows.where(F.col("priority") == F.lit(priority))


def for_farm(df: DataFrame, farm_id: str | None) -> DataFrame:
    """Restrict any farm-keyed table to one farm (bound as a literal); None keeps all."""
    return df if farm_id is None else df.where(F.col("farm_id") == F.lit(farm_id))


def attention_rank():
    """Alta first, then Media, then the rest."""
    return (F.when(F.col("priority") == "Alta", F.lit(1))
            .when(F.col("priority") == "Media", F.lit(2)).otherwise(F.lit(3)))


def triage_order() -> list:
    """Attention order: Alta, Media, the rest; lowest daily yield first (NULL last); animal id."""
    return [attention_rank().asc(), F.col("daily_yield").asc_nulls_last(), F.col("animal_id").asc()]


def cows_by_priority(cows: DataFrame, farm_id: str | None = None,
                     priority: str | None = None) -> DataFrame:
    """A farm's triage list in attention order, with a 1-based position per farm.

    Order: Alta, Media, the rest; then daily yield ascending with NULL last;
    then animal id. ``farm_id`` None lists every farm, each numbered alone.
    """
    rows = filter_priority(for_farm(cows, farm_id), priority).select(
        "farm_id", "animal_id", "number", "name", "priority", "reasons", "daily_yield")
    ranked = position_in_group(rows, ["farm_id"], triage_order())
    return ranked.select("farm_id", "animal_id", "number", "name", "priority", "reasons",
                         "daily_yield", "position")


def search_cows(cows: DataFrame, text: str) -> DataFrame:
    """Cows whose number or name contains ``text``, ignoring case.

    A literal substring test (``%`` and ``_`` are plain characters); a NULL
    name counts as empty text and a NULL number never matches, so empty
    text matches every cow. No trimming and no accent folding.
    """
    needle = F.lower(F.lit(text))
    hit = (F.coalesce(F.col("number").cast("string").contains(needle), F.lit(False))
           | F.lower(F.coalesce(F.col("name"), F.lit(""))).contains(needle))
    return cows.where(hit).select("farm_id", "animal_id", "number", "name")


FRESH_DAYS = 30


def fresh_cow_watch(cows: DataFrame, fresh_days: int = FRESH_DAYS) -> DataFrame:
    """Triaged cows early in lactation that already show low yield or high cells.

    Days in milk come from each cow's newest period row; the thresholds are
    the triage's (relative yield below 80, cells at 300 or more).
    """
    dim = F.col("days_in_milk")
    flagged = (F.col("relative_yield") < 80) | (F.col("cell_count") >= 300)
    return cows.where(dim.isNotNull() & (dim <= fresh_days) & flagged).select(
        "farm_id", "animal_id", "number", "name", "days_in_milk", "relative_yield", "cell_count",
        "priority")
