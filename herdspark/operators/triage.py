"""Cow triage: which cows need attention over the last 30 days, and why.

The plan: per-farm period (a tiny aggregate, checkpointed once and
broadcast), a range join that keeps the period's daily rows, a hash
aggregate per cow for every metric plus a narrow one for the latest
state, two more small aggregates for robot scores and diverted milk, and
equi-joins on ``(farm_id, animal_id)``. All cow-level aggregates share
that key, so their joins need no extra shuffle of the daily rows; only
partial aggregates (about one row per cow and file split) cross the
network.

Values become ``decimal(10,2)`` (half-up) before the rules test them: a
relative yield of 79.996 is 80.00 and raises no alert. Sums and means are
taken in exact decimals so no binary noise moves a value across a cent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.functions.numeric import exact, exact_ratio, to_cents
from herdspark.operators.period import (
    PERIOD_DAYS, in_period, materialized, period_stats, reporting_period)

ANIMAL_KEY = ["farm_id", "animal_id"]
PLACEHOLDER_NUMBERS = (0, 999999)


@dataclass(frozen=True)
class TriageRule:
    """One alert: ``column op threshold`` raises ``priority`` and adds ``reason``."""

    column: str
    op: str
    threshold: float
    priority: str
    reason: str

    def fires(self) -> Column:
        c = F.col(self.column)
        t = F.lit(self.threshold)
        return {"<": c < t, "<=": c <= t, ">": c > t, ">=": c >= t}[self.op]


# The attention rules in priority order: the first rule that fires sets the
# priority (so too few days caps a cow at Media), and every rule that fires
# adds its reason text. Cell counts are in thousands per ml.
TRIAGE_RULES: tuple[TriageRule, ...] = (
    TriageRule("days_with_data", "<", 20, "Media", "Pocos dias con dato; "),
    TriageRule("relative_yield", "<", 80, "Alta", "Rendimiento bajo; "),
    TriageRule("incomplete_pct", ">=", 10, "Alta", "Ordenos incompletos; "),
    TriageRule("kickoff_pct", ">=", 10, "Alta", "Kickoffs altos; "),
    TriageRule("cell_count", ">=", 300, "Alta", "Celulas altas; "),
    TriageRule("diverted_milk", ">", 0, "Media", "Leche desviada; "),
    TriageRule("robot_rank", "<", 70, "Media", "Score robot bajo; "),
)
DEFAULT_PRIORITY = "Baja"

TRIAGE_COLUMNS = [
    "farm_id", "animal_id", "number", "name", "registration", "period_start", "period_end",
    "days_with_data", "group_id", "lactation", "days_in_milk", "daily_yield", "relative_yield",
    "milkings_per_day", "kickoff_pct", "incomplete_pct", "conductivity", "cell_count", "fat",
    "protein", "feed_efficiency", "diverted_milk", "adaptability", "robot_rank", "priority",
    "reasons"]

METRIC_COLUMNS = [
    "days_with_data", "yield_total", "feed_total", "dry_matter_total", "relative_yield",
    "milkings_per_day", "conductivity", "cell_count", "fat", "protein", "kickoff_pct",
    "incomplete_pct"]

STATE_COLUMNS = ["group_id", "lactation", "repro_status", "days_in_milk"]


def resolve_animal_key(daily: DataFrame) -> DataFrame:
    """``animal_id`` = ``basic_animal_id``, else ``alt_animal_id``; keyless rows dropped.

    The daily history is already keyed by ``animal_id`` and passes through.
    """
    if "basic_animal_id" not in daily.columns:
        return daily.where(F.col("animal_id").isNotNull())
    return (daily.withColumn("animal_id", F.coalesce("basic_animal_id", "alt_animal_id"))
            .where(F.col("animal_id").isNotNull()))


def _id_columns(daily: DataFrame) -> list[str]:
    raw = ["basic_animal_id", "alt_animal_id"]
    ids = raw if all(c in daily.columns for c in raw) else ["animal_id"]
    return ids + (["month"] if "month" in daily.columns else [])


def _sum_as_zero(c: str) -> Column:
    return F.coalesce(F.sum(exact(c)), F.lit(0))


def _count_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0))


def incident_rates() -> list[Column]:
    """Kickoffs and incompletes as ``100 * sum / sum(milkings)`` in cents; NULL without milkings."""
    return [
        to_cents(exact_ratio(_count_sum("kickoffs") * 100, _count_sum("milkings"))).alias("kickoff_pct"),
        to_cents(exact_ratio(_count_sum("incompletes") * 100, _count_sum("milkings"))).alias("incomplete_pct"),
    ]


def daily_aggregates() -> list[Column]:
    """Per-cow metric expressions over period rows.

    ``days_with_data`` counts rows, repeats included. Sums count NULL as 0,
    means skip NULL (and NaN).
    """
    return [
        F.count(F.lit(1)).alias("days_with_data"),
        to_cents(_sum_as_zero("milk_yield")).alias("yield_total"),
        to_cents(_sum_as_zero("feed")).alias("feed_total"),
        to_cents(_sum_as_zero("dry_matter")).alias("dry_matter_total"),
        to_cents(F.avg(exact("relative_yield"))).alias("relative_yield"),
        to_cents(F.avg(F.col("milkings").cast("decimal(18,6)"))).alias("milkings_per_day"),
        to_cents(F.avg(exact("conductivity"))).alias("conductivity"),
        to_cents(F.avg(exact("cell_count"))).alias("cell_count"),
        to_cents(F.avg(exact("fat"))).alias("fat"),
        to_cents(F.avg(exact("protein"))).alias("protein"),
        *incident_rates(),
    ]


def latest_state_aggregate() -> Column:
    """The state of the newest row: max of a struct led by the date, ties by the state columns.

    Same-day ties are broken by (group, lactation, reproductive status, days
    in milk) with NULL lowest, like a ``row_number`` over those keys but
    without a window shuffle of whole rows.
    """
    return F.max(F.struct(F.to_date("day").alias("day"), *STATE_COLUMNS)).alias("_latest")


def period_daily_rows(daily: DataFrame, periods: DataFrame | None = None,
                      stats=None) -> DataFrame:
    """Daily rows of each farm's period, with a resolved animal id."""
    periods = materialized(reporting_period(daily)) if periods is None else periods
    rows = daily.select("farm_id", *_id_columns(daily), "day", *STATE_COLUMNS,
                        "milk_yield", "relative_yield", "milkings", "kickoffs", "incompletes",
                        "conductivity", "cell_count", "fat", "protein", "feed", "dry_matter")
    return resolve_animal_key(in_period(rows, periods.select("farm_id", "period_start", "end_exclusive"),
                                        "day", stats=stats))


def cow_period_aggregate(rows: DataFrame, period_keys: list[str] | None = None) -> DataFrame:
    """Group period rows per cow (and per period when several are given).

    The metrics run as a hash aggregate over the wide rows; the latest state
    (a struct maximum, which Spark aggregates by sorting) runs over the five
    narrow state columns only. Both come out hash-partitioned on the same
    key, so joining them moves no rows.
    """
    keys = [*ANIMAL_KEY, *(period_keys or [])]
    metrics = rows.groupBy(*keys).agg(*daily_aggregates())
    latest = rows.select(*keys, "day", *STATE_COLUMNS).groupBy(*keys).agg(latest_state_aggregate())
    return metrics.join(latest, keys)


def animal_metrics(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Per cow: period sums, means and incident rates, rounded to cents."""
    agg = period_daily_rows(daily, periods).groupBy(*ANIMAL_KEY).agg(*daily_aggregates())
    return agg.select(*ANIMAL_KEY, *METRIC_COLUMNS)


def latest_animal_state(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Per cow: the state columns of its newest period row, NULLs kept."""
    rows = period_daily_rows(daily, periods).select(*ANIMAL_KEY, "day", *STATE_COLUMNS)
    agg = rows.groupBy(*ANIMAL_KEY).agg(latest_state_aggregate())
    return agg.select(*ANIMAL_KEY, *[F.col(f"_latest.{c}").alias(c) for c in ["day", *STATE_COLUMNS]])


def score_aggregate(rows: DataFrame, period_keys: list[str] | None = None) -> DataFrame:
    keys = [*ANIMAL_KEY, *(period_keys or [])]
    return (rows.where(F.col("animal_id").isNotNull()).groupBy(*keys).agg(
        to_cents(F.avg(F.col("adaptability").cast("decimal(18,6)"))).alias("adaptability"),
        to_cents(F.avg(exact("robot_rank"))).alias("robot_rank")))


def diversion_aggregate(rows: DataFrame, period_keys: list[str] | None = None) -> DataFrame:
    keys = [*ANIMAL_KEY, *(period_keys or [])]
    return (rows.where(F.col("animal_id").isNotNull()).groupBy(*keys)
            .agg(to_cents(_sum_as_zero("diverted_milk")).alias("diverted_milk")))


def animal_robot_scores(scores: DataFrame, daily: DataFrame,
                        periods: DataFrame | None = None) -> DataFrame:
    """Per cow: mean adaptability and mean robot rank within the farm's period."""
    periods = materialized(reporting_period(daily)) if periods is None else periods
    rows = in_period(scores.select("farm_id", "animal_id", "ts", "adaptability", "robot_rank"),
                     periods.select("farm_id", "period_start", "end_exclusive"), "ts")
    return score_aggregate(rows)


def diverted_milk_totals(diversions: DataFrame, daily: DataFrame,
                         periods: DataFrame | None = None) -> DataFrame:
    """Per cow: litres diverted from the tank within the farm's period."""
    periods = materialized(reporting_period(daily)) if periods is None else periods
    rows = in_period(diversions.select("farm_id", "animal_id", "ts", "diverted_milk"),
                     periods.select("farm_id", "period_start", "end_exclusive"), "ts")
    return diversion_aggregate(rows)


def drop_placeholder_animals(animals: DataFrame) -> DataFrame:
    """Animals with a real ear-tag number: NULL, 0 and 999999 are placeholders."""
    return (animals.where(F.col("number").isNotNull() & ~F.col("number").isin(*PLACEHOLDER_NUMBERS))
            .select(*ANIMAL_KEY, "number", "name", "registration"))


def assign_priority(rules: tuple[TriageRule, ...] = TRIAGE_RULES) -> Column:
    """The priority of the first rule that fires, else Baja; NULL tests never fire."""
    expr = None
    for rule in rules:
        expr = F.when(rule.fires(), F.lit(rule.priority)) if expr is None \
            else expr.when(rule.fires(), F.lit(rule.priority))
    return expr.otherwise(F.lit(DEFAULT_PRIORITY))


def alert_reasons(rules: tuple[TriageRule, ...] = TRIAGE_RULES) -> Column:
    """Every firing rule's text, in rule order; empty when none fires."""
    return F.concat(*[F.when(rule.fires(), F.lit(rule.reason)).otherwise(F.lit(""))
                      for rule in rules])


def enrich_animals(metrics: DataFrame, scores: DataFrame, diverted: DataFrame,
                   animals: DataFrame, period_keys: list[str] | None = None) -> DataFrame:
    """Per-cow metrics with ear tag, name and registration, scores and diverted milk.

    The animals join is inner: cows missing from the dimension or without a
    real number are not listed. Scores and diversions are left joins. All
    sides hold one row per cow (and period), keyed alike.
    """
    keys = [*ANIMAL_KEY, *(period_keys or [])]
    return (metrics.join(drop_placeholder_animals(animals), ANIMAL_KEY)
            .join(scores, keys, "left")
            .join(diverted, keys, "left"))


def yield_and_efficiency(days: int = PERIOD_DAYS) -> list[Column]:
    """Daily yield over the whole period length, and milk per kg of dry matter.

    Both divide the rounded totals; efficiency is NULL without dry matter.
    """
    return [to_cents(F.col("yield_total") / F.lit(days)).alias("daily_yield"),
            to_cents(exact_ratio("yield_total", "dry_matter_total")).alias("feed_efficiency")]


def triage_from_aggregates(metrics: DataFrame, scores: DataFrame, diverted: DataFrame,
                           animals: DataFrame, period_keys: list[str] | None = None,
                           days: int = PERIOD_DAYS,
                           rules: tuple[TriageRule, ...] = TRIAGE_RULES) -> DataFrame:
    """Join the per-cow aggregates and apply the rules.

    ``metrics`` comes from :func:`cow_period_aggregate` and must carry
    ``period_start`` and ``end_exclusive``.
    """
    daily_yield, feed_efficiency = yield_and_efficiency(days)
    joined = enrich_animals(metrics, scores, diverted, animals, period_keys)
    base = joined.select(
        *ANIMAL_KEY, "number", "name", "registration", "period_start",
        F.date_sub("end_exclusive", 1).alias("period_end"), "end_exclusive",
        "days_with_data",
        *[F.col(f"_latest.{c}").alias(c) for c in ("group_id", "lactation", "days_in_milk")],
        daily_yield,
        "relative_yield", "milkings_per_day", "kickoff_pct", "incomplete_pct", "conductivity",
        "cell_count", "fat", "protein",
        feed_efficiency,
        F.coalesce("diverted_milk", F.lit(0).cast("decimal(10,2)")).alias("diverted_milk"),
        "adaptability", "robot_rank")
    return (base.withColumn("priority", assign_priority(rules))
            .withColumn("reasons", alert_reasons(rules)))


def cow_triage(daily: DataFrame, animals: DataFrame, scores: DataFrame, diversions: DataFrame,
               periods: DataFrame | None = None,
               rules: tuple[TriageRule, ...] = TRIAGE_RULES) -> DataFrame:
    """The attention list: one row per cow with period rows and a real number.

    Columns are :data:`TRIAGE_COLUMNS`. The period is each farm's own
    latest 30 days unless ``periods`` (one row per farm) is given.
    """
    periods = materialized((reporting_period(daily) if periods is None else periods).select(
        "farm_id", "period_start", "end_exclusive"))
    stats = period_stats(periods)
    side = F.broadcast(periods) if stats is not None and stats.broadcastable else periods
    metrics = cow_period_aggregate(period_daily_rows(daily, periods, stats)).join(side, "farm_id")
    score_rows = in_period(scores.select("farm_id", "animal_id", "ts", "adaptability", "robot_rank"),
                           periods, "ts", stats=stats)
    diversion_rows = in_period(diversions.select("farm_id", "animal_id", "ts", "diverted_milk"),
                               periods, "ts", stats=stats)
    out = triage_from_aggregates(metrics, score_aggregate(score_rows),
                                 diversion_aggregate(diversion_rows), animals, rules=rules)
    return out.select(*TRIAGE_COLUMNS)
