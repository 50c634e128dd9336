"""Production trends: farm KPIs, monthly and annual series, the dashboard.

The three builds are plain grouped means over cow-days (rows with an
animal id, all history, repeats counted, NaN as NULL), run as partial plus
final hash aggregates: the map side already reduces each split to one row
per farm and month, so the large farm adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.functions.numeric import exact, half_up, nan_to_null, safe_div
from herdspark.functions.ordering import position_in_small_group
from herdspark.operators.triage import resolve_animal_key

KPI_MEASURES = {
    "avg_yield": "milk_yield",
    "milkings_per_day": "milkings",
    "refusals_per_day": "refusals",
    "incompletes_per_day": "incompletes",
    "duration_s": "duration_s",
}
MONTHLY_MEASURES = ["avg_yield", "milkings_per_day", "refusals_per_day", "incompletes_per_day"]


def cow_day_rows(daily: DataFrame) -> DataFrame:
    """Daily rows with an animal id, measures as doubles with NaN as NULL."""
    rows = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id", "day",
                                           *dict.fromkeys(KPI_MEASURES.values())))
    return rows.select("farm_id", "day", *[nan_to_null(F.col(src).cast("double")).alias(src)
                                           for src in KPI_MEASURES.values()])


def _means(measures: list[str]):
    """Means of exact sums: farms with equal records get equal means, whatever order the records came in."""
    return [safe_div(F.sum(exact(KPI_MEASURES[m])), F.count(KPI_MEASURES[m])).alias(m) for m in measures]


def build_farm_kpis(daily: DataFrame) -> DataFrame:
    """Per farm, all-history means per cow-day of the five KPIs (not rounded)."""
    return cow_day_rows(daily).groupBy("farm_id").agg(*_means(list(KPI_MEASURES)))


def build_monthly_production(daily: DataFrame) -> DataFrame:
    """Per farm and ``yyyy-MM`` month, the four production means per cow-day."""
    rows = cow_day_rows(daily).withColumn("period", F.date_format("day", "yyyy-MM"))
    return rows.groupBy("farm_id", "period").agg(*_means(MONTHLY_MEASURES))


def build_annual_kpis(daily: DataFrame) -> DataFrame:
    """Per farm and ``yyyy`` year, the five means over cow-days (not of months)."""
    rows = cow_day_rows(daily).withColumn("year", F.date_format("day", "yyyy"))
    return rows.groupBy("farm_id", "year").agg(*_means(list(KPI_MEASURES)))


def period_means(daily: DataFrame) -> DataFrame:
    """The five means over all history, per month and per year, from one pass over the daily rows.

    ``level`` is ``all``, ``month`` or ``year``; ``period`` is empty, ``yyyy-MM``
    or ``yyyy``. Rows are first summed up per farm and month.
    """
    measures = list(KPI_MEASURES.items())
    months = cow_day_rows(daily).groupBy("farm_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        *[F.sum(exact(c)).alias(f"{m}_sum") for m, c in measures], *[F.count(c).alias(f"{m}_n") for m, c in measures])
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), period.alias("period")) for level, period in (
        ("all", F.lit("")), ("month", F.col("month")), ("year", F.substring("month", 1, 4)))]))
    return (months.withColumn("at", levels).groupBy("farm_id", "at.level", "at.period")
            .agg(*[safe_div(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(m) for m, _ in measures]))


def annual_production(monthly: DataFrame) -> DataFrame:
    """Per farm and year, plain means of the monthly figures, to 2 places.

    A month without yield is dropped from all four measures.
    """
    rows = monthly.where(F.col("avg_yield").isNotNull()).withColumn(
        "year", F.substring("period", 1, 4))
    return rows.groupBy("farm_id", "year").agg(
        *[half_up(F.avg(m), 2).alias(m) for m in MONTHLY_MEASURES])


def monthly_series(monthly: DataFrame, farm_id: str | None = None) -> DataFrame:
    """A farm's months in order with a position; None numbers every farm's series."""
    rows = monthly if farm_id is None else monthly.where(F.col("farm_id") == F.lit(farm_id))
    return position_in_small_group(rows, ["farm_id"], [F.col("period").asc()]).select(
        "farm_id", "period", *MONTHLY_MEASURES, "position")


def farm_kpi_lookup(farms: DataFrame, kpis: DataFrame, farm_id: str | None = None) -> DataFrame:
    """Farms with name, last sync and KPIs; inactive farms and farms without data kept."""
    rows = farms if farm_id is None else farms.where(F.col("farm_id") == F.lit(farm_id))
    return rows.select("farm_id", "name", "last_sync").join(kpis, "farm_id", "left").select(
        "farm_id", "name", "last_sync", *KPI_MEASURES)


def active_farms(farms: DataFrame) -> DataFrame:
    """Active farms by name (byte order, NULL last, ties by id) with a position.

    One window over the farm list: its size is the number of farms, which
    stays small however large the herds grow.
    """
    rows = farms.where(F.col("active") == F.lit(True)).select("farm_id", "name", "last_sync", "active")
    return position_in_small_group(rows, [], [F.col("name").asc_nulls_last(), F.col("farm_id").asc()])


MONTH_STRUCT = T.ArrayType(T.StructType([
    T.StructField("period", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in MONTHLY_MEASURES]]))
YEAR_STRUCT = T.ArrayType(T.StructType([
    T.StructField("year", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in MONTHLY_MEASURES]]))


def farm_dashboard(farms: DataFrame, kpis: DataFrame, monthly: DataFrame,
                   annual: DataFrame) -> DataFrame:
    """One row per farm: KPIs plus period-ordered monthly and annual series.

    Series are collected per farm after aggregation (a few rows per month or
    year), sorted by their leading period field; farms without data get
    empty arrays, never NULL.
    """
    months = monthly.groupBy("farm_id").agg(F.array_sort(F.collect_list(
        F.struct("period", *MONTHLY_MEASURES))).alias("monthly"))
    years = annual.groupBy("farm_id").agg(F.array_sort(F.collect_list(
        F.struct("year", *MONTHLY_MEASURES))).alias("annual"))
    base = farms.select("farm_id", "name", "last_sync", "active").join(kpis, "farm_id", "left")
    out = base.join(months, "farm_id", "left").join(years, "farm_id", "left")
    return out.select(
        "farm_id", "name", "last_sync", "active", *KPI_MEASURES,
        F.coalesce("monthly", F.array().cast(MONTH_STRUCT)).alias("monthly"),
        F.coalesce("annual", F.array().cast(YEAR_STRUCT)).alias("annual"))


def durations_in_minutes(annual_kpis: DataFrame) -> DataFrame:
    """Annual mean cow-day duration in minutes, half-up to one place."""
    return annual_kpis.select("farm_id", "year",
                              half_up(F.col("duration_s") / 60, 1).alias("duration_min"))


def monthly_peer_ranks(monthly: DataFrame) -> DataFrame:
    """Per month, each farm's percent rank of mean yield among farms with a value.

    The window is partitioned by month; each partition holds one row per
    farm, so its size is the number of farms.
    """
    rows = monthly.where(F.col("avg_yield").isNotNull()).select("farm_id", "period", "avg_yield")
    by_month = Window.partitionBy("period")
    ordered = by_month.orderBy(F.col("avg_yield").asc())
    n = F.count(F.lit(1)).over(by_month)
    r = F.rank().over(ordered)
    return rows.withColumn("rank_yield", F.when(n > 1, 100.0 * (r - 1) / (n - 1)).otherwise(F.lit(0.0)))


DIM_BAND_DAYS = 30


def lactation_curve(daily: DataFrame, band_days: int = DIM_BAND_DAYS) -> DataFrame:
    """Per farm and days-in-milk band: cow-days and mean daily yield over all history.

    The usual way to compare lactation persistency between herds: cows in
    milk only (days in milk known), bands of ``band_days`` days starting
    at 0. A partial+final hash aggregate on (farm, band).
    """
    rows = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id",
                                           "days_in_milk", "milk_yield"))
    rows = rows.where(F.col("days_in_milk").isNotNull() & (F.col("days_in_milk") >= 0))
    band = (F.floor(F.col("days_in_milk") / band_days) * band_days).cast("int")
    return rows.groupBy("farm_id", band.alias("dim_band")).agg(
        F.count(F.lit(1)).alias("cow_days"),
        F.avg(nan_to_null(F.col("milk_yield"))).alias("avg_yield"))


def feed_efficiency_trend(daily: DataFrame) -> DataFrame:
    """Per farm and month: litres of milk per kg of dry matter eaten.

    Over cow-days with both measures known (repeats counted), as a ratio of
    sums, so large eaters weigh in proportionally; follows ration changes.
    """
    rows = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id", "day",
                                           "milk_yield", "dry_matter"))
    rows = rows.select("farm_id", F.date_format("day", "yyyy-MM").alias("period"),
                       nan_to_null("milk_yield").alias("y"), nan_to_null("dry_matter").alias("dm"))
    rows = rows.where(F.col("y").isNotNull() & F.col("dm").isNotNull())
    agg = rows.groupBy("farm_id", "period").agg(
        F.count(F.lit(1)).alias("cow_days"), F.sum("y").alias("milk"), F.sum("dm").alias("dry_matter"))
    return agg.withColumn("milk_per_kg_dm", F.when(F.col("dry_matter") != 0,
                                                   F.col("milk") / F.col("dry_matter")))
