"""Small worked cases: annual means, herd summary, durations, search, labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from herdspark.functions import labels
from herdspark.operators import herd, production


def test_annual_production_drops_months_without_yield(spark):
    monthly = spark.createDataFrame(
        [("F", "2024-01", 30.0, 2.0, 0.0, 0.0), ("F", "2024-02", 40.0, None, 0.0, 0.0),
         ("F", "2024-03", None, 9.0, 0.0, 0.0)],
        "farm_id string, period string, avg_yield double, milkings_per_day double, "
        "refusals_per_day double, incompletes_per_day double")
    r = production.annual_production(monthly).first()
    assert (r["year"], r["avg_yield"], r["milkings_per_day"]) == ("2024", 35.0, 2.0)


def test_herd_summary_counts_missing_yield_as_zero(spark):
    cows = spark.createDataFrame(
        [("F", 1, Decimal("30.00"), "Alta"), ("F", 2, Decimal("20.00"), "Media"), ("F", 3, None, "Baja")],
        "farm_id string, animal_id long, daily_yield decimal(10,2), priority string")
    cows = cows.withColumn("period_start", labels.F.lit(dt.date(2024, 1, 1))).withColumn(
        "period_end", labels.F.lit(dt.date(2024, 1, 30)))
    r = herd.herd_summary(cows).first()
    assert (r["cows"], r["high"], r["medium"], r["mean_daily_yield"]) == (3, 1, 1, 16.7)


def test_durations_round_half_up(spark):
    df = spark.createDataFrame([("F", "2024", 1066.0), ("F", "2023", 861.0), ("F", "2022", None)],
                               "farm_id string, year string, duration_s double")
    out = {r["year"]: r["duration_min"] for r in production.durations_in_minutes(df).collect()}
    assert out == {"2024": 17.8, "2023": 14.4, "2022": None}


def test_search_is_literal_and_case_blind(spark):
    cows = spark.createDataFrame([("F", 1, 3125, "Luna"), ("F", 2, None, None), ("F", 3, 7, " Luna")],
                                 "farm_id string, animal_id long, number long, name string")

    def ids(text):
        return sorted(r["animal_id"] for r in herd.search_cows(cows, text).collect())

    assert ids("12") == [1]
    assert ids("LUN") == [1, 3]
    assert ids("%") == []
    assert ids("") == [1, 2, 3]
    assert ids(" Luna") == [3]


def test_priority_filter_is_exact(spark):
    cows = spark.createDataFrame([("F", 1, "Alta"), ("F", 2, "Baja")],
                                 "farm_id string, animal_id long, priority string")
    assert herd.filter_priority(cows, "alta").count() == 0
    assert herd.filter_priority(cows, "Todas").count() == 2
    assert herd.filter_priority(cows, None).count() == 2


def test_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 1), dt.date(2024, 6, 30), 1.005, None)],
                               "s date, e date, x double, y double")
    r = df.select(labels.period_range("s", "e").alias("p"), labels.day_month("s").alias("dm"),
                  labels.fixed("x", 2).alias("f"), labels.fixed("y", 2).alias("dash"),
                  labels.signed("x", 1).alias("g")).first()
    assert (r["p"], r["dm"], r["f"], r["dash"], r["g"]) == ("01-06-2024 - 30-06-2024", "01/06", "1.01", "-", "+1.0")


def test_bound_parameters_match_the_dataframe_filter(spark):
    from herdspark.sources.serving import COWS_BY_PRIORITY_QUERY, query_tables

    cows = spark.createDataFrame(
        [("F", 1, 11, "a", "Baja", "", Decimal("3.00")), ("F", 2, 12, "b", "Alta", "x; ", Decimal("9.00")),
         ("F", 3, 13, "c", "Alta", "y; ", None), ("G", 4, 14, "d' OR '1'='1", "Media", "", Decimal("1.00"))],
        "farm_id string, animal_id long, number long, name string, priority string, reasons string, "
        "daily_yield decimal(10,2)")
    rows = query_tables(spark, COWS_BY_PRIORITY_QUERY, {"farm_id": "F", "priority": None},
                        {"cows": cows}).orderBy("position").collect()
    assert [r["animal_id"] for r in rows] == [2, 3, 1]
    via_frame = herd.cows_by_priority(cows, "F").orderBy("position").collect()
    assert [(r["animal_id"], r["position"]) for r in via_frame] == [(2, 1), (3, 2), (1, 3)]
    injected = query_tables(spark, COWS_BY_PRIORITY_QUERY, {"farm_id": "x' OR '1'='1", "priority": None},
                            {"cows": cows})
    assert injected.count() == 0
