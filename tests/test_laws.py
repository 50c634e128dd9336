"""Stated laws of the reports, checked on the tables with odd rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from herdspark.operators import period, robots
from herdspark.plans import reports
from herdspark.sources.tables import FarmTables


def test_period_spans_thirty_days(spark, odd_dir):
    for r in period.reporting_period(FarmTables(spark, odd_dir).animal_daily).collect():
        assert (r["period_end"] - r["period_start"]).days == 29
        assert (r["end_exclusive"] - r["period_end"]).days == 1


def test_robot_daily_devices_add_up_to_the_total(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    daily = robots.build_robot_daily(t.robot_visits)
    v = t.robot_visits.dropDuplicates(["visit_id"]).where(
        (F.col("refused") == F.lit(False)) & F.col("device_id").isNull())
    unknown = {(r["farm_id"], r["d"]): r["l"] for r in v.groupBy(
        "farm_id", F.to_date("ts").alias("d")).agg(F.coalesce(F.sum("litres"), F.lit(0.0)).alias("l")).collect()}
    totals = {(r["farm_id"], r["day"]): r["litres"] for r in daily.where(F.col("device_id").isNull()).collect()}
    devices = {}
    for r in daily.where(F.col("device_id").isNotNull()).collect():
        devices[(r["farm_id"], r["day"])] = devices.get((r["farm_id"], r["day"]), 0.0) + r["litres"]
    for key, total in totals.items():
        assert math.isclose(devices.get(key, 0.0), total - unknown.get(key, 0.0), abs_tol=1e-6)


def test_shares_and_counts(spark, odd_dir):
    shares = reports.share_of_best_robot(spark, odd_dir).collect()
    by_farm = {}
    for r in shares:
        for c in ("litres_share", "milkings_share"):
            assert r[c] is None or 0 <= r[c] <= 100
        by_farm.setdefault(r["farm_id"], []).append(r["litres_share"])
    for values in by_farm.values():
        known = [v for v in values if v is not None]
        assert not known or max(known) == 100
    counts = {r["farm_id"]: 0 for r in reports.cow_triage(spark, odd_dir).collect()}
    for r in reports.cow_triage(spark, odd_dir).collect():
        counts[r["farm_id"]] += 1
    per_farm = {}
    for r in reports.priority_counts(spark, odd_dir).collect():
        per_farm[r["farm_id"]] = per_farm.get(r["farm_id"], 0) + r["cows"]
    assert per_farm == counts


def test_visit_history_is_unique_and_complete(spark, odd_dir):
    from herdspark.plans.runs import ingest_robot_visits

    visits = ingest_robot_visits(spark, odd_dir)
    assert visits.count() == visits.select("visit_id").distinct().count()
    raw = FarmTables(spark, odd_dir).robot_visits.select("visit_id").distinct().count()
    assert visits.count() == raw
