"""Reports without reference SQL, checked against the tables they are built from."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from herdspark.plans import jobs, reports, runs
from herdspark.sources.tables import FarmTables
from herdspark.streaming import herd as stream_herd
from herdspark.streaming import robots as stream_robots


def _half_up(x, places=2):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_dashboard_series_equal_the_production_tables(spark, odd_dir):
    dash = {r["farm_id"]: r for r in reports.farm_dashboard(spark, odd_dir).collect()}
    monthly = {}
    for r in reports.build_monthly_production(spark, odd_dir).collect():
        monthly.setdefault(r["farm_id"], []).append(tuple(r[c] for c in (
            "period", "avg_yield", "milkings_per_day", "refusals_per_day", "incompletes_per_day")))
    annual = {}
    for r in reports.annual_production(spark, odd_dir).collect():
        annual.setdefault(r["farm_id"], []).append(tuple(r[c] for c in (
            "year", "avg_yield", "milkings_per_day", "refusals_per_day", "incompletes_per_day")))
    farms = {r["farm_id"] for r in FarmTables(spark, odd_dir).farms.collect()}
    assert set(dash) == farms
    for farm, row in dash.items():
        assert [tuple(m) for m in row["monthly"]] == sorted(monthly.get(farm, []))
        assert [tuple(a) for a in row["annual"]] == sorted(annual.get(farm, []))
        assert row["monthly"] is not None and row["annual"] is not None


def test_serving_tables_are_published_together(spark, odd_dir):
    summary = {r["table"]: r["rows"] for r in runs.refresh_serving_tables(spark, odd_dir).collect()}
    assert summary["farm_kpis"] == reports.build_farm_kpis(spark, odd_dir).count()
    assert summary["cows"] == reports.cow_triage(spark, odd_dir).count()
    assert summary["robot_daily"] == reports.build_robot_daily(spark, odd_dir).count()
    assert set(summary) == set(runs.serving_tables(FarmTables(spark, odd_dir)))


def test_day_count_and_diversion_streams_equal_batch(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    tmp = tempfile.mkdtemp(prefix="streams-")
    stream_robots.start_robot_day_counts(spark, f"{odd_dir}/robot_visits.parquet", f"{tmp}/c",
                                         f"{tmp}/ck1").awaitTermination()
    got = sorted(map(tuple, stream_robots.robot_day_counts(spark, f"{tmp}/c").collect()), key=str)
    ok = t.robot_visits.where(F.col("synced_at") <= F.col("ts") + F.expr("INTERVAL 7 days")).dropDuplicates(
        ["visit_id"]).withColumn("day", F.to_date("ts"))
    milk = F.col("refused") == F.lit(False)
    want = ok.groupBy("farm_id", "device_id", "day").agg(
        F.count_if(milk).alias("m"), F.count_if(F.col("refused") == F.lit(True)).alias("r"),
        F.count_if(milk & (F.col("kickoff") == F.lit(True))).alias("k"),
        F.count_if(milk & (F.col("incomplete") == F.lit(True))).alias("i"))
    assert got == sorted(map(tuple, want.collect()), key=str)

    stream_herd.start_diversion_alerts(spark, f"{odd_dir}/milk_diversions.parquet", f"{tmp}/d",
                                       f"{tmp}/ck2").awaitTermination()
    got = {(r["farm_id"], r["animal_id"], r["day"]): (r["diverted_milk"], r["events"])
           for r in stream_herd.diversion_alerts(spark, f"{tmp}/d").collect()}
    batch = t.milk_diversions.where(F.col("animal_id").isNotNull()).groupBy(
        "farm_id", "animal_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.coalesce(F.nanvl("diverted_milk", F.lit(None).cast("double")), F.lit(0.0))).alias("s"),
        F.count(F.lit(1)).alias("n")).where(F.col("s") > 0)
    want = {(r["farm_id"], r["animal_id"], r["day"]): (r["s"], r["n"]) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, (s, n) in want.items():
        assert math.isclose(got[k][0], s) and got[k][1] == n


def test_priority_listing_is_in_attention_order(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = reports.cows_by_priority(spark, base).collect()
    rank = {"Alta": 1, "Media": 2}
    by_farm = {}
    for r in rows:
        by_farm.setdefault(r["farm_id"], []).append(r)
    for farm_rows in by_farm.values():
        farm_rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in farm_rows] == list(range(1, len(farm_rows) + 1))
        keys = [(rank.get(r["priority"], 3), r["daily_yield"] is None, r["daily_yield"] or 0, r["animal_id"])
                for r in farm_rows]
        assert keys == sorted(keys)


def test_bands_follow_scores_and_advice_is_never_empty(spark, odd_dir):
    for r in reports.farm_scorecard(spark, odd_dir).collect():
        s = r["score"]
        band = "gris" if s is None else "verde" if s >= 66 else "amber" if s >= 33 else "rojo"
        assert r["band"] == band and r["advice"]
        assert (r["value"] is None) == (s is None)
