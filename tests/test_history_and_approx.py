"""Set-based history queries against brute-force loops, sketches against exact values."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from herdspark.operators import approx, period, triage, triage_history
from herdspark.sources.tables import FarmTables


def _tables(spark, base):
    t = FarmTables(spark, base)
    return t.animal_daily, t.animals, t.robot_scores, t.milk_diversions


def test_backfill_equals_one_as_of_run_per_month(spark, data_root):
    daily, animals, scores, diversions = _tables(spark, os.path.join(data_root, "sf0.001"))
    got = Counter({(r["farm_id"], r["month"], r["priority"]): r["cows"] for r in
                   triage_history.triage_backfill_monthly(daily, animals, scores, diversions).collect()})
    months = {(r["farm_id"], r["m"]) for r in
              daily.select("farm_id", F.date_format("day", "yyyy-MM").alias("m")).distinct().collect()}
    want = Counter()
    for month in sorted({m for _, m in months}):
        first = dt.date.fromisoformat(month + "-01")
        as_of = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        rows = triage_history.cow_triage_as_of(daily, animals, scores, diversions, as_of).collect()
        for r in rows:
            if (r["farm_id"], month) in months:
                want[(r["farm_id"], month, r["priority"])] += 1
    assert got == want and sum(got.values()) > 0


def test_persistent_alerts_equal_runs_of_monthly_triages(spark, data_root):
    daily, animals, scores, diversions = _tables(spark, os.path.join(data_root, "sf0.001"))
    months = {(r["farm_id"], r["m"]) for r in
              daily.select("farm_id", F.date_format("day", "yyyy-MM").alias("m")).distinct().collect()}
    alta = {}
    for month in sorted({m for _, m in months}):
        first = dt.date.fromisoformat(month + "-01")
        as_of = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        for r in triage_history.cow_triage_as_of(daily, animals, scores, diversions, as_of).collect():
            if (r["farm_id"], month) in months and r["priority"] == "Alta":
                alta.setdefault((r["farm_id"], r["animal_id"]), []).append(first)
    want = {}
    for key, firsts in alta.items():
        best, run = 1, 1
        for a, b in zip(firsts, firsts[1:]):
            run = run + 1 if (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 else 1
            best = max(best, run)
        if best >= 2:
            want[key] = best
    got = {(r["farm_id"], r["animal_id"]): r["longest_run_months"] for r in
           triage_history.persistent_alerts(daily, animals, scores, diversions).collect()}
    assert got == want


def test_priority_changes_equal_two_separate_triages(spark, odd_dir):
    daily, animals, scores, diversions = _tables(spark, odd_dir)
    current = {(r["farm_id"], r["animal_id"]): r["priority"]
               for r in triage.cow_triage(daily, animals, scores, diversions).collect()}
    starts = {r["farm_id"]: r["period_start"] for r in period.reporting_period(daily).collect()}
    previous = {}
    for start in set(starts.values()):
        for r in triage_history.cow_triage_as_of(daily, animals, scores, diversions, start).collect():
            if starts.get(r["farm_id"]) == start:
                previous[(r["farm_id"], r["animal_id"])] = r["priority"]
    want = {k: (previous.get(k), current.get(k)) for k in set(current) | set(previous)
            if previous.get(k) != current.get(k)}
    got = {(r["farm_id"], r["animal_id"]): (r["previous_priority"], r["current_priority"])
           for r in triage_history.priority_changes(daily, animals, scores, diversions).collect()}
    assert got == want


def test_approx_cows_per_month_within_bounds(spark, data_root):
    daily = FarmTables(spark, os.path.join(data_root, "sf0.01")).animal_daily
    exact = {(r["farm_id"], r["m"]): r["n"] for r in triage.resolve_animal_key(daily).groupBy(
        "farm_id", F.date_format("day", "yyyy-MM").alias("m")).agg(
        F.count_distinct("animal_id").alias("n")).collect()}
    est = {(r["farm_id"], r["month"]): r["cows_estimate"]
           for r in approx.approx_cows_per_month(daily).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_bounds(spark, data_root):
    daily = FarmTables(spark, os.path.join(data_root, "sf0.01")).animal_daily
    rows = triage.period_daily_rows(daily).select("farm_id", F.nanvl("milk_yield", F.lit(None)).alias("y"))
    values = {}
    for r in rows.where(F.col("y").isNotNull()).collect():
        values.setdefault(r["farm_id"], []).append(r["y"])
    for r in approx.approx_yield_quantiles(daily).collect():
        v = sorted(values[r["farm_id"]])
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = v[max(0, math.ceil((q - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, math.ceil((q + 0.01) * len(v)) - 1)]
            assert lo <= got <= hi
        assert r["p50"] <= r["p90"]


def test_approx_cow_percentile_within_one_point(spark, data_root):
    daily, animals, scores, diversions = _tables(spark, os.path.join(data_root, "sf0.01"))
    cows = triage.cow_triage(daily, animals, scores, diversions)
    yields = {(r["farm_id"], r["animal_id"]): float(r["daily_yield"]) for r in cows.collect()}
    n = len(yields)
    for r in approx.approx_cow_yield_percentile(cows).collect():
        y = yields[(r["farm_id"], r["animal_id"])]
        exact = 100.0 * sum(v < y for v in yields.values()) / (n - 1)
        assert abs(r["percentile"] - exact) <= 1.0
