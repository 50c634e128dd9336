"""Plan shape: no Python in the hot path, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import os
import re

from herdspark.operators.forecast import yield_spans
from herdspark.operators.lactation import cow_state_history
from herdspark.operators.period import reporting_period, sized
from herdspark.operators.robots import cows_in_milk
from herdspark.plans import reports
from herdspark.sources.tables import FarmTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_triage_plan_is_jvm_only_and_pushes_the_period(spark, data_root):
    df = reports.cow_triage(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    text = df._jdf.queryExecution().simpleString()
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day" in text


def test_benchmark_plan_has_no_python(spark, data_root):
    plan = _plan(reports.farm_benchmark(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_no_report_evaluates_python_or_pairs_rows(spark, odd_dir):
    import inspect

    names = [n for n, f in inspect.getmembers(reports, inspect.isfunction)
             if f.__module__ == reports.__name__ and not n.startswith("_")]
    assert len(names) > 50
    for name in names:
        plan = _plan(getattr(reports, name)(spark, odd_dir))
        for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_daily_records_are_not_gathered_by_farm(spark, data_root):
    """Without automatic broadcasts, as with large tables, only tables of a counted size are sent to the records."""
    tables = os.path.join(data_root, "sf0.01")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        daily = spark.read.parquet(f"{tables}/animal_daily.parquet")
        cutoffs = reporting_period(daily).withColumnRenamed("period_start", "cutoff")
        plans = [_plan(df) for df in (yield_spans(daily, cutoffs), cows_in_milk(daily),
                                      reports.diversion_episodes(spark, tables), reports.transition_cow_report(spark, tables))]
        for plan in plans:
            assert "BroadcastHashJoin" in plan and not re.search(r"hashpartitioning\(farm_id#\d+, \d+\)", plan)
            assert not any("date" in keys for keys in re.findall(r"SortMergeJoin \[(.*?)\]", plan))
        assert "GreaterThanOrEqual(day" in cows_in_milk(daily)._jdf.queryExecution().simpleString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _scans_of_daily_records(spark, df):
    """Scans in the plan that ran, without automatic broadcasts, as with large tables."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.collect()
        return _plan(df).split("== Initial Plan ==")[0].count("animal_daily.parquet")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_dates_of_treated_cows_are_computed_once(spark, odd_dir):
    """The daily records are read for cells around treatments, for the cows' dates and for each farm's newest day."""
    assert _scans_of_daily_records(spark, reports.treatment_outcome(spark, odd_dir)) == 3


def test_state_history_reads_the_daily_records_once(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    assert _scans_of_daily_records(spark, cow_state_history(t.animal_daily, t.milk_diversions)) == 1


def test_only_small_tables_are_broadcast_whatever_the_planner_expects(spark):
    def plan(rows):
        return _plan(spark.range(10).join(sized(spark.range(rows)), "id"))

    assert "BroadcastHashJoin" in plan(1_000)
    assert "Broadcast" not in plan(300_000)
