"""The weeks around calving, and what the yield forecast promises."""

from __future__ import annotations

import os

from oracle import assert_same
from pyspark.sql import functions as F

from herdspark.operators import forecast, health_sql, period
from herdspark.plans import reports
from herdspark.sources.tables import FarmTables


def test_transition_report_matches_reference_sql(spark, data_root, odd_dir):
    for folder in (odd_dir, os.path.join(data_root, "sf0.01")):
        report = reports.transition_cow_report(spark, folder)
        flat = report.withColumn("n_days", F.size("days").cast("long")).drop("days")
        assert assert_same(flat, health_sql.TRANSITION_COWS_SQL, folder) > 0
        for r in report.collect():
            offsets = [d.day_offset for d in r.days]
            assert offsets == sorted(set(offsets)) and -21 <= offsets[0] and offsets[-1] <= 20


def test_forecast_beats_last_months_yield(spark, data_root):
    rows = reports.milk_yield_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert rows.forecast_yield.notna().all() and (rows.forecast_yield >= 0).all()
    known = rows[rows.actual_yield.notna()]
    error = (known.forecast_yield - known.actual_yield).abs().mean()
    assert len(known) >= 100 and error < (known.previous_yield - known.actual_yield).abs().mean()


def test_later_records_never_change_a_forecast(spark, odd_dir):
    daily = FarmTables(spark, odd_dir).animal_daily
    cutoffs = period.reporting_period(daily).select("farm_id", F.col("period_start").alias("cutoff")).checkpoint()

    def forecasts(rows):
        return {(r.farm_id, r.animal_id): r.forecast_yield for r in forecast.milk_yield_forecast(rows, cutoffs).collect()}

    earlier = daily.join(cutoffs, "farm_id").where(F.to_date("day") < F.col("cutoff")).drop("cutoff")
    full, cut = forecasts(daily), forecasts(earlier)
    assert full.keys() == cut.keys() and all(abs(full[k] - cut[k]) < 1e-9 for k in full)
