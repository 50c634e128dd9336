"""Small helpers: stream paths and the period broadcast limit."""

from __future__ import annotations

import datetime as dt

from herdspark.operators.period import MAX_BROADCAST_PERIODS, PeriodStats
from herdspark.sources.tables import stream_path


def test_single_files_become_exact_globs():
    assert stream_path("/data/sf/robot_visits.parquet") == "/data/sf/robot_visits.parque[t]"
    assert stream_path("/data/incoming/") == "/data/incoming/"
    assert stream_path("/data/in/*") == "/data/in/*"


def test_period_tables_broadcast_only_within_the_limit():
    day = dt.date(2024, 1, 1)
    assert PeriodStats(day, day, MAX_BROADCAST_PERIODS).broadcastable
    assert not PeriodStats(day, day, MAX_BROADCAST_PERIODS + 1).broadcastable


def test_run_folders_live_below_the_configured_checkpoint_dir(spark):
    from herdspark.session import checkpoint_dir, run_folder

    base = checkpoint_dir(spark)
    assert base
    first, second = run_folder(spark, "x"), run_folder(spark, "x")
    assert first.startswith(base.rstrip("/") + "/herdspark-runs/x-") and first != second
