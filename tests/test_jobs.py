"""Round trips of the writing jobs and of the nested NaN cleanser."""

from __future__ import annotations

import glob
import json
import math
from decimal import ROUND_HALF_UP, Decimal
import os
import tempfile

from pyspark.sql import functions as F

from builders import anchor_row, base_cow, tables
from herdspark.operators import production, robots, triage
from herdspark.plans import jobs
from herdspark.sources import documents
from herdspark.sources.tables import FarmTables


def test_ingest_keeps_every_row_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    jobs.ingest_animal_daily(spark, f"{odd_dir}/animal_daily.parquet", f"{out}/h", f"{out}/q")
    jobs.ingest_animal_daily(spark, f"{odd_dir}/animal_daily.parquet", f"{out}/h", f"{out}/q")
    history = jobs.read_daily_history(spark, f"{out}/h")
    quarantine = spark.read.parquet(f"{out}/q")
    raw = FarmTables(spark, odd_dir).animal_daily
    assert history.count() + quarantine.count() == raw.count()
    doubles = [c for c, t in history.dtypes if t == "double"]
    assert history.where(F.greatest(*[F.isnan(c).cast("int") for c in doubles]) == 1).count() == 0


def test_ingest_lists_farm_months_without_opening_the_history(spark, monkeypatch):
    out, listed, write = tempfile.mkdtemp(prefix="ingest-"), [], jobs.write_version

    def seen(rows, path, groups, partitions, covered=None):
        listed.append(covered)
        write(rows, path, groups, partitions, covered)

    rows = base_cow("F1", 1, days=70) + base_cow("F2", 2) + [anchor_row("F3")]
    tables(spark, rows)[0].write.parquet(f"{out}/raw")
    monkeypatch.setattr(jobs, "write_version", seen)
    jobs.ingest_animal_daily(spark, f"{out}/raw", f"{out}/h", f"{out}/q")
    assert listed[0] is not None and all("/raw/" in path for path in listed[0].inputFiles())
    months = jobs.read_daily_history(spark, f"{out}/h").select("farm_id", "month").distinct()
    assert set(months.collect()) == set(listed[0].select("farm_id", "month").distinct().collect())


def test_small_folders_stay_whole_in_large_tables(spark):
    """Shuffle partitions over the advisory size do not split a farm's day into several files."""
    out = tempfile.mkdtemp(prefix="folders-")
    spark.range(0, 24_000, numPartitions=6).select(
        F.col("id").alias("visit_id"), F.format_string("farm%d", F.col("id") % 4).alias("farm_id"),
        F.expr("timestamp_ntz '2024-06-01 08:00:00' + make_interval(0, 0, 0, CAST(id % 15 AS INT))").alias("ts"),
        F.rand(1).alias("litres"), F.lit(False).alias("refused")).write.parquet(f"{out}/raw")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        jobs.ingest_robot_visits(spark, f"{out}/raw", f"{out}/visits", f"{out}/quarantine")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(glob.glob(f"{out}/visits/farm_id=*/day=*")) == 60
    assert len(glob.glob(f"{out}/visits/farm_id=*/day=*/*.parquet")) == 60
    assert jobs.read_visit_history(spark, f"{out}/visits").count() == 24_000


def test_export_round_trip_keeps_nulls(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    cows = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
    out = tempfile.mkdtemp(prefix="export-")
    counts = {r["priority"]: r["cows"] for r in jobs.export_cow_records(cows, out).collect()}
    back = jobs.read_cow_records(spark, out)
    assert back.count() == cows.count() == sum(counts.values())
    line = open(sorted(glob.glob(f"{out}/folder=*/*.json"))[0], encoding="utf-8").readline()
    record = json.loads(line)
    assert set(record) >= set(triage.TRIAGE_COLUMNS) and len(record["period_start"]) == 10


def test_farm_documents_round_trip_and_rejects_bad_documents(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    means = production.period_means(t.animal_daily)
    out = tempfile.mkdtemp(prefix="farmdocs-")
    docs = documents.farm_documents(t.farms, means)
    documents.write_farm_snapshots(t.farms, means, out)
    os.makedirs(f"{out}/farm_id=BROKEN")
    with open(f"{out}/farm_id=BROKEN/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"granja": "made up for the test", "kpis": 5}\n')
    read = documents.read_farm_snapshots(spark, out)
    def as_dicts(df):
        return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda d: d["farm_id"])

    assert as_dicts(read.rows) == as_dicts(docs)
    assert read.rejected == 1


def test_robot_documents_round_trip(spark, data_root):
    t = FarmTables(spark, os.path.join(data_root, "sf0.001"))
    kpis = robots.build_robot_kpis(t.robot_visits, t.milking_robots)
    states = robots.build_robot_state_times(t.robot_states, t.robot_visits)
    daily = robots.build_robot_daily(t.robot_visits)
    out = tempfile.mkdtemp(prefix="robotdocs-")
    documents.write_robot_snapshots(kpis, states, daily, out)
    docs = documents.read_robot_snapshots(spark, out).rows
    back = {(r["farm_id"], r["device_id"]): r for r in documents.robot_snapshot_kpis(docs).collect()}
    for r in kpis.collect():
        got = back[(r["farm_id"], r["device_id"])]
        for c in robots.KPI_COLUMNS:
            want = None if r[c] is None else float(
                Decimal(repr(r[c])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            assert (want is None and got[c] is None) or math.isclose(want, got[c])
    series = sorted(map(tuple, documents.robot_snapshot_series(docs).collect()), key=str)
    want = daily.select("farm_id", "device_id", "day", F.round("litres", 2).alias("litres"))
    assert series == sorted(map(tuple, want.collect()), key=str)


def test_triage_from_partitioned_history_equals_raw_triage(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="history-triage-")
    jobs.ingest_animal_daily(spark, f"{odd_dir}/animal_daily.parquet", f"{out}/h", f"{out}/q")
    got = jobs.triage_from_history(spark, f"{out}/h", t.animals, t.robot_scores, t.milk_diversions,
                                   quarantine_path=f"{out}/q")
    want = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan and "PartitionFilters" in got._jdf.queryExecution().toString()
