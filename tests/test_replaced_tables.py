"""Reruns replace whole groups of rows, and merges read only the months they touch."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from builders import base_cow, daily_row, tables
from pyspark.sql import functions as F

from herdspark.operators import triage_history
from herdspark.operators.triage import cow_triage
from herdspark.plans import jobs, reports, runs
from herdspark.sources import documents, serving, versions
from herdspark.sources.tables import FarmTables
from herdspark.streaming.herd import start_daily_history_upsert


def test_a_farm_without_cows_left_loses_its_old_rows(spark):
    path = tempfile.mkdtemp(prefix="cows-") + "/t"
    both = base_cow("007") + base_cow("F2", 2)
    daily, animals, scores, diversions, _ = tables(spark, both)
    jobs.write_cows_table(cow_triage(daily, animals, scores, diversions), path, daily)
    assert {r.farm_id for r in jobs.read_cows_table(spark, path).collect()} == {"007", "F2"}
    # F2's only cow loses its ear tag, so the farm has no list any more.
    tagged = animals.where("farm_id <> 'F2'")
    jobs.write_cows_table(cow_triage(daily, tagged, scores, diversions), path, daily)
    assert {r.farm_id for r in jobs.read_cows_table(spark, path).collect()} == {"007"}


def test_merges_read_touched_months_only_and_rewrite_touched_farm_months_only(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # whole filters in the plan's text
    out = tempfile.mkdtemp(prefix="merge-")
    rows = base_cow("F1", 1, days=100) + base_cow("F2", 2, days=100)
    history, _ = jobs.clean_daily(tables(spark, rows)[0])
    keyed = jobs.keyed_history(history)
    jobs.write_daily_history(keyed, f"{out}/h")
    jobs.write_monthly_production(jobs.monthly_from_history(keyed), f"{out}/m")
    before = {(r.farm_id, r.period): r.avg_yield for r in jobs.read_monthly_production(spark, f"{out}/m").collect()}

    late = base_cow("F1", 1, days=3, end=dt.date(2023, 12, 20), milk_yield=60.0)
    batch, _ = jobs.clean_daily(tables(spark, late)[0])
    for _ in range(2):  # the second run must change nothing
        touched = jobs.upsert_daily_history(spark, f"{out}/h", batch)
        part = jobs.touched_partitions(jobs.read_daily_history(spark, f"{out}/h"), touched)
        plan = part._jdf.queryExecution().executedPlan().toString()
        scans = [part.split("PushedFilters")[0] for part in plan.split("PartitionFilters")[1:]]
        assert any("2023-12" in filters for filters in scans)
        jobs.refresh_monthly_production(spark, f"{out}/h", f"{out}/m", touched)
        after = {(r.farm_id, r.period): r.avg_yield for r in jobs.read_monthly_production(spark, f"{out}/m").collect()}
        assert {k for k in after if after[k] != before[k]} == {("F1", "2023-12")} and after.keys() == before.keys()
    written = spark.read.parquet(f"{out}/m/rows").groupBy("version").agg(F.collect_set("farm_id").alias("farms")).collect()
    assert sorted(sorted(r.farms) for r in written) == [["F1"], ["F1"], ["F1", "F2"]]


def test_only_the_newest_versions_are_opened(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    daily, animals, scores, diversions, _ = tables(spark, base_cow("F1") + base_cow("F2", 2))
    cows = cow_triage(daily, animals, scores, diversions)
    for _ in range(3):
        jobs.write_cows_table(cows, path, daily)
    # One farm alone is replaced later: the rest of its old version stays in use.
    jobs.write_cows_table(cows.where("farm_id = 'F1'"), path, daily.where("farm_id = 'F1'"))
    listed = sorted({r.version for r in spark.read.parquet(f"{path}/versions").collect()})
    table = jobs.read_cows_table(spark, path)
    plan = table._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.split("PartitionFilters")[1:] if "version" in line.split("]")[0]]
    opened = [v for v in listed if any(v in f.split("PushedFilters")[0] for f in filters)]
    assert opened == listed[2:] and len(listed) == 4
    assert table.count() == 2


def test_a_merge_that_stops_before_it_is_listed_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="stopped-") + "/h"
    old, _ = jobs.clean_daily(tables(spark, base_cow("F1", 1))[0])
    jobs.write_daily_history(jobs.keyed_history(old), path)
    batch, _ = jobs.clean_daily(tables(spark, base_cow("F1", 2, days=3))[0])

    def rows():
        return sorted((r.animal_id, r.day) for r in jobs.read_daily_history(spark, path).collect())

    before = rows()
    with monkeypatch.context() as stop:
        def stopped(rows, target, groups, partitions, covered=None):
            rows.write.partitionBy(*partitions).parquet(f"{target}/rows/version={versions.next_version(spark, target)}")
            raise RuntimeError("the cluster went away")

        stop.setattr(jobs, "write_version", stopped)
        with pytest.raises(RuntimeError):
            jobs.upsert_daily_history(spark, path, batch)
    assert rows() == before
    jobs.upsert_daily_history(spark, path, batch)
    assert len(rows()) == len(before) + 3 and set(before) <= set(rows())


def test_merged_histories_have_a_folder_a_month_and_loaded_ones_keep_theirs(spark):
    out = tempfile.mkdtemp(prefix="folders-")
    daily = tables(spark, base_cow("F1", 1) + base_cow("F2", 2))[0]
    daily.write.parquet(f"{out}/daily")
    batch, _ = jobs.clean_daily(tables(spark, base_cow("F1", 1, days=3, milk_yield=60.0))[0])
    jobs.write_daily_history(jobs.keyed_history(jobs.clean_daily(daily)[0]), f"{out}/merged")
    jobs.ingest_animal_daily(spark, f"{out}/daily", f"{out}/loaded", f"{out}/quarantine")
    start_daily_history_upsert(spark, f"{out}/daily", f"{out}/streamed", f"{out}/keyless", f"{out}/c").awaitTermination()
    for name in ("merged", "loaded"):
        jobs.upsert_daily_history(spark, f"{out}/{name}", batch)
    for name, by_farm in (("merged", False), ("streamed", False), ("loaded", True)):
        files = glob.glob(f"{out}/{name}/rows/**/*.parquet", recursive=True)
        assert files and all(("farm_id=" in f) == by_farm and "month=" in f for f in files)
    merged, loaded = (sorted(map(tuple, jobs.read_daily_history(spark, f"{out}/{n}").collect()), key=str) for n in ("merged", "loaded"))
    assert merged == loaded and sum(60.0 in r for r in merged) == 3


def test_a_month_that_became_empty_loses_its_backfill(spark):
    path = tempfile.mkdtemp(prefix="backfill-") + "/b"
    daily, animals, scores, diversions, _ = tables(spark, base_cow("F1", days=45))
    months = triage_history.history_months(daily)
    for some, expected in ((animals, {"2023-12", "2024-01"}), (animals.where("false"), set())):
        jobs.write_triage_backfill(triage_history.triage_backfill_monthly(daily, some, scores, diversions), path, months)
        assert {r.month for r in jobs.read_triage_backfill(spark, path).collect()} == expected


def test_pages_are_answered_from_one_publication(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="serving-")
    jobs.publish_serving_tables(spark, runs.serving_tables(t), root)
    published = serving.Publication(spark, root)
    pages = published.farm_overview(t.farms)
    assert pages.count() == t.farms.count()
    assert "animal_daily" not in pages._jdf.queryExecution().executedPlan().toString()
    cows = {r.farm_id: r["count"] for r in runs.cow_triage(spark, odd_dir).groupBy("farm_id").count().collect()}
    for r in pages.collect():
        assert r.cows == cows.get(r.farm_id, 0) >= r.high_priority_cows
    farm = max(cows, key=cows.get)
    assert published.farm_overview(t.farms, farm).count() == 1
    assert published.farm_overview(t.farms, "' OR 1=1 --").count() == 0
    # A later publication without rows: open pages stay with theirs, new ones see nothing.
    empty = {name: table.where("false") for name, table in runs.serving_tables(t).items()}
    jobs.publish_serving_tables(spark, empty, root)
    assert published.farm_cows(farm).count() == cows[farm]
    months = [r.period for r in published.farm_months(farm).collect()]
    assert months == sorted(months) and months
    assert serving.Publication(spark, root).farm_cows(farm).count() == 0


def test_the_published_benchmark_equals_the_reports(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="serving-")
    jobs.publish_serving_tables(spark, runs.serving_tables(t), root)
    published = serving.Publication(spark, root)
    found = {r.farm_id: r for r in published.benchmark(t.farms).collect()}
    expected = reports.farm_benchmark(spark, odd_dir).collect()
    assert {r.farm_id: (r.name, r.score, r.cows, r.high_priority_cows) for r in expected} == {
        f: (r.name, r.score, r.cows, r.high_priority_cows) for f, r in found.items()}
    ranked = sorted(found.values(), key=lambda r: (-r.score, r.farm_id))
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    card = sorted((r.farm_id, r.dimension, r.value, r.score, r.mean_score, r.gap, r.band)
                  for r in reports.farm_scorecard(spark, odd_dir).collect())
    assert card == [(f, *d) for f in sorted(found) for d in found[f].dimensions]
    # A farm that is no longer active leaves the page at once.
    gone = ranked[0].farm_id
    left = t.farms.withColumn("active", F.col("active") & (F.col("farm_id") != gone))
    assert {r.farm_id for r in published.benchmark(left).collect()} == found.keys() - {gone}


def test_the_published_robot_page_has_every_robot_and_the_total(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="serving-")
    jobs.publish_serving_tables(spark, runs.serving_tables(t), root)
    published = serving.Publication(spark, root)
    kpis = {(r.farm_id, r.device_id): r for r in reports.build_robot_kpis(spark, odd_dir).collect()}
    times = {(r.farm_id, r.device_id): r for r in reports.build_robot_state_times(spark, odd_dir).collect()}
    litres = {}
    for r in reports.build_robot_daily(spark, odd_dir).collect():
        litres.setdefault((r.farm_id, r.device_id), []).append((r.day, r.litres))
    found = published.robot_page().collect()
    assert len(found) == len(kpis)
    for r in found:
        key = r.farm_id, r.device_id
        assert all(r[c] == kpis[key][c] for c in kpis[key].__fields__)
        assert (r.box_s, r.fault_s) == ((times[key].box_s, times[key].fault_s) if key in times else (None, None))
        assert [tuple(d) for d in r.days] == sorted(litres.get(key, []))
    farm = found[0].farm_id
    own = sorted(published.robot_page(farm).collect(), key=lambda r: r.position)
    assert [r.device_id for r in own] == [None, *sorted(d for f, d in kpis if f == farm and d is not None)]
    assert published.robot_page("nowhere").count() == 0


def test_the_total_is_named_in_robot_documents(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="robot-docs-") + "/d"
    documents.write_robot_snapshots(reports.build_robot_kpis(spark, odd_dir), reports.build_robot_state_times(spark, odd_dir),
                                    reports.build_robot_daily(spark, odd_dir), out)
    rows = documents.robot_snapshot_kpis(documents.read_robot_snapshots(spark, out).rows).collect()
    names = {r.device_id: r.robot_name for r in t.milking_robots.collect()}
    assert {r.robot_name for r in rows if r.device_id is None} == {"Total"}
    assert all(r.robot_name == names.get(r.device_id) for r in rows if r.device_id is not None)


def test_report_labels_show_signed_gaps(spark, odd_dir):
    cows = {(r.farm_id, r.animal_id): r.relative_yield for r in runs.cow_triage(spark, odd_dir).collect()}
    for r in runs.report_labels(spark, odd_dir).collect():
        value = cows[r.farm_id, r.animal_id]
        if value is None:
            assert r.yield_gap == "-"
        else:
            assert r.yield_gap[0] in "+-" and abs(float(r.yield_gap) - (float(value) - 100)) <= 0.0501


def test_a_new_merged_history_is_shuffled_once(spark, monkeypatch):
    path, written, write = tempfile.mkdtemp(prefix="started-") + "/h", [], jobs.write_arranged

    def seen(rows, *rest):
        written.append(rows)
        write(rows, *rest)

    # Records sent again for one day: a missing yield is lowest, and equal yields are told apart by what follows.
    again = [daily_row(milk_yield=None, milkings=9), daily_row(milk_yield=31.0, milkings=None), daily_row(milk_yield=31.0, milkings=3)]
    monkeypatch.setattr(jobs, "write_arranged", seen)
    jobs.start_merged_history(jobs.clean_daily(tables(spark, base_cow(days=40) + base_cow("F2") + again)[0])[0], path)
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = jobs.read_daily_history(spark, path).collect()
    assert len(rows) == 70 and {r.month for r in rows} == {"2023-12", "2024-01"}
    assert [(r.milk_yield, r.milkings) for r in rows if r.farm_id == "F1" and r.day == dt.date(2024, 1, 15)] == [(31.0, 3)]
