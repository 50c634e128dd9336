"""Treatments, lactations, contagion, faults and overdue cows: reference SQL, plain computations, planted cases."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile
from collections import defaultdict

import pytest
from builders import daily_row
from oracle import assert_same
from pyspark.sql import functions as F

from herdspark.operators import lactation, udder_health, udder_health_sql
from herdspark.plans import reports, runs
from herdspark.schemas import ANIMAL_DAILY, MILK_DIVERSIONS, ROBOT_VISITS
from herdspark.sources.tables import FarmTables
from herdspark.streaming import robots as stream_robots

CASES = {
    "treatment_outcome": (reports.treatment_outcome, udder_health_sql.TREATMENT_OUTCOME_SQL),
    "lactation_model": (reports.lactation_model, udder_health_sql.LACTATION_MODEL_SQL),
    "tank_cell_contribution": (reports.tank_cell_contribution, udder_health_sql.TANK_CELL_CONTRIBUTION_SQL),
    "infection_exposure": (reports.infection_exposure, udder_health_sql.INFECTION_EXPOSURE_SQL),
    "cow_state_history": (runs.cow_state_history, udder_health_sql.COW_STATE_HISTORY_SQL),
    "stream_overdue_milkings": (runs.stream_overdue_milkings, udder_health_sql.OVERDUE_ALERTS_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, odd_dir, name):
    query, sql = CASES[name]
    for folder in (odd_dir, os.path.join(data_root, "sf0.01")):
        assert assert_same(query(spark, folder), sql, folder, rel=1e-7) > 0


def test_faults_match_reference_sql(spark, data_root, odd_dir):
    for folder in (odd_dir, os.path.join(data_root, "sf0.01")):
        faults = reports.robot_fault_episodes(spark, folder)
        flat = faults.withColumn("codes", F.array_join(F.col("codes").cast("array<string>"), ","))
        assert assert_same(flat, udder_health_sql.ROBOT_FAULT_EPISODES_SQL, folder) > 0


def test_recovery_curve_against_a_plain_count(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    outcome = [r for r in reports.treatment_outcome(spark, odd_dir).collect() if (r.cells_before or 0) >= 200]
    measured = defaultdict(list)
    for r in udder_health.cow_dates(t.animal_daily, "cell_count").where("cell_count is not null").collect():
        measured[r.farm_id, r.animal_id].append(r.date)
    ends = defaultdict(list)
    for r in outcome:
        later = [(d - r.last_day).days for d in measured[r.farm_id, r.animal_id] if d > r.last_day]
        cured = r.days_to_low_cells is not None
        ends[r.farm_id].append((r.days_to_low_cells if cured else max(later, default=0), cured))
    expected = {}
    for farm, spans in ends.items():
        ill = 1.0
        for day in sorted({d for d, cured in spans if cured}):
            at_risk, recovered = sum(d >= day for d, _ in spans), sum(d == day and cured for d, cured in spans)
            ill *= 1 - recovered / at_risk
            expected[farm, day] = (at_risk, recovered, pytest.approx(1 - ill))
    found = {(r.farm_id, r.day): (r.at_risk, r.recovered, r.share_recovered)
             for r in reports.treatment_recovery_curve(spark, odd_dir).collect()}
    assert found == expected and found


def diverted(spark, *rows):
    """Diversions of farm F1 at noon: (animal, date, litres)."""
    return spark.createDataFrame([("F1", animal, dt.datetime.combine(date, dt.time(12)), litres)
                                  for animal, date, litres in rows], MILK_DIVERSIONS)


def test_treatments_without_records_or_values_are_kept(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    daily = [daily_row(day=day(n), cell_count=c, milk_yield=y) for n, c, y in (
        (8, 400.0, 30.0), (8, 400.0, 30.0), (9, None, 20.0), (12, float("nan"), None), (13, 250.0, 24.0), (20, 150.0, 25.0))]
    daily += [daily_row(animal=None, day=day(60)), daily_row(animal=None, alt=3, day=day(11), cell_count=None)]
    treatments = diverted(spark, (1, day(10), 5.0), (1, day(10), 5.0), (2, day(10), 5.0), (3, day(10), 5.0), (None, day(10), 5.0))
    found = udder_health.treatment_outcome(treatments, spark.createDataFrame(daily, ANIMAL_DAILY)).collect()
    assert {r.animal_id: (r.cells_before, r.cells_recovered, r.days_to_low_cells, r.yield_before, r.days_to_yield)
            for r in found} == {1: (400.0, True, 10, 25.0, 10), 2: (None,) * 5, 3: (None,) * 5}


def test_states_across_months_with_missing_and_repeated_records(spark):
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 5)
    nothing = dict(group_id=None, lactation=None, repro_status=None)
    daily = [daily_row(day=jan, group_id=1), daily_row(day=jan, group_id=2), daily_row(day=feb, group_id=None),
             daily_row(day=mar, group_id=2), daily_row(day=mar, group_id=3, lactation=None),
             daily_row(animal=2, day=feb, **nothing), daily_row(animal=2, day=mar, **nothing), daily_row(animal=None, day=mar)]
    milk = diverted(spark, (1, dt.date(2024, 1, 1), 1.0), (1, jan, 2.0), (1, jan, 2.0), (1, dt.date(2024, 3, 4), 0.1),
                    (1, mar, None), (1, dt.date(2024, 5, 1), 8.0), (2, jan, 4.0), (3, jan, 4.0), (None, jan, 4.0))
    found = lactation.cow_state_history(spark.createDataFrame(daily, ANIMAL_DAILY), milk).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (1, jan, dt.date(2024, 3, 4), 2, 2, 1, 4.1), (1, mar, None, 3, 2, 1, 8.0), (2, feb, None, None, None, None, 0.0)]


def plain_change_points(dates):
    """(detected, changed, score) of one cow's (date, conductivity) list, read day by day."""
    total, rose, found = 0.0, None, []
    for day, x in dates:
        past = [v for d, v in dates if 1 <= (day - d).days <= 30]
        if len(past) < 10 or statistics.stdev(past) < 0.001:
            continue
        after = max(0.0, total + (x - statistics.fmean(past)) / statistics.stdev(past) - 0.5)
        rose = day if total == 0 else rose
        total = after
        if total > 5:
            found.append((day, rose, pytest.approx(total)))
            total = 0.0
    return found


def test_change_points_against_a_plain_sum(spark, odd_dir):
    daily = FarmTables(spark, odd_dir).animal_daily
    dates = defaultdict(list)
    for r in udder_health.cow_dates(daily, "conductivity").where("conductivity is not null").orderBy("date").collect():
        dates[r.farm_id, r.animal_id].append((r.date, r.conductivity))
    found = defaultdict(list)
    for r in udder_health.mastitis_change_points(daily).orderBy("detected_on").collect():
        found[r.farm_id, r.animal_id].append((r.detected_on, r.changed_on, r.score))
    expected = {cow: points for cow, own in dates.items() if (points := plain_change_points(own))}
    assert found == expected and found


def test_a_planted_rise_is_found_within_days(spark):
    start = dt.date(2024, 1, 1)
    levels = [4.5 + 0.05 * (-1) ** d + (0.4 if d >= 60 else 0) for d in range(80)]
    rows = [daily_row(day=start + dt.timedelta(days=d), conductivity=x) for d, x in enumerate(levels)]
    first = udder_health.mastitis_change_points(spark.createDataFrame(rows, ANIMAL_DAILY)).orderBy("detected_on").first()
    assert 0 <= (first.detected_on - start).days - 60 <= 3 and (first.changed_on - start).days == 60


def test_overdue_alerts_survive_restarts_and_late_milkings(spark):
    folder, noon = tempfile.mkdtemp(prefix="overdue-"), dt.datetime(2024, 5, 1, 12)

    def visit(number, animal, hours, late=0.1, refused=False):
        ts = noon + dt.timedelta(hours=hours)
        return (number, "F1", 1, animal, ts, refused, 10.0, 60.0, 400.0, False, False, ts + dt.timedelta(hours=late))

    def deliver(name, rows):
        spark.createDataFrame(rows, ROBOT_VISITS).coalesce(1).write.parquet(f"{folder}/in/{name}")
        stream_robots.start_overdue_milkings(spark, f"{folder}/in/*", f"{folder}/sink", f"{folder}/ckpt").awaitTermination()
        return {(r.animal_id, (r.last_milking - noon).total_seconds() / 3600,
                 r.milked_at and (r.milked_at - noon).total_seconds() / 3600)
                for r in stream_robots.overdue_alerts(spark, f"{folder}/sink").collect()}

    assert deliver("a", [visit(1, 7, 0), visit(2, 8, 10)]) == set()
    # Another cow's refused visit moves the farm's clock: cow 7 is overdue without a record of her own.
    assert deliver("b", [visit(3, 9, 13, refused=True)]) == {(7, 0, None)}
    assert deliver("c", [visit(4, 7, 20), visit(4, 7, 20)]) == {(7, 0, 20)}
    # A milking that arrives days late withdraws the alert; one that is over a week late is ignored.
    assert deliver("d", [visit(5, 7, 9, late=100), visit(6, 8, 21, late=200)]) == set()
