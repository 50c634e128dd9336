"""Hand-worked benchmark, scorecard and robot cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from herdspark.operators import peers, robots

PEERS = [  # farm, yield, milkings, refusals, incompletes, kickoff mean, cell mean
    ("A", 40.0, 3.0, 0.1, 0.05, 2.0, 100.0),
    ("B", 30.0, 2.5, 0.3, 0.10, 4.0, None),
    ("C", 30.0, 2.0, 0.2, 0.20, 6.0, 300.0),
    ("D", 20.0, 2.2, 0.4, 0.15, None, 200.0),
]


def peer_frame(spark, rows=PEERS):
    df = spark.createDataFrame(rows, "farm_id string, avg_yield double, milkings_per_day double, "
                               "refusals_per_day double, incompletes_per_day double, "
                               "kickoff_mean double, cell_count_mean double")
    extra = {"name": "string", "incomplete_cow_mean": "double", "conductivity_mean": "double",
             "fat_mean": "double", "protein_mean": "double", "diverted_milk_mean": "double",
             "adaptability_mean": "double", "cows": "long", "high_priority_cows": "long"}
    for c, t in extra.items():
        df = df.withColumn(c, F.lit(None).cast(t))
    return df.select(*peers.PEER_COLUMNS)


def test_benchmark_ranks_and_scores(spark):
    out = {r["farm_id"]: r for r in peers.farm_benchmark(peer_frame(spark)).collect()}
    assert [out[f]["score"] for f in "ABCD"] == [93.3, 50.0, 21.7, 23.3]
    assert out["A"]["rank_kickoffs"] == pytest.approx(200 / 3)
    assert out["B"]["rank_cells"] == 100.0 and out["D"]["rank_kickoffs"] == 100.0


def test_lone_farm_scores_zero(spark):
    out = peers.farm_benchmark(peer_frame(spark, PEERS[:1])).collect()
    assert out[0]["score"] == 0.0


def test_scorecard_production_and_kickoffs(spark):
    card = {(r["farm_id"], r["dimension"]): r for r in peers.farm_scorecard(peer_frame(spark)).collect()}
    assert [card[(f, "production")]["score"] for f in "ABCD"] == [100, 50, 50, 0]
    assert [card[(f, "production")]["gap"] for f in "ABCD"] == [10.0, 0.0, 0.0, -10.0]
    assert card[("A", "production")]["mean_score"] == 50
    assert [card[(f, "kickoffs")]["score"] for f in "ABCD"] == [100, 50, 0, None]
    assert [card[(f, "kickoffs")]["band"] for f in "ABCD"] == ["verde", "amber", "rojo", "gris"]
    assert [card[(f, "kickoffs")]["gap"] for f in "ABC"] == [2.0, 0.0, -2.0]
    assert "10.00" in card[("D", "production")]["advice"]
    assert all(r["advice"] for r in card.values())


def test_lone_farm_scorecard_is_fifty(spark):
    card = peers.farm_scorecard(peer_frame(spark, PEERS[:1])).collect()
    assert {r["score"] for r in card if r["value"] is not None} == {50}


def test_leaderboard_breaks_ties_by_farm(spark):
    bench = spark.createDataFrame([("B", "b", 50.0), ("A", "a", 50.0), ("C", "c", 10.0)],
                                  "farm_id string, name string, score double")
    top = peers.leaderboard(bench, 2).orderBy("position").collect()
    assert [(r["farm_id"], r["position"]) for r in top] == [("A", 1), ("B", 2)]


STATES = "farm_id string, device_id long, box_s double, idle_s double, wash_s double, fault_s double"


@pytest.mark.parametrize("times,expected", [
    ((63287.0, 16592.0, 4504.0, 1828.0), (68, 5, 19, 2)),
    ((76863.0, 6695.0, 2503.0, 178.0), (86, 3, 8, 0)),
    ((10.0, 60.0, 20.0, 10.0), (0, 20, 60, 10)),
    ((None, None, None, None), (0, 0, 0, 0)),
])
def test_time_budget(spark, times, expected):
    df = spark.createDataFrame([("F", 1, *times)], STATES)
    r = robots.robot_time_budget(df).first()
    assert (r["milking_pct"], r["wash_pct"], r["idle_pct"], r["fault_pct"]) == expected


@pytest.mark.parametrize("inc,kick,grade", [(4.43, 8.51, "C"), (1.32, 2.73, "A"), (2.0, 0.0, "B"),
                                            (None, None, "A")])
def test_grades(spark, inc, kick, grade):
    df = spark.createDataFrame([("F", 1, inc, kick)],
                               "farm_id string, device_id long, incomplete_pct double, kickoff_pct double")
    assert robots.robot_grade(df).first()["grade"] == grade


def test_share_of_best_robot(spark):
    df = spark.createDataFrame([("F", 1, 100.0, 10.0), ("F", 2, 50.0, None), ("F", None, 150.0, 10.0),
                                ("G", 3, 0.0, 0.0)],
                               "farm_id string, device_id long, litres_per_day double, milkings_per_day double")
    out = {(r["farm_id"], r["device_id"]): r for r in robots.share_of_best_robot(df).collect()}
    assert (out[("F", 1)]["litres_share"], out[("F", 2)]["litres_share"]) == (100, 50)
    assert out[("F", 2)]["milkings_share"] == 0 and out[("G", 3)]["litres_share"] is None
    assert ("F", None) not in out


def test_robot_report_equals_its_parts(spark, odd_dir):
    from herdspark.sources.tables import FarmTables

    t = FarmTables(spark, odd_dir)
    kpis = robots.build_robot_kpis(t.robot_visits, t.milking_robots)
    states = robots.build_robot_state_times(t.robot_states, t.robot_visits)
    report = {(r["farm_id"], r["device_id"]): r for r in robots.robot_report(kpis, states).collect()}
    budget = robots.robot_time_budget(states)
    parts = [robots.robot_grade(kpis), robots.share_of_best_robot(kpis), budget,
             robots.robot_alerts(kpis, budget)]
    assert len(report) == kpis.count()
    for part in parts:
        for r in part.collect():
            if (r["farm_id"], r["device_id"]) not in report:
                continue  # state rows of a robot without visits in the period
            got = report[(r["farm_id"], r["device_id"])]
            for c in r.asDict():
                assert got[c] == r[c], (c, r)
    for r in kpis.collect():
        got = report[(r["farm_id"], r["device_id"])]
        for c in robots.KPI_COLUMNS:
            assert got[c] == (r[c] if r[c] is not None else 0.0)
        if r["device_id"] is None:
            assert got["litres_share"] is None
