"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from herdspark.operators import health_sql, peers_sql, production_sql, quality_sql, robots_sql, triage_sql
from herdspark.plans import reports
from oracle import assert_same

CASES = {
    "reporting_period": triage_sql.REPORTING_PERIOD_SQL,
    "animal_metrics": triage_sql.ANIMAL_METRICS_SQL,
    "latest_animal_state": triage_sql.LATEST_ANIMAL_STATE_SQL,
    "animal_robot_scores": triage_sql.ANIMAL_ROBOT_SCORES_SQL,
    "diverted_milk_totals": triage_sql.DIVERTED_MILK_TOTALS_SQL,
    "cow_triage": triage_sql.COW_TRIAGE_SQL,
    "cow_triage_as_of": triage_sql.COW_TRIAGE_AS_OF_SQL,
    "priority_counts": triage_sql.PRIORITY_COUNTS_SQL,
    "herd_summary": triage_sql.HERD_SUMMARY_SQL,
    "herd_aggregates": triage_sql.HERD_AGGREGATES_SQL,
    "build_farm_kpis": production_sql.BUILD_FARM_KPIS_SQL,
    "build_monthly_production": production_sql.BUILD_MONTHLY_PRODUCTION_SQL,
    "build_annual_kpis": production_sql.BUILD_ANNUAL_KPIS_SQL,
    "annual_production": production_sql.ANNUAL_PRODUCTION_SQL,
    "monthly_series": production_sql.MONTHLY_SERIES_SQL,
    "farm_kpi_lookup": production_sql.FARM_KPI_LOOKUP_SQL,
    "active_farms": production_sql.ACTIVE_FARMS_SQL,
    "durations_in_minutes": production_sql.DURATIONS_IN_MINUTES_SQL,
    "monthly_peer_ranks": production_sql.MONTHLY_PEER_RANKS_SQL,
    "peer_group": peers_sql.PEER_GROUP_SQL,
    "peer_percent_ranks": peers_sql.PEER_PERCENT_RANKS_SQL,
    "farm_benchmark": peers_sql.FARM_BENCHMARK_SQL,
    "leaderboard": peers_sql.LEADERBOARD_SQL,
    "peer_stats": peers_sql.PEER_STATS_SQL,
    "minmax_scores": peers_sql.MINMAX_SCORES_SQL,
    "gap_to_peer_mean": peers_sql.GAP_TO_PEER_MEAN_SQL,
    "build_robot_kpis": robots_sql.BUILD_ROBOT_KPIS_SQL,
    "build_robot_state_times": robots_sql.BUILD_ROBOT_STATE_TIMES_SQL,
    "build_robot_daily": robots_sql.BUILD_ROBOT_DAILY_SQL,
    "robot_listing": robots_sql.ROBOT_LISTING_SQL,
    "robot_series": robots_sql.ROBOT_SERIES_SQL,
    "robot_series_or_total": robots_sql.ROBOT_SERIES_OR_TOTAL_SQL,
    "select_robots": robots_sql.SELECT_ROBOTS_SQL,
    "share_of_best_robot": robots_sql.SHARE_OF_BEST_ROBOT_SQL,
    "robot_time_budget": robots_sql.ROBOT_TIME_BUDGET_SQL,
    "robot_grade": robots_sql.ROBOT_GRADE_SQL,
    "robot_alerts": robots_sql.ROBOT_ALERTS_SQL,
    "robot_monthly_kpis": robots_sql.ROBOT_MONTHLY_KPIS_SQL,
    "robot_grade_history": robots_sql.ROBOT_GRADE_HISTORY_SQL,
    "data_quality_report": quality_sql.DATA_QUALITY_REPORT_SQL,
    "sync_lag_report": quality_sql.SYNC_LAG_REPORT_SQL,
    "yield_reconciliation": quality_sql.YIELD_RECONCILIATION_SQL,
    "lactation_curve": production_sql.LACTATION_CURVE_SQL,
    "robot_hourly_load": robots_sql.ROBOT_HOURLY_LOAD_SQL,
    "feed_efficiency_trend": production_sql.FEED_EFFICIENCY_TREND_SQL,
    "fresh_cow_watch": triage_sql.FRESH_COW_WATCH_SQL,
    "diversion_episodes": health_sql.DIVERSION_EPISODES_SQL,
    "overdue_milkings": health_sql.OVERDUE_MILKINGS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), CASES[name], odd_dir)


@pytest.mark.parametrize("name", ["cow_triage", "farm_benchmark", "build_robot_kpis",
                                  "data_quality_report", "robot_monthly_kpis", "diversion_episodes",
                                  "overdue_milkings"])
def test_matches_reference_sql_at_sf001(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    assert assert_same(getattr(reports, name)(spark, base), CASES[name], base) > 0


def test_fresh_cow_watch_matches_reference_sql_at_sf01(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    assert assert_same(reports.fresh_cow_watch(spark, base), CASES["fresh_cow_watch"], base) > 0
