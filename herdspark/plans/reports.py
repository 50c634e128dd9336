"""Report entry points: ``(spark, tables_dir) -> DataFrame``.

Each function reads the raw farm tables under ``tables_dir`` with their
declared schemas and returns one lazy DataFrame covering every farm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdspark.operators import approx as approx_ops
from herdspark.operators import forecast as forecast_ops
from herdspark.operators import health as health_ops
from herdspark.operators import herd as herd_ops
from herdspark.operators import lactation as lactation_ops
from herdspark.operators import peers as peer_ops
from herdspark.operators import period as period_ops
from herdspark.operators import production as production_ops
from herdspark.operators import quality as quality_ops
from herdspark.operators import robots as robot_ops
from herdspark.operators import triage as triage_ops
from herdspark.operators import triage_history as history_ops
from herdspark.operators import udder_health as udder_ops
from herdspark.sources.tables import FarmTables


def _triage(t: FarmTables) -> DataFrame:
    return triage_ops.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)


def reporting_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each farm's 30-day period anchored on its newest daily record."""
    return period_ops.reporting_period(FarmTables(spark, tables_dir).animal_daily)


def animal_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow: 30-day sums, means and incident rates in cents."""
    return triage_ops.animal_metrics(FarmTables(spark, tables_dir).animal_daily)


def latest_animal_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow: group, lactation, reproductive status and DIM of its newest period row."""
    return triage_ops.latest_animal_state(FarmTables(spark, tables_dir).animal_daily)


def animal_robot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow: mean robot adaptability and rank over the farm's period."""
    t = FarmTables(spark, tables_dir)
    return triage_ops.animal_robot_scores(t.robot_scores, t.animal_daily)


def diverted_milk_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow: milk diverted from the tank over the farm's period."""
    t = FarmTables(spark, tables_dir)
    return triage_ops.diverted_milk_totals(t.milk_diversions, t.animal_daily)


def cow_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every farm's attention list with metrics, priority and reasons."""
    return _triage(FarmTables(spark, tables_dir))


# --- herd views of the triage list -------------------------------------------------

def priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and priority, how many cows the triage lists."""
    return herd_ops.priority_counts(_triage(FarmTables(spark, tables_dir)))


def herd_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: cow counts, period and mean daily yield of the triage list."""
    return herd_ops.herd_summary(_triage(FarmTables(spark, tables_dir)))


def herd_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: means of per-cow triage values, cow and high-priority counts."""
    return herd_ops.herd_aggregates(_triage(FarmTables(spark, tables_dir)))


def cows_by_priority(spark: SparkSession, tables_dir: str, farm_id: str | None = None,
                     priority: str | None = None) -> DataFrame:
    """Triage lists in attention order; every farm of the farm list when ``farm_id`` is None."""
    t = FarmTables(spark, tables_dir)
    cows = _triage(t)
    if farm_id is None:
        cows = cows.join(t.farms.select("farm_id"), "farm_id", "left_semi")
    return herd_ops.cows_by_priority(cows, farm_id, priority)


def search_cows(spark: SparkSession, tables_dir: str, text: str = "12") -> DataFrame:
    """Triaged cows whose number or name contains ``text``, ignoring case (default ``12``)."""
    return herd_ops.search_cows(_triage(FarmTables(spark, tables_dir)), text)


# --- production trends -------------------------------------------------------------

def build_farm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm, all-history means per cow-day of the five headline KPIs."""
    return production_ops.build_farm_kpis(FarmTables(spark, tables_dir).animal_daily)


def build_monthly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and month, the four production means per cow-day."""
    return production_ops.build_monthly_production(FarmTables(spark, tables_dir).animal_daily)


def build_annual_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and year, the five means straight from daily rows."""
    return production_ops.build_annual_kpis(FarmTables(spark, tables_dir).animal_daily)


def annual_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and year, means of the monthly figures to 2 places."""
    daily = FarmTables(spark, tables_dir).animal_daily
    return production_ops.annual_production(production_ops.build_monthly_production(daily))


def monthly_series(spark: SparkSession, tables_dir: str, farm_id: str | None = None) -> DataFrame:
    """Monthly production series in month order; every farm of the farm list when ``farm_id`` is None."""
    t = FarmTables(spark, tables_dir)
    monthly = production_ops.build_monthly_production(t.animal_daily)
    if farm_id is None:
        monthly = monthly.join(t.farms.select("farm_id"), "farm_id", "left_semi")
    return production_ops.monthly_series(monthly, farm_id)


def farm_kpi_lookup(spark: SparkSession, tables_dir: str, farm_id: str | None = None) -> DataFrame:
    """Farm name, last sync and five KPIs, inactive farms included."""
    t = FarmTables(spark, tables_dir)
    return production_ops.farm_kpi_lookup(t.farms, production_ops.build_farm_kpis(t.animal_daily),
                                          farm_id)


def active_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active farms ordered by name."""
    return production_ops.active_farms(FarmTables(spark, tables_dir).farms)


def farm_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per farm with KPIs and nested monthly and annual series."""
    t = FarmTables(spark, tables_dir)
    monthly = production_ops.build_monthly_production(t.animal_daily)
    return production_ops.farm_dashboard(t.farms, production_ops.build_farm_kpis(t.animal_daily),
                                         monthly, production_ops.annual_production(monthly))


def durations_in_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean cow-day duration in minutes."""
    daily = FarmTables(spark, tables_dir).animal_daily
    return production_ops.durations_in_minutes(production_ops.build_annual_kpis(daily))


def monthly_peer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, each farm's percent rank of mean daily yield."""
    daily = FarmTables(spark, tables_dir).animal_daily
    return production_ops.monthly_peer_ranks(production_ops.build_monthly_production(daily))


# --- peer benchmark ------------------------------------------------------------------

def _peers(t: FarmTables) -> DataFrame:
    return peer_ops.peer_group(t.farms, production_ops.build_farm_kpis(t.animal_daily),
                               herd_ops.herd_aggregates(_triage(t)))


def peer_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active farms with KPIs, and their herd aggregates."""
    return _peers(FarmTables(spark, tables_dir))


def peer_percent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six percent ranks per peer farm."""
    ranked = peer_ops.peer_percent_ranks(_peers(FarmTables(spark, tables_dir)))
    return ranked.select("farm_id", *[m.output for m in peer_ops.RANKED_MEASURES])


def farm_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active farm against its peers: KPIs, ranks and weighted score."""
    return peer_ops.farm_benchmark(_peers(FarmTables(spark, tables_dir)))


def leaderboard(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` farms with the best benchmark score."""
    return peer_ops.leaderboard(farm_benchmark(spark, tables_dir), k)


def peer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorecard dimension: peers with a value, min, max and mean."""
    return peer_ops.peer_stats(_peers(FarmTables(spark, tables_dir))).drop("higher_is_better")


def minmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and dimension: 0-100 position between worst and best peer."""
    return peer_ops.minmax_scores(_peers(FarmTables(spark, tables_dir)))


def gap_to_peer_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and dimension: signed gap to the peer mean."""
    return peer_ops.gap_to_peer_mean(_peers(FarmTables(spark, tables_dir)))


def status_bands_with_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and dimension: band, label and advice."""
    return peer_ops.status_bands_with_advice(_peers(FarmTables(spark, tables_dir)))


def farm_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-dimension scorecard of every active farm."""
    return peer_ops.farm_scorecard(_peers(FarmTables(spark, tables_dir)))


# --- milking robots ------------------------------------------------------------------

def build_robot_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and farm total: KPIs over the last 31 days of visits."""
    t = FarmTables(spark, tables_dir)
    return robot_ops.build_robot_kpis(t.robot_visits, t.milking_robots)


def build_robot_state_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and farm total: seconds per day in each state."""
    t = FarmTables(spark, tables_dir)
    return robot_ops.build_robot_state_times(t.robot_states, t.robot_visits)


def build_robot_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Litres per robot and day, and the farm total per day."""
    return robot_ops.build_robot_daily(FarmTables(spark, tables_dir).robot_visits)


def robot_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robot KPI rows, the total first, per farm."""
    return robot_ops.robot_listing(build_robot_kpis(spark, tables_dir))


def robot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily litres by robot and date, the total series last, per farm."""
    return robot_ops.robot_series(build_robot_daily(spark, tables_dir))


def robot_series_or_total(spark: SparkSession, tables_dir: str,
                          device_id: int | None = None) -> DataFrame:
    """The selected robot's series, or each farm's total series."""
    return robot_ops.robot_series_or_total(build_robot_daily(spark, tables_dir), device_id)


def select_robots(spark: SparkSession, tables_dir: str, device_id: int | None = None) -> DataFrame:
    """Headline total and robot list per farm."""
    return robot_ops.select_robots(build_robot_kpis(spark, tables_dir), device_id)


def share_of_best_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's litres and milkings as % of the farm's best robot."""
    return robot_ops.share_of_best_robot(build_robot_kpis(spark, tables_dir))


def robot_time_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-% shares of milking, wash, idle and fault time."""
    return robot_ops.robot_time_budget(build_robot_state_times(spark, tables_dir))


def robot_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade A, B or C per robot row."""
    return robot_ops.robot_grade(build_robot_kpis(spark, tables_dir))


def robot_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold flags and capped gauges per robot row."""
    return robot_ops.robot_alerts(build_robot_kpis(spark, tables_dir),
                                  robot_ops.robot_time_budget(build_robot_state_times(spark, tables_dir)))


def robot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The robot report of every farm."""
    return robot_ops.robot_report(build_robot_kpis(spark, tables_dir),
                                  build_robot_state_times(spark, tables_dir))


def robot_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot, farm total and month: the robot KPIs of that month."""
    return robot_ops.robot_monthly_kpis(FarmTables(spark, tables_dir).robot_visits)


def robot_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and month: its grade."""
    return robot_ops.robot_grade_history(robot_monthly_kpis(spark, tables_dir))


# --- triage at other dates -----------------------------------------------------------

# Default review date of the as-of report; pass ``as_of`` for any other day.
AS_OF_DATE = "2024-03-15"


def cow_triage_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """The triage as if ``as_of`` were every farm's newest day."""
    t = FarmTables(spark, tables_dir)
    return history_ops.cow_triage_as_of(t.animal_daily, t.animals, t.robot_scores,
                                        t.milk_diversions, as_of)


def triage_backfill_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority counts per farm for every month of history."""
    t = FarmTables(spark, tables_dir)
    return history_ops.triage_backfill_monthly(t.animal_daily, t.animals, t.robot_scores,
                                               t.milk_diversions)


def priority_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cows whose priority changed since the previous 30-day period."""
    t = FarmTables(spark, tables_dir)
    return history_ops.priority_changes(t.animal_daily, t.animals, t.robot_scores,
                                        t.milk_diversions)


# --- data quality and approximate statistics -----------------------------------------

def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: counts of raw-data problems."""
    t = FarmTables(spark, tables_dir)
    return quality_ops.data_quality_report(t.animal_daily, t.animals)


def sync_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: how fresh its data are."""
    t = FarmTables(spark, tables_dir)
    return quality_ops.sync_lag_report(t.farms, t.animal_daily, t.robot_visits)


def yield_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and day: robot litres against herd daily yields."""
    t = FarmTables(spark, tables_dir)
    return quality_ops.yield_reconciliation(t.robot_visits, t.animal_daily)


def approx_cows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cows per farm and month."""
    return approx_ops.approx_cows_per_month(FarmTables(spark, tables_dir).animal_daily)


def approx_yield_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: approximate median and 90th percentile of cow-day yield."""
    return approx_ops.approx_yield_quantiles(FarmTables(spark, tables_dir).animal_daily)


def approx_cow_yield_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each triaged cow's percentile of daily yield among all cows."""
    return approx_ops.approx_cow_yield_percentile(_triage(FarmTables(spark, tables_dir)))


# --- further herd and robot views ------------------------------------------------------

def lactation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and 30-day days-in-milk band: cow-days and mean daily yield."""
    return production_ops.lactation_curve(FarmTables(spark, tables_dir).animal_daily)


def robot_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and hour of day: milkings, refusals and visits per day."""
    return robot_ops.robot_hourly_load(FarmTables(spark, tables_dir).robot_visits)


def persistent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cows at high priority in two or more consecutive month-end triages."""
    t = FarmTables(spark, tables_dir)
    return history_ops.persistent_alerts(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)


def feed_efficiency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and month: milk per kg of dry matter."""
    return production_ops.feed_efficiency_trend(FarmTables(spark, tables_dir).animal_daily)


def fresh_cow_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cows in their first 30 days in milk with low relative yield or high cells."""
    return herd_ops.fresh_cow_watch(_triage(FarmTables(spark, tables_dir)))


# --- treatments, calvings and forecasts ----------------------------------------------

def diversion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment episodes per cow: litres lost, cell counts around them, time to the next."""
    t = FarmTables(spark, tables_dir)
    return health_ops.diversion_episodes(t.milk_diversions, t.animal_daily)


def transition_cow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calving: dry-matter intake before and after it, and how yield rises."""
    t = FarmTables(spark, tables_dir)
    return health_ops.transition_cow_report(t.calvings, t.animal_daily)


def overdue_milkings(spark: SparkSession, tables_dir: str, hours: float = 12) -> DataFrame:
    """Cows in milk that no robot has milked for over ``hours``, to be fetched."""
    t = FarmTables(spark, tables_dir)
    return robot_ops.overdue_milkings(t.robot_visits, t.animal_daily, t.animals, hours)


def milk_yield_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cow's forecast yield over the latest 30-day period, beside what she gave before and in it."""
    daily = FarmTables(spark, tables_dir).animal_daily
    cutoffs = period_ops.materialized(period_ops.reporting_period(daily)).withColumnRenamed("period_start", "cutoff")
    return forecast_ops.milk_yield_forecast(daily, cutoffs)


# --- udder health, lactations and faults ------------------------------------------------

def treatment_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per treatment: whether cells fell below 200 within 30 days, and when yield was back."""
    t = FarmTables(spark, tables_dir)
    return udder_ops.treatment_outcome(t.milk_diversions, t.animal_daily)


def treatment_recovery_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm and day after treatment: the share of high-cell cows cured by then."""
    t = FarmTables(spark, tables_dir)
    return udder_ops.treatment_recovery_curve(t.milk_diversions, t.animal_daily)


def mastitis_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a cow's milk conductivity has risen for good against her own past."""
    return udder_ops.mastitis_change_points(FarmTables(spark, tables_dir).animal_daily)


def tank_cell_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow: her share of the cells in the milk tank, and the tank's count without her."""
    t = FarmTables(spark, tables_dir)
    return udder_ops.tank_cell_contribution(t.animal_daily, t.milk_diversions)


def infection_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cows that a robot milked directly after a cow with high cells."""
    t = FarmTables(spark, tables_dir)
    return udder_ops.infection_exposure(t.robot_visits, t.animal_daily)


def lactation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fitted curve per lactation: peak day, peak yield and 305-day yield."""
    return lactation_ops.lactation_model(FarmTables(spark, tables_dir).animal_daily)


def robot_fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot: every unbroken fault, its length, codes and the time the robot ran before it."""
    t = FarmTables(spark, tables_dir)
    return robot_ops.robot_fault_episodes(t.robot_alarms, t.robot_visits)
