"""Runnable jobs over a folder of farm tables: ``(spark, tables_dir) -> DataFrame``.

Jobs that write put their output in a fresh run folder below the shared
checkpoint folder and return what they wrote, read back with its declared
schema, so a caller sees exactly what a downstream reader will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.functions import labels
from herdspark.functions.nested import nan_to_null, pack_series, period_maps_to_rows
from herdspark.operators import lactation as lactation_ops
from herdspark.operators import production as production_ops
from herdspark.operators import robots as robot_ops
from herdspark.operators import triage as triage_ops
from herdspark.operators import triage_history as history_ops
from herdspark.plans import jobs
from herdspark.schemas import DAILY_HISTORY
from herdspark.session import run_folder
from herdspark.sources import documents, serving
from herdspark.sources.tables import FarmTables
from herdspark.streaming import herd as stream_herd
from herdspark.streaming import robots as stream_robots


def _triage(t: FarmTables) -> DataFrame:
    return triage_ops.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)


def nan_to_null_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table with every NaN replaced by NULL."""
    return nan_to_null(FarmTables(spark, tables_dir).animal_daily)


def ingest_animal_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the daily records into the history table and return the written history."""
    out = run_folder(spark, "daily-history")
    jobs.ingest_animal_daily(spark, f"{tables_dir}/animal_daily.parquet", f"{out}/history",
                             f"{out}/quarantine")
    return jobs.read_daily_history(spark, f"{out}/history").select(*[f.name for f in DAILY_HISTORY.fields])


def ingest_robot_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated visit history and return it."""
    out = run_folder(spark, "visits")
    jobs.ingest_robot_visits(spark, f"{tables_dir}/robot_visits.parquet", f"{out}/visits",
                             f"{out}/quarantine")
    return jobs.read_visit_history(spark, f"{out}/visits")


def export_cow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the triage list as JSON Lines per farm and return the records read back."""
    out = run_folder(spark, "cow-records")
    counts = jobs.export_cow_records(_triage(FarmTables(spark, tables_dir)), out)
    for row in counts.orderBy("priority").collect():
        print(f"{row['priority']}: {row['cows']}")
    return jobs.read_cow_records(spark, out)


def write_farm_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one trend document per farm and return the documents read back."""
    t = FarmTables(spark, tables_dir)
    out = run_folder(spark, "farm-snapshots")
    documents.write_farm_snapshots(t.farms, production_ops.period_means(t.animal_daily), out)
    return documents.read_farm_snapshots(spark, out).rows


def period_maps_to_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The farm documents' period maps as long (measure, period, value) rows."""
    t = FarmTables(spark, tables_dir)
    docs = documents.farm_documents(t.farms, production_ops.period_means(t.animal_daily))
    return period_maps_to_rows(docs, documents.PERIOD_MAPS)


def pack_robot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and farm total: date-ordered parallel arrays of days and litres."""
    daily = robot_ops.build_robot_daily(FarmTables(spark, tables_dir).robot_visits)
    return pack_series(daily, ["farm_id", "device_id"], "day", "litres", "days", "litres")


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display columns of the triage list, with each farm's robot period."""
    t = FarmTables(spark, tables_dir)
    cows = _triage(t)
    robot_period = robot_ops.robot_period(t.robot_visits).select(
        "farm_id", F.concat(labels.day_month("period_start"), F.lit(" - "),
                            labels.day_month("period_end")).alias("robot_period"))
    return cows.join(robot_period, "farm_id", "left").select(
        "farm_id", "animal_id",
        labels.period_range("period_start", "period_end").alias("period"),
        labels.day_first("period_end").alias("period_end"),
        labels.fixed("daily_yield", 1).alias("daily_yield"),
        labels.fixed("relative_yield", 0).alias("relative_yield"),
        # Points above or below the yield expected of the cow.
        labels.signed(F.col("relative_yield") - 100, 1).alias("yield_gap"),
        labels.fixed("milkings_per_day", 1).alias("milkings_per_day"),
        labels.fixed("kickoff_pct", 1).alias("kickoff_pct"),
        labels.fixed("incomplete_pct", 1).alias("incomplete_pct"),
        labels.fixed("cell_count", 0).alias("cell_count"),
        labels.fixed("diverted_milk", 1).alias("diverted_milk"),
        labels.fixed("robot_rank", 1).alias("robot_rank"),
        F.coalesce("robot_period", F.lit(labels.DASH)).alias("robot_period"))


def serving_tables(t: FarmTables) -> dict[str, DataFrame]:
    """Every table that the report pages read, by name."""
    return {
        "farm_kpis": production_ops.build_farm_kpis(t.animal_daily),
        "monthly_production": production_ops.build_monthly_production(t.animal_daily),
        "cows": _triage(t),
        "robot_kpis": robot_ops.build_robot_kpis(t.robot_visits, t.milking_robots),
        "robot_daily": robot_ops.build_robot_daily(t.robot_visits),
        "robot_state_times": robot_ops.build_robot_state_times(t.robot_states, t.robot_visits),
    }


def _published(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    root = run_folder(spark, "serving")
    jobs.publish_serving_tables(spark, tables, root)
    return root


def refresh_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish all serving tables for every farm; returns rows per table."""
    tables = serving_tables(FarmTables(spark, tables_dir))
    root = _published(spark, tables)
    parts = [jobs.read_serving_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows") for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_farm_overview(spark: SparkSession, tables_dir: str, farm_id: str | None = None) -> DataFrame:
    """A farm's opening page (every farm's without ``farm_id``), answered from freshly published tables."""
    t = FarmTables(spark, tables_dir)
    return serving.Publication(spark, _published(spark, serving_tables(t))).farm_overview(t.farms, farm_id)


def published_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking and scorecards of all active farms, answered from freshly published tables."""
    t = FarmTables(spark, tables_dir)
    return serving.Publication(spark, _published(spark, serving_tables(t))).benchmark(t.farms)


def published_robot_page(spark: SparkSession, tables_dir: str, farm_id: str | None = None) -> DataFrame:
    """A farm's robot page (every farm's without ``farm_id``), answered from freshly published tables."""
    return serving.Publication(spark, _published(spark, serving_tables(FarmTables(spark, tables_dir)))).robot_page(farm_id)


def _served(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Publish one serving table and return it as its readers find it."""
    return jobs.read_serving_table(spark, _published(spark, {name: table}), name).select(*table.columns)


def build_farm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the farm KPI serving table and return it."""
    return _served(spark, "farm_kpis", production_ops.build_farm_kpis(FarmTables(spark, tables_dir).animal_daily))


def build_monthly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly production serving table and return it."""
    return _served(spark, "monthly_production",
                   production_ops.build_monthly_production(FarmTables(spark, tables_dir).animal_daily))


def build_robot_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the robot KPI serving table and return it."""
    t = FarmTables(spark, tables_dir)
    return _served(spark, "robot_kpis", robot_ops.build_robot_kpis(t.robot_visits, t.milking_robots))


def build_robot_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily litres serving table and return it."""
    return _served(spark, "robot_daily", robot_ops.build_robot_daily(FarmTables(spark, tables_dir).robot_visits))


def cow_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cows table, one partition per farm, and return it."""
    t, out = FarmTables(spark, tables_dir), run_folder(spark, "cows")
    jobs.write_cows_table(_triage(t), out, t.animal_daily.select("farm_id"))
    return jobs.read_cows_table(spark, out)


def cow_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every cow's history of group, lactation and reproductive status, and return it."""
    t, out = FarmTables(spark, tables_dir), run_folder(spark, "cow-states")
    jobs.write_state_history(lactation_ops.cow_state_history(t.animal_daily, t.milk_diversions), out,
                             t.animal_daily.select("farm_id"))
    return jobs.read_state_history(spark, out)


# --- streams over the table files ----------------------------------------------------------
# Each runner streams the table's files into a fresh run folder until all
# available records are processed (``availableNow``), then returns the
# sink's current content.

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    out = run_folder(spark, name)
    return f"{out}/sink", f"{out}/checkpoint"


def stream_robot_daily_litres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily litres per robot and farm total, maintained from the visit stream."""
    sink, checkpoint = _stream_folders(spark, "robot-daily-litres")
    stream_robots.start_robot_daily_litres(spark, f"{tables_dir}/robot_visits.parquet", sink,
                                           checkpoint).awaitTermination()
    return stream_robots.robot_daily_litres(spark, sink)


def stream_robot_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit counts per robot and day, maintained from the visit stream."""
    sink, checkpoint = _stream_folders(spark, "robot-day-counts")
    stream_robots.start_robot_day_counts(spark, f"{tables_dir}/robot_visits.parquet", sink,
                                         checkpoint).awaitTermination()
    return stream_robots.robot_day_counts(spark, sink)


def stream_overdue_milkings(spark: SparkSession, tables_dir: str, hours: int = 12) -> DataFrame:
    """Alerts for cows not milked for over ``hours``, maintained from the visit stream."""
    sink, checkpoint = _stream_folders(spark, "overdue-milkings")
    stream_robots.start_overdue_milkings(spark, f"{tables_dir}/robot_visits.parquet", sink, checkpoint).awaitTermination()
    return stream_robots.overdue_alerts(spark, sink, hours)


def stream_diversion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cow and day, diverted milk maintained from the diversion stream."""
    sink, checkpoint = _stream_folders(spark, "diversion-alerts")
    stream_herd.start_diversion_alerts(spark, f"{tables_dir}/milk_diversions.parquet", sink,
                                       checkpoint).awaitTermination()
    return stream_herd.diversion_alerts(spark, sink)


def stream_daily_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history maintained by merging the daily-record stream."""
    out = run_folder(spark, "daily-upsert")
    stream_herd.start_daily_history_upsert(
        spark, f"{tables_dir}/animal_daily.parquet", f"{out}/history", f"{out}/quarantine",
        f"{out}/checkpoint").awaitTermination()
    return stream_herd.daily_history(spark, f"{out}/history")


def stream_cow_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cows table maintained from the daily, score and diversion streams."""
    out = run_folder(spark, "triage-stream")
    stream_herd.start_cow_triage_stream(
        spark, f"{tables_dir}/animal_daily.parquet", f"{tables_dir}/robot_scores.parquet",
        f"{tables_dir}/milk_diversions.parquet", f"{tables_dir}/animals.parquet",
        f"{out}/landing", f"{out}/cows", f"{out}/checkpoint").awaitTermination()
    return stream_herd.cows_table(spark, f"{out}/cows", f"{out}/landing").select(
        "farm_id", "animal_id", "period_start", "period_end", "days_with_data", "daily_yield",
        "priority", "reasons")


def triage_backfill_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write priority counts for every month of history (a partition per month) and return them."""
    t = FarmTables(spark, tables_dir)
    counts = history_ops.triage_backfill_monthly(t.animal_daily, t.animals, t.robot_scores,
                                                 t.milk_diversions)
    out = run_folder(spark, "triage-backfill")
    jobs.write_triage_backfill(counts, out, history_ops.history_months(t.animal_daily))
    return jobs.read_triage_backfill(spark, out)
