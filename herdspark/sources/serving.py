"""SQL with bound parameters over the serving tables.

Report pages ask parameterised questions (a farm, a priority). Values are
bound as named parameters and never pasted into the SQL text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.functions.ordering import position_in_small_group
from herdspark.operators import peers as peer_ops
from herdspark.operators.herd import herd_aggregates
from herdspark.plans.jobs import current_run, read_serving_table


def query_tables(spark: SparkSession, sql: str, params: dict[str, Any] | None = None,
                 tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with ``:name`` parameters bound from ``params``.

    The SQL names ``tables`` by their keys in braces, as in ``FROM {cows}``.
    They belong to this query alone, so lookups that run at once never see
    each other's tables.
    """
    return spark.sql(sql, args=params or {}, **(tables or {}))


# One farm's triage list, optionally one priority ('Todas', NULL or empty
# meaning all), in attention order.
COWS_BY_PRIORITY_QUERY = """
SELECT farm_id, animal_id, number, name, priority, reasons, daily_yield,
       CAST(row_number() OVER (
           ORDER BY CASE priority WHEN 'Alta' THEN 1 WHEN 'Media' THEN 2 ELSE 3 END,
                    daily_yield ASC NULLS LAST, animal_id) AS INT) AS position
FROM {cows}
WHERE farm_id = :farm_id
  AND (:priority IS NULL OR :priority = '' OR :priority = 'Todas' OR priority = :priority)
"""

# A farm's opening page: headline figures, its latest month, its cows and robots.
FARM_OVERVIEW_QUERY = """
WITH latest AS (
    SELECT farm_id, max(struct(period, avg_yield)) AS month FROM {monthly_production} GROUP BY farm_id),
herd AS (
    SELECT farm_id, count(*) AS cows, count_if(priority = 'Alta') AS high_priority_cows FROM {cows} GROUP BY farm_id)
SELECT f.farm_id, f.name, f.last_sync, k.avg_yield, k.milkings_per_day, k.refusals_per_day, k.incompletes_per_day,
       k.duration_s, m.month.period AS last_period, m.month.avg_yield AS last_period_yield,
       coalesce(h.cows, 0) AS cows, coalesce(h.high_priority_cows, 0) AS high_priority_cows,
       r.litres_per_day AS robot_litres_per_day
FROM {farms} f
LEFT JOIN {farm_kpis} k ON k.farm_id = f.farm_id
LEFT JOIN latest m ON m.farm_id = f.farm_id
LEFT JOIN herd h ON h.farm_id = f.farm_id
LEFT JOIN {robot_kpis} r ON r.farm_id = f.farm_id AND r.device_id IS NULL
WHERE :farm_id IS NULL OR f.farm_id = :farm_id
"""

MONTHLY_SERIES_QUERY = "SELECT * FROM {monthly_production} WHERE farm_id = :farm_id ORDER BY period"


# A farm's robot page: every robot and the total, with state times and the series of daily litres.
ROBOT_PAGE_QUERY = """
WITH series AS (
    SELECT farm_id, device_id, array_sort(collect_list(struct(day, litres))) AS days
    FROM {robot_daily} GROUP BY farm_id, device_id)
SELECT k.farm_id, k.device_id,
       CAST(row_number() OVER (PARTITION BY k.farm_id ORDER BY k.device_id ASC NULLS FIRST) AS INT) AS position,
       k.* EXCEPT (farm_id, device_id), t.box_s, t.idle_s, t.wash_s, t.fault_s, coalesce(s.days, array()) AS days
FROM {robot_kpis} k
LEFT JOIN {robot_state_times} t ON t.farm_id = k.farm_id AND t.device_id <=> k.device_id
LEFT JOIN series s ON s.farm_id = k.farm_id AND s.device_id <=> k.device_id
WHERE :farm_id IS NULL OR k.farm_id = :farm_id
"""


class Publication:
    """The tables published last under ``root``; all its pages come from that one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run_id = spark, root, current_run(spark, root)

    def table(self, name: str) -> DataFrame:
        return read_serving_table(self.spark, self.root, name, self.run_id)

    def _query(self, sql: str, names: list[str], farms: DataFrame | None = None, **params: str | None) -> DataFrame:
        tables = {name: self.table(name) for name in names}
        return query_tables(self.spark, sql, params, tables if farms is None else {"farms": farms, **tables})

    def farm_overview(self, farms: DataFrame, farm_id: str | None = None) -> DataFrame:
        """The opening page: one row per farm, or for the one asked for."""
        return self._query(FARM_OVERVIEW_QUERY, ["farm_kpis", "monthly_production", "cows", "robot_kpis"], farms, farm_id=farm_id)

    def farm_months(self, farm_id: str) -> DataFrame:
        """One farm's monthly series."""
        return self._query(MONTHLY_SERIES_QUERY, ["monthly_production"], farm_id=farm_id)

    def farm_cows(self, farm_id: str, priority: str | None = None) -> DataFrame:
        """One farm's triage list, in attention order."""
        return self._query(COWS_BY_PRIORITY_QUERY, ["cows"], farm_id=farm_id, priority=priority)

    def robot_page(self, farm_id: str | None = None) -> DataFrame:
        """Every robot and the total of each farm, or of the one asked for, with its daily litres."""
        return self._query(ROBOT_PAGE_QUERY, ["robot_kpis", "robot_state_times", "robot_daily"], farm_id=farm_id)

    def benchmark(self, farms: DataFrame) -> DataFrame:
        """The ranking of all farms now active, each with its scorecard; one row per farm throughout."""
        peers = peer_ops.peer_group(farms, self.table("farm_kpis"), herd_aggregates(self.table("cows")))
        card = peer_ops.farm_scorecard(peers).groupBy("farm_id").agg(F.array_sort(F.collect_list(
            F.struct("dimension", "value", "score", "mean_score", "gap", "band"))).alias("dimensions"))
        ranked = position_in_small_group(peer_ops.farm_benchmark(peers), [], [F.desc_nulls_last("score"), F.asc("farm_id")])
        return ranked.join(card, "farm_id").select(
            "farm_id", "name", "score", "position", "cows", "high_priority_cows", "dimensions")
