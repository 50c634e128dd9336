"""Reference SQL (DuckDB dialect) for the production trend operators."""

COW_DAY_CTE = """
WITH cow_days AS (
    SELECT farm_id, day,
           CASE WHEN isnan(milk_yield) THEN NULL ELSE milk_yield END AS milk_yield,
           milkings, refusals, incompletes,
           CASE WHEN isnan(duration_s) THEN NULL ELSE duration_s END AS duration_s
    FROM animal_daily WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL
),
kpis AS (
    SELECT farm_id, avg(milk_yield) AS avg_yield, avg(milkings) AS milkings_per_day,
           avg(refusals) AS refusals_per_day, avg(incompletes) AS incompletes_per_day,
           avg(duration_s) AS duration_s
    FROM cow_days GROUP BY farm_id
),
monthly AS (
    SELECT farm_id, strftime(day, '%Y-%m') AS period, avg(milk_yield) AS avg_yield,
           avg(milkings) AS milkings_per_day, avg(refusals) AS refusals_per_day,
           avg(incompletes) AS incompletes_per_day
    FROM cow_days GROUP BY farm_id, strftime(day, '%Y-%m')
),
annual_kpis AS (
    SELECT farm_id, strftime(day, '%Y') AS year, avg(milk_yield) AS avg_yield,
           avg(milkings) AS milkings_per_day, avg(refusals) AS refusals_per_day,
           avg(incompletes) AS incompletes_per_day, avg(duration_s) AS duration_s
    FROM cow_days GROUP BY farm_id, strftime(day, '%Y')
)
"""

BUILD_FARM_KPIS_SQL = COW_DAY_CTE + "SELECT * FROM kpis"

BUILD_MONTHLY_PRODUCTION_SQL = COW_DAY_CTE + "SELECT * FROM monthly"

BUILD_ANNUAL_KPIS_SQL = COW_DAY_CTE + "SELECT * FROM annual_kpis"

ANNUAL_PRODUCTION_SQL = COW_DAY_CTE + """
SELECT farm_id, left(period, 4) AS year,
       round(avg(avg_yield), 2) AS avg_yield, round(avg(milkings_per_day), 2) AS milkings_per_day,
       round(avg(refusals_per_day), 2) AS refusals_per_day,
       round(avg(incompletes_per_day), 2) AS incompletes_per_day
FROM monthly WHERE avg_yield IS NOT NULL GROUP BY farm_id, left(period, 4)
"""

MONTHLY_SERIES_SQL = COW_DAY_CTE + """
SELECT farm_id, period, avg_yield, milkings_per_day, refusals_per_day, incompletes_per_day,
       CAST(row_number() OVER (PARTITION BY farm_id ORDER BY period) AS INTEGER) AS position
FROM monthly WHERE farm_id IN (SELECT farm_id FROM farms)
"""

FARM_KPI_LOOKUP_SQL = COW_DAY_CTE + """
SELECT f.farm_id, f.name, f.last_sync, k.avg_yield, k.milkings_per_day, k.refusals_per_day,
       k.incompletes_per_day, k.duration_s
FROM farms f LEFT JOIN kpis k ON f.farm_id = k.farm_id
"""

ACTIVE_FARMS_SQL = """
SELECT farm_id, name, last_sync, active,
       CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, farm_id) AS INTEGER) AS position
FROM farms WHERE active
"""

DURATIONS_IN_MINUTES_SQL = COW_DAY_CTE + """
SELECT farm_id, year, round(duration_s / 60, 1) AS duration_min FROM annual_kpis
"""

MONTHLY_PEER_RANKS_SQL = COW_DAY_CTE + """
SELECT farm_id, period, avg_yield,
       CASE WHEN count(*) OVER (PARTITION BY period) > 1
            THEN 100.0 * (rank() OVER (PARTITION BY period ORDER BY avg_yield) - 1)
                 / (count(*) OVER (PARTITION BY period) - 1)
            ELSE 0.0 END AS rank_yield
FROM monthly WHERE avg_yield IS NOT NULL
"""

LACTATION_CURVE_SQL = """
SELECT farm_id, CAST(floor(days_in_milk / 30) * 30 AS INTEGER) AS dim_band, count(*) AS cow_days,
       avg(CASE WHEN isnan(milk_yield) THEN NULL ELSE milk_yield END) AS avg_yield
FROM animal_daily
WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL AND days_in_milk IS NOT NULL AND days_in_milk >= 0
GROUP BY farm_id, CAST(floor(days_in_milk / 30) * 30 AS INTEGER)
"""

FEED_EFFICIENCY_TREND_SQL = """
SELECT farm_id, strftime(day, '%Y-%m') AS period, count(*) AS cow_days, sum(milk_yield) AS milk,
       sum(dry_matter) AS dry_matter,
       CASE WHEN sum(dry_matter) <> 0 THEN sum(milk_yield) / sum(dry_matter) END AS milk_per_kg_dm
FROM animal_daily
WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL
  AND milk_yield IS NOT NULL AND NOT isnan(milk_yield)
  AND dry_matter IS NOT NULL AND NOT isnan(dry_matter)
GROUP BY farm_id, strftime(day, '%Y-%m')
"""
