"""Reference SQL (DuckDB dialect) for the triage operators.

Written independently of the DataFrame code, straight from the rules, so
tests can compare the two engines over the same tables. Money-like values
are rounded half-up in integer arithmetic: a mean ``N / D`` of values held
in micro-units becomes cents as ``(N + 5000 * D) // (10000 * D)``.
"""

# Shared CTEs: period per farm, keyed period rows, per-cow aggregates.
TRIAGE_CTES = """
WITH period AS (
    SELECT farm_id,
           CAST(max(day) AS DATE) - INTERVAL 30 DAY AS period_start,
           CAST(max(day) AS DATE) AS end_exclusive
    FROM animal_daily WHERE day IS NOT NULL GROUP BY farm_id
),
base AS (
    SELECT d.farm_id, coalesce(d.basic_animal_id, d.alt_animal_id) AS animal_id, d.*
           EXCLUDE (farm_id, basic_animal_id, alt_animal_id)
    FROM animal_daily d JOIN period p ON d.farm_id = p.farm_id
    WHERE d.day >= p.period_start AND d.day < p.end_exclusive
      AND coalesce(d.basic_animal_id, d.alt_animal_id) IS NOT NULL
),
micro AS (
    SELECT farm_id, animal_id, day, group_id, lactation, repro_status, days_in_milk,
           CASE WHEN isnan(milk_yield) THEN NULL ELSE CAST(round(milk_yield * 1000000) AS BIGINT) END AS y,
           CASE WHEN isnan(feed) THEN NULL ELSE CAST(round(feed * 1000000) AS BIGINT) END AS fe,
           CASE WHEN isnan(dry_matter) THEN NULL ELSE CAST(round(dry_matter * 1000000) AS BIGINT) END AS dm,
           CASE WHEN isnan(relative_yield) THEN NULL ELSE CAST(round(relative_yield * 1000000) AS BIGINT) END AS ry,
           CAST(milkings AS BIGINT) * 1000000 AS mk,
           CASE WHEN isnan(conductivity) THEN NULL ELSE CAST(round(conductivity * 1000000) AS BIGINT) END AS co,
           CASE WHEN isnan(cell_count) THEN NULL ELSE CAST(round(cell_count * 1000000) AS BIGINT) END AS cc,
           CASE WHEN isnan(fat) THEN NULL ELSE CAST(round(fat * 1000000) AS BIGINT) END AS fa,
           CASE WHEN isnan(protein) THEN NULL ELSE CAST(round(protein * 1000000) AS BIGINT) END AS pr,
           coalesce(kickoffs, 0) AS ko, coalesce(incompletes, 0) AS inc, coalesce(milkings, 0) AS mi
    FROM base
),
agg AS (
    SELECT farm_id, animal_id, count(*) AS days_with_data,
           (coalesce(sum(y), 0) + 5000) // 10000 AS yield_c,
           (coalesce(sum(fe), 0) + 5000) // 10000 AS feed_c,
           (coalesce(sum(dm), 0) + 5000) // 10000 AS dm_c,
           (sum(ry) + 5000 * count(ry)) // (10000 * count(ry)) AS ry_c,
           (sum(mk) + 5000 * count(mk)) // (10000 * count(mk)) AS mk_c,
           (sum(co) + 5000 * count(co)) // (10000 * count(co)) AS co_c,
           (sum(cc) + 5000 * count(cc)) // (10000 * count(cc)) AS cc_c,
           (sum(fa) + 5000 * count(fa)) // (10000 * count(fa)) AS fa_c,
           (sum(pr) + 5000 * count(pr)) // (10000 * count(pr)) AS pr_c,
           CASE WHEN sum(mi) <> 0 THEN (20000 * sum(ko) + sum(mi)) // (2 * sum(mi)) END AS ko_c,
           CASE WHEN sum(mi) <> 0 THEN (20000 * sum(inc) + sum(mi)) // (2 * sum(mi)) END AS inc_c
    FROM micro GROUP BY farm_id, animal_id
),
latest AS (
    SELECT farm_id, animal_id, CAST(day AS DATE) AS day, group_id, lactation, repro_status, days_in_milk
    FROM (SELECT *, row_number() OVER (
              PARTITION BY farm_id, animal_id
              ORDER BY day DESC, group_id DESC NULLS LAST, lactation DESC NULLS LAST,
                       repro_status DESC NULLS LAST, days_in_milk DESC NULLS LAST) AS rn
          FROM base) x
    WHERE rn = 1
),
scores AS (
    SELECT s.farm_id, s.animal_id,
           (sum(CAST(adaptability AS BIGINT) * 1000000) + 5000 * count(adaptability))
               // (10000 * count(adaptability)) AS ad_c,
           (sum(CASE WHEN isnan(robot_rank) THEN NULL ELSE CAST(round(robot_rank * 1000000) AS BIGINT) END)
               + 5000 * count(CASE WHEN isnan(robot_rank) THEN NULL ELSE robot_rank END))
               // (10000 * count(CASE WHEN isnan(robot_rank) THEN NULL ELSE robot_rank END)) AS rr_c
    FROM robot_scores s JOIN period p ON s.farm_id = p.farm_id
    WHERE s.ts >= p.period_start AND s.ts < p.end_exclusive AND s.animal_id IS NOT NULL
    GROUP BY s.farm_id, s.animal_id
),
diverted AS (
    SELECT m.farm_id, m.animal_id,
           (coalesce(sum(CASE WHEN isnan(diverted_milk) THEN NULL
                              ELSE CAST(round(diverted_milk * 1000000) AS BIGINT) END), 0) + 5000) // 10000 AS dv_c
    FROM milk_diversions m JOIN period p ON m.farm_id = p.farm_id
    WHERE m.ts >= p.period_start AND m.ts < p.end_exclusive AND m.animal_id IS NOT NULL
    GROUP BY m.farm_id, m.animal_id
),
cows AS (
    SELECT a.farm_id, a.animal_id, n.number, n.name, n.registration,
           CAST(p.period_start AS DATE) AS period_start,
           CAST(p.end_exclusive - INTERVAL 1 DAY AS DATE) AS period_end,
           a.days_with_data, l.group_id, l.lactation, l.days_in_milk,
           CAST(CAST((2 * a.yield_c + 30) // 60 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS daily_yield,
           CAST(CAST(a.ry_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS relative_yield,
           CAST(CAST(a.mk_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS milkings_per_day,
           CAST(CAST(a.ko_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS kickoff_pct,
           CAST(CAST(a.inc_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS incomplete_pct,
           CAST(CAST(a.co_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS conductivity,
           CAST(CAST(a.cc_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS cell_count,
           CAST(CAST(a.fa_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS fat,
           CAST(CAST(a.pr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS protein,
           CASE WHEN a.dm_c <> 0 THEN CAST(CAST((200 * a.yield_c + a.dm_c) // (2 * a.dm_c) AS DECIMAL(18, 0)) * 0.01
                AS DECIMAL(10, 2)) END AS feed_efficiency,
           CAST(CAST(coalesce(d.dv_c, 0) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS diverted_milk,
           CAST(CAST(s.ad_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS adaptability,
           CAST(CAST(s.rr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS robot_rank
    FROM agg a
    JOIN period p ON a.farm_id = p.farm_id
    JOIN latest l ON a.farm_id = l.farm_id AND a.animal_id = l.animal_id
    JOIN animals n ON a.farm_id = n.farm_id AND a.animal_id = n.animal_id
    LEFT JOIN scores s ON a.farm_id = s.farm_id AND a.animal_id = s.animal_id
    LEFT JOIN diverted d ON a.farm_id = d.farm_id AND a.animal_id = d.animal_id
    WHERE n.number IS NOT NULL AND n.number NOT IN (0, 999999)
),
triage AS (
    SELECT *,
           CASE WHEN days_with_data < 20 THEN 'Media'
                WHEN relative_yield < 80 THEN 'Alta'
                WHEN incomplete_pct >= 10 THEN 'Alta'
                WHEN kickoff_pct >= 10 THEN 'Alta'
                WHEN cell_count >= 300 THEN 'Alta'
                WHEN diverted_milk > 0 THEN 'Media'
                WHEN robot_rank < 70 THEN 'Media'
                ELSE 'Baja' END AS priority,
           concat(CASE WHEN days_with_data < 20 THEN 'Pocos dias con dato; ' ELSE '' END,
                  CASE WHEN relative_yield < 80 THEN 'Rendimiento bajo; ' ELSE '' END,
                  CASE WHEN incomplete_pct >= 10 THEN 'Ordenos incompletos; ' ELSE '' END,
                  CASE WHEN kickoff_pct >= 10 THEN 'Kickoffs altos; ' ELSE '' END,
                  CASE WHEN cell_count >= 300 THEN 'Celulas altas; ' ELSE '' END,
                  CASE WHEN diverted_milk > 0 THEN 'Leche desviada; ' ELSE '' END,
                  CASE WHEN robot_rank < 70 THEN 'Score robot bajo; ' ELSE '' END) AS reasons
    FROM cows
)
"""

REPORTING_PERIOD_SQL = TRIAGE_CTES + """
SELECT farm_id, CAST(period_start AS DATE) AS period_start,
       CAST(end_exclusive - INTERVAL 1 DAY AS DATE) AS period_end, end_exclusive
FROM period
"""

ANIMAL_METRICS_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id, days_with_data,
       CAST(CAST(yield_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS yield_total,
       CAST(CAST(feed_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS feed_total,
       CAST(CAST(dm_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS dry_matter_total,
       CAST(CAST(ry_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS relative_yield,
       CAST(CAST(mk_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS milkings_per_day,
       CAST(CAST(co_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS conductivity,
       CAST(CAST(cc_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS cell_count,
       CAST(CAST(fa_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS fat,
       CAST(CAST(pr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS protein,
       CAST(CAST(ko_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS kickoff_pct,
       CAST(CAST(inc_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS incomplete_pct
FROM agg
"""

LATEST_ANIMAL_STATE_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id, day, group_id, lactation, repro_status, days_in_milk FROM latest
"""

ANIMAL_ROBOT_SCORES_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id,
       CAST(CAST(ad_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS adaptability,
       CAST(CAST(rr_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS robot_rank
FROM scores
"""

DIVERTED_MILK_TOTALS_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id, CAST(CAST(dv_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS diverted_milk
FROM diverted
"""

COW_TRIAGE_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id, number, name, registration, period_start, period_end, days_with_data,
       group_id, lactation, days_in_milk, daily_yield, relative_yield, milkings_per_day, kickoff_pct,
       incomplete_pct, conductivity, cell_count, fat, protein, feed_efficiency, diverted_milk,
       adaptability, robot_rank, priority, reasons
FROM triage
"""

PRIORITY_COUNTS_SQL = TRIAGE_CTES + """
SELECT farm_id, priority, count(*) AS cows FROM triage GROUP BY farm_id, priority
"""

HERD_AGGREGATES_SQL = TRIAGE_CTES + """
SELECT farm_id,
       avg(CAST(kickoff_pct AS DOUBLE)) AS kickoff_mean,
       avg(CAST(incomplete_pct AS DOUBLE)) AS incomplete_cow_mean,
       avg(CAST(conductivity AS DOUBLE)) AS conductivity_mean,
       avg(CAST(cell_count AS DOUBLE)) AS cell_count_mean,
       avg(CAST(fat AS DOUBLE)) AS fat_mean,
       avg(CAST(protein AS DOUBLE)) AS protein_mean,
       avg(CAST(diverted_milk AS DOUBLE)) AS diverted_milk_mean,
       avg(CAST(adaptability AS DOUBLE)) AS adaptability_mean,
       count(*) AS cows,
       count(*) FILTER (WHERE priority = 'Alta') AS high_priority_cows
FROM triage GROUP BY farm_id
"""

HERD_SUMMARY_SQL = TRIAGE_CTES + """
SELECT farm_id, count(*) AS cows,
       count(*) FILTER (WHERE priority = 'Alta') AS high,
       count(*) FILTER (WHERE priority = 'Media') AS medium,
       min(period_start) AS period_start, min(period_end) AS period_end,
       CAST((2 * sum(coalesce(CAST(daily_yield * 100 AS BIGINT), 0)) + 10 * count(*)) // (20 * count(*)) AS DOUBLE) / 10
           AS mean_daily_yield
FROM triage GROUP BY farm_id
"""

# The same triage with every farm's period ending before 2024-03-15.
_LATEST_PERIOD = """period AS (
    SELECT farm_id,
           CAST(max(day) AS DATE) - INTERVAL 30 DAY AS period_start,
           CAST(max(day) AS DATE) AS end_exclusive
    FROM animal_daily WHERE day IS NOT NULL GROUP BY farm_id
),"""
_AS_OF_PERIOD = """period AS (
    SELECT DISTINCT farm_id, DATE '2024-03-15' - INTERVAL 30 DAY AS period_start,
           CAST(DATE '2024-03-15' AS TIMESTAMP) AS end_exclusive
    FROM animal_daily
),"""
assert _LATEST_PERIOD in TRIAGE_CTES
COW_TRIAGE_AS_OF_SQL = TRIAGE_CTES.replace(_LATEST_PERIOD, _AS_OF_PERIOD) + """
SELECT farm_id, animal_id, period_start, period_end, days_with_data, daily_yield, priority, reasons
FROM triage
"""

FRESH_COW_WATCH_SQL = TRIAGE_CTES + """
SELECT farm_id, animal_id, number, name, days_in_milk, relative_yield, cell_count, priority
FROM triage
WHERE days_in_milk IS NOT NULL AND days_in_milk <= 30 AND (relative_yield < 80 OR cell_count >= 300)
"""
