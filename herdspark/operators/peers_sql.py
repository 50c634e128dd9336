"""Reference SQL (DuckDB dialect) for the peer benchmark and scorecard."""

from herdspark.operators.triage_sql import TRIAGE_CTES

PEER_CTES = TRIAGE_CTES + """,
cow_days AS (
    SELECT farm_id, CASE WHEN isnan(milk_yield) THEN NULL ELSE milk_yield END AS milk_yield,
           milkings, refusals, incompletes
    FROM animal_daily WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL
),
kpis AS (
    SELECT farm_id, avg(milk_yield) AS avg_yield, avg(milkings) AS milkings_per_day,
           avg(refusals) AS refusals_per_day, avg(incompletes) AS incompletes_per_day
    FROM cow_days GROUP BY farm_id
),
herd AS (
    SELECT farm_id,
           avg(CAST(kickoff_pct AS DOUBLE)) AS kickoff_mean,
           avg(CAST(incomplete_pct AS DOUBLE)) AS incomplete_cow_mean,
           avg(CAST(conductivity AS DOUBLE)) AS conductivity_mean,
           avg(CAST(cell_count AS DOUBLE)) AS cell_count_mean,
           avg(CAST(fat AS DOUBLE)) AS fat_mean,
           avg(CAST(protein AS DOUBLE)) AS protein_mean,
           avg(CAST(diverted_milk AS DOUBLE)) AS diverted_milk_mean,
           avg(CAST(adaptability AS DOUBLE)) AS adaptability_mean,
           count(*) AS cows, count(*) FILTER (WHERE priority = 'Alta') AS high_priority_cows
    FROM triage GROUP BY farm_id
),
peers AS (
    SELECT f.farm_id, f.name, k.avg_yield, k.milkings_per_day, k.refusals_per_day,
           k.incompletes_per_day, h.kickoff_mean, h.incomplete_cow_mean, h.conductivity_mean,
           h.cell_count_mean, h.fat_mean, h.protein_mean, h.diverted_milk_mean, h.adaptability_mean,
           coalesce(h.cows, 0) AS cows, coalesce(h.high_priority_cows, 0) AS high_priority_cows
    FROM farms f JOIN kpis k ON f.farm_id = k.farm_id LEFT JOIN herd h ON f.farm_id = h.farm_id
    WHERE f.active
),
ranked AS (
    SELECT *,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY avg_yield ASC NULLS LAST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_yield,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY milkings_per_day ASC NULLS LAST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_milkings,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY refusals_per_day DESC NULLS FIRST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_refusals,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY incompletes_per_day DESC NULLS FIRST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_incompletes,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY kickoff_mean DESC NULLS LAST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_kickoffs,
        CASE WHEN count(*) OVER () > 1 THEN 100.0 * (rank() OVER (ORDER BY cell_count_mean DESC NULLS LAST) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS rank_cells
    FROM peers
),
bench AS (
    SELECT *, round(0.35 * rank_yield + 0.15 * rank_milkings + 0.15 * rank_refusals
                    + 0.15 * rank_incompletes + 0.10 * rank_kickoffs + 0.10 * rank_cells, 1) AS score
    FROM ranked
),
dims AS (
    SELECT * FROM (VALUES ('production', TRUE), ('milkings', TRUE), ('fat', TRUE), ('protein', TRUE),
                          ('refusals', FALSE), ('incompletes', FALSE), ('kickoffs', FALSE),
                          ('cells', FALSE)) AS t(dimension, higher_is_better)
),
long AS (
    SELECT farm_id, 'production' AS dimension, avg_yield AS value FROM peers
    UNION ALL SELECT farm_id, 'milkings', milkings_per_day FROM peers
    UNION ALL SELECT farm_id, 'fat', fat_mean FROM peers
    UNION ALL SELECT farm_id, 'protein', protein_mean FROM peers
    UNION ALL SELECT farm_id, 'refusals', refusals_per_day FROM peers
    UNION ALL SELECT farm_id, 'incompletes', incompletes_per_day FROM peers
    UNION ALL SELECT farm_id, 'kickoffs', kickoff_mean FROM peers
    UNION ALL SELECT farm_id, 'cells', cell_count_mean FROM peers
),
stats AS (
    SELECT d.dimension, d.higher_is_better, count(l.value) AS peers, min(l.value) AS min_value,
           max(l.value) AS max_value, avg(l.value) AS mean_value
    FROM dims d LEFT JOIN long l ON d.dimension = l.dimension
    GROUP BY d.dimension, d.higher_is_better
),
card AS (
    SELECT l.farm_id, l.dimension, l.value, s.peers, s.mean_value,
        CASE WHEN l.value IS NULL THEN NULL
             WHEN s.peers < 2 OR s.max_value = s.min_value THEN 50
             WHEN s.higher_is_better THEN CAST(floor(100.0 * (l.value - s.min_value) / (s.max_value - s.min_value) + 0.5) AS INTEGER)
             ELSE CAST(floor(100.0 - 100.0 * (l.value - s.min_value) / (s.max_value - s.min_value) + 0.5) AS INTEGER) END AS score,
        CASE WHEN s.peers = 0 OR s.peers < 2 OR s.max_value = s.min_value THEN 50
             WHEN s.higher_is_better THEN CAST(floor(100.0 * (s.mean_value - s.min_value) / (s.max_value - s.min_value) + 0.5) AS INTEGER)
             ELSE CAST(floor(100.0 - 100.0 * (s.mean_value - s.min_value) / (s.max_value - s.min_value) + 0.5) AS INTEGER) END AS mean_score,
        CASE WHEN l.value IS NULL THEN NULL
             WHEN s.higher_is_better THEN l.value - s.mean_value ELSE s.mean_value - l.value END AS gap
    FROM long l JOIN stats s ON l.dimension = s.dimension
),
banded AS (
    SELECT *, CASE WHEN gap IS NULL THEN NULL ELSE round(gap, 2) >= 0 END AS at_or_above,
           CASE WHEN score IS NULL THEN 'gris' WHEN score >= 66 THEN 'verde'
                WHEN score >= 33 THEN 'amber' ELSE 'rojo' END AS band,
           CASE WHEN score IS NULL THEN 'SIN DATOS' WHEN score >= 66 THEN 'BIEN'
                WHEN score >= 33 THEN 'MEJORABLE' ELSE 'ATENCIÓN' END AS label
    FROM card
)
"""

HERD_COLUMNS = """kickoff_mean, incomplete_cow_mean, conductivity_mean, cell_count_mean, fat_mean,
       protein_mean, diverted_milk_mean, adaptability_mean, cows, high_priority_cows"""

PEER_GROUP_SQL = PEER_CTES + f"""
SELECT farm_id, name, avg_yield, milkings_per_day, refusals_per_day, incompletes_per_day,
       {HERD_COLUMNS}
FROM peers
"""

PEER_PERCENT_RANKS_SQL = PEER_CTES + """
SELECT farm_id, rank_yield, rank_milkings, rank_refusals, rank_incompletes, rank_kickoffs, rank_cells
FROM ranked
"""

FARM_BENCHMARK_SQL = PEER_CTES + f"""
SELECT farm_id, name, avg_yield, milkings_per_day, refusals_per_day, incompletes_per_day,
       {HERD_COLUMNS}, rank_yield, rank_milkings, rank_refusals, rank_incompletes, rank_kickoffs,
       rank_cells, score
FROM bench
"""

LEADERBOARD_SQL = PEER_CTES + """
SELECT farm_id, name, score, position FROM (
    SELECT farm_id, name, score,
           CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, farm_id) AS INTEGER) AS position
    FROM bench) t
WHERE position <= 5
"""

PEER_STATS_SQL = PEER_CTES + """
SELECT dimension, peers, min_value, max_value, mean_value FROM stats
"""

MINMAX_SCORES_SQL = PEER_CTES + """
SELECT farm_id, dimension, value, score, mean_score FROM banded
"""

GAP_TO_PEER_MEAN_SQL = PEER_CTES + """
SELECT farm_id, dimension, value, mean_value, gap, at_or_above FROM banded
"""
