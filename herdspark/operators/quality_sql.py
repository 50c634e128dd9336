"""Reference SQL (DuckDB dialect) for the data-quality views."""

DATA_QUALITY_REPORT_SQL = """
WITH all_farms AS (SELECT farm_id FROM animal_daily UNION SELECT farm_id FROM animals),
basic AS (
    SELECT farm_id, count(*) AS rows,
           count(*) FILTER (WHERE basic_animal_id IS NULL AND alt_animal_id IS NULL) AS keyless_rows,
           sum(CASE WHEN isnan(milk_yield) THEN 1 ELSE 0 END + CASE WHEN isnan(relative_yield) THEN 1 ELSE 0 END
             + CASE WHEN isnan(conductivity) THEN 1 ELSE 0 END + CASE WHEN isnan(cell_count) THEN 1 ELSE 0 END
             + CASE WHEN isnan(fat) THEN 1 ELSE 0 END + CASE WHEN isnan(protein) THEN 1 ELSE 0 END
             + CASE WHEN isnan(feed) THEN 1 ELSE 0 END + CASE WHEN isnan(dry_matter) THEN 1 ELSE 0 END
             + CASE WHEN isnan(duration_s) THEN 1 ELSE 0 END) AS nan_cells
    FROM animal_daily GROUP BY farm_id
),
groups AS (
    SELECT farm_id, count(*) AS n FROM animal_daily
    GROUP BY farm_id, basic_animal_id, alt_animal_id, day, group_id, lactation, repro_status,
             days_in_milk, milk_yield, relative_yield, milkings, kickoffs, incompletes, conductivity,
             cell_count, fat, protein, feed, dry_matter, refusals, duration_s
),
copies AS (SELECT farm_id, sum(n - 1) AS repeated_rows FROM groups GROUP BY farm_id),
unknown AS (
    SELECT d.farm_id, count(DISTINCT coalesce(d.basic_animal_id, d.alt_animal_id)) AS unknown_animals
    FROM animal_daily d
    WHERE coalesce(d.basic_animal_id, d.alt_animal_id) IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM animals a WHERE a.farm_id = d.farm_id
                      AND a.animal_id = coalesce(d.basic_animal_id, d.alt_animal_id))
    GROUP BY d.farm_id
),
placeholders AS (
    SELECT farm_id, count(*) FILTER (WHERE number IS NULL OR number IN (0, 999999)) AS placeholder_animals
    FROM animals GROUP BY farm_id
)
SELECT f.farm_id, CAST(coalesce(b.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(c.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(b.keyless_rows, 0) AS BIGINT) AS keyless_rows,
       CAST(coalesce(b.nan_cells, 0) AS BIGINT) AS nan_cells,
       CAST(coalesce(u.unknown_animals, 0) AS BIGINT) AS unknown_animals,
       CAST(coalesce(p.placeholder_animals, 0) AS BIGINT) AS placeholder_animals
FROM all_farms f LEFT JOIN basic b ON f.farm_id = b.farm_id LEFT JOIN copies c ON f.farm_id = c.farm_id
LEFT JOIN unknown u ON f.farm_id = u.farm_id LEFT JOIN placeholders p ON f.farm_id = p.farm_id
"""

SYNC_LAG_REPORT_SQL = """
WITH d AS (SELECT farm_id, CAST(max(day) AS DATE) AS newest_day FROM animal_daily GROUP BY farm_id),
v AS (SELECT farm_id, max(ts) AS newest_visit FROM robot_visits GROUP BY farm_id)
SELECT f.farm_id, f.last_sync, d.newest_day, v.newest_visit,
       CAST(date_diff('day', d.newest_day, max(d.newest_day) OVER ()) AS INTEGER) AS lag_days
FROM farms f LEFT JOIN d ON f.farm_id = d.farm_id LEFT JOIN v ON f.farm_id = v.farm_id
"""

YIELD_RECONCILIATION_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM robot_visits),
span AS (SELECT farm_id, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day
         FROM v GROUP BY farm_id),
robot AS (
    SELECT farm_id, CAST(ts AS DATE) AS day,
           sum(CASE WHEN isnan(litres) THEN NULL ELSE litres END) AS robot_litres
    FROM v WHERE refused = FALSE GROUP BY farm_id, CAST(ts AS DATE)
),
herd AS (
    SELECT farm_id, CAST(day AS DATE) AS day,
           sum(CASE WHEN isnan(milk_yield) THEN NULL ELSE milk_yield END) AS herd_yield
    FROM animal_daily WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL
    GROUP BY farm_id, CAST(day AS DATE)
),
both_sides AS (
    SELECT coalesce(r.farm_id, h.farm_id) AS farm_id, coalesce(r.day, h.day) AS day,
           coalesce(r.robot_litres, 0.0) AS robot_litres, coalesce(h.herd_yield, 0.0) AS herd_yield
    FROM robot r FULL OUTER JOIN herd h ON r.farm_id = h.farm_id AND r.day = h.day
)
SELECT b.farm_id, b.day, b.robot_litres, b.herd_yield, b.robot_litres - b.herd_yield AS difference,
       CASE WHEN b.herd_yield <> 0 THEN b.robot_litres / b.herd_yield END AS ratio
FROM both_sides b JOIN span s ON b.farm_id = s.farm_id
WHERE b.day >= s.first_day AND b.day <= s.last_day AND (b.robot_litres > 0 OR b.herd_yield > 0)
"""
