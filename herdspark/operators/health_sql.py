"""Reference SQL for the reports on treatments, calvings and overdue cows."""

DIVERSION_EPISODES_SQL = """
WITH dates AS (
    SELECT farm_id, animal_id, CAST(ts AS DATE) AS d,
           sum(CASE WHEN diverted_milk IS NULL OR isnan(diverted_milk) THEN 0 ELSE diverted_milk END) AS litres
    FROM milk_diversions WHERE animal_id IS NOT NULL GROUP BY ALL HAVING litres > 0
), marked AS (
    SELECT *, CASE WHEN lag(d) OVER w = d - 1 THEN 0 ELSE 1 END AS begins FROM dates
    WINDOW w AS (PARTITION BY farm_id, animal_id ORDER BY d)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY farm_id, animal_id ORDER BY d) AS run FROM marked
), episodes AS (
    SELECT farm_id, animal_id, min(d) AS first_day, max(d) AS last_day, CAST(count(*) AS INT) AS days,
           sum(litres) AS diverted_milk FROM numbered GROUP BY farm_id, animal_id, run
), cells AS (
    SELECT farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id, CAST(day AS DATE) AS d, cell_count
    FROM animal_daily WHERE cell_count IS NOT NULL AND NOT isnan(cell_count)
)
SELECT farm_id, animal_id, first_day, last_day, days, diverted_milk,
       (SELECT avg(cell_count) FROM cells c WHERE c.farm_id = e.farm_id AND c.animal_id = e.animal_id
        AND c.d BETWEEN first_day - 7 AND first_day - 1) AS cells_before,
       (SELECT avg(cell_count) FROM cells c WHERE c.farm_id = e.farm_id AND c.animal_id = e.animal_id
        AND c.d BETWEEN last_day + 1 AND last_day + 7) AS cells_after,
       CAST(lead(first_day) OVER (PARTITION BY farm_id, animal_id ORDER BY first_day) - last_day AS INT) AS days_to_next
FROM episodes e
"""

# Without the list of days, which the tests compare with the daily records.
TRANSITION_COWS_SQL = """
WITH means AS (
    SELECT farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id, CAST(day AS DATE) AS d,
           avg(dry_matter) FILTER (NOT isnan(dry_matter)) AS dry_matter,
           avg(milk_yield) FILTER (NOT isnan(milk_yield)) AS milk_yield
    FROM animal_daily GROUP BY ALL
)
SELECT c.farm_id, c.animal_id, c.calved_on, c.lactation, c.difficulty,
       avg(dry_matter) FILTER (d < calved_on) AS dry_matter_before,
       avg(dry_matter) FILTER (d >= calved_on) AS dry_matter_after,
       avg(milk_yield) FILTER (d >= calved_on) AS yield_after, count(*) AS n_days
FROM (SELECT DISTINCT * FROM calvings) c JOIN means m
  ON m.farm_id = c.farm_id AND m.animal_id = c.animal_id AND d BETWEEN calved_on - 21 AND calved_on + 20
GROUP BY ALL
"""

OVERDUE_MILKINGS_SQL = """
WITH clock AS (SELECT farm_id, max(ts) AS now FROM robot_visits GROUP BY farm_id),
newest AS (SELECT farm_id, max(CAST(day AS DATE)) AS d FROM animal_daily GROUP BY farm_id),
in_milk AS (
    SELECT DISTINCT a.farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id
    FROM animal_daily a JOIN newest n ON n.farm_id = a.farm_id
    WHERE days_in_milk IS NOT NULL AND CAST(day AS DATE) >= d - 1
), milked AS (
    SELECT farm_id, animal_id, max(ts) AS last_milking FROM robot_visits WHERE NOT refused GROUP BY ALL
)
SELECT m.farm_id, m.animal_id, a.number, a.name, m.last_milking,
       date_diff('microsecond', m.last_milking, now) / 3.6e9 AS hours_since,
       (SELECT count(DISTINCT visit_id) FROM robot_visits v WHERE v.farm_id = m.farm_id
        AND v.animal_id = m.animal_id AND v.refused AND v.ts > m.last_milking) AS refusals_since
FROM milked m JOIN in_milk i ON i.farm_id = m.farm_id AND i.animal_id = m.animal_id
JOIN clock c ON c.farm_id = m.farm_id
LEFT JOIN animals a ON a.farm_id = m.farm_id AND a.animal_id = m.animal_id
WHERE m.last_milking < now - INTERVAL 12 HOURS
"""
