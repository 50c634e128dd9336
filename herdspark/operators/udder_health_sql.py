"""Reference SQL for treatments, lactations, the tank's cells, contagion, faults and overdue cows."""

from herdspark.operators.health_sql import DIVERSION_EPISODES_SQL

_COW_DATES = """
dates AS (
    SELECT farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id, CAST(day AS DATE) AS d,
           avg(cell_count) FILTER (NOT isnan(cell_count)) AS cells, avg(milk_yield) FILTER (NOT isnan(milk_yield)) AS litres
    FROM animal_daily WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL GROUP BY ALL
)"""

TREATMENT_OUTCOME_SQL = f"""
WITH episodes AS ({DIVERSION_EPISODES_SQL}), {_COW_DATES},
newest AS (SELECT farm_id, max(CAST(day AS DATE)) AS newest FROM animal_daily GROUP BY farm_id),
low AS (
    SELECT e.farm_id, e.animal_id, e.first_day, min(d - last_day) FILTER (d > last_day AND cells < 200) AS days,
           count(cells) FILTER (d > last_day AND d <= last_day + 30) AS measured,
           avg(litres) FILTER (d BETWEEN first_day - 7 AND first_day - 1) AS yield_before
    FROM episodes e JOIN dates USING (farm_id, animal_id) GROUP BY ALL
), back AS (
    SELECT e.farm_id, e.animal_id, e.first_day, min(d - last_day) AS days
    FROM episodes e JOIN low USING (farm_id, animal_id, first_day) JOIN dates USING (farm_id, animal_id)
    WHERE d > last_day AND round(litres, 3) >= round(yield_before, 3) GROUP BY ALL
)
SELECT e.farm_id, e.animal_id, e.first_day, e.last_day, cells_before,
       CASE WHEN low.days <= 30 THEN true WHEN newest - last_day < 30 OR coalesce(measured, 0) = 0 THEN NULL ELSE false END
           AS cells_recovered,
       CAST(low.days AS INT) AS days_to_low_cells, yield_before, CAST(back.days AS INT) AS days_to_yield
FROM episodes e LEFT JOIN low USING (farm_id, animal_id, first_day) LEFT JOIN back USING (farm_id, animal_id, first_day)
LEFT JOIN newest USING (farm_id)
"""

LACTATION_MODEL_SQL = """
WITH days AS (
    SELECT farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id, lactation, days_in_milk + 1.0::DOUBLE AS t,
           ln(avg(milk_yield)) AS y
    FROM animal_daily
    WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL AND lactation IS NOT NULL
      AND days_in_milk BETWEEN 0 AND 304 AND milk_yield > 0 AND NOT isnan(milk_yield)
    GROUP BY ALL
), sums AS (
    SELECT farm_id, animal_id, lactation, count(*) AS days, avg(ln(t)) AS mu, avg(t) AS mt, avg(y) AS my,
           var_pop(ln(t)) AS uu, var_pop(t) AS tt, covar_pop(ln(t), t) AS ut, covar_pop(ln(t), y) AS uy, covar_pop(t, y) AS ty
    FROM days GROUP BY ALL HAVING count(*) >= 100 AND min(t) <= 30
), slopes AS (
    SELECT *, (uy * tt - ty * ut) / (uu * tt - ut * ut) AS b, (uy * ut - ty * uu) / (uu * tt - ut * ut) AS c FROM sums
), curves AS (SELECT *, exp(my - b * mu + c * mt) AS a FROM slopes)
SELECT farm_id, animal_id, lactation, days, a, b, c, CASE WHEN b > 0 AND c > 0 THEN b / c END AS peak_day,
       CASE WHEN b > 0 AND c > 0 THEN a * pow(b / c, b) * exp(-b) END AS peak_yield,
       list_sum(list_transform(range(1, 306), lambda t: a * pow(t, b) * exp(-c * t))) AS yield_305
FROM curves
"""

COW_STATE_HISTORY_SQL = """
WITH dates AS (
    SELECT farm_id, coalesce(basic_animal_id, alt_animal_id) AS animal_id, CAST(day AS DATE) AS d,
           max(group_id) AS group_id, max(lactation) AS lactation, max(repro_status) AS repro_status
    FROM animal_daily WHERE coalesce(basic_animal_id, alt_animal_id) IS NOT NULL GROUP BY ALL
), known AS (
    SELECT farm_id, animal_id, d, last_value(group_id IGNORE NULLS) OVER w AS group_id,
           last_value(lactation IGNORE NULLS) OVER w AS lactation, last_value(repro_status IGNORE NULLS) OVER w AS repro_status
    FROM dates WINDOW w AS (PARTITION BY farm_id, animal_id ORDER BY d)
), starts AS (
    SELECT * FROM known WINDOW w AS (PARTITION BY farm_id, animal_id ORDER BY d)
    QUALIFY row_number() OVER w = 1 OR (group_id, lactation, repro_status)
        IS DISTINCT FROM (lag(group_id) OVER w, lag(lactation) OVER w, lag(repro_status) OVER w)
), periods AS (
    SELECT farm_id, animal_id, d AS valid_from, lead(d) OVER (PARTITION BY farm_id, animal_id ORDER BY d) - 1 AS valid_to,
           group_id, lactation, repro_status FROM starts
)
SELECT p.*, coalesce((
    SELECT sum(CASE WHEN isnan(diverted_milk) THEN 0 ELSE diverted_milk END) FROM milk_diversions m
    WHERE m.farm_id = p.farm_id AND m.animal_id = p.animal_id AND CAST(ts AS DATE) >= valid_from
      AND (valid_to IS NULL OR CAST(ts AS DATE) <= valid_to)), 0) AS diverted_milk
FROM periods p
"""

TANK_CELL_CONTRIBUTION_SQL = f"""
WITH {_COW_DATES},
newest AS (SELECT farm_id, max(CAST(day AS DATE)) AS newest FROM animal_daily GROUP BY farm_id),
diverted AS (
    SELECT farm_id, animal_id, CAST(ts AS DATE) AS d, sum(CASE WHEN isnan(diverted_milk) THEN 0 ELSE diverted_milk END) AS out
    FROM milk_diversions GROUP BY ALL
), cows AS (
    SELECT farm_id, animal_id, sum(greatest(litres - coalesce(out, 0), 0)) AS milk,
           sum(greatest(litres - coalesce(out, 0), 0) * cells) AS weighted
    FROM dates JOIN newest USING (farm_id) LEFT JOIN diverted USING (farm_id, animal_id, d)
    WHERE d >= newest - 30 AND d < newest AND litres IS NOT NULL AND cells IS NOT NULL GROUP BY ALL HAVING milk > 0
), farm AS (SELECT farm_id, sum(milk) AS all_milk, sum(weighted) AS everything, count(*) AS n FROM cows GROUP BY farm_id)
SELECT farm_id, animal_id, milk AS tank_litres, weighted / milk AS cell_count,
       CASE WHEN everything > 0 THEN 100 * weighted / everything END AS share_pct, everything / all_milk AS tank_cells,
       CASE WHEN n > 1 THEN (everything - weighted) / (all_milk - milk) END AS tank_cells_without
FROM cows JOIN farm USING (farm_id)
"""

INFECTION_EXPOSURE_SQL = f"""
WITH {_COW_DATES},
milkings AS (
    SELECT *, lag(animal_id) OVER w AS source, CAST(lag(ts) OVER w AS DATE) AS d FROM (
        SELECT DISTINCT ON (visit_id) * FROM robot_visits WHERE NOT refused AND device_id IS NOT NULL)
    WINDOW w AS (PARTITION BY farm_id, device_id ORDER BY ts, visit_id)
), exposed AS (
    SELECT m.farm_id, m.animal_id, ts, source,
           coalesce(source <> m.animal_id AND x.cells >= 300, false) AS hit
    FROM milkings m LEFT JOIN dates x ON x.farm_id = m.farm_id AND x.animal_id = m.source AND x.d = m.d
    WHERE m.animal_id IS NOT NULL
)
SELECT farm_id, animal_id, count(*) AS milkings, count(*) FILTER (hit) AS exposures,
       count(DISTINCT source) FILTER (hit) AS sources, max(ts) FILTER (hit) AS last_exposed
FROM exposed GROUP BY ALL HAVING exposures > 0
"""

ROBOT_FAULT_EPISODES_SQL = """
WITH once AS (SELECT DISTINCT ON (alarm_id) * FROM robot_alarms),
spans AS (
    SELECT farm_id, device_id, alarm_id, raised_at, code, greatest(raised_at, coalesce(cleared_at, (
        SELECT min(ts) FROM robot_visits v WHERE NOT refused AND v.farm_id = a.farm_id AND v.device_id = a.device_id
        AND v.ts > a.raised_at), TIMESTAMP '9999-12-31')) AS ended FROM once a
), marked AS (
    SELECT *, CASE WHEN raised_at <= max(ended) OVER (
        PARTITION BY farm_id, device_id ORDER BY raised_at, alarm_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        THEN 0 ELSE 1 END AS begins FROM spans
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY farm_id, device_id ORDER BY raised_at, alarm_id) AS fault FROM marked
), faults AS (
    SELECT farm_id, device_id, min(raised_at) AS started_at, nullif(max(ended), TIMESTAMP '9999-12-31') AS ended_at,
           count(*) AS alarms, array_to_string(list_sort(list_distinct(list(code))), ',') AS codes
    FROM numbered GROUP BY farm_id, device_id, fault
)
SELECT farm_id, device_id, started_at, ended_at, date_diff('microsecond', started_at, ended_at) / 6e7 AS minutes, alarms, codes,
       date_diff('microsecond', lag(ended_at) OVER (PARTITION BY farm_id, device_id ORDER BY started_at), started_at) / 3.6e9
           AS hours_since_previous
FROM faults
"""

OVERDUE_ALERTS_SQL = """
WITH timely AS (SELECT * FROM robot_visits WHERE synced_at <= ts + INTERVAL 7 DAYS),
clock AS (SELECT farm_id, max(ts) AS now FROM timely GROUP BY farm_id),
milkings AS (SELECT DISTINCT farm_id, animal_id, ts FROM timely WHERE NOT refused AND animal_id IS NOT NULL),
gaps AS (SELECT *, lead(ts) OVER (PARTITION BY farm_id, animal_id ORDER BY ts) AS milked_at FROM milkings)
SELECT farm_id, animal_id, ts AS last_milking, ts + INTERVAL 12 HOURS AS due_at, milked_at
FROM gaps JOIN clock USING (farm_id) WHERE coalesce(milked_at, now) > ts + INTERVAL 12 HOURS
"""
