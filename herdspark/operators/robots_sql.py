"""Reference SQL (DuckDB dialect) for the robot operators."""

ROBOT_CTES = """
WITH rperiod AS (
    SELECT farm_id, CAST(max(ts) AS DATE) - INTERVAL 30 DAY AS period_start,
           CAST(max(ts) AS DATE) AS period_end
    FROM robot_visits GROUP BY farm_id
),
v AS (
    SELECT DISTINCT ON (visit_id) * FROM robot_visits
),
pv AS (
    SELECT v.farm_id, v.device_id, v.animal_id, CAST(v.ts AS DATE) AS day,
           v.refused = FALSE AS is_milking, v.refused = TRUE AS is_refusal,
           CASE WHEN isnan(v.litres) THEN NULL ELSE v.litres END AS litres,
           CASE WHEN isnan(v.attach_s) THEN NULL ELSE v.attach_s END AS attach_s,
           CASE WHEN isnan(v.milking_s) THEN NULL ELSE v.milking_s END AS milking_s,
           v.kickoff, v.incomplete,
           CAST(p.period_start AS DATE) AS period_start, CAST(p.period_end AS DATE) AS period_end
    FROM v JOIN rperiod p ON v.farm_id = p.farm_id
    WHERE CAST(v.ts AS DATE) >= p.period_start AND CAST(v.ts AS DATE) <= p.period_end
),
kpi_rows AS (
    SELECT farm_id, device_id, 31 AS days,
           sum(litres) FILTER (WHERE is_milking) AS litres,
           count(*) FILTER (WHERE is_milking) AS milkings,
           count(*) FILTER (WHERE is_refusal) AS refusals,
           count(DISTINCT (animal_id, day)) FILTER (WHERE is_milking AND animal_id IS NOT NULL) AS cow_days,
           avg(attach_s) FILTER (WHERE is_milking) AS attach_s,
           avg(milking_s) FILTER (WHERE is_milking) AS milking_s,
           avg(litres / (milking_s / 60.0)) FILTER (WHERE is_milking AND milking_s > 0) AS flow,
           count(*) FILTER (WHERE is_milking AND kickoff) AS kickoffs,
           count(*) FILTER (WHERE is_milking AND incomplete) AS incompletes
    FROM pv WHERE device_id IS NOT NULL GROUP BY farm_id, device_id
    UNION ALL
    SELECT farm_id, NULL AS device_id, 31 AS days,
           sum(litres) FILTER (WHERE is_milking),
           count(*) FILTER (WHERE is_milking),
           count(*) FILTER (WHERE is_refusal),
           count(DISTINCT (animal_id, day)) FILTER (WHERE is_milking AND animal_id IS NOT NULL),
           avg(attach_s) FILTER (WHERE is_milking),
           avg(milking_s) FILTER (WHERE is_milking),
           avg(litres / (milking_s / 60.0)) FILTER (WHERE is_milking AND milking_s > 0),
           count(*) FILTER (WHERE is_milking AND kickoff),
           count(*) FILTER (WHERE is_milking AND incomplete)
    FROM pv GROUP BY farm_id
),
kpis AS (
    SELECT k.farm_id, k.device_id, r.robot_name, CAST(p.period_start AS DATE) AS period_start,
           CAST(p.period_end AS DATE) AS period_end,
           k.litres / k.days AS litres_per_day,
           k.milkings / k.days AS milkings_per_day,
           CASE WHEN k.cow_days > 0 THEN k.milkings / k.cow_days END AS milkings_per_cow_day,
           CASE WHEN k.milkings > 0 THEN k.litres / k.milkings END AS litres_per_milking,
           k.attach_s, k.milking_s, k.flow,
           CASE WHEN k.milkings > 0 THEN 100.0 * k.kickoffs / k.milkings END AS kickoff_pct,
           CASE WHEN k.milkings > 0 THEN 100.0 * k.incompletes / k.milkings END AS incomplete_pct,
           (k.milkings + k.refusals) / (24.0 * k.days) AS visits_per_hour,
           k.refusals / k.days AS refusals_per_day
    FROM kpi_rows k JOIN rperiod p ON k.farm_id = p.farm_id
    LEFT JOIN milking_robots r ON k.farm_id = r.farm_id AND k.device_id = r.device_id
),
st AS (
    SELECT s.farm_id, s.device_id, s.day, lower(trim(s.state)) AS state,
           max(CASE WHEN isnan(s.seconds) THEN NULL ELSE s.seconds END) AS seconds
    FROM robot_states s JOIN rperiod p ON s.farm_id = p.farm_id
    WHERE s.day >= p.period_start AND s.day <= p.period_end
      AND lower(trim(s.state)) IN ('box', 'idle', 'wash', 'fault')
    GROUP BY ALL
),
state_times AS (
    SELECT farm_id, device_id,
           coalesce(sum(seconds) FILTER (WHERE state = 'box'), 0) / 31 AS box_s,
           coalesce(sum(seconds) FILTER (WHERE state = 'idle'), 0) / 31 AS idle_s,
           coalesce(sum(seconds) FILTER (WHERE state = 'wash'), 0) / 31 AS wash_s,
           coalesce(sum(seconds) FILTER (WHERE state = 'fault'), 0) / 31 AS fault_s
    FROM st GROUP BY farm_id, device_id
    UNION ALL
    SELECT farm_id, NULL,
           coalesce(sum(seconds) FILTER (WHERE state = 'box'), 0) / 31,
           coalesce(sum(seconds) FILTER (WHERE state = 'idle'), 0) / 31,
           coalesce(sum(seconds) FILTER (WHERE state = 'wash'), 0) / 31,
           coalesce(sum(seconds) FILTER (WHERE state = 'fault'), 0) / 31
    FROM st GROUP BY farm_id
),
rdaily AS (
    SELECT farm_id, device_id, day, coalesce(sum(litres), 0.0) AS litres
    FROM pv WHERE is_milking AND device_id IS NOT NULL GROUP BY farm_id, device_id, day
    UNION ALL
    SELECT farm_id, NULL, day, coalesce(sum(litres), 0.0) FROM pv WHERE is_milking GROUP BY farm_id, day
),
budget AS (
    SELECT farm_id, device_id, box_s + wash_s + idle_s + fault_s AS total,
           CASE WHEN box_s + wash_s + idle_s + fault_s = 0 THEN 0
                ELSE greatest(0, CAST(floor((box_s - wash_s) / (box_s + wash_s + idle_s + fault_s) * 100 + 0.5) AS INTEGER)) END AS milking_pct,
           CASE WHEN box_s + wash_s + idle_s + fault_s = 0 THEN 0
                ELSE CAST(floor(wash_s / (box_s + wash_s + idle_s + fault_s) * 100 + 0.5) AS INTEGER) END AS wash_pct,
           CASE WHEN box_s + wash_s + idle_s + fault_s = 0 THEN 0
                ELSE CAST(floor(idle_s / (box_s + wash_s + idle_s + fault_s) * 100 + 0.5) AS INTEGER) END AS idle_pct,
           CASE WHEN box_s + wash_s + idle_s + fault_s = 0 THEN 0
                ELSE CAST(floor(fault_s / (box_s + wash_s + idle_s + fault_s) * 100 + 0.5) AS INTEGER) END AS fault_pct
    FROM state_times
)
"""

BUILD_ROBOT_KPIS_SQL = ROBOT_CTES + "SELECT * FROM kpis"

BUILD_ROBOT_STATE_TIMES_SQL = ROBOT_CTES + "SELECT * FROM state_times"

BUILD_ROBOT_DAILY_SQL = ROBOT_CTES + "SELECT * FROM rdaily"

ROBOT_LISTING_SQL = ROBOT_CTES + """
SELECT *, CAST(row_number() OVER (PARTITION BY farm_id ORDER BY device_id ASC NULLS FIRST) AS INTEGER) AS position
FROM kpis
"""

ROBOT_SERIES_SQL = ROBOT_CTES + """
SELECT *, CAST(row_number() OVER (PARTITION BY farm_id ORDER BY device_id ASC NULLS LAST, day) AS INTEGER) AS position
FROM rdaily
"""

ROBOT_SERIES_OR_TOTAL_SQL = ROBOT_CTES + """
SELECT * FROM rdaily WHERE device_id IS NULL
UNION ALL
SELECT * FROM rdaily d WHERE device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rdaily t WHERE t.device_id IS NULL AND t.farm_id = d.farm_id)
"""

SELECT_ROBOTS_SQL = ROBOT_CTES + """
SELECT farm_id, device_id, robot_name, CASE WHEN device_id IS NULL THEN 'headline' ELSE 'robot' END AS role
FROM kpis
"""

SHARE_OF_BEST_ROBOT_SQL = ROBOT_CTES + """
SELECT farm_id, device_id,
       CASE WHEN max(coalesce(litres_per_day, 0)) OVER (PARTITION BY farm_id) <> 0
            THEN CAST(floor(coalesce(litres_per_day, 0) * 100.0 / max(coalesce(litres_per_day, 0)) OVER (PARTITION BY farm_id) + 0.5) AS INTEGER) END AS litres_share,
       CASE WHEN max(coalesce(milkings_per_day, 0)) OVER (PARTITION BY farm_id) <> 0
            THEN CAST(floor(coalesce(milkings_per_day, 0) * 100.0 / max(coalesce(milkings_per_day, 0)) OVER (PARTITION BY farm_id) + 0.5) AS INTEGER) END AS milkings_share
FROM kpis WHERE device_id IS NOT NULL
"""

ROBOT_TIME_BUDGET_SQL = ROBOT_CTES + """
SELECT farm_id, device_id, milking_pct, wash_pct, idle_pct, fault_pct FROM budget
"""

ROBOT_GRADE_SQL = ROBOT_CTES + """
SELECT farm_id, device_id,
       CASE WHEN coalesce(incomplete_pct, 0) < 2 AND coalesce(kickoff_pct, 0) < 4 THEN 'A'
            WHEN coalesce(incomplete_pct, 0) < 4 AND coalesce(kickoff_pct, 0) < 6 THEN 'B' ELSE 'C' END AS grade,
       CASE WHEN coalesce(incomplete_pct, 0) < 2 AND coalesce(kickoff_pct, 0) < 4 THEN 'Excelente'
            WHEN coalesce(incomplete_pct, 0) < 4 AND coalesce(kickoff_pct, 0) < 6 THEN 'Bueno' ELSE 'Mejorable' END AS label
FROM kpis
"""

ROBOT_ALERTS_SQL = ROBOT_CTES + """
SELECT k.farm_id, k.device_id,
       coalesce(k.kickoff_pct, 0) >= 4 AS kickoff_alert,
       coalesce(k.incomplete_pct, 0) >= 2 AS incomplete_alert,
       coalesce(b.fault_pct, 0) > 3 AS fault_alert,
       least(100, CAST(floor(coalesce(k.kickoff_pct, 0) / 10.0 * 100 + 0.5) AS INTEGER)) AS kickoff_gauge,
       least(100, CAST(floor(coalesce(k.incomplete_pct, 0) / 10.0 * 100 + 0.5) AS INTEGER)) AS incomplete_gauge,
       least(100, CAST(floor(coalesce(k.attach_s, 0) / 200.0 * 100 + 0.5) AS INTEGER)) AS attach_gauge
FROM kpis k LEFT JOIN budget b ON k.farm_id = b.farm_id AND k.device_id IS NOT DISTINCT FROM b.device_id
"""

ROBOT_MONTHLY_CTES = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM robot_visits),
pv AS (
    SELECT farm_id, device_id, animal_id, CAST(ts AS DATE) AS day, strftime(ts, '%Y-%m') AS month,
           refused = FALSE AS is_milking, refused = TRUE AS is_refusal,
           CASE WHEN isnan(litres) THEN NULL ELSE litres END AS litres, kickoff, incomplete
    FROM v
),
days AS (SELECT farm_id, month, count(DISTINCT day) AS days FROM pv GROUP BY farm_id, month),
agg AS (
    SELECT farm_id, device_id, month, sum(litres) FILTER (WHERE is_milking) AS litres,
           count(*) FILTER (WHERE is_milking) AS milkings, count(*) FILTER (WHERE is_refusal) AS refusals,
           count(*) FILTER (WHERE is_milking AND kickoff) AS kickoffs,
           count(*) FILTER (WHERE is_milking AND incomplete) AS incompletes
    FROM pv WHERE device_id IS NOT NULL GROUP BY farm_id, device_id, month
    UNION ALL
    SELECT farm_id, NULL, month, sum(litres) FILTER (WHERE is_milking),
           count(*) FILTER (WHERE is_milking), count(*) FILTER (WHERE is_refusal),
           count(*) FILTER (WHERE is_milking AND kickoff), count(*) FILTER (WHERE is_milking AND incomplete)
    FROM pv GROUP BY farm_id, month
),
monthly AS (
    SELECT a.farm_id, a.device_id, a.month, a.litres / d.days AS litres_per_day,
           a.milkings / d.days AS milkings_per_day,
           CASE WHEN a.milkings > 0 THEN a.litres / a.milkings END AS litres_per_milking,
           CASE WHEN a.milkings > 0 THEN 100.0 * a.kickoffs / a.milkings END AS kickoff_pct,
           CASE WHEN a.milkings > 0 THEN 100.0 * a.incompletes / a.milkings END AS incomplete_pct,
           a.refusals / d.days AS refusals_per_day
    FROM agg a JOIN days d ON a.farm_id = d.farm_id AND a.month = d.month
)
"""

ROBOT_MONTHLY_KPIS_SQL = ROBOT_MONTHLY_CTES + "SELECT * FROM monthly"

ROBOT_GRADE_HISTORY_SQL = ROBOT_MONTHLY_CTES + """
SELECT farm_id, device_id, month,
       CASE WHEN coalesce(incomplete_pct, 0) < 2 AND coalesce(kickoff_pct, 0) < 4 THEN 'A'
            WHEN coalesce(incomplete_pct, 0) < 4 AND coalesce(kickoff_pct, 0) < 6 THEN 'B' ELSE 'C' END AS grade
FROM monthly WHERE device_id IS NOT NULL
"""

ROBOT_HOURLY_LOAD_SQL = """
WITH rperiod AS (
    SELECT farm_id, CAST(max(ts) AS DATE) - INTERVAL 30 DAY AS period_start, CAST(max(ts) AS DATE) AS period_end
    FROM robot_visits GROUP BY farm_id
),
v AS (SELECT DISTINCT ON (visit_id) * FROM robot_visits)
SELECT v.farm_id, v.device_id, CAST(hour(v.ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE v.refused = FALSE) AS milkings,
       count(*) FILTER (WHERE v.refused = TRUE) AS refusals,
       (count(*) FILTER (WHERE v.refused = FALSE) + count(*) FILTER (WHERE v.refused = TRUE)) / 31.0 AS visits_per_day
FROM v JOIN rperiod p ON v.farm_id = p.farm_id
WHERE CAST(v.ts AS DATE) >= p.period_start AND CAST(v.ts AS DATE) <= p.period_end AND v.device_id IS NOT NULL
GROUP BY v.farm_id, v.device_id, hour(v.ts)
"""
