"""DuckDB reference queries for the exact (non-approximate) app log reports."""

from tillstream.plans.shared_sql import (
    ARRIVAL_ORDER,
    LOG,
    day,
    first_visits_sql,
    percent,
)

FLAT_LOG = f"""
    WITH {LOG}
    SELECT partition_no, msg_offset, 'ok' AS status, mid, uid, ar, ch, vc, page_id, last_page_id, ts, dt, hr,
        is_entry
    FROM log_events
    UNION BY NAME
    SELECT partition_no, msg_offset,
        CASE WHEN j IS NULL THEN 'bad_json' WHEN ts IS NULL THEN 'bad_ts' ELSE 'no_mid' END AS status
    FROM log WHERE ts IS NULL OR coalesce(mid, '') = ''"""

FIRST_VISITS = f"WITH {LOG} {first_visits_sql()}"

_REBUILD_FILTER = "arrived_at < '2024-03-02' OR dt = '2024-03-01'"
REBUILT_DAY = f"WITH {LOG} {first_visits_sql(_REBUILD_FILTER)}"

HEADLINE_TOTALS = f"""
    WITH {LOG}
    SELECT 'dau' AS id, '新增日活' AS name, count(*) AS value FROM active WHERE dt = '2024-03-01'
    UNION ALL
    SELECT 'new_mid', '新增设备', count(*) FROM debuts WHERE first_dt = '2024-03-01'"""

DEVICES_BY_HOUR = (
    f"SELECT dt, hr, count(*) AS devices FROM ({FIRST_VISITS}) GROUP BY ALL"
)

TODAY_VS_YESTERDAY = f"""
    SELECT CASE dt WHEN '2024-03-01' THEN 'today' ELSE 'yesterday' END AS day_label, *
    FROM ({DEVICES_BY_HOUR}) WHERE dt IN ('2024-03-01', '2024-02-29')"""

DAILY_TREND = f"""
    WITH {LOG}, days AS (SELECT dt, active_on, count(*) AS dau FROM active GROUP BY ALL)
    SELECT d.dt, strftime(d.active_on, '%Y%m%d') AS day_key, {day("d.active_on - 1")} AS previous_dt, d.dau,
        (SELECT count(*) FROM debuts WHERE first_dt = d.dt) AS new_devices,
        (SELECT count(*) FROM debuts WHERE first_dt <= d.dt) AS total_devices,
        coalesce(p.dau, 0) AS previous_dau, {percent("d.dau - p.dau", "p.dau")} AS change_percent
    FROM days d LEFT JOIN days p ON p.active_on = d.active_on - 1"""

DEVICES_BY_SEGMENT = f"""
    WITH visits AS ({FIRST_VISITS}),
    segments AS (
        SELECT dt, unnest(['ar', 'ch', 'vc', 'hr']) AS dimension,
            coalesce(nullif(unnest([ar, ch, vc, hr]), ''), '(none)') AS segment
        FROM visits)
    SELECT dt, dimension, segment, count(*) AS devices, count(*) / any_value(day_devices) AS day_share
    FROM segments JOIN (SELECT dt, count(*) AS day_devices FROM visits GROUP BY dt) USING (dt) GROUP BY ALL"""

RETENTION_COHORTS = f"""
    WITH {LOG}, sizes AS (SELECT first_dt, count(*) AS cohort_size FROM debuts GROUP BY ALL)
    SELECT first_dt AS cohort_dt, (active_on - first_dt::DATE)::INT AS days_since, cohort_size,
        count(*) AS retained, count(*) / cohort_size AS retention
    FROM active JOIN debuts USING (mid) JOIN sizes USING (first_dt) GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_DEVICES = f"""
    WITH {LOG}
    SELECT *, dau / active_30d AS stickiness FROM (
        SELECT d.dt, count(DISTINCT mid) FILTER (WHERE a.dt = d.dt) AS dau,
            count(DISTINCT mid) FILTER (WHERE a.active_on > d.active_on - 7) AS active_7d,
            count(DISTINCT mid) AS active_30d
        FROM (SELECT DISTINCT dt, active_on FROM active) d
        JOIN active a ON a.active_on BETWEEN d.active_on - 29 AND d.active_on GROUP BY ALL)"""

DEVICE_PROFILES = f"""
    WITH {LOG},
    runs AS (SELECT *, active_on - (row_number() OVER (PARTITION BY mid ORDER BY dt))::INT AS run FROM active),
    streaks AS (SELECT *, count(*) OVER (PARTITION BY mid, run) AS streak FROM runs),
    channels AS (SELECT mid, first(ch ORDER BY ts, {ARRIVAL_ORDER}) AS first_ch FROM entries GROUP BY mid)
    SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INT AS active_days,
        max(streak)::INT AS longest_streak, first_ch
    FROM streaks JOIN channels USING (mid) GROUP BY mid, first_ch"""

ARRIVAL_ORDER_AUDIT = f"""
    WITH {LOG},
    arrivals AS (FROM entries QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY {ARRIVAL_ORDER}) = 1)
    SELECT dt, count(*) AS devices, count(*) FILTER (WHERE a.ts > v.ts) AS not_earliest,
        count(*) FILTER (WHERE a.ts > v.ts AND a.hr <> v.hr) AS wrong_hour,
        count(*) FILTER (WHERE arrived_at::DATE > dt::DATE) AS late_day,
        count(*) FILTER (WHERE arrived_at::DATE < dt::DATE) AS early_day
    FROM arrivals a JOIN ({first_visits_sql()}) v USING (dt, mid) GROUP BY dt"""

PAGE_TRANSITIONS = f"""
    WITH {LOG}
    SELECT *, view_count / sum(view_count) OVER (PARTITION BY from_page) AS from_share FROM (
        SELECT coalesce(last_page_id, '(entry)') AS from_page, page_id AS to_page,
            count(DISTINCT payload) AS view_count, count(DISTINCT mid) AS devices
        FROM log_events WHERE page_id <> '' GROUP BY ALL)"""

PURCHASE_FUNNEL = f"""
    WITH RECURSIVE {LOG},
    steps(step_no, step_name) AS (
        VALUES (1, 'entry'), (2, 'product'), (3, 'cart'), (4, 'checkout'), (5, 'payment')),
    reached AS (
        SELECT dt, mid, ts, 1 AS step_no FROM entries
        UNION
        SELECT e.dt, e.mid, e.ts, s.step_no
        FROM reached r JOIN steps s ON s.step_no = r.step_no + 1
        JOIN log_events e ON e.dt = r.dt AND e.mid = r.mid AND e.ts >= r.ts AND e.page_id = s.step_name)
    SELECT *, devices / max(devices) OVER (PARTITION BY dt) AS entry_share FROM (
        SELECT dt, s.step_no, step_name, count(DISTINCT mid) FILTER (WHERE r.step_no = s.step_no) AS devices
        FROM reached r JOIN steps s ON s.step_no >= r.step_no GROUP BY ALL)"""

DEVICE_GROUPS = f"""
    WITH RECURSIVE {LOG},
    links AS (SELECT DISTINCT mid, nullif(uid, '') AS uid FROM log_events),
    linked AS (
        SELECT mid, mid AS other FROM links
        UNION
        SELECT linked.mid, b.mid FROM linked JOIN links a ON a.mid = other JOIN links b ON b.uid = a.uid)
    SELECT linked.mid, min(other) AS group_id, count(DISTINCT other) AS group_devices,
        count(DISTINCT uid) AS group_users
    FROM linked JOIN links ON links.mid = other GROUP BY ALL"""
