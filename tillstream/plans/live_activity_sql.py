"""DuckDB reference queries for the final output of the app log streaming jobs, computed over the full log."""

from tillstream.plans.shared_sql import ARRIVAL_ORDER, LOG, first_visits_sql

ACTIVE_DEVICES = f"WITH {LOG} {first_visits_sql()}"

_UNCONSUMED_FILTER = """msg_offset >= (
    SELECT next_offset FROM saved_offsets s
    WHERE group_id = 'dau_app_group' AND s.topic = entries.topic AND s.partition_no = entries.partition_no)"""
RESUMED_ACTIVE_DEVICES = f"WITH {LOG} {first_visits_sql(_UNCONSUMED_FILTER)}"

HOURLY_DEVICES = f"""
    WITH {LOG}
    SELECT *, (sum(devices) OVER (PARTITION BY dt ORDER BY hr))::BIGINT AS devices_so_far FROM (
        SELECT dt, hr, count(*) AS devices, count(*) FILTER (WHERE dt = first_dt) AS new_devices
        FROM ({first_visits_sql()}) JOIN debuts USING (mid) GROUP BY ALL)"""

FIRST_ARRIVALS = f"""
    WITH {LOG},
    gaps AS (
        SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY dt ORDER BY {ARRIVAL_ORDER}) AS gap
        FROM (SELECT DISTINCT {ARRIVAL_ORDER}, dt, mid, ts FROM entries)),
    spells AS (
        SELECT *, count(*) FILTER (WHERE gap > 86400000000) OVER (PARTITION BY dt ORDER BY {ARRIVAL_ORDER}) AS spell
        FROM gaps)
    SELECT partition_no, msg_offset, dt, mid, ts FROM spells
    QUALIFY row_number() OVER (PARTITION BY dt, spell, mid ORDER BY {ARRIVAL_ORDER}) = 1"""

ONLINE_DEVICES = f"""
    WITH {LOG}
    SELECT window_start_ms, count(DISTINCT mid) AS devices, count(DISTINCT nullif(uid, '')) AS signed_in_users
    FROM (
        SELECT mid, uid, (ts // 300000 - unnest([0, 1])) * 300000 AS window_start_ms
        FROM log_events WHERE abs(ts * 1000 - epoch_us(arrived_at)) <= 600000000)
    GROUP BY ALL"""

DEVICE_SESSIONS = f"""
    WITH {LOG},
    page_views AS (
        SELECT DISTINCT payload, mid, ts, page_id FROM log_events
        WHERE has_page AND abs(ts * 1000 - epoch_us(arrived_at)) <= 86400000000),
    gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS gap FROM page_views),
    numbered AS (
        SELECT *, count(*) FILTER (WHERE gap > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session_no FROM gaps)
    SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS view_count,
        bool_or(page_id IS NOT DISTINCT FROM 'payment') AS reached_payment
    FROM numbered GROUP BY mid, session_no"""

MAINTAINED_ACTIVE_DEVICES = f"FROM ({ACTIVE_DEVICES}) WHERE dt >= '2024-02-26'"
