"""DuckDB SQL for the topic reports that have exact results."""

from tillstream.plans.shared_sql import ARRIVAL_ORDER, LOG, day, parse_json_objects
from tillstream.schemas import TOPIC_TABLES

_ALL_TOPICS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, * FROM {parse_json_objects(name)}"
    for name in TOPIC_TABLES
)

PENDING_RECORDS = """
    SELECT DISTINCT app_log.* FROM app_log JOIN saved_offsets USING (topic, partition_no)
    WHERE group_id = 'dau_app_group' AND msg_offset >= next_offset"""

CONSUMER_PROGRESS = f"""
    WITH records AS (SELECT DISTINCT topic, {ARRIVAL_ORDER} FROM ({_ALL_TOPICS})),
    places AS (
        SELECT group_id, topic, partition_no FROM saved_offsets
        UNION
        SELECT group_id, topic, r.partition_no FROM saved_offsets JOIN records r USING (topic))
    SELECT group_id, topic, partition_no, next_offset AS saved_offset, max(msg_offset) + 1 AS end_offset,
        count(*) FILTER (WHERE msg_offset >= next_offset) AS pending_records,
        epoch_us(min(arrived_at) FILTER (WHERE msg_offset >= next_offset)) // 1000 AS oldest_pending_ms
    FROM places LEFT JOIN saved_offsets USING (group_id, topic, partition_no)
    LEFT JOIN records USING (topic, partition_no) GROUP BY 1, 2, 3, 4"""


def _consumer_run_sql(run_no: int, start_offsets_table: str, end_time: str) -> str:
    return f"""
        SELECT {run_no} AS run_no, group_id, s.topic, s.partition_no, s.next_offset AS from_offset,
            coalesce(max(msg_offset) + 1, s.next_offset) AS next_offset, count(msg_offset) AS records
        FROM {start_offsets_table} s LEFT JOIN records r ON r.topic = s.topic AND r.partition_no = s.partition_no
            AND msg_offset >= s.next_offset AND arrived_at < '{end_time}'
        GROUP BY 2, 3, 4, 5"""


CONSUMER_GROUP_RESTARTS = f"""
    WITH records AS (SELECT DISTINCT topic, {ARRIVAL_ORDER} FROM ({_ALL_TOPICS})),
    beginnings AS (
        SELECT group_id, topic, partition_no,
            coalesce(saved_offset, max(msg_offset) FILTER (arrived_at < '2024-03-09 18:00:00') + 1, 0) AS next_offset
        FROM ({CONSUMER_PROGRESS}) LEFT JOIN records USING (topic, partition_no) GROUP BY 1, 2, 3, saved_offset),
    first_run AS ({_consumer_run_sql(1, "beginnings", "2024-03-10 12:00:00")})
    FROM first_run UNION ALL {_consumer_run_sql(2, "first_run", "infinity")}"""

PARTITION_STALLS = f"""
    WITH records AS (
        SELECT DISTINCT topic, partition_no, msg_offset, epoch_ms(date_trunc('minute', arrived_at)) AS minute_ms
        FROM ({_ALL_TOPICS})),
    silences AS (
        SELECT topic, partition_no,
            lag(minute_ms) OVER (PARTITION BY topic, partition_no ORDER BY minute_ms) + 60000 AS silent_from_ms,
            minute_ms AS silent_to_ms, count(*) AS burst_records,
            sum(count(*)) OVER (PARTITION BY topic, partition_no) AS own,
            sum(count(*)) OVER (PARTITION BY topic) AS whole
        FROM records GROUP BY topic, partition_no, minute_ms QUALIFY silent_to_ms - silent_from_ms >= 1800000)
    SELECT s.topic, s.partition_no, silent_from_ms, silent_to_ms, count(*) AS records_elsewhere, burst_records
    FROM silences s JOIN records r ON r.topic = s.topic AND minute_ms >= silent_from_ms AND minute_ms < silent_to_ms
    GROUP BY 1, 2, 3, 4, 6 HAVING count(*) * any_value(own / (whole - own)) >= 25"""

DAILY_PREVIEW = f"""
    SELECT batch_date, (row_number() OVER (PARTITION BY batch_date ORDER BY {ARRIVAL_ORDER}))::INT AS row_no,
        partition_no, msg_offset, payload, count(*) OVER (PARTITION BY batch_date) AS batch_records
    FROM (SELECT DISTINCT *, {day("arrived_at")} AS batch_date FROM app_log) QUALIFY row_no <= 1000"""

ENTRIES_PER_BATCH = f"""
    WITH {LOG}
    SELECT epoch_us(arrived_at) // 5000000 * 5000 AS batch_ms, count(*) AS delivered_rows,
        count(*) FILTER (WHERE mid <> '' AND ts IS NOT NULL AND has_page AND last_page_id IS NULL) AS entries
    FROM log GROUP BY ALL"""

DELIVERY_QUALITY = f"""
    WITH records AS (
        SELECT source_table, {ARRIVAL_ORDER}, payload, j IS NOT NULL AS readable, count(*) AS copies
        FROM ({_ALL_TOPICS}) GROUP BY ALL)
    SELECT source_table, {day("arrived_at")} AS arrival_date, sum(copies)::BIGINT AS delivered_rows,
        count(*) AS records, sum(copies - 1)::BIGINT AS replayed_rows,
        count(*) FILTER (WHERE NOT readable) AS unreadable,
        count(*) FILTER (WHERE readable AND sending > 1) AS resent,
        coalesce(max(strlen(payload)), 0) AS max_payload_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY source_table, payload ORDER BY {ARRIVAL_ORDER}) AS sending FROM records)
    GROUP BY ALL"""
