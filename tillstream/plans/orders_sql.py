"""DuckDB SQL equivalents of the batch order plans."""

from tillstream.plans import shared_sql as sql

_OPERATIONS = "'INSERT', 'UPDATE', 'DELETE'"
_UPSERTS = "'INSERT', 'UPDATE'"

TYPED_HEADERS = f"""
    WITH {sql.FEEDS_CTE}
    SELECT partition_no, msg_offset, id, user_id, province_id, order_status, total_amount, feight_fee,
        epoch_ms(created) AS create_ms, epoch_ms({sql.time("expire_time")}) AS expire_ms,
        epoch_ms({sql.time("refundable_time")}) AS refundable_ms,
        epoch_ms(date_trunc('second', arrived_at)) AS arrived_ms,
        {sql.day("created")} AS create_date, strftime(created, '%H') AS create_hour
    FROM (SELECT *, {sql.HEADER_FIELDS} FROM feed_headers)"""

TYPED_LINES = f"""
    WITH {sql.FEEDS_CTE}
    SELECT partition_no, msg_offset, id AS detail_id, coalesce(order_id, 0) AS order_id, sku_id, order_price,
        sku_num, sku_name, create_time, split_total_amount, split_activity_amount, split_coupon_amount
    FROM (SELECT *, {sql.LINE_FIELDS} FROM feed_lines)"""


def _coalesce_to_zero_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


BACKFILLED_WIDE_LINES = f"""
    SELECT d.id AS detail_id, order_id, {_coalesce_to_zero_sql("sku_id", "order_price", "sku_num")}, sku_name,
        {_coalesce_to_zero_sql(*sql.AMOUNT_COLUMNS[1:4], "province_id")}, order_status, {_coalesce_to_zero_sql("user_id", *sql.AMOUNT_COLUMNS[4:])},
        {sql.time_text("expire_time")} AS expire_time, {sql.time_text("refundable_time")} AS refundable_time,
        {sql.time_text("d.create_time")} AS create_time, {sql.time_text("operate_time")} AS operate_time,
        {sql.day("h.create_time")} AS create_date, strftime(h.create_time, '%H') AS create_hour,
        {sql.PROVINCE_FIELDS}, {sql.age("birthday", "h.create_time")} AS user_age, nullif(gender, '') AS user_gender
    FROM order_detail d JOIN order_info h ON h.id = d.order_id
    LEFT JOIN user_info u ON u.id = h.user_id LEFT JOIN base_province p ON p.id = h.province_id"""

FEED_WIDE_LINES = f"WITH {sql.FEEDS_CTE} {sql.order_wide_join_sql('feed_headers', 'feed_lines', 'user_info', 'base_province')}"

FEED_PAIRS = f"SELECT detail_id, order_id, create_date, split_total_amount, total_amount FROM ({FEED_WIDE_LINES})"

PAIRS_WITHIN_BATCHES = f"""
    WITH {sql.FEEDS_CTE},
    h AS (SELECT DISTINCT epoch_us(arrived_at) // 5000000 * 5000 AS batch_ms, id AS order_id FROM feed_headers),
    l AS (
        SELECT DISTINCT epoch_us(arrived_at) // 5000000 * 5000 AS batch_ms, order_id, id AS detail_id
        FROM feed_lines WHERE order_id IS NOT NULL)
    SELECT batch_ms, order_id, detail_id,
        CASE WHEN detail_id IS NULL THEN 'header_only' WHEN h.order_id IS NULL THEN 'line_only' ELSE 'both' END
            AS match_status
    FROM h FULL JOIN l USING (batch_ms, order_id)"""

RETENTION_CURVE = f"""
    WITH {sql.FEEDS_CTE},
    waits AS (
        SELECT epoch_us(min(l.arrived_at)) - epoch_us(min(h.arrived_at)) AS micros
        FROM feed_lines l LEFT JOIN feed_headers h ON h.id = l.order_id
        WHERE l.order_id IS NOT NULL GROUP BY l.id, l.order_id)
    SELECT *, coalesce(matched_lines / nullif(total_lines, 0), 0) AS matched_share FROM (
        SELECT retention_seconds, (SELECT count(*) FROM waits) AS total_lines,
            (SELECT count(*) FROM waits WHERE abs(micros) <= retention_seconds * 1e6) AS matched_lines,
            (SELECT count(*) FROM waits WHERE -micros BETWEEN 1 AND retention_seconds * 1e6) AS line_first
        FROM (SELECT unnest([5, 60, 600, 3600, 21600, 86400]) AS retention_seconds))"""

UPSERTED_HEADERS = f"WITH {sql.CHANGES_CTE} FROM {sql.current_headers_sql(_UPSERTS)}"

SURVIVING_HEADERS = (
    f"WITH {sql.CHANGES_CTE} FROM {sql.current_headers_sql(_OPERATIONS)}"
)

CURRENT_ORDER_LINES = f"""
    WITH {sql.CHANGES_CTE}, changed AS {sql.latest_changes_sql("order_detail", _OPERATIONS)},
    lines AS (
        SELECT id AS detail_id, order_id, {_coalesce_to_zero_sql("sku_id", "split_total_amount")}
        FROM order_detail WHERE id NOT IN (SELECT id FROM changed)
        UNION ALL
        SELECT id, {sql.integer("order_id")}, {sql.number("sku_id")}, {sql.amount("split_total_amount")}
        FROM changed WHERE change_type <> 'DELETE')
    SELECT lines.*, order_status, province_id, total_amount, create_date
    FROM lines JOIN {sql.current_headers_sql(_OPERATIONS)} h ON h.id = order_id"""
