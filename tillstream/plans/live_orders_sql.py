"""Expected final results of the order streaming jobs, as DuckDB SQL over the complete topics."""

from tillstream.plans import shared_sql as sql
from tillstream.plans.changes_sql import HISTORY, last_value
from tillstream.plans.orders_sql import FEED_PAIRS, FEED_WIDE_LINES, SURVIVING_HEADERS

WIDE_LINES = FEED_WIDE_LINES

PAIRS_AFTER_RESTART = FEED_PAIRS

UNMATCHED_IDS = f"""
    WITH {sql.FEEDS_CTE},
    partners AS (
        SELECT h.id AS header_id, l.id AS line_id, abs(epoch(h.created) - epoch(l.created))::BIGINT AS gap
        FROM (FROM feed_headers WHERE created IS NOT NULL) h
        FULL JOIN (FROM feed_lines WHERE created IS NOT NULL AND order_id IS NOT NULL) l ON h.id = l.order_id)
    SELECT side, id, CASE WHEN min(gap) IS NULL THEN 'no_partner' ELSE 'too_far' END AS reason,
        min(gap) AS gap_seconds
    FROM (SELECT unnest(['header', 'line']) AS side, unnest([header_id, line_id]) AS id, gap FROM partners)
    WHERE id IS NOT NULL GROUP BY side, id HAVING coalesce(min(gap) > 600, true)"""

REPAIRED_WIDE_LINES = f"""
    WITH {sql.FEEDS_CTE},
    too_far AS (SELECT id FROM ({UNMATCHED_IDS}) WHERE side = 'line' AND reason = 'too_far'),
    lost_lines AS (FROM feed_lines WHERE created IS NOT NULL AND id IN (FROM too_far)),
    dated_headers AS (FROM feed_headers WHERE created IS NOT NULL)
    SELECT *, false AS repaired FROM ({WIDE_LINES})
    UNION ALL
    SELECT *, true FROM ({sql.order_wide_join_sql("dated_headers", "lost_lines", "user_info", "base_province", float("inf"))})"""


def _as_of_lookup_sql(table: str, header_column: str, field: str) -> str:
    return f"""(
        SELECT {last_value(field)} FROM history c
        WHERE source_table = '{table}' AND c.id = h.{header_column} AND c.arrived_at < h.arrived_at)"""


ENRICHED_HEADERS = f"""
    WITH {sql.FEEDS_CTE}, {HISTORY},
    headers AS (
        SELECT *, {sql.integer("user_id")} AS user_id, {sql.integer("province_id")} AS province_id
        FROM feed_headers),
    enriched AS (
        SELECT *, {_as_of_lookup_sql("user_info", "user_id", "birthday")} AS birthday,
            {_as_of_lookup_sql("user_info", "user_id", "gender")} AS user_gender,
            {_as_of_lookup_sql("base_province", "province_id", "name")} AS province_name,
            {_as_of_lookup_sql("base_province", "province_id", "iso_3166_2")} AS province_3166_2_code
        FROM headers h)
    SELECT partition_no, msg_offset, id AS order_id, {sql.age(sql.date("birthday"), "created")} AS user_age,
        user_gender, province_name, province_3166_2_code
    FROM enriched"""

PROVINCE_SALES = f"""
    WITH {sql.FEEDS_CTE},
    latest AS (
        SELECT created, {sql.HEADER_FIELDS} FROM feed_headers WHERE created IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1)
    SELECT {sql.day("created")} AS create_date, strftime(created, '%H') AS create_hour, province_id,
        nullif(name, '') AS province_name, count(*) AS order_count, {sql.total("total_amount")} AS amount
    FROM latest LEFT JOIN base_province ON id = province_id GROUP BY 1, 2, 3, 4"""

BEST_SELLERS = f"""
    WITH {sql.FEEDS_CTE},
    latest AS (
        SELECT created, {sql.LINE_FIELDS} FROM feed_lines
        WHERE created IS NOT NULL AND {sql.integer("sku_id")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1),
    products AS (
        SELECT {sql.day("created")} AS line_date, sku_id, {sql.total("split_total_amount")} AS amount,
            sum(sku_num)::BIGINT AS units
        FROM latest GROUP BY 1, 2)
    SELECT line_date, (row_number() OVER (PARTITION BY line_date ORDER BY amount DESC, sku_id))::INT AS rank_no,
        sku_id, amount, units
    FROM products QUALIFY rank_no <= 10"""

UNPAID_ORDERS = f"""
    WITH {sql.CHANGES_CTE},
    headers AS (FROM changes WHERE source_table = 'order_info' AND id IS NOT NULL),
    placed AS (
        SELECT id, {sql.time("expire_time")} AS deadline, {sql.HEADER_FIELDS} FROM headers
        WHERE change_type = 'INSERT'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER}, row_pos) = 1),
    payments AS (
        SELECT id, min({sql.time("operate_time")}) AS paid FROM headers
        WHERE change_type = 'UPDATE' AND (j->>'order_status') = 'PAID' GROUP BY id)
    SELECT id AS order_id, user_id, total_amount, expire_time, {sql.time_text("paid")} AS paid_time
    FROM placed LEFT JOIN payments USING (id)
    WHERE deadline < (SELECT max(arrived_at) FROM db_changes) AND (paid IS NULL OR paid > deadline)"""

NET_SALES = f"""
    SELECT create_date, count(*) AS order_count, {sql.total("total_amount")} AS gross_amount,
        count(*) FILTER (WHERE lost) AS lost_orders, {sql.total("total_amount", "lost IS NOT TRUE")} AS net_amount
    FROM (SELECT *, order_status IN ('CANCELLED', 'REFUNDED') AS lost FROM ({SURVIVING_HEADERS}))
    WHERE create_date IS NOT NULL GROUP BY create_date"""
