"""Shared SQL fragments for the DuckDB queries, which favour readability over performance."""

ARRIVAL_ORDER = "arrived_at, partition_no, msg_offset"
ARRIVAL_ORDER_DESC = "arrived_at DESC, partition_no DESC, msg_offset DESC, row_pos DESC"


def parse_json_objects(table: str) -> str:
    """Build a subquery that adds ``j`` to a topic table: the payload if it is a JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid(payload)
                  THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
        FROM {table})"""


def integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match(j->>'{field}', '-?[0-9]+') THEN TRY_CAST(j->>'{field}' AS BIGINT) END"


def number(field: str) -> str:
    return f"coalesce({integer(field)}, 0)"


def amount(field: str) -> str:
    return f"coalesce(TRY_CAST(j->>'{field}' AS DECIMAL(16,2)), 0)"


def time(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"""CASE WHEN regexp_full_match(j->>'{field}', '{pattern}')
        THEN try_strptime(j->>'{field}', '%Y-%m-%d %H:%M:%S') END"""


def date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d') END"


def day(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d')"


def time_text(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


def age(birthday: str, as_of: str) -> str:
    return f"((epoch_us({as_of}) - epoch_us(({birthday})::TIMESTAMP)) // 31536000000000)::INT"


def rowkey(key: str) -> str:
    return f"reverse(lpad({key}, greatest(10, length({key}))::INT, '0'))"


def total(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER (WHERE {condition}), 0)::DECIMAL(26,2)"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half up to one decimal place; null when the denominator is 0."""
    num_cents = f"(({numerator}) * 100)::HUGEINT"
    denom_cents = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"floor((2000 * {num_cents} + {denom_cents}) / (2 * {denom_cents})) / 10"


def tokens(expr: str) -> str:
    pattern = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
    return f"list_transform(regexp_extract_all({expr}, '{pattern}'), lambda token: lower(token))"


LOG = f"""
    log AS (
        SELECT *, j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar,
            j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc, j->>'$.page.page_id' AS page_id,
            j->>'$.page.last_page_id' AS last_page_id,
            coalesce(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
            CASE WHEN regexp_full_match(j->>'ts', '[0-9]{{1,13}}') THEN (j->>'ts')::BIGINT END AS ts
        FROM {parse_json_objects("app_log")}),
    log_events AS (
        SELECT *, {day("epoch_ms(ts)")} AS dt, strftime(epoch_ms(ts), '%H') AS hr,
            has_page AND last_page_id IS NULL AS is_entry
        FROM log WHERE mid <> '' AND ts IS NOT NULL),
    entries AS (SELECT * FROM log_events WHERE is_entry),
    active AS (SELECT DISTINCT mid, dt, dt::DATE AS active_on FROM entries),
    debuts AS (SELECT mid, min(dt) AS first_dt FROM active GROUP BY mid)"""


def first_visits_sql(condition: str = "true") -> str:
    return f"""
        SELECT dt, mid, uid, ar, ch, vc, hr, ts FROM entries WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, {ARRIVAL_ORDER}) = 1"""


CHANGES_CTE = f"""
    envelopes AS (
        SELECT DISTINCT {ARRIVAL_ORDER}, j AS body, j->>'table' AS source_table, j->>'type' AS change_type,
            j->>'$.pkNames[0]' AS key_name, coalesce(json_type(j, '$.data') = 'ARRAY', false) AS has_data
        FROM {parse_json_objects("db_changes")}),
    elements AS (
        SELECT * EXCLUDE (body), unnest(json_extract(body, '$.data[*]')) AS j,
            (generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1)::INT AS row_pos
        FROM envelopes WHERE has_data),
    changes AS (
        SELECT *, nullif(j->>('/' || key_name), '') AS primary_key, nullif(j->>'id', '') AS text_id,
            {integer("id")} AS id
        FROM elements)"""

FEEDS_CTE = f"""
    feed_headers AS (
        SELECT DISTINCT {ARRIVAL_ORDER}, 0 AS row_pos, j, {integer("id")} AS id, {time("create_time")} AS created
        FROM {parse_json_objects("order_info_feed")} WHERE id IS NOT NULL),
    feed_lines AS (
        SELECT DISTINCT {ARRIVAL_ORDER}, 0 AS row_pos, j, {integer("id")} AS id, {time("create_time")} AS created,
            {integer("order_id")} AS order_id
        FROM {parse_json_objects("order_detail_feed")} WHERE id IS NOT NULL)"""

ORDER_LINES_CTE = f"""
    order_lines AS (
        SELECT d.id AS detail_id, d.order_id, d.sku_id, d.sku_num, d.sku_name, h.user_id, h.province_id,
            coalesce(d.split_total_amount, 0) AS line_amount, {tokens("d.sku_name")} AS words,
            {day("h.create_time")} AS create_date, strftime(h.create_time, '%H') AS create_hour,
            {age("u.birthday", "h.create_time")} AS user_age, nullif(u.gender, '') AS user_gender
        FROM order_detail d JOIN order_info h ON h.id = d.order_id LEFT JOIN user_info u ON u.id = h.user_id)"""

_LINE_AMOUNT_COLUMNS = (
    "order_price",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
)
_HEADER_AMOUNT_COLUMNS = (
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "feight_fee_reduce",
)
AMOUNT_COLUMNS = _LINE_AMOUNT_COLUMNS + _HEADER_AMOUNT_COLUMNS

LINE_FIELDS = f"""{number("sku_id")} AS sku_id, {number("sku_num")} AS sku_num, j->>'sku_name' AS sku_name,
    j->>'create_time' AS create_time, {", ".join(f"{amount(name)} AS {name}" for name in _LINE_AMOUNT_COLUMNS)}"""

HEADER_FIELDS = f"""{number("user_id")} AS user_id, {number("province_id")} AS province_id,
    j->>'order_status' AS order_status, j->>'expire_time' AS expire_time,
    j->>'refundable_time' AS refundable_time, j->>'operate_time' AS operate_time,
    {", ".join(f"{amount(name)} AS {name}" for name in _HEADER_AMOUNT_COLUMNS)}"""

PROVINCE_FIELDS = """nullif(p.name, '') AS province_name, nullif(p.area_code, '') AS province_area_code,
    nullif(p.iso_3166_2, '') AS province_3166_2_code, nullif(p.iso_code, '') AS province_iso_code"""


def order_wide_join_sql(
    headers: str, lines: str, users: str, provinces: str, max_gap: float = 600
) -> str:
    """Build the wide order join, keeping each line's latest line-header pair created within ``max_gap`` seconds."""
    return f"""
        SELECT l.id AS detail_id, l.order_id, sku_id, order_price, sku_num, sku_name, split_total_amount,
            split_activity_amount, split_coupon_amount, province_id, order_status, user_id,
            {", ".join(_HEADER_AMOUNT_COLUMNS)}, expire_time, refundable_time, create_time, operate_time,
            {day("h.created")} AS create_date, strftime(h.created, '%H') AS create_hour, {PROVINCE_FIELDS},
            {age("u.birthday", "h.created")} AS user_age, nullif(u.gender, '') AS user_gender
        FROM (SELECT *, {LINE_FIELDS} FROM {lines}) l
        JOIN (SELECT *, {HEADER_FIELDS} FROM {headers}) h
            ON h.id = l.order_id AND abs(epoch(l.created) - epoch(h.created)) <= '{max_gap}'::DOUBLE
        LEFT JOIN {users} u ON u.id = h.user_id
        LEFT JOIN {provinces} p ON p.id = h.province_id
        QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY
            (l.arrived_at, l.partition_no, l.msg_offset, l.row_pos) DESC,
            (h.arrived_at, h.partition_no, h.msg_offset, h.row_pos) DESC) = 1"""


def latest_changes_sql(table: str, change_types: str) -> str:
    return f"""(
        SELECT * FROM changes WHERE source_table = '{table}' AND id IS NOT NULL AND change_type IN ({change_types})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)"""


def current_headers_sql(change_types: str) -> str:
    """Build a subquery that applies each order's latest CDC change of the given types to the header snapshot."""
    latest_changes = latest_changes_sql("order_info", change_types)
    return f"""(
        SELECT id, order_status, coalesce(user_id, 0) AS user_id, coalesce(province_id, 0) AS province_id,
            coalesce(total_amount, 0) AS total_amount, {time_text("refundable_time")} AS refundable_time,
            {day("create_time")} AS create_date
        FROM order_info WHERE id NOT IN (SELECT id FROM {latest_changes})
        UNION ALL
        SELECT id, j->>'order_status', {number("user_id")}, {number("province_id")}, {amount("total_amount")},
            j->>'refundable_time', {day(time("create_time"))}
        FROM {latest_changes} WHERE change_type <> 'DELETE')"""
