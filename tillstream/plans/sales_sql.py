"""DuckDB SQL equivalents of the exact (non-approximate) sales reports."""

from tillstream.plans.shared_sql import (
    ARRIVAL_ORDER,
    CHANGES_CTE,
    LOG,
    ORDER_LINES_CTE,
    day,
    percent,
    rowkey,
    time,
    total,
)

UNBALANCED_ORDERS = f"""
    WITH totals AS (
        SELECT coalesce(h.id, d.order_id) AS order_id, count(d.id) AS line_count,
            {total("split_total_amount")} AS line_amount, any_value(goods)::DECIMAL(26,2) AS header_amount
        FROM (
            SELECT id, coalesce(total_amount, 0) - coalesce(feight_fee, 0) + coalesce(feight_fee_reduce, 0) AS goods
            FROM order_info) h
        FULL JOIN (FROM order_detail WHERE order_id IS NOT NULL) d ON h.id = d.order_id GROUP BY 1)
    SELECT order_id,
        CASE WHEN header_amount IS NULL THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
             WHEN header_amount <> line_amount THEN 'amount_differs' END AS problem,
        line_count, line_amount, header_amount, (header_amount - line_amount)::DECIMAL(26,2) AS difference
    FROM totals WHERE problem IS NOT NULL"""

DIMENSION_COVERAGE = f"""
    SELECT 'user' AS dimension, user_id AS id, {rowkey("user_id::VARCHAR")} AS rowkey, u.id IS NOT NULL AS found,
        {day("birthday")} AS birthday, nullif(gender, '') AS gender, NULL::VARCHAR AS province_name,
        count(*) AS order_count
    FROM order_info LEFT JOIN user_info u ON u.id = user_id WHERE user_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'province', province_id, {rowkey("province_id::VARCHAR")}, p.id IS NOT NULL, NULL, NULL,
        nullif(name, ''), count(*)
    FROM order_info LEFT JOIN base_province p ON p.id = province_id WHERE province_id IS NOT NULL GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
    WITH {CHANGES_CTE},
    states AS (
        SELECT *, j->>'order_status' AS status,
            CASE WHEN (j->>'operate_time') IS NULL THEN {time("create_time")} ELSE {time("operate_time")} END
                AS since
        FROM changes WHERE source_table = 'order_info' AND change_type IN ('INSERT', 'UPDATE') AND id IS NOT NULL),
    runs AS (
        FROM states WHERE since IS NOT NULL AND status <> ''
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}, row_pos)),
    steps AS (
        SELECT lag(status) OVER w AS from_status, status AS to_status,
            (epoch(since) - lag(epoch(since)) OVER w)::BIGINT AS took
        FROM runs WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL_ORDER}, row_pos))
    SELECT from_status, to_status, count(*) AS moves, avg(took) AS mean_seconds, max(took) AS max_seconds
    FROM steps WHERE from_status IS NOT NULL GROUP BY ALL"""

PROVINCE_SALES = f"""
    WITH {ORDER_LINES_CTE},
    days AS (
        SELECT create_date, coalesce(province_id, 0) AS province_id, count(DISTINCT order_id) AS order_count,
            count(DISTINCT user_id) AS buyers, {total("line_amount")} AS amount
        FROM order_lines WHERE create_date IS NOT NULL GROUP BY 1, 2)
    SELECT create_date, province_id, nullif(name, '') AS province_name, nullif(area_code, '') AS province_area_code,
        nullif(iso_code, '') AS province_iso_code, nullif(iso_3166_2, '') AS province_3166_2_code,
        order_count, buyers, amount,
        coalesce({percent("amount", "sum(amount) OVER (PARTITION BY create_date)")}, 0) AS percent_of_day
    FROM days LEFT JOIN base_province ON id = province_id"""

SALES_CUBE = f"""
    WITH {ORDER_LINES_CTE},
    labelled AS (
        SELECT *, coalesce(province_id::VARCHAR, 'unknown') AS place,
            CASE WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29' WHEN user_age >= 30 THEN '>=30'
                 ELSE 'unknown' END AS band,
            CASE WHEN user_gender = 'M' THEN 'male' WHEN user_gender <> 'M' THEN 'female' ELSE 'unknown' END AS sex
        FROM order_lines WHERE create_date IS NOT NULL)
    SELECT coalesce(create_date, 'all') AS create_date, coalesce(place, 'all') AS province,
        coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS gender, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers, {total("line_amount")} AS amount
    FROM labelled GROUP BY CUBE (labelled.create_date, place, band, sex) HAVING count(*) > 0"""

PROVINCE_BEST_SELLERS = f"""
    WITH {ORDER_LINES_CTE},
    products AS (
        SELECT province_id, sku_id, arg_max(sku_name, detail_id) FILTER (WHERE sku_name <> '') AS title,
            {total("line_amount")} AS amount, coalesce(sum(sku_num), 0)::BIGINT AS units
        FROM order_lines WHERE province_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2)
    SELECT province_id, (row_number() OVER (PARTITION BY province_id ORDER BY amount DESC, sku_id))::INT AS rank_no,
        sku_id, title AS sku_name, amount, units
    FROM products QUALIFY rank_no <= 10"""

CHANNEL_ATTRIBUTION = f"""
    WITH {LOG}
    SELECT id AS order_id, coalesce(total_amount, 0) AS total_amount, ts AS visit_ts, mid, ch
    FROM order_info LEFT JOIN entries
        ON uid = user_id::VARCHAR AND epoch_ms(ts) BETWEEN create_time - INTERVAL 24 HOURS AND create_time
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, {ARRIVAL_ORDER}) = 1"""

DAILY_CONVERSION = f"""
    WITH {LOG}, visitors AS (SELECT DISTINCT dt, uid FROM entries WHERE uid <> '')
    SELECT *, coalesce(buying_users / nullif(active_users, 0), 0) AS conversion FROM (
        SELECT o.dt, (SELECT count(*) FROM visitors WHERE dt = o.dt) AS active_users,
            count(DISTINCT uid) AS buying_users, count(uid) AS order_count,
            {total("total_amount", "uid IS NOT NULL")} AS amount
        FROM (SELECT *, {day("create_time")} AS dt FROM order_info WHERE create_time IS NOT NULL) o
        LEFT JOIN visitors v ON v.dt = o.dt AND uid = user_id::VARCHAR GROUP BY o.dt)"""

FREQUENT_ITEMSETS = """
    WITH RECURSIVE
    items AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
    weighted AS (
        SELECT *, count(*) OVER (PARTITION BY sku_id) AS holders, (SELECT count(DISTINCT order_id) FROM items) AS n
        FROM items QUALIFY holders >= greatest(3, n / 1000)),
    subsets AS (
        SELECT order_id, sku_id, sku_id::VARCHAR AS sku_ids, 1 AS set_size, holders::DOUBLE AS expected, n
        FROM weighted
        UNION ALL
        SELECT s.order_id, w.sku_id, sku_ids || ',' || w.sku_id, set_size + 1, expected * holders / w.n, w.n
        FROM subsets s JOIN weighted w ON w.order_id = s.order_id AND w.sku_id > s.sku_id WHERE set_size < 4)
    SELECT sku_ids, set_size, count(*) AS order_count, count(*) / min(expected) AS lift
    FROM subsets WHERE set_size > 1 GROUP BY 1, 2 HAVING count(*) >= greatest(3, min(n) / 1000)"""
