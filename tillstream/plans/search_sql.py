"""DuckDB SQL equivalents of the order search plans."""

from tillstream.plans.shared_sql import LOG, ORDER_LINES_CTE, percent, tokens, total

_ALL_WORDS_TOKENS = "['red', '手', '机']"
_ANY_WORD_TOKENS = "['wireless', 'café', '茶']"

_HITS = f"{ORDER_LINES_CTE}, hits AS (FROM order_lines WHERE list_has_all(words, {_ALL_WORDS_TOKENS}))"

PAGED_HITS = f"""
    SELECT id AS detail_id, sku_name, place // 20 + 1 AS page_no, (place % 20 + 1)::INT AS page_row,
        count(*) OVER () AS total
    FROM (
        SELECT *, row_number() OVER (ORDER BY create_time DESC NULLS LAST, id) - 1 AS place
        FROM order_detail WHERE list_has_all({tokens("sku_name")}, {_ALL_WORDS_TOKENS}))"""

ANY_WORD_HITS = f"""
    SELECT id AS detail_id, sku_name, order_price,
        len(list_intersect({tokens("sku_name")}, {_ANY_WORD_TOKENS}))::INT AS matched_terms
    FROM order_detail WHERE list_has_any({tokens("sku_name")}, {_ANY_WORD_TOKENS})"""

LARGEST_HITS = f"""
    WITH {ORDER_LINES_CTE}
    SELECT create_date,
        (row_number() OVER (PARTITION BY create_date ORDER BY line_amount DESC, detail_id))::INT AS rank_no,
        detail_id, sku_name, line_amount AS split_total_amount
    FROM order_lines WHERE create_date IS NOT NULL AND list_has_any(words, {_ANY_WORD_TOKENS}) QUALIFY rank_no <= 2"""

_TOKEN_OR_CHARACTER = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|(?s:.)"

HIGHLIGHTED_HITS = f"""
    SELECT id AS detail_id,
        array_to_string(list_transform(pieces, lambda piece:
            CASE WHEN lower(piece) IN {_ALL_WORDS_TOKENS} THEN '<em>' || piece || '</em>' ELSE piece END), '')
            AS highlighted,
        len(list_filter(pieces, lambda piece: lower(piece) IN {_ALL_WORDS_TOKENS}))::INT AS marks
    FROM (SELECT *, regexp_extract_all(sku_name, '{_TOKEN_OR_CHARACTER}') AS pieces FROM order_detail)
    WHERE list_has_any({tokens("sku_name")}, {_ALL_WORDS_TOKENS})"""

RANKED_HITS = f"""
    WITH {ORDER_LINES_CTE},
    titles AS (
        SELECT detail_id, words, count(*) OVER () AS titles, len(words) / avg(len(words)) OVER () AS stretch
        FROM order_lines WHERE create_date = '2024-03-01' AND len(words) > 0),
    terms AS (
        SELECT detail_id, titles, stretch, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
        FROM (SELECT *, unnest(words) AS word FROM titles) WHERE word IN {_ALL_WORDS_TOKENS}
        GROUP BY detail_id, titles, stretch, word),
    scores AS (
        SELECT detail_id,
            sum(ln(1 + (titles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * stretch))) AS score
        FROM terms GROUP BY detail_id HAVING count(*) = 3)
    SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, detail_id) AS rank_no FROM scores"""


def _amount_by_sql(column: str) -> str:
    return f"""
        WITH {_HITS}
        SELECT create_date, {column}, count(*) AS line_count, {total("line_amount")} AS amount
        FROM hits WHERE create_date IS NOT NULL AND {column} IS NOT NULL GROUP BY 1, 2"""


AMOUNT_BY_AGE = _amount_by_sql("user_age")

AMOUNT_BY_GENDER = _amount_by_sql("user_gender")

DAILY_SHARES = f"""
    WITH {ORDER_LINES_CTE},
    ages AS (
        SELECT create_date, amount, true AS is_age,
            CASE WHEN user_age < 20 THEN '20岁以下' WHEN user_age < 30 THEN '20岁到30岁' ELSE '30岁以上' END AS slice,
            row_number() OVER (PARTITION BY create_date ORDER BY line_count DESC, user_age) <= 10 AS is_top
        FROM ({AMOUNT_BY_AGE})),
    genders AS (
        SELECT create_date, amount, false, CASE user_gender WHEN 'M' THEN '男' ELSE '女' END, true
        FROM ({AMOUNT_BY_GENDER})
        QUALIFY row_number() OVER (PARTITION BY create_date ORDER BY line_count DESC, user_gender) <= 2),
    grid AS (
        SELECT create_date, unnest(['20岁以下', '20岁到30岁', '30岁以上', '男', '女']) AS label
        FROM (SELECT DISTINCT create_date FROM order_lines WHERE create_date IS NOT NULL))
    SELECT create_date, label,
        coalesce({percent(total("amount", "slice = label"), total("amount", "is_age"))}, 0) AS share_percent,
        coalesce({percent(total("amount", "slice = label AND is_top"), total("amount", "is_age AND is_top"))}, 0)
            AS top_ages_percent
    FROM grid LEFT JOIN (FROM ages UNION ALL FROM genders) USING (create_date) GROUP BY 1, 2"""

SALE_DETAIL = f"""
    WITH ranked AS ({RANKED_HITS})
    SELECT 'total' AS section, 'hits' AS label, count(*)::DOUBLE AS value, NULL::BIGINT AS detail_id,
        NULL::VARCHAR AS sku_name
    FROM ranked
    UNION ALL
    SELECT 'detail', rank_no::VARCHAR, coalesce(split_total_amount, 0), id, sku_name
    FROM ranked JOIN order_detail ON id = detail_id WHERE rank_no BETWEEN 6 AND 10
    UNION ALL
    SELECT section, label, coalesce(share_percent, 0), NULL, NULL
    FROM (VALUES ('age', '20岁以下'), ('age', '20岁到30岁'), ('age', '30岁以上'), ('gender', '男'), ('gender', '女'))
        slices(section, label)
    LEFT JOIN (FROM ({DAILY_SHARES}) WHERE create_date = '2024-03-01') USING (label)"""


def _facet_sql(column: str, size: int) -> str:
    return f"""(
        SELECT '{column}' AS facet, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS rank_no,
            {column}::VARCHAR AS bucket_value, count(*) AS line_count, {total("line_amount")} AS amount
        FROM hits WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY rank_no <= {size})"""


FACETS = f"""
    WITH {_HITS}
    {_facet_sql("create_hour", 24)} UNION ALL {_facet_sql("user_gender", 2)}
    UNION ALL {_facet_sql("user_age", 10)} UNION ALL {_facet_sql("province_id", 10)}"""

_KEYWORD = "j->>'$.page.keyword'"

KEYWORD_DEMAND = f"""
    WITH {LOG},
    keywords AS (
        SELECT wanted, count(DISTINCT payload) AS searches, count(DISTINCT mid) AS devices
        FROM (SELECT *, list_sort(list_distinct({tokens(_KEYWORD)})) AS wanted FROM log_events)
        WHERE len(wanted) > 0 GROUP BY wanted),
    titles AS MATERIALIZED (
        SELECT {tokens("sku_name")} AS words, count(*) AS lines, sum(split_total_amount) AS sales
        FROM order_detail GROUP BY sku_name)
    SELECT array_to_string(wanted, ' ') AS terms, searches, devices, coalesce(sum(lines), 0)::BIGINT AS line_count,
        {total("sales")} AS amount
    FROM keywords LEFT JOIN titles ON list_has_all(words, wanted) GROUP BY wanted, searches, devices"""
