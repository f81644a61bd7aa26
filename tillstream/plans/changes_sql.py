"""DuckDB reference queries for the CDC plans."""

from tillstream.plans.shared_sql import (
    ARRIVAL_ORDER,
    CHANGES_CTE,
    ARRIVAL_ORDER_DESC,
    date,
    integer,
    rowkey,
    time,
    order_wide_join_sql,
)

_IS_DIMENSION_TABLE = "source_table IN ('user_info', 'base_province')"
_IS_FACT_TABLE = "source_table IN ('order_info', 'order_detail')"
_IS_KNOWN_TYPE = "coalesce(change_type IN ('INSERT', 'UPDATE', 'DELETE'), false)"

_MESSAGES = f"""
    messages AS (
        SELECT *, 'DWD_' || upper(source_table) || '_' || change_type[1] AS topic FROM changes
        WHERE {_IS_FACT_TABLE} AND {_IS_KNOWN_TYPE} AND primary_key IS NOT NULL)"""

_SNAPSHOT = """
    inserts AS (
        SELECT *, j->>'id' AS primary_key, j->>'id' AS text_id, (j->>'id')::BIGINT AS id, 'INSERT' AS change_type,
            '-infinity'::TIMESTAMP AS arrived_at, 0 AS partition_no, 0 AS msg_offset, 0 AS row_pos
        FROM (SELECT 'user_info' AS source_table, to_json(user_info) AS j FROM user_info
              UNION ALL SELECT 'base_province', to_json(base_province) FROM base_province))"""

HISTORY = f"{CHANGES_CTE}, {_SNAPSHOT}, history AS (FROM inserts UNION ALL BY NAME FROM changes)"


def _explode_fields_sql(relation: str) -> str:
    return f"""(
        SELECT *, j->>('/' || field_name) AS field_value
        FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM {relation}))"""


def _dimension_fields_sql(relation: str, key_alias: str) -> str:
    return f"""
        SELECT 'DIM_' || upper(source_table) AS target, {rowkey("primary_key")} AS {key_alias}, field_name,
            first(field_value ORDER BY {ARRIVAL_ORDER_DESC}) AS field_value
        FROM {_explode_fields_sql(relation)} WHERE {_IS_DIMENSION_TABLE} AND primary_key IS NOT NULL AND field_value <> '' GROUP BY ALL"""


def last_value(field: str) -> str:
    return f"first(j->>'{field}' ORDER BY {ARRIVAL_ORDER_DESC}) FILTER (WHERE (j->>'{field}') <> '')"


ROUTED_FIELDS = f"""
    WITH {CHANGES_CTE}, {_MESSAGES}
    {_dimension_fields_sql("changes", "record_key")}
    UNION ALL
    SELECT topic, concat_ws(':', partition_no, msg_offset, row_pos), field_name, field_value
    FROM {_explode_fields_sql("messages")} WHERE field_value IS NOT NULL"""

MESSAGES_AFTER_CRASH = f"""
    WITH {CHANGES_CTE}, {_MESSAGES}
    SELECT partition_no, msg_offset, row_pos, topic, primary_key AS msg_key FROM messages"""

BOOTSTRAPPED_DIMENSIONS = (
    f"WITH {_SNAPSHOT} {_dimension_fields_sql('inserts', 'rowkey')}"
)


def _dimension_lookup_sql(table: str, foreign_key: str, select_list: str) -> str:
    return f"""(
        SELECT wanted AS id, {select_list}
        FROM (SELECT DISTINCT coalesce({integer(foreign_key)}, 0) AS wanted FROM headers)
        JOIN history ON source_table = '{table}' AND {rowkey("primary_key")} = {rowkey("wanted::VARCHAR")}
        GROUP BY wanted)"""


_USER_VALUES = (
    f"{date(last_value('birthday'))} AS birthday, {last_value('gender')} AS gender"
)
_PROVINCE_FIELDS = ("name", "area_code", "iso_code", "iso_3166_2")
_PROVINCE_VALUES = ", ".join(
    f"{last_value(name)} AS {name}" for name in _PROVINCE_FIELDS
)

WIDE_LINES_FROM_CHANGES = f"""
    WITH {HISTORY},
    facts AS (
        SELECT *, {time("create_time")} AS created FROM changes
        WHERE change_type = 'INSERT' AND primary_key IS NOT NULL AND id IS NOT NULL),
    headers AS (FROM facts WHERE source_table = 'order_info'),
    lines AS (SELECT *, {integer("order_id")} AS order_id FROM facts WHERE source_table = 'order_detail'),
    users AS {_dimension_lookup_sql("user_info", "user_id", _USER_VALUES)},
    provinces AS {_dimension_lookup_sql("base_province", "province_id", _PROVINCE_VALUES)}
    {order_wide_join_sql("headers", "lines", "users", "provinces")}"""

REJECTED_CHANGES = f"""
    WITH {CHANGES_CTE}
    SELECT partition_no, msg_offset, -1 AS row_pos, source_table,
        CASE WHEN body IS NULL THEN 'bad_json'
             WHEN ({_IS_DIMENSION_TABLE} OR {_IS_FACT_TABLE}) AND NOT has_data THEN 'no_data'
             WHEN {_IS_FACT_TABLE} AND NOT {_IS_KNOWN_TYPE} THEN 'unknown_type' END AS reason
    FROM envelopes WHERE reason IS NOT NULL
    UNION ALL
    SELECT partition_no, msg_offset, row_pos, source_table, 'no_key' FROM changes
    WHERE primary_key IS NULL AND ({_IS_DIMENSION_TABLE} OR {_IS_FACT_TABLE} AND {_IS_KNOWN_TYPE})"""

MERGED_USERS = f"""
    WITH {HISTORY}
    SELECT text_id AS id, {rowkey("text_id")} AS rowkey, {last_value("birthday")} AS birthday,
        {last_value("gender")} AS gender, {last_value("motto")} AS motto
    FROM history WHERE source_table = 'user_info' AND text_id IS NOT NULL GROUP BY text_id"""

SURVIVING_USERS = f"""
    WITH {HISTORY}
    SELECT text_id AS id, {last_value("birthday")} AS birthday, {last_value("gender")} AS gender
    FROM (
        FROM history WHERE source_table = 'user_info' AND text_id IS NOT NULL
        QUALIFY count(*) FILTER (WHERE change_type = 'DELETE')
            OVER (PARTITION BY text_id ORDER BY {ARRIVAL_ORDER_DESC}) = 0)
    GROUP BY text_id"""

USER_HISTORY = f"""
    WITH {HISTORY},
    states AS (
        SELECT text_id, arrived_at, row_number() OVER w AS step,
            last_value(nullif(j->>'birthday', '') IGNORE NULLS) OVER w AS birthday,
            last_value(nullif(j->>'gender', '') IGNORE NULLS) OVER w AS gender
        FROM history WHERE source_table = 'user_info' AND text_id IS NOT NULL
        WINDOW w AS (PARTITION BY text_id ORDER BY {ARRIVAL_ORDER}, row_pos)),
    versions AS (
        SELECT *, epoch_us(arrived_at) // 1000 AS valid_from_ms FROM states
        WINDOW w AS (PARTITION BY text_id ORDER BY step)
        QUALIFY step = 1 OR birthday IS DISTINCT FROM lag(birthday) OVER w
            OR gender IS DISTINCT FROM lag(gender) OVER w)
    SELECT text_id AS id, (row_number() OVER w)::INT AS version_no, birthday, gender, valid_from_ms,
        lead(valid_from_ms) OVER w AS valid_to_ms
    FROM versions WINDOW w AS (PARTITION BY text_id ORDER BY step)"""

# Omits the keyed topic's output partitions and offsets, since any stable hash is a valid partitioner.
HEADER_CHANGE_SEQUENCES = f"""
    WITH {CHANGES_CTE}
    SELECT partition_no, msg_offset, row_pos, text_id AS msg_key, change_type,
        row_number() OVER (PARTITION BY text_id ORDER BY {ARRIVAL_ORDER}, row_pos) AS key_seq
    FROM changes WHERE source_table = 'order_info' AND {_IS_KNOWN_TYPE} AND text_id IS NOT NULL"""
