"""Parse change data capture (CDC) envelopes, route their rows, and build envelopes from snapshots.

An envelope is a JSON object with ``table``, ``type``, ``pkNames`` and ``data``, an array of changed rows.
A *change* is one element of ``data``, with its column values stored as strings in ``fields``.
"""

import json
import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from tillstream.functions.keys import hash_bucket, topic_position
from tillstream.functions.payloads import (
    json_object,
    json_without_nulls,
    may_mention,
    string_struct_type,
)
from tillstream.functions.reuse import built_once
from tillstream.functions.times import time_literal, time_text
from tillstream.functions.values import integer, non_empty
from tillstream.schemas import ORDER_INFO_SCHEMA, RECORD_SCHEMA, to_struct_ddl

DIMENSION_TABLES = ("user_info", "base_province")
FACT_TABLES = ("order_info", "order_detail")

# Target naming convention: DIM_<TABLE> for a dimension, DWD_<TABLE>_<I, U or D> for a fact topic.
DIMENSION_PREFIX = "DIM_"
FACT_PREFIX = "DWD_"
OPERATIONS = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}

UPSERTS = ("INSERT", "UPDATE")
MAX_ENVELOPE_ROWS = 1000
# Leaves room for the key and headers within Kafka's default 1 MiB message size limit.
MAX_ENVELOPE_BYTES = 1_000_000

# Extra columns on quarantined CDC records. Position -1 means the whole record was rejected.
REJECT_DETAILS_SCHEMA = {"source_table": "string", "rejected_positions": "array<int>"}

# Snapshots use a dedicated partition so their offsets never collide with those of live changes.
_SNAPSHOT_PARTITION = 2**31 - 1
_ENVELOPES_PER_LOAD = 2**32

_PRIMARY_KEY = "nullif(try_element_at(fields, key_name), '')"


def get_dimension_name(table: str) -> str:
    return DIMENSION_PREFIX + table.upper()


def get_fact_topic(table: str, operation: str) -> str:
    return f"{FACT_PREFIX}{table.upper()}_{OPERATIONS[operation]}"


def parse_envelopes(
    records: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Parse each payload, adding ``readable``, ``source_table``, ``change_type``, ``key_name`` and ``data``.

    Rows in ``data`` are maps of all fields or, if ``fields`` is given, cheaper structs of only those fields.
    """
    row_type = "map<string,string>" if fields is None else string_struct_type(fields)
    ddl = to_struct_ddl(
        {
            "table": "string",
            "type": "string",
            "pkNames": "array<string>",
            "data": f"array<{row_type}>",
        }
    )
    return records.withColumn("body", json_object("payload", ddl)).selectExpr(
        *RECORD_SCHEMA,
        "body IS NOT NULL AS readable",
        "body.table AS source_table",
        "body.type AS change_type",
        "get(body.pkNames, 0) AS key_name",
        "body.data",
    )


def explode_changes(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per change, with its ``position``."""
    metadata_columns = (
        "arrived_at",
        "partition_no",
        "msg_offset",
        "source_table",
        "change_type",
        "key_name",
    )
    changes = envelopes.selectExpr(
        *metadata_columns, "posexplode(data) AS (row_pos, fields)"
    )
    return changes.withColumn("position", topic_position(changes))


def get_table_changes(
    records: DataFrame,
    *tables: str,
    types: Collection[str] | None = None,
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Return the changes to ``tables``, optionally filtered by change ``types`` and projected to ``fields``."""
    envelopes = parse_envelopes(records.filter(may_mention("payload", *tables)), fields)
    envelopes = envelopes.filter(F.col("source_table").isin(*tables))
    return explode_changes(
        envelopes
        if types is None
        else envelopes.filter(F.col("change_type").isin(*types))
    )


def get_header_changes(
    records: DataFrame, types: Collection[str] = tuple(OPERATIONS)
) -> DataFrame:
    """Return the order header changes that have an integer ``id``."""
    return with_integer_id(
        get_table_changes(records, "order_info", types=types, fields=ORDER_INFO_SCHEMA)
    )


def with_primary_key(changes: DataFrame) -> DataFrame:
    """Add ``primary_key`` from the first field named in ``pkNames``, dropping changes where it is null or empty."""
    return changes.withColumn("primary_key", F.expr(_PRIMARY_KEY)).filter(
        "primary_key IS NOT NULL"
    )


def with_text_id(changes: DataFrame) -> DataFrame:
    """Extract the ``id`` field as a string column, dropping changes where it is null or empty."""
    return changes.withColumn("id", non_empty("fields.id")).filter("id IS NOT NULL")


def with_integer_id(changes: DataFrame) -> DataFrame:
    """Extract the ``id`` field as an integer column, dropping changes where it is not a valid integer."""
    return changes.withColumn("id", integer("fields.id")).filter("id IS NOT NULL")


@built_once
def _build_topic_column(fact_tables: tuple[str, ...]) -> Column:
    topic = F.lit(None).cast("string")
    for table in fact_tables:
        for operation in OPERATIONS:
            matches_route = (F.col("source_table") == table) & (
                F.col("change_type") == operation
            )
            topic = F.when(matches_route, get_fact_topic(table, operation)).otherwise(
                topic
            )
    return topic


def build_fact_messages(
    changes: DataFrame, fact_tables: Collection[str] = FACT_TABLES
) -> DataFrame:
    """Build a keyed JSON message for each valid fact change, routed to a topic by table and operation."""
    messages = with_primary_key(changes).select(
        "position.*",
        _build_topic_column(tuple(fact_tables)).alias("topic"),
        F.col("primary_key").alias("msg_key"),
        json_without_nulls("fields").alias("payload"),
    )
    return messages.filter("topic IS NOT NULL")


@built_once
def _build_reject_columns(
    dimension_tables: tuple[str, ...], fact_tables: tuple[str, ...]
) -> tuple[Column, Column]:
    is_fact = F.col("source_table").isin(*fact_tables)
    is_routed = is_fact | F.col("source_table").isin(*dimension_tables)
    is_known_type = F.coalesce(F.col("change_type").isin(*OPERATIONS), F.lit(False))
    record_reason = (
        F.when(~F.col("readable"), "bad_json")
        .when(is_routed & F.col("data").isNull(), "no_data")
        .when(is_fact & ~is_known_type, "unknown_type")
    )
    no_key_positions = F.expr(
        f"array_compact(transform(data, (fields, pos) -> if({_PRIMARY_KEY} IS NULL, pos, NULL)))"
    )
    positions = F.when(record_reason.isNotNull(), F.lit([-1])).when(
        is_routed, no_key_positions
    )
    return positions, F.coalesce(
        record_reason, F.when(F.array_size("rejected_positions") > 0, "no_key")
    )


def with_reject_reason(
    envelopes: DataFrame,
    dimension_tables: Collection[str] = DIMENSION_TABLES,
    fact_tables: Collection[str] = FACT_TABLES,
) -> DataFrame:
    """Add ``reason`` and ``rejected_positions``. For valid records, ``reason`` and ``payload`` are set to null.

    A record appears once no matter how many of its rows lack a key, so large payloads are never duplicated.
    """
    positions, reason = _build_reject_columns(
        tuple(dimension_tables), tuple(fact_tables)
    )
    return (
        envelopes.withColumn("rejected_positions", positions)
        .withColumn("reason", reason)
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
    )


def explode_rejected_rows(rejects: DataFrame) -> DataFrame:
    """Explode quarantined records into one row per rejected position."""
    row_pos = F.explode("rejected_positions").alias("row_pos")
    return rejects.select(
        "partition_no", "msg_offset", row_pos, "source_table", "reason"
    )


def _cast_to_string(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    is_timestamp = isinstance(field.dataType, (TimestampType, TimestampNTZType))
    return time_text(column) if is_timestamp else column.cast("string")


def build_field_map(df: DataFrame) -> Column:
    """Build a map from column name to string value, matching the ``fields`` column of a change."""
    return F.map_from_arrays(
        F.lit(df.columns), F.array(*(_cast_to_string(field) for field in df.schema))
    )


def build_snapshot_envelopes(
    df: DataFrame,
    table: str,
    database: str,
    key: str = "id",
    max_rows: int = MAX_ENVELOPE_ROWS,
    max_bytes: int = MAX_ENVELOPE_BYTES,
) -> DataFrame:
    """Batch a table's rows into INSERT envelopes, numbered by ``envelope_no``.

    An envelope has at most ``max_rows`` rows and, unless it holds a single row, ``max_bytes`` bytes. Keys are hashed
    into buckets that fill most of one envelope on average, and oversized buckets are split across envelopes.
    The output is deterministic, even across task retries.
    """
    num_buckets = max(1, math.ceil(df.count() / (0.8 * max_rows)))
    row_struct = F.struct(
        *(_cast_to_string(field).alias(field.name) for field in df.schema)
    )
    template = json.dumps(
        {
            "database": database,
            "table": table,
            "type": "INSERT",
            "pkNames": [key],
            "data": [],
        }
    )
    window = Window.partitionBy("group").orderBy("key", "member")
    size = F.octet_length("member") + 1
    limit = max_bytes - len(template)
    end = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0))
    # The last two terms put a row that crosses a multiple of the byte limit in its own envelope.
    part = (
        F.floor((F.row_number().over(window) - 1) / max_rows)
        + F.floor((end - size) / limit)
        + F.floor(end / limit)
    )
    rows_json = F.array_join(F.sort_array(F.collect_list("member")), ",")
    return (
        df.select(
            F.col(key).alias("key"),
            hash_bucket(key, num_buckets).alias("group"),
            F.to_json(row_struct, {"ignoreNullFields": "true"}).alias("member"),
        )
        .withColumn("envelope_no", part * num_buckets + F.col("group"))
        .groupBy("group", "envelope_no")
        .agg(
            F.lit(table).alias("source_table"),
            F.min("key").alias("first_id"),
            F.count("*").cast("int").alias("row_count"),
            F.concat(F.lit(template.removesuffix("]}")), rows_json, F.lit("]}")).alias(
                "payload"
            ),
        )
        .drop("group")
    )


def build_envelope_messages(
    envelopes: DataFrame, topic: str, snapshot_time: str, load_no: int
) -> DataFrame:
    """Convert one snapshot load of a table to CDC topic messages with ``snapshot_time`` as their arrival time.

    Offsets hold the load number in the high bits and the envelope number in the low bits, so loads sort in order.
    """
    return envelopes.select(
        (F.col("envelope_no") + load_no * _ENVELOPES_PER_LOAD).alias("msg_offset"),
        F.lit(_SNAPSHOT_PARTITION).alias("partition_no"),
        F.lit(topic).alias("topic"),
        time_literal(snapshot_time).alias("arrived_at"),
        F.col("source_table").alias("msg_key"),
        "payload",
    )


def with_load_numbers(messages: DataFrame) -> DataFrame:
    """Filter to messages from :func:`build_envelope_messages` and add their ``load_no`` and ``envelope_no``."""
    snapshots = messages.filter(F.col("partition_no") == _SNAPSHOT_PARTITION)
    stride = _ENVELOPES_PER_LOAD
    return snapshots.selectExpr(
        "*",
        f"msg_offset div {stride} AS load_no",
        f"msg_offset % {stride} AS envelope_no",
    )
