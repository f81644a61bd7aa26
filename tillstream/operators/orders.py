"""Typed order headers and lines, and the denormalized (wide) order line that adds buyer and province.

Headers and lines have the same schema whether read from the database snapshot or from messages: timestamps
are strings in the source format, and missing numbers stay null until ``fill_numeric_nulls`` is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import topic_position
from tillstream.functions.payloads import json_object, string_struct_type
from tillstream.functions.reuse import built_once
from tillstream.functions.times import age_at, day_text, format_hour, time_text
from tillstream.functions.values import integer, money, or_zero, wall_time
from tillstream.operators.joins import skew_join
from tillstream.schemas import (
    MONEY,
    ORDER_DETAIL_SCHEMA,
    ORDER_INFO_SCHEMA,
    TIME,
    Schema,
)

# Maps province dimension columns to their names in the wide table.
PROVINCE_COLUMNS = {
    "name": "province_name",
    "area_code": "province_area_code",
    "iso_3166_2": "province_3166_2_code",
    "iso_code": "province_iso_code",
}


def _to_storage_schema(schema: Schema, *excluded: str) -> Schema:
    return {
        name: "string" if dtype == TIME else dtype
        for name, dtype in schema.items()
        if name not in excluded
    }


_ORDER_HOUR_SCHEMA = {"create_date": "string", "create_hour": "string"}

HEADER_SCHEMA = {
    "order_id": "bigint",
    **_to_storage_schema(ORDER_INFO_SCHEMA, "id", "create_time"),
    "ordered_at": TIME,
    **_ORDER_HOUR_SCHEMA,
}
LINE_SCHEMA = {"detail_id": "bigint", **_to_storage_schema(ORDER_DETAIL_SCHEMA, "id")}

# In a wide line, create_time comes from the line, while create_date and create_hour come from the header.
WIDE_LINE_SCHEMA = {
    **_to_storage_schema(LINE_SCHEMA, "create_time"),
    **_to_storage_schema(ORDER_INFO_SCHEMA, "id"),
    **_ORDER_HOUR_SCHEMA,
    **dict.fromkeys(PROVINCE_COLUMNS.values(), "string"),
    "user_age": "int",
    "user_gender": "string",
}

_NUMERIC_PARSERS = {"bigint": integer, MONEY: money}
_NUMERIC_COLUMNS = {
    name
    for name, dtype in {**ORDER_INFO_SCHEMA, **ORDER_DETAIL_SCHEMA}.items()
    if dtype in _NUMERIC_PARSERS
}


def _cast_fields(fields: str, schema: Schema) -> dict[str, Column]:
    """Extract the schema's columns from a struct or map of strings. Unparseable numbers become null."""
    return {
        name: _NUMERIC_PARSERS.get(dtype, F.col)(f"{fields}.{name}")
        for name, dtype in schema.items()
    }


def _get_snapshot_fields(schema: Schema) -> dict[str, Column]:
    return {
        name: time_text(name) if dtype == TIME else F.col(name)
        for name, dtype in schema.items()
    }


def _build_header_columns(
    fields: dict[str, Column], ordered_at: Column
) -> list[Column]:
    passthrough = {
        name: column
        for name, column in fields.items()
        if name not in ("id", "create_time")
    }
    derived = {
        "ordered_at": ordered_at,
        "create_date": day_text(ordered_at),
        "create_hour": format_hour(ordered_at),
    }
    return [
        column.alias(name)
        for name, column in {"order_id": fields["id"], **passthrough, **derived}.items()
    ]


def _build_line_columns(fields: dict[str, Column]) -> list[Column]:
    return [
        column.alias("detail_id" if name == "id" else name)
        for name, column in fields.items()
    ]


@built_once
def header_columns(fields: str) -> list[Column]:
    """Build typed header columns from strings. ``id`` becomes ``order_id`` and ``create_time`` ``ordered_at``."""
    return _build_header_columns(
        _cast_fields(fields, ORDER_INFO_SCHEMA), wall_time(f"{fields}.create_time")
    )


@built_once
def line_columns(fields: str) -> list[Column]:
    """Build typed line columns from strings. ``id`` becomes ``detail_id``."""
    return _build_line_columns(_cast_fields(fields, ORDER_DETAIL_SCHEMA))


def snapshot_to_headers(order_info: DataFrame) -> DataFrame:
    return order_info.select(
        *_build_header_columns(
            _get_snapshot_fields(ORDER_INFO_SCHEMA), F.col("create_time")
        )
    )


def snapshot_to_lines(order_detail: DataFrame) -> DataFrame:
    return order_detail.select(
        *_build_line_columns(_get_snapshot_fields(ORDER_DETAIL_SCHEMA))
    )


def _parse_message_fields(records: DataFrame, schema: Schema) -> DataFrame:
    fields = json_object("payload", string_struct_type(schema)).alias("fields")
    return records.select(topic_position(records).alias("position"), fields)


def parse_header_messages(records: DataFrame) -> DataFrame:
    """Parse messages into typed headers with their ``position``, dropping records without an integer id."""
    headers = _parse_message_fields(records, ORDER_INFO_SCHEMA).select(
        "position", *header_columns("fields")
    )
    return headers.filter(F.col("order_id").isNotNull())


def parse_line_messages(records: DataFrame) -> DataFrame:
    """Parse messages into typed lines with their ``position``, dropping records without an integer id."""
    lines = _parse_message_fields(records, ORDER_DETAIL_SCHEMA).select(
        "position", *line_columns("fields")
    )
    return lines.filter(F.col("detail_id").isNotNull())


def with_line_date(lines: DataFrame) -> DataFrame:
    """Add ``line_date``, the line's creation date, which can differ from its header's."""
    return lines.withColumn("line_date", day_text(wall_time("create_time")))


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Fill null ids, quantities and amounts with 0 to match the stored tables."""
    return df.withColumns(
        {name: or_zero(name) for name in df.columns if name in _NUMERIC_COLUMNS}
    )


def with_buyer(
    orders: DataFrame, users: DataFrame, spread_by: str = "order_id"
) -> DataFrame:
    """Add ``user_gender`` and ``user_age`` at the time of the order; null for an unknown buyer.

    Rows of a skewed ``user_id``, such as a reseller's, are distributed across tasks by the ``spread_by`` column.
    """
    buyers = users.selectExpr(
        "id AS user_id", "birthday", "nullif(gender, '') AS user_gender"
    )
    enriched = skew_join(orders, buyers, "user_id", "left", spread_by=spread_by)
    return enriched.withColumn("user_age", age_at("birthday", "ordered_at")).drop(
        "birthday"
    )


def with_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province's name and codes; null where the province is unknown or the value is empty."""
    province_exprs = (
        f"nullif({source}, '') AS {target}"
        for source, target in PROVINCE_COLUMNS.items()
    )
    return orders.join(
        provinces.selectExpr("id AS province_id", *province_exprs),
        "province_id",
        "left",
    )
