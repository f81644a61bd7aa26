"""Schemas of the source topics and tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(26,2)"
TIME = "timestamp_ntz"

# A row's position in its topic. Positions sort in arrival order, and rows with equal positions are duplicates.
POSITION_SCHEMA = {
    "arrived_at": TIME,
    "partition_no": "int",
    "msg_offset": "bigint",
    "row_pos": "int",
}

RECORD_SCHEMA = {
    "msg_offset": "bigint",
    "partition_no": "int",
    "topic": "string",
    "arrived_at": TIME,
    "msg_key": "string",
    "payload": "string",
}

# A message exploded from a parent record inherits that record's position and adds its own index within it.
MESSAGE_SCHEMA = {**RECORD_SCHEMA, "row_pos": "int"}

# "feight" is how the source database spells freight.
ORDER_INFO_SCHEMA = {
    "id": "bigint",
    "province_id": "bigint",
    "order_status": "string",
    "user_id": "bigint",
    "total_amount": MONEY,
    "activity_reduce_amount": MONEY,
    "coupon_reduce_amount": MONEY,
    "original_total_amount": MONEY,
    "feight_fee": MONEY,
    "feight_fee_reduce": MONEY,
    "expire_time": TIME,
    "refundable_time": TIME,
    "create_time": TIME,
    "operate_time": TIME,
}

ORDER_DETAIL_SCHEMA = {
    "id": "bigint",
    "order_id": "bigint",
    "sku_id": "bigint",
    "order_price": MONEY,
    "sku_num": "bigint",
    "sku_name": "string",
    "create_time": TIME,
    "split_total_amount": MONEY,
    "split_activity_amount": MONEY,
    "split_coupon_amount": MONEY,
}

USER_INFO_SCHEMA = {"id": "bigint", "birthday": "date", "gender": "string"}

BASE_PROVINCE_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "area_code": "string",
    "iso_code": "string",
    "iso_3166_2": "string",
}

SAVED_OFFSETS_SCHEMA = {
    "group_id": "string",
    "topic": "string",
    "partition_no": "int",
    "next_offset": "bigint",
}

TOPIC_TABLES = ("app_log", "db_changes", "order_info_feed", "order_detail_feed")

TABLE_SCHEMAS: Mapping[str, Schema] = {
    **dict.fromkeys(TOPIC_TABLES, RECORD_SCHEMA),
    "web_log": RECORD_SCHEMA,
    "order_info": ORDER_INFO_SCHEMA,
    "order_detail": ORDER_DETAIL_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "base_province": BASE_PROVINCE_SCHEMA,
    "saved_offsets": SAVED_OFFSETS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    return f"struct<{to_ddl(schema)}>"


POSITION_TYPE = to_struct_ddl(POSITION_SCHEMA)
