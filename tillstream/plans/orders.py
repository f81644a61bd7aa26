"""Batch plans for the order tables: parsing, joins, backfills and change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import epoch_ms, period_start_ms
from tillstream.functions.values import wall_time
from tillstream.operators import orders, pairing
from tillstream.operators.changes import UPSERTS, get_header_changes
from tillstream.runtime import make_unique_path
from tillstream.sinks.orders import (
    JoinedOrders,
    backfill,
    header_table,
    extract_header_versions,
    snapshot_to_versions,
    wide_table,
)
from tillstream.sources.replay import split_evenly
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table

PAIR_COLUMNS = (
    "detail_id",
    "order_id",
    "create_date",
    "split_total_amount",
    "total_amount",
)
CURRENT_COLUMNS = (
    "detail_id",
    "order_id",
    "sku_id",
    "split_total_amount",
    "order_status",
    "province_id",
    "total_amount",
    "create_date",
)


def _read_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("order_info_feed", "order_detail_feed")
    )
    return pairing.parse_order_records(pairing.union_feeds(*feeds))


def typed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each header message into a typed row, with timestamps in epoch milliseconds truncated to seconds."""
    headers = orders.fill_numeric_nulls(
        orders.parse_header_messages(read_table(spark, data_dir, "order_info_feed"))
    )
    return headers.select(
        "position.partition_no",
        "position.msg_offset",
        F.col("order_id").alias("id"),
        "user_id",
        "province_id",
        "order_status",
        "total_amount",
        "feight_fee",
        epoch_ms("ordered_at").alias("create_ms"),
        epoch_ms(wall_time("expire_time")).alias("expire_ms"),
        epoch_ms(wall_time("refundable_time")).alias("refundable_ms"),
        period_start_ms("position.arrived_at", 1).alias("arrived_ms"),
        "create_date",
        "create_hour",
    ).distinct()


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line message into a typed row."""
    lines = orders.fill_numeric_nulls(
        orders.parse_line_messages(read_table(spark, data_dir, "order_detail_feed"))
    )
    return lines.select(
        "position.partition_no", "position.msg_offset", *orders.LINE_SCHEMA
    ).distinct()


def backfilled_wide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide order table with the full order history from the database snapshot."""
    snapshot = Snapshot(data_dir)
    table = wide_table(make_unique_path(spark, "order-wide"))
    backfill(table, snapshot.wide_lines(spark))
    return table.read(spark).select(*orders.WIDE_LINE_SCHEMA)


def feed_pairs(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = pairing.MAX_GAP_SECONDS
) -> DataFrame:
    """Join the recorded header and line feeds in one batch, matching records within ``max_gap_seconds``."""
    valid_records = _read_order_records(spark, data_dir).filter(
        F.col("reason").isNull()
    )
    pairs = pairing.get_latest_pairs(valid_records, max_gap_seconds)
    return orders.fill_numeric_nulls(pairing.unpack_pairs(pairs)).select(*PAIR_COLUMNS)


def pairs_within_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header and line feeds within each five-second batch, returning matched and unmatched records."""
    return pairing.join_within_batches(_read_order_records(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would match their header for each join state retention period."""
    return pairing.compute_retention_curve(_read_order_records(spark, data_dir))


def upserted_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after applying all inserts and updates as batched full-row upserts."""
    table = header_table(make_unique_path(spark, "orders"))
    table.merge_unique(snapshot_to_versions(Snapshot(data_dir).headers(spark)))
    for batch in split_evenly(read_table(spark, data_dir, "db_changes")):
        table.merge(extract_header_versions(get_header_changes(batch, UPSERTS)))
    table.fold(spark)
    return orders.fill_numeric_nulls(table.read(spark)).selectExpr(
        "order_id AS id",
        "order_status",
        "user_id",
        "province_id",
        "total_amount",
        "refundable_time",
        "create_date",
    )


def current_order_lines(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = CURRENT_COLUMNS
) -> DataFrame:
    """Return the materialised join of lines and headers after all inserts, updates and deletes on either table."""
    snapshot = Snapshot(data_dir)
    joined = JoinedOrders(make_unique_path(spark, "joined-orders"), columns)
    joined.load_snapshot(snapshot.headers(spark), snapshot.lines(spark))
    for batch in split_evenly(read_table(spark, data_dir, "db_changes")):
        joined.apply(batch)
    joined.settle(spark)
    return joined.read(spark).select(*columns)
