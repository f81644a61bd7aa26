"""CDC plans that publish snapshots as change envelopes and route envelopes to dimensions and fact topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import rowkey
from tillstream.functions.payloads import json_without_nulls
from tillstream.operators import changes, dimensions
from tillstream.runtime import cached, make_unique_path
from tillstream.sinks.buckets import estimate_bucket_count
from tillstream.sinks.dimensions import DimensionStore, dimension_table
from tillstream.sinks.tables import store_new
from tillstream.sinks.topics import FolderPublisher, KeyedTopic
from tillstream.sources.replay import split_evenly, replayed
from tillstream.sources.tables import read_raw_tables, read_table, table_path
from tillstream.streaming.change_router import (
    CHANGE_TOPIC,
    change_quarantine,
    publish_snapshot,
)
from tillstream.streaming.drills import crash_before_offset_commit
from tillstream.streaming.order_chain import OrderPipeline


def _read_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def _create_order_chain(spark: SparkSession, data_dir: str) -> OrderPipeline:
    return OrderPipeline(
        make_unique_path(spark, "order-chain"),
        estimate_bucket_count(spark, table_path(data_dir, "user_info")),
    )


def _read_dimension_fields(
    spark: SparkSession, store: DimensionStore, tables: tuple[str, ...]
) -> DataFrame:
    field_dfs = (
        dimensions.explode_dimension_fields(store.table(table).read(spark)).select(
            F.lit(changes.get_dimension_name(table)).alias("target"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.union, field_dfs)


def routed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the CDC stream and return one row per field stored in the dimensions and fact topics."""
    pipeline = _create_order_chain(spark, data_dir)
    pipeline.router.run_over(
        [_read_change_records(spark, data_dir)], pipeline.checkpoint_of("router")
    )
    return _read_routed_fields(spark, pipeline)


def _read_routed_fields(spark: SparkSession, chain: OrderPipeline) -> DataFrame:
    message_fields_df = chain.topics.read(spark).select(
        "topic",
        F.concat_ws(":", "partition_no", "msg_offset", "row_pos"),
        F.explode(F.from_json("payload", "map<string,string>")),
    )
    dimension_fields_df = _read_dimension_fields(
        spark, chain.dimensions, changes.DIMENSION_TABLES
    )
    return dimension_fields_df.withColumnRenamed("key", "record_key").union(
        message_fields_df
    )


def messages_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact messages after a mid-stream router crash, a restart, and a restart with no new input."""
    pipeline = _create_order_chain(spark, data_dir)
    changes_df = _read_change_records(spark, data_dir)
    checkpoint = pipeline.checkpoint_of("router")
    with replayed([changes_df]) as replay:
        next(replay)
        pipeline.router.catch_up(replay.streams, checkpoint)
        next(replay, None)
        crash_before_offset_commit(pipeline.router, replay.streams, checkpoint)
        replay.release_all()
        pipeline.router.catch_up(replay.streams, checkpoint)
        pipeline.router.catch_up(replay.streams, checkpoint)
    return pipeline.topics.read(spark).select(
        "partition_no", "msg_offset", "row_pos", "topic", "msg_key"
    )


def bootstrapped_dimensions(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = changes.DIMENSION_TABLES,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Load full snapshots into the dimension store through the CDC pipeline and return every stored field."""
    pipeline = _create_order_chain(spark, data_dir)
    pipeline.bootstrap(spark, read_raw_tables(spark, data_dir, tables), topic)
    return _read_dimension_fields(spark, pipeline.dimensions, tables).withColumnRenamed(
        "key", "rowkey"
    )


def wide_lines_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order pipeline end to end and return its wide table."""
    pipeline = _create_order_chain(spark, data_dir)
    changes_df = _read_change_records(spark, data_dir)
    with replayed([changes_df]) as replay:
        pipeline.run(
            read_raw_tables(spark, data_dir, changes.DIMENSION_TABLES),
            *replay.streams,
            arrivals=replay
        )
    return pipeline.wide.read(spark)


def order_history_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history to a CDC topic as INSERT envelopes and return the stored envelopes."""
    publisher = FolderPublisher(make_unique_path(spark, "topics"))
    publish_snapshot(read_raw_tables(spark, data_dir, changes.FACT_TABLES), publisher)
    ids = F.from_json("payload", "data array<struct<id:string>>")["data"]["id"].cast(
        "array<bigint>"
    )
    return (
        publisher.read(spark)
        .withColumn("ids", ids)
        .selectExpr(
            "msg_key AS source_table",
            "array_min(ids) AS first_id",
            "size(ids) AS row_count",
            "payload",
        )
    )


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unroutable CDC records and rows, and return them with their reject reasons."""
    quarantine = change_quarantine(make_unique_path(spark, "change-rejects"))
    envelopes_df = changes.with_reject_reason(
        changes.parse_envelopes(read_table(spark, data_dir, "db_changes"))
    )
    with cached(
        envelopes_df.filter(F.col("reason").isNotNull()).drop("data")
    ) as rejected_df:
        quarantine.add(rejected_df)
    return changes.explode_rejected_rows(quarantine.read(spark))


def keyed_header_changes(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Republish the order header changes keyed by order id and return the stored messages."""
    changes_df = changes.get_table_changes(
        read_table(spark, data_dir, "db_changes"),
        "order_info",
        types=changes.OPERATIONS,
    )
    messages_df = changes.with_text_id(changes_df).select(
        "position.*",
        F.col("id").alias("msg_key"),
        "change_type",
        json_without_nulls("fields").alias("payload"),
    )
    num_buckets = estimate_bucket_count(spark, table_path(data_dir, "db_changes"))
    topic = KeyedTopic(
        make_unique_path(spark, "keyed-topic"),
        partitions,
        {"change_type": "string"},
        num_buckets,
    )
    topic.publish(messages_df)
    return topic.read(spark).drop("arrived_at", "payload")


def _get_user_changes(records: DataFrame) -> DataFrame:
    return changes.with_text_id(changes.get_table_changes(records, "user_info"))


def _read_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.with_text_id(
        dimensions.snapshot_to_changes(read_table(spark, data_dir, "user_info"))
    )


def _merge_user_changes(
    spark: SparkSession, data_dir: str, apply_deletes: bool
) -> DataFrame:
    table = dimension_table(
        make_unique_path(spark, "users"),
        estimate_bucket_count(spark, table_path(data_dir, "user_info")),
    )
    table.merge_unique(
        dimensions.changes_to_dimension_rows(_read_user_snapshot(spark, data_dir), "id")
    )
    for batch_df in split_evenly(_read_change_records(spark, data_dir)):
        table.merge(
            dimensions.changes_to_dimension_rows(
                _get_user_changes(batch_df), "id", apply_deletes
            )
        )
    table.fold(spark)
    return table.read(spark)


def merged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after applying all changes, treating deletes as updates."""
    fields = ["birthday", "gender", "motto"]
    users_df = dimensions.scan_dimension(
        _merge_user_changes(spark, data_dir, apply_deletes=False), fields
    )
    return users_df.select(
        F.col("key").alias("id"), rowkey("key").alias("rowkey"), *fields
    )


def surviving_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after applying all changes, with deleted users removed."""
    users_df = dimensions.scan_dimension(
        _merge_user_changes(spark, data_dir, apply_deletes=True), ["birthday", "gender"]
    )
    return users_df.withColumnRenamed("key", "id")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's birthday and gender."""
    snapshot_df = _read_user_snapshot(spark, data_dir)
    changes_df = snapshot_df.union(
        _get_user_changes(_read_change_records(spark, data_dir)).select(
            *snapshot_df.columns
        )
    )
    return store_new(
        dimensions.build_version_history(changes_df, ["birthday", "gender"]),
        make_unique_path(spark, "history"),
    )
