"""Operational monitoring reports for topics and jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import share
from tillstream.functions.payloads import (
    payload_digest,
    json_object,
    string_struct_type,
)
from tillstream.functions.times import day_text, period_start_ms
from tillstream.functions.values import or_zero
from tillstream.operators.ranking import get_top_n_per_group

BATCH_SECONDS = 5
PREVIEW_ROWS = 1000

_RECORD_ID_COLUMNS = ["partition_no", "msg_offset"]


def count_entries_per_batch(
    parsed_log: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count delivered rows and app opens per batch interval, including duplicates to reflect the job's load."""
    return parsed_log.groupBy(
        period_start_ms("arrived_at", batch_seconds).alias("batch_ms")
    ).agg(F.count("*").alias("delivered_rows"), F.count_if("is_entry").alias("entries"))


def preview_batches(
    records: DataFrame, batch: Column, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` records of each batch, along with the batch's record count.

    Records are counted and ranked by position only; payloads are then joined back for the selected rows.
    """
    positions = records.select(
        batch.alias("batch"), "arrived_at", *_RECORD_ID_COLUMNS
    ).distinct()
    batch_sizes = positions.groupBy("batch").agg(F.count("*").alias("batch_records"))
    top_positions = get_top_n_per_group(
        positions, ["batch"], ["arrived_at", *_RECORD_ID_COLUMNS], limit, "row_no"
    )
    return (
        records.join(
            top_positions.join(batch_sizes, "batch"),
            ["arrived_at", *_RECORD_ID_COLUMNS],
        )
        .select("batch", "row_no", *_RECORD_ID_COLUMNS, "payload", "batch_records")
        .distinct()
    )


def compute_delivery_quality(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count delivered rows, replayed rows, and malformed or resent records per topic and arrival date.

    The first record with a given payload is the original and the rest are resends, so only each payload's
    first arrival date is needed.
    """
    all_records = reduce(
        DataFrame.unionByName,
        (
            records.withColumn("source_table", F.lit(name))
            for name, records in topics.items()
        ),
    )
    group_keys = ["source_table", "arrival_date"]
    payload_stats = (
        all_records.select(
            "*", json_object("payload", string_struct_type(["id"])).alias("body")
        )
        .select(
            "source_table",
            day_text("arrived_at").alias("arrival_date"),
            F.when(F.col("body").isNotNull(), payload_digest("payload")).alias(
                "content"
            ),
            or_zero(F.octet_length("payload")).cast("bigint").alias("bytes"),
            *_RECORD_ID_COLUMNS,
        )
        .groupBy(*group_keys, "content")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(*_RECORD_ID_COLUMNS).alias("records"),
            F.max("bytes").alias("bytes"),
        )
        .withColumn(
            "first_date",
            F.min("arrival_date").over(Window.partitionBy("source_table", "content")),
        )
    )
    is_readable = F.col("content").isNotNull()
    original_count = (F.col("arrival_date") == F.col("first_date")).cast("int")
    return payload_stats.groupBy(*group_keys).agg(
        F.sum("rows").alias("delivered_rows"),
        F.sum("records").alias("records"),
        F.sum(F.col("rows") - F.col("records")).alias("replayed_rows"),
        F.sum(F.when(is_readable, 0).otherwise(F.col("records"))).alias("unreadable"),
        F.sum(
            F.when(is_readable, F.col("records") - original_count).otherwise(0)
        ).alias("resent"),
        F.max("bytes").alias("max_payload_bytes"),
    )


def detect_partition_stalls(
    records: DataFrame, min_minutes: int, min_missed: int
) -> DataFrame:
    """Find gaps in which a partition received no records while the rest of its topic did.

    A gap is a stall if it lasts at least ``min_minutes`` full minutes and the partition's usual share of topic
    traffic implies at least ``min_missed`` missed records. Low overnight traffic is therefore not flagged.
    ``burst_records`` counts arrivals in the minute after the gap. Windows run over one row per partition and minute.
    """
    topic_window = Window.partitionBy("topic")
    partition_window = Window.partitionBy("topic", "partition_no")
    running_window = topic_window.orderBy("minute_ms")
    minute_counts = (
        records.groupBy(
            "topic",
            "partition_no",
            period_start_ms("arrived_at", 60).alias("minute_ms"),
        )
        .agg(F.count_distinct("msg_offset").alias("records"))
        .withColumns(
            {
                "topic_records": F.sum("records").over(topic_window),
                "topic_so_far": F.sum("records").over(running_window),
                "topic_before": F.sum("records").over(
                    running_window.rangeBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
    )
    lag_window = partition_window.orderBy("minute_ms")
    partition_total = F.sum("records").over(partition_window)
    gaps = minute_counts.select(
        "topic",
        "partition_no",
        (F.lag("minute_ms").over(lag_window) + 60_000).alias("silent_from_ms"),
        F.col("minute_ms").alias("silent_to_ms"),
        (F.col("topic_before") - F.lag("topic_so_far").over(lag_window)).alias(
            "records_elsewhere"
        ),
        F.col("records").alias("burst_records"),
        share(partition_total, F.col("topic_records") - partition_total).alias(
            "usual_ratio"
        ),
    )
    is_long = F.col("silent_to_ms") - F.col("silent_from_ms") >= min_minutes * 60_000
    is_anomalous = F.col("records_elsewhere") * F.col("usual_ratio") >= min_missed
    return gaps.filter(is_long & is_anomalous).drop("usual_ratio")


def compute_archive_volume(archive: DataFrame) -> DataFrame:
    """Count a raw archive's rows, distinct records and payload bytes per arrival date and topic partition."""
    return archive.groupBy("arrival_date", "partition_no").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("msg_offset").alias("records"),
        or_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
    )
