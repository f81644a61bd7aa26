"""Consumer offsets and lag per topic partition."""

from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import epoch_ms
from tillstream.functions.values import or_zero
from tillstream.operators.ranking import first_per_key

OFFSETS_SCHEMA = {"topic": "string", "partition_no": "int", "next_offset": "bigint"}
_PARTITION_KEYS = ["topic", "partition_no"]


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return the offset to commit for each partition once ``records`` are processed."""
    return records.groupBy(*_PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_group_offsets(saved_offsets: DataFrame, group_id: str) -> DataFrame:
    return saved_offsets.filter(F.col("group_id") == group_id).select(*OFFSETS_SCHEMA)


def coalesce_offsets(*offset_dfs: DataFrame) -> DataFrame:
    """Return each partition's offset from the first DataFrame that contains the partition."""
    ranked_dfs = (
        df.select(*OFFSETS_SCHEMA, F.lit(rank).alias("rank"))
        for rank, df in enumerate(offset_dfs)
    )
    return first_per_key(
        reduce(DataFrame.union, ranked_dfs), _PARTITION_KEYS, ["rank"]
    ).drop("rank")


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Filter batch or streaming records to those at or after their partition's ``next_offset``.

    Partitions missing from ``offsets`` are treated as new and read in full. The offsets, one per partition,
    are collected into a literal predicate so the scan can skip already processed data.
    """
    conditions = [F.lit(True)]
    for topic, partition_no, next_offset in (
        offsets.select(*OFFSETS_SCHEMA).dropna().collect()
    ):
        is_other_partition = ~F.col("topic").eqNullSafe(topic) | ~F.col(
            "partition_no"
        ).eqNullSafe(partition_no)
        conditions.append(is_other_partition | (F.col("msg_offset") >= next_offset))
    # Build a balanced expression tree; a linear chain over thousands of partitions would be too deep for Spark.
    while len(conditions) > 1:
        conditions = [reduce(and_, pair) for pair in batched(conditions, 2)]
    return records.filter(conditions[0])


def count_records_between(
    records: DataFrame, start_offsets: DataFrame, end_offsets: DataFrame
) -> DataFrame:
    """Return each partition's start and end offsets for a run, with the number of records in that range.

    Extra columns in the offsets identify separate runs, which are all counted in one pass. Any such column
    that also exists in ``records`` becomes part of the join key, so a run counts only matching records.
    """
    keys = [name for name in start_offsets.columns if name != "next_offset"]
    offset_ranges = start_offsets.withColumnRenamed("next_offset", "from_offset").join(
        end_offsets, keys
    )
    # Safe to broadcast: each run has one row per partition, regardless of the record count.
    joined = records.join(
        F.broadcast(offset_ranges), [name for name in keys if name in records.columns]
    )
    records_in_range = joined.filter(
        "msg_offset >= from_offset AND msg_offset < next_offset"
    )
    range_counts = offset_ranges.join(
        records_in_range.groupBy(*keys).count(), keys, "left"
    )
    return range_counts.select(
        *offset_ranges.columns, or_zero("count").alias("records")
    )


def compute_consumer_lag(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return each consumer group's committed offset, end offset and lag for every partition of its topics.

    Offsets can have gaps, so lag is computed by counting records rather than subtracting offsets.
    """
    keys = ["group_id", *_PARTITION_KEYS]
    committed_offsets = saved_offsets.withColumnRenamed("next_offset", "saved_offset")
    end_offsets = get_end_offsets(records).withColumnRenamed(
        "next_offset", "end_offset"
    )
    backlog = (
        records.join(committed_offsets, _PARTITION_KEYS)
        .filter(F.col("msg_offset") >= F.col("saved_offset"))
        .groupBy(*keys)
        .agg(
            F.count_distinct("msg_offset").alias("pending"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    return (
        end_offsets.join(
            committed_offsets.select("group_id", "topic").distinct(), "topic"
        )
        .join(committed_offsets, keys, "full")
        .join(backlog, keys, "left")
        .select(
            *keys,
            "saved_offset",
            "end_offset",
            or_zero("pending").alias("pending_records"),
            epoch_ms("oldest").alias("oldest_pending_ms"),
        )
    )
