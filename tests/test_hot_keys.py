"""Test that skew-resistant operators match their naive equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, after, records, table, values
from tests.compare import assert_same_rows
from tillstream.functions.keys import topic_position
from tillstream.operators import pairing
from tillstream.operators.centrality import build_basket_bitmaps, join_basket_bitmaps
from tillstream.operators.joins import skew_join, look_up, salted_join
from tillstream.operators.ranking import number_rows, get_top_n_per_group
from tillstream.operators.timelines import (
    with_timeline_aggregates,
    choose_chunk_ms,
    count_before,
    first_after,
    with_arrival_order_aggregates,
    last_before,
    find_run_starts,
)
from tillstream.runtime import settings_applied
from tillstream.schemas import POSITION_TYPE
from tillstream.sinks.journals import get_arrival_range

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("chunk_length", [1, 7, 10_000])
def test_timeline_aggregates_match_window_functions(spark, chunk_length):
    choice = random.Random(3).choice
    sparse_rows = [
        (choice([1, 1, 2, None]), ts, choice([ts, *[None] * 9])) for ts in range(400)
    ]
    df = table(spark, "key int, at int, value int", sparse_rows)
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.row_number().over(window) - 1,
    )
    aggregates = {
        "before": last_before("value"),
        "after": first_after("value"),
        "earlier": count_before(),
    }
    actual_df = with_timeline_aggregates(
        df, ["key"], "at", F.floor(F.col("at") / chunk_length), **aggregates
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("chunk_length", [1, 4, 25, 10_000])
def test_run_starts_are_independent_of_chunk_length(spark, chunk_length):
    choice = random.Random(4).choice
    rows = [(choice([1, 1, 1, 2]), ts, choice("aaabbc")) for ts in range(600)]
    expected = []
    for key in (1, 2):
        runs = groupby((row for row in rows if row[0] == key), lambda row: row[2])
        starts = [(state, next(run)[1]) for state, run in runs]
        expected += [(ts, previous) for previous, (_, ts) in pairwise([None, *starts])]
    df = table(spark, "key int, at int, state string", rows)
    chunk = F.floor(F.col("at") / chunk_length)
    assert values(
        find_run_starts(df, ["key"], "at", chunk, "state", "at"), "at", "previous"
    ) == sorted(expected)


def test_large_basket_is_distributed_across_partitions(spark):
    items_df = spark.range(8000).selectExpr(
        "1 AS order_id", "8000 AS size", "id AS product"
    )
    joined_df = join_basket_bitmaps(items_df, build_basket_bitmaps(items_df))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 * 125 and max(partition_sizes) <= 3 * sum(
        partition_sizes
    ) / min(8, spark.sparkContext.defaultParallelism)


def test_timeline_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit(1))
    with settings_applied(spark, NO_COALESCING):
        counted_df = with_timeline_aggregates(
            df, ["key"], "id", F.floor(F.col("id") / 100), earlier=count_before()
        )
        partition_sizes = (
            counted_df.filter("earlier = id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 20_000
        and max(size for _, size in partition_sizes) < 5_000
    )


def test_five_second_hot_key_burst_is_distributed_across_partitions(spark):
    burst_df = records(spark, *((after(milliseconds=i), "") for i in range(5000)))
    df = burst_df.withColumn("position", topic_position(burst_df))
    with settings_applied(spark, NO_COALESCING):
        counted_df = with_arrival_order_aggregates(
            df,
            ["topic"],
            choose_chunk_ms(get_arrival_range(burst_df)),
            earlier=count_before(),
        )
        rows = values(counted_df, "earlier", F.spark_partition_id())
    assert [preceding_count for preceding_count, _ in rows] == list(range(5000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1250


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).withColumn("tie", F.col("id") % 2)
    with settings_applied(spark, NO_COALESCING):
        numbered_df, total = number_rows(df, [F.desc("tie"), "id"], "number")
    assert total == 1000 and numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "number", "id") == list(
        enumerate([*range(1, 1000, 2), *range(0, 1000, 2)], 1)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 2)
    assert "1000, Partial" in get_executed_plan(
        get_top_n_per_group(df, ["key"], ["id"], 1000)
    )


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "md5(string(id)) AS load"
    )
    key_counts_df = df.groupBy("key").count()
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings_applied(spark, small_thresholds):
        assert "skew=true" in get_executed_plan(look_up(df, key_counts_df, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_and_null_keys_and_matches_plain_join(spark, how):
    left_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    with settings_applied(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_rows = (
            skew_join(left_df, right_df, "key", how, spread_by="id")
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        (row[:-1] for row in joined_rows), left_df.join(right_df, "key", how).collect()
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 4


def test_salted_join_matches_plain_join(spark):
    left_df = spark.range(200).selectExpr("id % 3 AS key", "id")
    right_df = spark.range(10).selectExpr("id % 4 AS key", "id AS other")
    assert values(salted_join(left_df, right_df, ["key"], "id")) == values(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("max_gap", [0, 5, 600])
def test_latest_pairs_match_brute_force_for_order_with_many_redeliveries(
    spark, max_gap
):
    randint = random.Random(max_gap).randint
    messages = [
        (side, randint(-40, 40) * (max_gap // 5 + 1))
        for side in ("header", "line", "line", "line") * 25
    ]
    rows = [
        (side, offset % 60, 1, created, (BASE_TIME, 0, offset, 0), "")
        for offset, (side, created) in enumerate(messages)
    ]
    schema = f"side string, id long, order_id long, created_s long, position {POSITION_TYPE}, payload string"
    expected_pairs = {}
    for line_offset, (line_side, line_created) in enumerate(messages):
        for header_offset, (header_side, header_created) in enumerate(messages):
            if (line_side, header_side) == ("line", "header") and abs(
                line_created - header_created
            ) <= max_gap:
                expected_pairs[line_offset % 60] = (line_offset, header_offset)
    pairs_df = pairing.get_latest_pairs(table(spark, schema, rows), max_gap)
    assert values(
        pairs_df, "line.position.msg_offset", "header.position.msg_offset"
    ) == sorted(expected_pairs.values())
