import datetime
import json
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, after, records, table, values
from tests.compare import assert_matches_sql
from tillstream import runtime
from tillstream.plans import topics
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.replay import split_evenly
from tillstream.sources.topics import (
    from_kafka_rows,
    parse_kafka_end_offsets,
    build_kafka_options,
)


@pytest.fixture
def embedded_database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def test_kafka_starts_at_latest_unless_offsets_are_given():
    assert build_kafka_options("broker:9092", "log")["startingOffsets"] == "latest"
    options = build_kafka_options(
        "broker:9092", "log", {0: 5, 1: 9}, partitions=range(3), max_batch_records=100
    )
    assert json.loads(options["startingOffsets"]) == {"log": {"0": 5, "1": 9, "2": -1}}
    assert options["maxOffsetsPerTrigger"] == "100"


def test_converts_kafka_rows_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    df = table(
        spark,
        schema,
        [(b"k", "值".encode(), "log", 2, 40, BASE_TIME.replace(tzinfo=datetime.UTC))],
    )
    df = df.withColumn(
        "headers", F.lit(None).cast("array<struct<key:string,value:binary>>")
    )
    assert from_kafka_rows(df).dtypes == list(MESSAGE_SCHEMA.items())
    assert values(from_kafka_rows(df)) == [(40, 2, "log", BASE_TIME, "k", "值", 0)]


def test_parses_kafka_end_offsets_from_query_progress():
    end_offsets = [{"log": {"0": 5, "2": 9}}, {"logOffset": 3}, None]
    assert list(parse_kafka_end_offsets(end_offsets)) == [("log", 0, 5), ("log", 2, 9)]


def test_start_offset_filter_is_pushed_down(spark, odd_dir, capsys):
    topics.pending_records(spark, odd_dir).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert "GreaterThanOrEqual(msg_offset" in pushed_filters


def test_split_evenly_covers_all_records_in_arrival_order(spark):
    records_df = records(spark, *((after(hours=hour), str(hour)) for hour in range(9)))
    batches = [values(batch_df, "payload") for batch_df in split_evenly(records_df)]
    assert (
        len(batches) == 3
        and all(batches)
        and sum(batches, []) == values(records_df, "payload")
    )


def test_subscription_from_latest_offsets_skips_backlog(spark, odd_dir):
    received_df = topics.live_subscription(
        spark, odd_dir, subscribed_at="2024-03-01 00:00:00"
    ).drop("batch_id")
    assert_matches_sql(
        received_df,
        odd_dir,
        "SELECT DISTINCT * FROM app_log WHERE arrived_at >= '2024-03-01'",
    )


def test_live_subscription_delivers_batches_in_arrival_order(spark, odd_dir):
    received_df = topics.live_subscription(spark, odd_dir)
    first, second = values(
        received_df.groupBy("batch_id").agg(F.min("arrived_at"), F.max("arrived_at"))
    )
    assert first[2] < second[1]
    expected_sql = f"SELECT DISTINCT * FROM app_log WHERE arrived_at >= '{first[1]}'"
    assert_matches_sql(received_df.drop("batch_id"), odd_dir, expected_sql)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert runtime.get_shared_dir(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn", {}))
