"""Test that consumer groups avoid redundant scans of their topics and outputs."""

from tests.builders import (
    after,
    with_row_counter,
    to_epoch_millis,
    records,
    table,
    values,
)
from tillstream.operators.offsets import count_records_between
from tillstream.streaming.ingest import RecorderJob
from tillstream.streaming.positions import Consumer, GroupOffsets


def test_recorder_consumer_scans_duplicate_null_and_empty_batches_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    recorder = RecorderJob(f"{tmp_path}/records")
    consumer = Consumer(
        recorder, GroupOffsets(f"{tmp_path}/offsets", "group"), f"{tmp_path}/start"
    )
    batch_df = records(spark, (after(), None), (after(), ""))
    offset = to_epoch_millis(after())
    consumer.process(with_row_counter(batch_df.union(batch_df), rows_read), 0)
    consumer.process(records(spark), 1)
    assert values(recorder.read(spark), "msg_offset", "payload") == [
        (offset, None),
        (offset + 1, ""),
    ]
    assert values(consumer.offsets.read(spark)) == [("topic", 0, offset + 2)]
    assert rows_read.value == 4
    assert not list(tmp_path.glob("start/**/*.parquet"))


def test_counts_records_per_group_and_run_in_single_pass(spark):
    def build_offsets(*rows: tuple):
        return table(
            spark, "run_no int, group_id string, next_offset long", rows
        ).selectExpr("*", *partition_exprs)

    rows_read = spark.sparkContext.accumulator(0)
    partition_exprs = ("'log' AS topic", "0 AS partition_no")
    consumed_df = table(
        spark,
        "group_id string, msg_offset long",
        [("a", 0), ("a", 4), ("a", 5), ("b", 4), (None, 4)],
    )
    start_offsets_df = build_offsets((1, "a", 0), (2, "a", 5), (1, "b", 3), (2, "b", 5))
    end_offsets_df = build_offsets((1, "a", 5), (2, "a", 6), (1, "b", 5), (2, "b", 5))
    runs_df = count_records_between(
        with_row_counter(consumed_df.selectExpr("*", *partition_exprs), rows_read),
        start_offsets_df,
        end_offsets_df,
    )
    assert values(runs_df, "group_id", "run_no", "records") == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 1),
        ("b", 2, 0),
    ]
    assert rows_read.value == 5
