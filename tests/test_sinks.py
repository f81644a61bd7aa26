import datetime
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    after,
    with_row_counter,
    list_data_files,
    records,
    plant_corrupt_files,
    table,
    values,
)
from tests.compare import assert_matches_sql
from tillstream.plans import changes, changes_sql
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sinks import merging, rewriting
from tillstream.sinks.buckets import BucketedTable
from tillstream.sinks.indexes import IDS_PER_RANGE
from tillstream.sinks.journals import IdempotentAppendTable, quarantine
from tillstream.sinks.merging import SummaryTable, keep_latest
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import PartitionedTable
from tillstream.sinks.topics import FolderPublisher, KeyedTopic, to_kafka_rows
from tillstream.sources.topics import from_kafka_rows
from tillstream.streaming.state import BatchStateStore

SCHEMA = {"id": "int", "version": "int", "day": "string"}
EXISTING_ROWS = [(1, 1, "mon"), (2, 1, "mon"), (3, 1, "tue"), (4, 1, None)]


@pytest.fixture
def rows(spark):
    return lambda *tuples: table(spark, "id int, version int, day string", tuples)


@pytest.fixture
def counts(tmp_path):
    return PartitionedTable(
        str(tmp_path / "counts"), {"day": "string", "count": "bigint"}, "day"
    )


@pytest.fixture
def stored(tmp_path, rows, counts):
    summary = SummaryTable(counts, lambda df: df.dropna().groupBy("day").count())
    sink = CrossPartitionUpsertTable(
        f"{tmp_path}/table",
        SCHEMA,
        "day",
        keep_latest(["id"], ["version"]),
        summaries=(summary,),
    )
    sink.merge(rows(*EXISTING_ROWS))
    return sink


def test_update_is_append_only_and_compaction_rewrites_only_affected_partition(
    spark, stored, rows
):
    files_before = list_data_files(stored.path)
    stored.merge(rows((1, 3, "mon"), (1, 2, "mon")))
    assert list_data_files(stored.path) > files_before
    assert values(stored.read(spark)) == [(1, 3, "mon"), *EXISTING_ROWS[1:]]
    stored.fold(spark)
    assert {
        file.parent.name for file in files_before - list_data_files(stored.path)
    } == {"day=mon"}
    assert values(spark.read.parquet(stored.path)) == [
        (1, 3, "mon"),
        *EXISTING_ROWS[1:],
    ]
    assert not list_data_files(f"{stored.path}/_pending")


@pytest.mark.parametrize("kind", ["bucketed", "moving"])
def test_bytes_written_scale_with_batch_size_not_table_size(spark, tmp_path, kind):
    def measure_bytes_written(num_rows: int) -> int:
        path = f"{tmp_path}/{num_rows}"
        schema = {**SCHEMA, "load": "string"}
        rule = keep_latest(["id"], ["version"])
        sinks = BucketedTable(
            path, schema, "id", rule.combine, 4
        ), CrossPartitionUpsertTable(path, schema, "day", rule)
        sink = sinks[kind == "moving"]
        df = spark.range(num_rows).selectExpr(
            "int(id)", "1 version", "string(id % 4) day", "md5(string(id)) load"
        )
        for version in (1, 2, 3):
            files_before = list_data_files(path)
            sink.merge(
                df.withColumn("version", F.lit(version)).filter(
                    f"version = 1 OR id % {num_rows // 100} = 0"
                )
            )
        assert sink.read(spark).filter("version = 3").count() == 100
        return sum(file.stat().st_size for file in list_data_files(path) - files_before)

    assert measure_bytes_written(100_000) < 1.2 * measure_bytes_written(10_000) < 20_000


def test_merge_reads_only_partitions_and_index_ranges_of_batch_ids(spark, stored, rows):
    stored.merge(rows((3 * IDS_PER_RANGE, 1, "tue")))
    plant_corrupt_files(f"{stored.path}/day=tue", f"{stored.path}/_homes/rows/stripe=3")
    stored.merge(rows((1, 2, "wed"), (5 * IDS_PER_RANGE, 1, "wed")))
    assert values(stored.read(spark, ["mon", "wed"]), "id") == [
        (1,),
        (2,),
        (5 * IDS_PER_RANGE,),
    ]


def test_new_keys_are_appended_and_stale_updates_write_nothing(
    spark, stored, rows, counts
):
    files_before = list_data_files(stored.path)
    stored.merge(rows(*EXISTING_ROWS[1:], (1, 0, "wed")))
    assert list_data_files(stored.path) == files_before
    stored.merge(rows((5, 1, "mon"), (3, 0, "mon")))
    assert list_data_files(stored.path) > files_before
    assert values(stored.read(spark)) == [*EXISTING_ROWS, (5, 1, "mon")]
    assert values(counts.read(spark)) == [("mon", 3), ("tue", 1)]


def test_inserts_go_to_base_files_and_updates_to_delta_files(spark, stored, rows):
    stored.merge(rows((2, 2, "mon"), (8, 1, "mon"), (9, 1, "wed")))
    assert values(spark.read.parquet(stored.path)) == [
        *EXISTING_ROWS,
        (8, 1, "mon"),
        (9, 1, "wed"),
    ]
    assert values(spark.read.parquet(f"{stored.path}/_pending/rows"), "id") == [(2,)]
    stored.merge(rows((1, 2, "mon"), (7, 1, "wed"), (9, 2, "thu")))
    assert values(stored.read(spark).filter("id > 4")) == [
        (7, 1, "wed"),
        (8, 1, "mon"),
        (9, 2, "thu"),
    ]


@pytest.mark.parametrize("written", [0, 1, 2])
def test_retry_after_partial_write_inserts_new_ids_exactly_once(
    spark, stored, rows, counts, written
):
    class FailingAppendTable(CrossPartitionUpsertTable):
        def append(self, df):
            super().append(df.limit(written))
            raise OSError("made-up crash")

    batch = [(8, 1, "mon"), (9, 1, "wed")]
    with pytest.raises(OSError, match="made-up crash"):
        FailingAppendTable(**vars(stored)).merge(rows(*batch))
    stored.merge(rows(*batch))
    assert values(stored.read(spark)) == [*EXISTING_ROWS, *batch]
    assert values(counts.read(spark)) == [("mon", 3), ("tue", 1), ("wed", 1)]


def test_cross_partition_update_moves_rows_and_drops_empty_partitions(
    spark, stored, rows, counts
):
    stored.merge(rows((3, 2, "wed"), (4, 2, "a/b c")))
    assert values(stored.read(spark)) == [
        *EXISTING_ROWS[:2],
        (3, 2, "wed"),
        (4, 2, "a/b c"),
    ]
    stored.fold(spark)
    assert stored.partitions(spark) == {"mon", "wed", "a/b c"}
    assert values(counts.read(spark)) == [("a/b c", 1), ("mon", 2), ("wed", 1)]


def test_cross_partition_merge_reads_existing_rows_once(spark, stored, rows):
    rows_read = spark.sparkContext.accumulator(0)

    class RowCountingTable(CrossPartitionUpsertTable):
        def read(self, session, partitions=None):
            return with_row_counter(super().read(session, partitions), rows_read)

    stored.merge(rows((1, 2, "mon")))
    RowCountingTable(stored.path, SCHEMA, "day", stored.rule).merge(
        rows((1, 3, "wed"), (2, 2, None), (2, 2, None))
    )
    assert rows_read.value == 2
    assert values(stored.read(spark)) == [
        (1, 3, "wed"),
        (2, 2, None),
        *EXISTING_ROWS[2:],
    ]


def test_deltas_merge_into_base_at_threshold_and_are_otherwise_compacted(
    spark, stored, rows, monkeypatch
):
    stored.append(
        spark.range(100, 30_000).selectExpr(
            "int(id)", "hash(id) AS version", "'mon' AS day"
        )
    )
    monkeypatch.setattr(rewriting, "MAX_SMALL_FILES", 2)
    monkeypatch.setattr(merging, "TIDY_EVERY_MERGES", 3)
    monkeypatch.setattr(merging, "FOLD_EVERY_MERGES", 4)
    large_partition_files = list_data_files(f"{stored.path}/day=mon")
    for key in (10, 11, 12):
        stored.merge(rows((key, 1, "tue"), (1, key, "mon")))
    assert (
        len(list_data_files(f"{stored.path}/day=tue")) == 1
        and list_data_files(f"{stored.path}/day=mon") == large_partition_files
    )
    assert [
        file.parent.name for file in list_data_files(f"{stored.path}/_pending")
    ] == ["day=mon"]
    assert values(stored.read(spark, ["tue"]), "id") == [(3,), (10,), (11,), (12,)]
    stored.merge(rows((2, 2, "mon")))
    assert values(spark.read.parquet(stored.path).filter("id < 3")) == [
        (1, 12, "mon"),
        (2, 2, "mon"),
    ]


def test_quarantine_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rewriting, "MAX_SMALL_FILES", 2)
    for minute in range(4):
        quarantine(str(tmp_path)).add(
            records(spark, (after(minutes=minute), "")).withColumn(
                "reason", F.lit("empty")
            )
        )
    assert (
        len(list_data_files(tmp_path)) == 2
        and quarantine(str(tmp_path)).read(spark).count() == 4
    )


def test_replay_completes_interrupted_cross_partition_update(
    spark, stored, rows, counts, monkeypatch
):
    def append_or_fail_on_tombstones(self, df):
        if "has_left" in df.columns and df.filter("has_left").count():
            raise OSError("made-up crash")
        PartitionedTable.append(self, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(RewritableTable, "append", append_or_fail_on_tombstones)
        stored.merge(rows((3, 2, "wed")))
    stored.merge(rows((3, 2, "wed")))
    assert values(stored.read(spark)) == [
        *EXISTING_ROWS[:2],
        (3, 2, "wed"),
        EXISTING_ROWS[3],
    ]
    assert values(counts.read(spark)) == [("mon", 2), ("wed", 1)]


def test_compaction_preserves_rows_and_skips_partitions_within_file_limit(
    spark, stored, rows, monkeypatch
):
    monkeypatch.setattr(rewriting, "MAX_SMALL_FILES", 1)
    stored.append(rows(EXISTING_ROWS[2]))
    files_before = list_data_files(stored.path)
    stored.compact(spark, ["mon", "tue"])
    assert [
        file.parent.name for file in list_data_files(stored.path) - files_before
    ] == ["day=tue"]
    assert values(stored.read(spark, ["tue"])) == [EXISTING_ROWS[2]] * 2


def test_failed_batch_raises_without_data_loss(spark, stored, rows):
    failing_df = (
        rows((1, 2, "mon"))
        .repartition(2)
        .withColumn("version", F.raise_error("made-up failure").cast("int"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        stored.merge(failing_df)
    assert values(stored.read(spark)) == EXISTING_ROWS


def test_recovers_from_crash_during_partition_swap(spark, stored, rows, counts):
    class FailingReplaceTable(CrossPartitionUpsertTable):
        def replace(self, *_):
            shutil.rmtree(f"{self.path}/day=mon")
            raise OSError("made-up crash")

    stored.merge(rows((1, 2, "tue")))
    with pytest.raises(OSError, match="made-up crash"):
        FailingReplaceTable(**vars(stored)).fold(spark)
    assert values(stored.read(spark)) == [(1, 2, "tue"), *EXISTING_ROWS[1:]]
    assert values(stored.read(spark, ["mon"])) == [EXISTING_ROWS[1]]
    stored.merge(rows((2, 5, "mon")))
    stored.merge(rows((1, 2, "tue")))
    assert values(stored.read(spark)) == [
        (1, 2, "tue"),
        (2, 5, "mon"),
        *EXISTING_ROWS[2:],
    ]
    assert values(counts.read(spark)) == [("mon", 1), ("tue", 2)]


def test_append_does_not_commit_temporary_files_from_killed_write(spark, stored, rows):
    shutil.copytree(
        f"{stored.path}/day=mon",
        f"{stored.path}/_temporary/0/task_1_0001_m_000000/day=thu",
    )
    stored.append(rows((5, 1, "mon")))
    assert values(stored.read(spark)) == [*EXISTING_ROWS, (5, 1, "mon")]


def test_bucketed_table_keeps_original_bucket_count_and_prunes_on_fetch(
    spark, tmp_path, rows
):
    def open_table(num_buckets: int) -> BucketedTable:
        return BucketedTable(
            str(tmp_path),
            SCHEMA,
            "id",
            keep_latest(["id"], ["version"]).combine,
            num_buckets,
        )

    open_table(4).merge(rows(*((key, 1, "mon") for key in range(40))))
    open_table(7).merge(rows(*((key, 2, "tue") for key in range(40))))
    assert values(open_table(7).read(spark)) == [(key, 2, "tue") for key in range(40)]
    open_table(7).fold(spark)
    fetched_df = open_table(7).fetch(table(spark, "id int", [(5,)]))
    assert values(fetched_df) == [(5, 2, "tue")] and len(fetched_df.inputFiles()) == 1


def test_idempotent_append_deduplicates_by_source_position(spark, tmp_path):
    sink = IdempotentAppendTable(str(tmp_path), MESSAGE_SCHEMA)
    batch_df = records(spark, (after(), "a"), (after(days=2), "b"))
    sink.add(batch_df.limit(1))
    files_before = list_data_files(tmp_path)
    sink.add(batch_df.union(batch_df))
    assert (
        values(sink.read(spark), "payload") == [("a",), ("b",)]
        and list_data_files(tmp_path) > files_before
    )


def test_publish_routes_by_topic_and_is_idempotent(spark, tmp_path):
    messages_df = records(spark, (after(), "a"), (after(), "b")).withColumn(
        "topic", F.upper("payload")
    )
    publisher = FolderPublisher(str(tmp_path))
    publisher.publish(messages_df)
    files_before = list_data_files(tmp_path)
    publisher.publish(messages_df)
    assert values(publisher.read(spark), "topic", "payload") == [("A", "a"), ("B", "b")]
    assert list_data_files(tmp_path) == files_before


def test_kafka_rows_preserve_source_order_per_key(spark):
    messages_df = records(
        spark, (after(hours=1), "second"), (after(), "first")
    ).withColumn("msg_key", F.lit("k"))
    assert to_kafka_rows(messages_df).drop("headers").collect() == [
        ("topic", "k", "first"),
        ("topic", "k", "second"),
    ]


def test_source_position_round_trips_through_kafka(spark):
    arrivals = [
        (after(microseconds=7), "change"),
        (datetime.datetime(1, 1, 1), "snapshot"),
    ]
    messages_df = records(spark, *arrivals).withColumn("row_pos", F.lit(3))
    kafka_df = to_kafka_rows(messages_df).selectExpr(
        "*", "5 AS partition", "99L AS offset", "now() AS timestamp"
    )
    assert values(from_kafka_rows(kafka_df)) == values(messages_df)


def test_replayed_batch_loads_previous_batch_state(spark, tmp_path):
    state_store = BatchStateStore(str(tmp_path), {"id": "bigint"})
    assert state_store.receive(spark, 0).isEmpty()
    for batch_id, num_rows in enumerate([3, 2, 0]):
        state_store.leave(spark.range(num_rows), batch_id)
    assert [state_store.receive(spark, batch_id).count() for batch_id in (2, 3)] == [
        2,
        0,
    ]


def test_keyed_topic_continues_offsets_and_sequences_and_skips_duplicates(
    spark, tmp_path
):
    messages_df = records(
        spark, *((after(hours=hour), key) for hour, key in enumerate("abab"))
    )
    topic = KeyedTopic(str(tmp_path), partitions=1)
    for num_rows in (3, 4):
        topic.publish(
            messages_df.limit(num_rows).withColumn("msg_key", F.col("payload"))
        )
    expected = [(0, "a", 1), (1, "b", 1), (2, "a", 2), (3, "b", 2)]
    assert values(topic.read(spark), "out_offset", "msg_key", "key_seq") == expected


def test_keyed_topic_recovers_counters_after_crash(spark, tmp_path):
    batches = [
        records(spark, (after(hours=hour), "")).withColumn("msg_key", F.lit("k"))
        for hour in range(2)
    ]
    topic = KeyedTopic(str(tmp_path), partitions=1, counter_buckets=1)
    topic.publish(batches[0])
    shutil.rmtree(tmp_path / "_counters")
    for batch_df in batches:
        topic.publish(batch_df)
    assert values(topic.read(spark), "out_offset", "key_seq") == [(0, 1), (1, 2)]


@pytest.mark.parametrize("shop", ["odd", "sf0.01"])
def test_keyed_topic_partitions_by_key_and_preserves_per_key_order(
    spark, odd_dir, sample_dir, shop
):
    data_dir = odd_dir if shop == "odd" else sample_dir(shop)
    topic_df = changes.keyed_header_changes(spark, data_dir)
    assert_matches_sql(
        topic_df.drop("out_partition", "out_offset"),
        data_dir,
        changes_sql.HEADER_CHANGE_SEQUENCES,
    )
    next_offset = Counter()
    last_seq = Counter()
    partition_by_key = {}
    for partition, offset, key, key_seq in values(
        topic_df, "out_partition", "out_offset", "msg_key", "key_seq"
    ):
        assert (offset, key_seq) == (next_offset[partition], last_seq[key] + 1)
        assert (
            partition_by_key.setdefault(key, partition) == partition
            and 0 <= partition < 8
        )
        next_offset[partition], last_seq[key] = offset + 1, key_seq
    assert (
        len(partition_by_key) < 400
        or max(Counter(partition_by_key.values()).values()) <= len(partition_by_key) / 4
    )
