"""Micro-batch tests for the CDC router and the order jobs."""

import datetime
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    after,
    with_row_counter,
    list_data_files,
    build_cdc_envelope,
    records,
    plant_corrupt_files,
    table,
    values,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.feeding import MicroBatchFeeder
from tillstream.operators import changes
from tillstream.operators.dimensions import explode_dimension_fields
from tillstream.plans.changes import order_history_envelopes
from tillstream.schemas import TABLE_SCHEMAS
from tillstream.sinks.dimensions import DimensionStore
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.orders import JoinedOrders, backfill, wide_table
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.topics import FolderPublisher
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.topics import subscribe_folder
from tillstream.streaming.change_router import (
    ChangeRouterJob,
    change_quarantine,
    publish_snapshot,
)
from tillstream.streaming.enrichment import HeaderEnrichmentJob
from tillstream.streaming.live_sales import (
    BestSellersJob,
    NetSalesJob,
    ProvinceSalesJob,
)
from tillstream.streaming.order_chain import OrderPipeline
from tillstream.streaming.order_repair import repair_wide_table
from tillstream.streaming.order_wide import (
    OrderIntakeJob,
    OrderWideJob,
    unmatched_table,
    read_buffered_headers,
    write_unmatched_records,
)
from tillstream.streaming.unpaid_orders import UnpaidOrdersJob


def change(hours: float, source_table: str, change_type: str, **row) -> tuple:
    return after(hours=hours), build_cdc_envelope(source_table, change_type, row)


def created(seconds: int = 0, **fields) -> dict:
    return {"create_time": str(after(seconds=seconds)), **fields}


@pytest.fixture
def store(tmp_path):
    return DimensionStore(f"{tmp_path}/dimensions", buckets=2, apply_deletes=True)


def apply_user_changes(spark, store, *batch):
    store.apply(
        "user_info", changes.get_table_changes(records(spark, *batch), "user_info")
    )


def test_deleted_user_is_purged_and_not_restored_by_replay(spark, store):
    insert = change(0, "user_info", "INSERT", id="7", gender="F", birthday="1990-01-01")
    apply_user_changes(spark, store, insert)
    apply_user_changes(
        spark, store, change(1, "user_info", "DELETE", id="7", gender="F")
    )
    apply_user_changes(spark, store, insert)
    assert store.users(spark).isEmpty()
    store.fold(spark, "user_info")
    assert [
        pq.read_table(file)["fields"].to_pylist()
        for file in list_data_files(store.root)
    ] == [[[]]]
    apply_user_changes(
        spark, store, change(2, "user_info", "UPDATE", id="7", gender="M")
    )
    assert values(store.users(spark)) == [(7, None, "M")]


def test_router_routes_configured_tables_and_deduplicates_redeliveries(
    spark, tmp_path, store
):
    publisher = FolderPublisher(f"{tmp_path}/topics")
    job = ChangeRouterJob(
        store,
        publisher,
        f"{tmp_path}/rejects",
        dimension_tables=["sku"],
        fact_tables=["refund"],
    )
    batch = [
        change(0, "sku", "UPDATE", id=1, colour="red"),
        (
            after(),
            build_cdc_envelope(
                "refund", "INSERT", {"id": 5, "note": "", "gone": None}, {}, {"id": ""}
            ),
        ),
        change(0, "order_info", "INSERT", id=9),
    ]
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    feeder.send(batch)
    feeder.send(batch)
    assert values(
        explode_dimension_fields(store.table("sku").read(spark)), "field_value"
    ) == [("1",), ("red",)]
    assert values(publisher.read(spark), "topic", "msg_key", "payload") == [
        ("DWD_REFUND_I", "5", '{"id":"5","note":""}')
    ]
    rejects_df = change_quarantine(job.rejects).read(spark)
    assert values(rejects_df, "reason", "rejected_positions", "payload") == [
        ("no_key", [1, 2], json.dumps(batch[1][1]))
    ]


def test_publish_failure_fails_batch_without_committing_offsets(spark, tmp_path, store):
    class FailingPublisher:
        def publish(self, messages):
            raise OSError("made-up outage")

    feeder = MicroBatchFeeder(
        spark,
        ChangeRouterJob(store, FailingPublisher(), f"{tmp_path}/rejects"),
        tmp_path,
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        feeder.send([change(0, "order_info", "INSERT", id=9)])
    assert not (tmp_path / "checkpoint/commits/0").exists()


def test_pipeline_rerun_writes_no_files(spark, tmp_path):
    snapshot_tables = {
        "user_info": table(
            spark,
            "id long, birthday date, gender string",
            [(7, datetime.date(2000, 1, 1), "F")],
        )
    }
    records(
        spark,
        change(0, "order_info", "INSERT", **created(id=1, user_id=7)),
        change(1, "order_detail", "INSERT", **created(id=10, order_id=1)),
        change(2, "user_info", "UPDATE", id=7, gender="M", birthday=""),
    ).write.parquet(f"{tmp_path}/changes")
    pipeline = OrderPipeline(f"{tmp_path}/chain", buckets=2)
    pipeline.run(snapshot_tables, subscribe_folder(spark, f"{tmp_path}/changes"))
    files_before = list_data_files(pipeline.root)
    pipeline.run(snapshot_tables, subscribe_folder(spark, f"{tmp_path}/changes"))
    assert values(
        pipeline.wide.read(spark), "detail_id", "user_age", "user_gender"
    ) == [(10, 24, "M")]
    assert list_data_files(pipeline.root) == files_before


def test_headers_and_lines_join_across_batches_with_current_dimensions(
    spark, tmp_path, store
):
    ingest_job = OrderIntakeJob(f"{tmp_path}/waiting", f"{tmp_path}/rejects")
    job = OrderWideJob(ingest_job, store, f"{tmp_path}/wide")
    feeder = MicroBatchFeeder(spark, job, tmp_path, topics=2)
    apply_user_changes(spark, store, change(0, "user_info", "INSERT", id=7, gender="F"))
    lines = [
        created(600, id=10, order_id=1),
        created(601, id=11, order_id=1),
        created(-600, id=20, order_id=2),
    ]
    headers = [{"id": "x"}, created(id=1, user_id=7)]
    feeder.send(
        [(after(), row) for row in headers],
        [(after(), row) for row in [{"id": 5}, *lines]],
    )
    apply_user_changes(spark, store, change(1, "user_info", "UPDATE", id=7, gender="M"))
    feeder.crash(
        [(after(days=30), created(id=2, user_id=7))],
        [(after(days=30), created(id=12, order_id=1))],
    )
    feeder.resume()
    assert values(job.read(spark), "detail_id", "user_gender") == [
        (10, "F"),
        (12, "M"),
        (20, "M"),
    ]
    assert values(ingest_job.quarantine.read(spark), "side", "reason") == [
        ("header", "bad_id"),
        ("line", "bad_order_id"),
    ]
    unmatched_df = write_unmatched_records(
        spark, ingest_job.waiting, f"{tmp_path}/lost"
    )
    assert values(unmatched_df, "id", "gap_seconds", "payload") == [
        (11, 601, json.dumps(lines[1]))
    ]


def test_join_reads_only_records_buffered_by_earlier_batches(spark, tmp_path, store):
    rows_read = spark.sparkContext.accumulator(0)

    class RowCountingTable(RewritableTable):
        def read(self, session, partitions=None):
            return with_row_counter(super().read(session, partitions), rows_read)

    class RowCountingIngestJob(OrderIntakeJob):
        @property
        def table(self):
            return RowCountingTable(**vars(super().table))

    job = OrderWideJob(
        RowCountingIngestJob(f"{tmp_path}/waiting", f"{tmp_path}/rejects"),
        store,
        f"{tmp_path}/wide",
    )
    line = created(id=10, order_id=1)
    batches = [
        ([], []),
        ([None], [created(id=20, order_id=2), created(id=30, order_id=None)]),
        ([created(id=1), created(id=2)], [line, line, {**line, "sku_id": 5}]),
    ]
    for batch_id, rows_per_topic in enumerate(batches):
        input_dfs = (
            records(spark, *((after(hours=batch_id), row) for row in rows))
            for rows in rows_per_topic
        )
        job.process(job.prepare(*input_dfs), batch_id)
    assert values(job.read(spark), "detail_id", "order_id", "sku_id") == [
        (10, 1, 5),
        (20, 2, 0),
    ]
    assert rows_read.value == 1


def test_repair_adds_lines_once_and_retains_lines_without_header(
    spark, tmp_path, store
):
    def ingest(headers: list, lines: list) -> None:
        input_dfs = (
            records(spark, *((after(), row) for row in rows))
            for rows in (headers, lines)
        )
        ingest_job.process(ingest_job.prepare(*input_dfs), 0)

    def repair() -> list[int]:
        return list(
            repair_wide_table(
                wide_sink,
                unmatched_sink,
                read_buffered_headers(spark, ingest_job.waiting),
                store,
            ).values()
        )

    ingest_job = OrderIntakeJob(f"{tmp_path}/waiting", f"{tmp_path}/rejects")
    wide_sink = wide_table(f"{tmp_path}/wide")
    unmatched_sink = unmatched_table(f"{tmp_path}/lost")
    ingest(
        [created(id=1)], [created(601, id=10, order_id=1), created(id=20, order_id=2)]
    )
    write_unmatched_records(spark, ingest_job.waiting, unmatched_sink.path)
    assert repair() == [1, 1]
    files_before = list_data_files(wide_sink.path)
    write_unmatched_records(spark, ingest_job.waiting, unmatched_sink.path)
    ingest([created(86400, id=2)], [])
    assert repair() == [1, 0] and list_data_files(wide_sink.path) > files_before
    expected = [(10, "2024-03-01", True), (20, "2024-03-02", True)]
    assert (
        values(wide_sink.read(spark), "detail_id", "create_date", "repaired")
        == expected
    )


def test_redelivered_line_keeps_user_attributes_and_old_partitions_are_pruned(
    spark, tmp_path, store
):
    job = OrderWideJob(
        OrderIntakeJob(f"{tmp_path}/waiting", f"{tmp_path}/rejects"),
        store,
        f"{tmp_path}/wide",
    )
    feeder = MicroBatchFeeder(spark, job, tmp_path, topics=2)
    line = (after(), created(id=10, order_id=1))
    apply_user_changes(spark, store, change(0, "user_info", "INSERT", id=7, gender="F"))
    feeder.send([(after(), created(id=1, user_id=7))], [line])
    apply_user_changes(spark, store, change(1, "user_info", "UPDATE", id=7, gender="M"))
    feeder.send([], [line])
    assert values(job.read(spark), "user_gender") == [("F",)] and not list_data_files(
        tmp_path / "wide/_pending"
    )
    plant_corrupt_files(
        tmp_path / "wide/create_date=2024-03-01",
        tmp_path / "waiting/created_on=2024-03-01",
    )
    feeder.send(
        [(after(days=1), created(86400, id=2))],
        [(after(days=1), created(86400, id=9, order_id=2))],
    )
    assert values(wide_table(job.output).read(spark, ["2024-03-02"]), "detail_id") == [
        (9,)
    ]


def test_wide_job_tolerates_concurrent_dimension_rewrite(spark, tmp_path, store):
    concurrent_changes = [change(1, "user_info", "UPDATE", id=7, gender="M")]

    class ConcurrentlyModifiedStore(DimensionStore):
        def users(self, session, ids=None):
            users_df = super().users(session, ids)
            if concurrent_changes:
                apply_user_changes(spark, store, concurrent_changes.pop())
                store.fold(spark, "user_info")
            return users_df

    apply_user_changes(spark, store, change(0, "user_info", "INSERT", id=7, gender="F"))
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ingest_job = OrderIntakeJob(f"{tmp_path}/waiting", f"{tmp_path}/rejects")
    job = OrderWideJob(
        ingest_job, ConcurrentlyModifiedStore(store.root), f"{tmp_path}/wide"
    )
    feeder = MicroBatchFeeder(no_broadcast_session, job, tmp_path, topics=2)
    feeder.send(
        [(after(), created(id=1, user_id=7))], [(after(), created(id=10, order_id=1))]
    )
    assert values(job.read(spark), "detail_id", "user_gender") == [(10, "M")]


def test_repeated_backfill_replaces_rows_without_duplicates(spark, tmp_path, odd_dir):
    wide_sink = wide_table(str(tmp_path))
    lines_df = Snapshot(odd_dir).wide_lines(spark)
    backfill(wide_sink, lines_df)
    corrected_df = lines_df.replace("PAID", "DONE", subset="order_status")
    backfill(wide_sink, corrected_df)
    assert_same_rows(
        wide_sink.read(spark).select(*lines_df.columns).collect(),
        corrected_df.collect(),
    )


def test_header_enrichment_uses_only_changes_that_arrived_strictly_earlier(
    spark, tmp_path, odd_dir
):
    job = HeaderEnrichmentJob(Snapshot(odd_dir), str(tmp_path))
    feeder = MicroBatchFeeder(spark, job, tmp_path, topics=2)
    feeder.send([], [change(1, "base_province", "UPDATE", id=1, name="Renamed")])
    feeder.crash(
        [(after(hours=hour), {"id": hour, "province_id": 1}) for hour in (0, 1, 2)], []
    )
    feeder.resume()
    assert values(job.read(spark), "order_id", "province_name") == [
        (0, "North"),
        (1, "North"),
        (2, "Renamed"),
    ]
    feeder.send([], [change(0.5, "base_province", "UPDATE", id=1, name="Lagging")])
    assert values(job.read(spark), "order_id", "province_name") == [
        (0, "North"),
        (1, "Lagging"),
        (2, "Renamed"),
    ]
    plant_corrupt_files(tmp_path / "headers/arrival_date=2024-03-01")
    feeder.send(
        [(after(days=2), {"id": 3, "province_id": 1})],
        [change(47, "user_info", "INSERT", id=1, gender="F")],
    )


def test_live_sales_count_updated_order_once_after_crash(spark, tmp_path, odd_dir):
    def build_order(hours: int, seconds: int, record_id: int, amount: int) -> tuple:
        amounts = dict.fromkeys(("total_amount", "split_total_amount"), amount)
        return after(hours=hours), created(
            seconds, id=record_id, province_id=1, sku_id=5, **amounts
        )

    jobs = {
        "orders/create_date": ProvinceSalesJob(
            Snapshot(odd_dir), f"{tmp_path}/provinces"
        ),
        "lines/line_date": BestSellersJob(f"{tmp_path}/products"),
    }
    for partition_prefix, job in jobs.items():
        feeder = MicroBatchFeeder(spark, job, Path(job.output))
        date_column = partition_prefix.partition("/")[2]
        feeder.send(
            [
                build_order(0, -86400, 1, 1),
                build_order(0, 0, 2, 10),
                build_order(0, 0, 3, 20),
            ]
        )
        feeder.crash([build_order(1, 86400, 2, 15)])
        plant_corrupt_files(f"{job.output}/{partition_prefix}=2024-02-29")
        feeder.resume()
        assert values(job.read(spark), date_column, "amount") == [
            ("2024-02-29", 1),
            ("2024-03-01", 20),
            ("2024-03-02", 15),
        ]


def test_unpaid_alert_fires_after_expiry_and_is_retracted_by_late_arriving_on_time_payment(
    spark, tmp_path
):
    job = UnpaidOrdersJob(str(tmp_path))
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    deadline = str(after(hours=1))
    feeder.send(
        [
            change(0, "order_info", "INSERT", id=1, expire_time=deadline),
            change(1, "basket", "INSERT", id=1),
        ]
    )
    assert job.read(spark).isEmpty()
    feeder.crash([change(30, "basket", "INSERT", id=2)])
    feeder.resume()
    assert values(job.read(spark), "order_id", "expire_time") == [(1, deadline)]
    feeder.send(
        [
            change(
                60,
                "order_info",
                "UPDATE",
                id=1,
                order_status="PAID",
                operate_time=deadline,
            )
        ]
    )
    assert job.read(spark).isEmpty()


def test_net_sales_reflect_order_date_change_and_delete(spark, tmp_path):
    job = NetSalesJob(str(tmp_path))
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    insert = change(0, "order_info", "INSERT", **created(id=1, total_amount="10"))
    feeder.send([insert])
    feeder.crash(
        [
            change(
                1,
                "order_info",
                "UPDATE",
                **created(86400, id=1, total_amount=12, order_status="REFUNDED"),
            )
        ]
    )
    feeder.resume()
    assert values(job.read(spark)) == [("2024-03-02", 1, Decimal(12), 1, Decimal(0))]
    feeder.send([change(2, "order_info", "DELETE", id=1)])
    feeder.send([insert])
    assert job.read(spark).isEmpty()


def test_totals_are_recomputed_after_interrupted_merge(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    job = NetSalesJob(str(tmp_path))
    batches = [
        records(
            spark,
            change(n, "order_info", "INSERT", **created(id=n, total_amount=10**n)),
        )
        for n in range(3)
    ]
    job.process(batches[0], 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(CrossPartitionUpsertTable, "_apply", simulate_crash)
        job.process(batches[1], 1)
    for batch_id in (1, 2):
        job.process(batches[batch_id], batch_id)
    assert values(job.read(spark), "order_count", "gross_amount") == [(3, 111)]


def test_joined_lines_are_deleted_and_restored_with_their_header(spark, tmp_path):
    joined_orders = JoinedOrders(str(tmp_path))
    steps = [
        (change(0, "order_detail", "INSERT", id=10, order_id=1), []),
        (change(1, "order_info", "INSERT", **created(id=1)), [(10, "2024-03-01")]),
        (change(2, "order_info", "DELETE", id=1), []),
        (change(3, "order_info", "UPDATE", id=1), [(10, None)]),
    ]
    for cdc_event, expected in steps:
        joined_orders.apply(records(spark, cdc_event))
        assert values(joined_orders.read(spark), "detail_id", "create_date") == expected


def test_joined_orders_handle_partition_moves_duplicates_null_keys_and_empty_input(
    spark, tmp_path
):
    joined_orders = JoinedOrders(str(tmp_path))
    partition_move = change(2, "order_info", "UPDATE", id=1, create_time=None)
    lines = [
        {"id": 10, "order_id": 1},
        {"id": 11, "order_id": 1},
        {"id": 12, "order_id": None},
        {"id": None},
    ]
    batches = [
        [
            change(0, "order_info", "INSERT", **created(id=1)),
            (after(), build_cdc_envelope("order_detail", "INSERT", *lines)),
        ],
        [
            change(1, "order_info", "UPDATE", **created(id=1, order_status="PAID")),
            (after(hours=1), None),
        ],
        [
            partition_move,
            partition_move,
            change(2, "order_detail", "UPDATE", id=11, order_id=None),
        ],
        [],
    ]
    for batch in batches:
        joined_orders.apply(records(spark, *batch))
    assert values(
        joined_orders.read(spark), "detail_id", "order_status", "create_date"
    ) == [(10, None, None)]


def test_order_history_round_trips_through_envelopes(spark, odd_dir):
    envelopes = order_history_envelopes(spark, odd_dir).collect()
    for table_name in changes.FACT_TABLES:
        restored_rows = []
        for row in (row for row in envelopes if row.source_table == table_name):
            payload = json.loads(row.payload)
            data = payload.pop("data")
            assert payload == {
                "database": "shop",
                "table": table_name,
                "type": "INSERT",
                "pkNames": ["id"],
            }
            assert (row.first_id, row.row_count) == (
                min(int(fields["id"]) for fields in data),
                len(data),
            )
            restored_rows += data
        expected = [
            {
                column: str(
                    value.replace(microsecond=0)
                    if isinstance(value, datetime.datetime)
                    else value
                )
                for column, value in zip(TABLE_SCHEMAS[table_name], row)
                if value is not None
            }
            for row in fetch_sql_rows(odd_dir, f"FROM {table_name} ORDER BY id")
        ]
        assert sorted(restored_rows, key=lambda fields: int(fields["id"])) == expected


def test_table_snapshots_can_be_published_sequentially(spark, tmp_path):
    publisher = FolderPublisher(str(tmp_path))
    for table_name in ("first", "second", "first"):
        publish_snapshot({table_name: spark.range(3)}, publisher)
    assert values(publisher.read(spark), "msg_key") == [("first",), ("second",)]


def test_same_envelopes_can_be_published_to_multiple_topics(spark, tmp_path):
    publisher = FolderPublisher(str(tmp_path))
    messages_df = changes.build_envelope_messages(
        changes.build_snapshot_envelopes(spark.range(3), "t", "shop"),
        "a",
        "2024-03-01",
        1,
    )
    for topic_name in "ab":
        publisher.publish(messages_df.replace("a", topic_name, "topic"))
    assert values(publisher.read(spark), "topic") == [("a",), ("b",)]


def test_later_snapshot_overwrites_every_row(spark, tmp_path):
    pipeline = OrderPipeline(str(tmp_path), buckets=2)
    for gender in "FMF":
        pipeline.bootstrap(
            spark,
            {"user_info": spark.range(4000).selectExpr("id", f"'{gender}' AS gender")},
        )
        assert values(pipeline.dimensions.users(spark).groupBy("gender").count()) == [
            (gender, 4000)
        ]


def test_envelopes_respect_max_bytes_except_for_single_oversized_row(spark):
    notes_df = spark.range(300).selectExpr(
        "id", "repeat('é', if(id = 7, 9000, id * 3)) AS note"
    )
    envelopes = changes.build_snapshot_envelopes(
        notes_df, "notes", "shop", max_bytes=10_000
    ).collect()
    assert [
        (row.first_id, row.row_count)
        for row in envelopes
        if len(row.payload.encode()) > 10_000
    ] == [(7, 1)]
    assert sum(row.row_count for row in envelopes) == 300 and len(envelopes) < 70


def test_group_exceeding_max_rows_is_split_across_envelopes(spark):
    envelopes = changes.build_snapshot_envelopes(
        spark.range(500), "numbers", "shop", max_rows=4
    ).collect()
    assert (
        max(row.row_count for row in envelopes) == 4
        and sum(row.row_count for row in envelopes) == 500
    )
    assert len({row.envelope_no for row in envelopes}) == len(envelopes)
