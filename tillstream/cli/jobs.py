"""Commands that run a streaming job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.cli.options import (
    DATA_HELP,
    KAFKA_SCHEME,
    TOPIC_HELP,
    TOPICS_HELP,
    add_command,
    add_time_zone_option,
    positive,
    create_publisher,
)
from tillstream.operators.changes import DIMENSION_TABLES, FACT_TABLES
from tillstream.operators.offsets import (
    get_end_offsets,
    coalesce_offsets,
    get_group_offsets,
)
from tillstream.operators.pairing import MAX_GAP_SECONDS
from tillstream.schemas import SAVED_OFFSETS_SCHEMA, to_ddl
from tillstream.sinks.buckets import DEFAULT_BUCKETS
from tillstream.sinks.dimensions import Dimensions, DimensionStore
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.topics import (
    parse_kafka_end_offsets,
    build_kafka_options,
    fetch_kafka_partitions,
    read_folder,
    subscribe_folder,
    subscribe_kafka,
)
from tillstream.streaming.active_devices import ActiveDeviceJob, HourlyDevicesJob
from tillstream.streaming.change_router import ChangeRouterJob
from tillstream.streaming.enrichment import HeaderEnrichmentJob
from tillstream.streaming.first_arrivals import FirstArrivalJob
from tillstream.streaming.ingest import RecorderJob, print_preview
from tillstream.streaming.job import (
    LIVE_TRIGGER_INTERVAL,
    StreamJob,
    poll_committed_offsets,
)
from tillstream.streaming.live_sales import (
    BestSellersJob,
    NetSalesJob,
    ProvinceSalesJob,
)
from tillstream.streaming.order_wide import OrderIntakeJob, OrderWideJob
from tillstream.streaming.positions import Consumer, GroupOffsets
from tillstream.streaming.unpaid_orders import UnpaidOrdersJob
from tillstream.streaming.windows import OnlineDevicesJob, SessionizationJob


def _group_offsets(options: Namespace) -> GroupOffsets:
    return GroupOffsets(
        options.offsets or f"{options.checkpoint}-offsets", options.group
    )


def _read_saved_offsets(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    if not options.take_over:
        return []
    table_path, group_id = options.take_over
    return [
        get_group_offsets(
            spark.read.schema(to_ddl(SAVED_OFFSETS_SCHEMA)).parquet(table_path),
            group_id,
        )
    ]


def _follow_folders(
    spark: SparkSession, options: Namespace, job: StreamJob, sources: Sequence[str]
) -> None:
    consumer = Consumer(job, _group_offsets(options), f"{options.checkpoint}-start")
    start_offsets = _read_saved_offsets(spark, options)
    if options.take_over or options.from_latest:
        start_offsets += [
            get_end_offsets(read_folder(spark, folder)) for folder in sources
        ]
    consumer.pin_start(spark, *start_offsets)
    streams = [
        subscribe_folder(spark, folder, options.max_batch_bytes) for folder in sources
    ]
    _start(consumer, streams, options).awaitTermination()


def _follow_kafka(
    spark: SparkSession, options: Namespace, job: StreamJob, sources: Sequence[str]
) -> None:
    offset_store = _group_offsets(options)
    streams = []
    saved_offsets = coalesce_offsets(
        offset_store.read(spark), *_read_saved_offsets(spark, options)
    ).collect()
    for source in sources:
        servers, _, topic = source.removeprefix(KAFKA_SCHEME).partition("/")
        offsets = {
            row.partition_no: row.next_offset
            for row in saved_offsets
            if row.topic == topic
        }
        partitions = fetch_kafka_partitions(spark, servers, topic) if offsets else ()
        kafka_options = build_kafka_options(
            servers, topic, offsets, partitions, options.max_batch_records
        )
        streams.append(subscribe_kafka(spark, kafka_options))
    for end_offsets in poll_committed_offsets(_start(job, streams, options)):
        offset_store.advance_to(spark, parse_kafka_end_offsets(end_offsets))


def _start(
    job: StreamJob, streams: Sequence[DataFrame], options: Namespace
) -> StreamingQuery:
    trigger_interval = None if options.once else options.every
    return job.start(
        streams,
        options.checkpoint,
        trigger_interval,
        print_preview if options.preview else None,
    )


def _run_job(
    spark: SparkSession, options: Namespace, job: StreamJob, *sources: str
) -> None:
    is_kafka_flags = {source.startswith(KAFKA_SCHEME) for source in sources}
    if len(is_kafka_flags) > 1:
        raise SystemExit("a job's topics must be all folders or all Kafka topics")
    run_stream = _follow_kafka if any(is_kafka_flags) else _follow_folders
    run_stream(spark, options, job, sources)
    job.settle(spark)


def _get_dimensions(options: Namespace) -> Dimensions:
    return (
        DimensionStore(options.dimensions)
        if options.dimensions
        else Snapshot(options.data)
    )


def active_devices(spark: SparkSession, options: Namespace) -> None:
    """Store the first visit per device and day."""
    _run_job(
        spark,
        options,
        ActiveDeviceJob(options.output, options.rejects, options.time_zone),
        options.log,
    )


def hourly_devices(spark: SparkSession, options: Namespace) -> None:
    """Count active and new devices by hour of first visit."""
    _run_job(
        spark, options, HourlyDevicesJob(options.output, options.time_zone), options.log
    )


def first_arrivals(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate entry events by device and day, emitting the first to arrive."""
    _run_job(
        spark,
        options,
        FirstArrivalJob(options.output, time_zone=options.time_zone),
        options.log,
    )


def online_devices(spark: SparkSession, options: Namespace) -> None:
    """Count online devices in sliding windows."""
    _run_job(spark, options, OnlineDevicesJob(options.output), options.log)


def sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionize each device's page views."""
    _run_job(spark, options, SessionizationJob(options.output), options.log)


def record(spark: SparkSession, options: Namespace) -> None:
    """Archive every record from the given topics, partitioned by arrival date."""
    _run_job(spark, options, RecorderJob(options.output), *options.source)


def route_changes(spark: SparkSession, options: Namespace) -> None:
    """Route the CDC stream to dimension tables and fact topics."""
    store = DimensionStore(options.dimensions, options.buckets, options.apply_deletes)
    job = ChangeRouterJob(
        store,
        create_publisher(options.topics),
        options.rejects,
        options.dimension_tables,
        options.fact_tables,
    )
    _run_job(spark, options, job, options.changes)


def order_wide(spark: SparkSession, options: Namespace) -> None:
    """Join the order header and line streams into the wide order table."""
    ingest_job = OrderIntakeJob(options.waiting, options.rejects)
    job = OrderWideJob(
        ingest_job, _get_dimensions(options), options.output, options.max_gap_seconds
    )
    _run_job(spark, options, job, options.headers, options.lines)


def enrich_headers(spark: SparkSession, options: Namespace) -> None:
    """Append order headers enriched with their buyer and province as of arrival time."""
    _run_job(
        spark,
        options,
        HeaderEnrichmentJob(Snapshot(options.data), options.output),
        options.headers,
        options.changes,
    )


def province_sales(spark: SparkSession, options: Namespace) -> None:
    """Aggregate orders and sales by hour and province."""
    _run_job(
        spark,
        options,
        ProvinceSalesJob(_get_dimensions(options), options.output),
        options.headers,
    )


def best_sellers(spark: SparkSession, options: Namespace) -> None:
    """Track each day's ten best-selling products."""
    _run_job(spark, options, BestSellersJob(options.output), options.lines)


def net_sales(spark: SparkSession, options: Namespace) -> None:
    """Aggregate daily sales net of cancellations, refunds and deletes."""
    job = NetSalesJob(options.output)
    if options.data:
        job.load_snapshot(Snapshot(options.data).headers(spark))
    _run_job(spark, options, job, options.changes)


def unpaid_orders(spark: SparkSession, options: Namespace) -> None:
    """Maintain alerts for unpaid orders past their payment deadline."""
    _run_job(spark, options, UnpaidOrdersJob(options.output), options.changes)


def _add_dimension_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--dimensions", help="the dimension store that route-changes keeps"
    )
    source_group.add_argument("--data", help=DATA_HELP)


def add_commands(subparsers) -> None:
    def add_job(run, **locations: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        parser = add_command(
            subparsers,
            name,
            run,
            **locations,
            checkpoint="where the job keeps its position",
        )
        parser.add_argument(
            "--every", default=LIVE_TRIGGER_INTERVAL, help="the batch interval"
        )
        parser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
        parser.add_argument(
            "--group",
            default=name,
            help="the consumer group, whose offsets a successor starts at",
        )
        parser.add_argument(
            "--offsets",
            help="the offset store, which groups can share; default: CHECKPOINT-offsets",
        )
        parser.add_argument(
            "--preview",
            action="store_true",
            help="print the first 1,000 records of each batch",
        )
        parser.add_argument(
            "--max-batch-bytes", type=positive, help="limits a batch from a folder"
        )
        parser.add_argument(
            "--max-batch-records", type=positive, help="limits a batch from Kafka"
        )
        start_group = parser.add_mutually_exclusive_group()
        start_group.add_argument(
            "--from-latest",
            action="store_true",
            help="skip a folder's backlog, as Kafka does",
        )
        start_group.add_argument(
            "--take-over",
            nargs=2,
            metavar=("TABLE", "GROUP"),
            help="begin at another group's offsets",
        )
        return parser

    output_help = "where the job keeps its tables"
    rejects_help = "where unusable records are kept"
    add_time_zone_option(
        add_job(
            active_devices, log=TOPIC_HELP, output=output_help, rejects=rejects_help
        )
    )
    add_time_zone_option(add_job(hourly_devices, log=TOPIC_HELP, output=output_help))
    add_time_zone_option(add_job(first_arrivals, log=TOPIC_HELP, output=output_help))
    add_job(online_devices, log=TOPIC_HELP, output=output_help)
    add_job(sessions, log=TOPIC_HELP, output=output_help)
    add_job(record, output=output_help).add_argument(
        "--source", nargs="+", required=True, help=TOPIC_HELP
    )

    router_parser = add_job(
        route_changes,
        changes=TOPIC_HELP,
        dimensions=output_help,
        topics=TOPICS_HELP,
        rejects=rejects_help,
    )
    router_parser.add_argument(
        "--dimension-tables", nargs="*", default=DIMENSION_TABLES
    )
    router_parser.add_argument("--fact-tables", nargs="*", default=FACT_TABLES)
    router_parser.add_argument(
        "--buckets",
        type=positive,
        default=DEFAULT_BUCKETS,
        help="of a new dimension table",
    )
    router_parser.add_argument(
        "--apply-deletes", action="store_true", help="erase deleted dimension rows"
    )

    buffer_help = "where records wait for their partners"
    wide_parser = add_job(
        order_wide,
        headers=TOPIC_HELP,
        lines=TOPIC_HELP,
        waiting=buffer_help,
        output=output_help,
        rejects=rejects_help,
    )
    wide_parser.add_argument(
        "--max-gap-seconds", type=positive, default=MAX_GAP_SECONDS
    )
    _add_dimension_options(wide_parser)

    add_job(
        enrich_headers,
        headers=TOPIC_HELP,
        changes=TOPIC_HELP,
        data=DATA_HELP,
        output=output_help,
    )
    _add_dimension_options(
        add_job(province_sales, headers=TOPIC_HELP, output=output_help)
    )
    add_job(best_sellers, lines=TOPIC_HELP, output=output_help)
    add_job(net_sales, changes=TOPIC_HELP, output=output_help).add_argument(
        "--data", help="load this snapshot first"
    )
    add_job(unpaid_orders, changes=TOPIC_HELP, output=output_help)
