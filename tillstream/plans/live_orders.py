"""Plans that replay the order feeds and the CDC topic through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.metrics import report_metrics
from tillstream.operators.changes import DIMENSION_TABLES
from tillstream.operators.orders import WIDE_LINE_SCHEMA
from tillstream.plans.orders import PAIR_COLUMNS
from tillstream.runtime import make_unique_path
from tillstream.sinks.buckets import estimate_bucket_count
from tillstream.sinks.orders import wide_table
from tillstream.sources.replay import (
    split_by_arrival_time,
    compute_slice_boundaries,
    replayed,
)
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_raw_tables, read_table, table_path
from tillstream.streaming.drills import crash_before_offset_commit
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


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("order_info_feed", "order_detail_feed")
    ]


def _create_intake_job(output_dir: str) -> OrderIntakeJob:
    return OrderIntakeJob(f"{output_dir}/waiting", f"{output_dir}/rejects")


def wide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order table by joining the header and line feeds within a 600-second window."""
    output_dir = make_unique_path(spark, "order-wide")
    job = OrderWideJob(
        _create_intake_job(output_dir), Snapshot(data_dir), f"{output_dir}/wide"
    )
    job.run_over(_read_feeds(spark, data_dir), f"{output_dir}/checkpoint")
    return job.read(spark)


def pairs_after_restart(
    spark: SparkSession, data_dir: str, stopped_at: str = "2024-03-07 20:00:00"
) -> DataFrame:
    """Return the wide table's header-line pairs after a crash and restart.

    The job crashes at ``stopped_at``, before committing the offsets of its last batch.
    """
    output_dir = make_unique_path(spark, "order-wide")
    job = OrderWideJob(
        _create_intake_job(output_dir), Snapshot(data_dir), f"{output_dir}/wide"
    )
    checkpoint = f"{output_dir}/checkpoint"
    feeds = _read_feeds(spark, data_dir)
    earlier_boundaries = compute_slice_boundaries(
        [split_by_arrival_time(feed, [stopped_at])[0] for feed in feeds], slices=2
    )
    with replayed(feeds, [*earlier_boundaries, stopped_at]) as replay:
        for slice_index in replay:
            if slice_index == len(earlier_boundaries):
                crash_before_offset_commit(job, replay.streams, checkpoint)
            else:
                job.catch_up(replay.streams, checkpoint)
    job.settle(spark)
    return job.read(spark).select(*PAIR_COLUMNS)


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers and lines with no match within 600 seconds, and store their payloads for repair."""
    output_dir = make_unique_path(spark, "lost-orders")
    ingest_job = _create_intake_job(output_dir)
    ingest_job.run_over(_read_feeds(spark, data_dir), f"{output_dir}/checkpoint")
    unmatched_df = write_unmatched_records(
        spark, ingest_job.waiting, f"{output_dir}/lost"
    )
    return unmatched_df.select("side", "id", "reason", "gap_seconds").distinct()


def repaired_wide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order table and backfill lines that missed the join window, flagged as ``repaired``."""
    pipeline = OrderPipeline(
        make_unique_path(spark, "order-repair"),
        estimate_bucket_count(spark, table_path(data_dir, "user_info")),
    )
    pipeline.bootstrap(spark, read_raw_tables(spark, data_dir, DIMENSION_TABLES))
    pipeline.wide.run_over(_read_feeds(spark, data_dir), pipeline.checkpoint_of("wide"))
    wide = wide_table(pipeline.wide.output)
    unmatched = unmatched_table(f"{pipeline.root}/lost")
    join_buffer = pipeline.wide.intake.waiting
    write_unmatched_records(spark, join_buffer, unmatched.path)
    report_metrics(
        spark,
        pipeline.root,
        repair_wide_table(
            wide,
            unmatched,
            read_buffered_headers(spark, join_buffer),
            pipeline.dimensions,
        ),
    )
    return wide.read(spark).select(*WIDE_LINE_SCHEMA, "repaired")


def enriched_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order header with the user and province dimensions as of its arrival time."""
    output_dir = make_unique_path(spark, "enriched-headers")
    job = HeaderEnrichmentJob(Snapshot(data_dir), output_dir)
    topics = [
        read_table(spark, data_dir, name) for name in ("order_info_feed", "db_changes")
    ]
    job.run_over(topics, f"{output_dir}/checkpoint")
    return job.read(spark)


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order counts and sales per province from each order's latest header."""
    output_dir = make_unique_path(spark, "province-sales")
    job = ProvinceSalesJob(Snapshot(data_dir), output_dir)
    job.run_over(
        [read_table(spark, data_dir, "order_info_feed")], f"{output_dir}/checkpoint"
    )
    return job.read(spark)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day, using the latest message for each order line."""
    output_dir = make_unique_path(spark, "best-sellers")
    job = BestSellersJob(output_dir)
    job.run_over(
        [read_table(spark, data_dir, "order_detail_feed")], f"{output_dir}/checkpoint"
    )
    return job.read(spark)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new orders that were not paid by their payment deadline."""
    output_dir = make_unique_path(spark, "unpaid-orders")
    job = UnpaidOrdersJob(output_dir)
    job.run_over(
        [read_table(spark, data_dir, "db_changes")], f"{output_dir}/checkpoint"
    )
    return job.read(spark)


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross and net sales after all inserts, price changes, cancellations, refunds and deletes."""
    output_dir = make_unique_path(spark, "net-sales")
    job = NetSalesJob(output_dir)
    job.load_snapshot(Snapshot(data_dir).headers(spark))
    job.run_over(
        [read_table(spark, data_dir, "db_changes")], f"{output_dir}/checkpoint"
    )
    return job.read(spark)
