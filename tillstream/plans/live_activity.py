"""Plans that replay the app log through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import validate_day
from tillstream.models.metrics import report_metrics
from tillstream.operators.offsets import get_end_offsets, get_group_offsets
from tillstream.runtime import make_unique_path
from tillstream.sinks.buckets import estimate_bucket_count
from tillstream.sinks.maintenance import maintain
from tillstream.sinks.visits import visit_table
from tillstream.sources.replay import (
    split_by_arrival_time,
    compute_slice_boundaries,
    replayed,
)
from tillstream.sources.tables import read_table, table_path
from tillstream.streaming.active_devices import ActiveDeviceJob, HourlyDevicesJob
from tillstream.streaming.first_arrivals import FirstArrivalJob
from tillstream.streaming.positions import Consumer, GroupOffsets
from tillstream.streaming.windows import OnlineDevicesJob, SessionizationJob


def active_devices(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Build the active device table, which holds the first visit per device and day."""
    output_dir = make_unique_path(spark, "active-devices")
    job = ActiveDeviceJob(f"{output_dir}/visits", f"{output_dir}/rejects", time_zone)
    job.run_over([read_table(spark, data_dir, "app_log")], f"{output_dir}/checkpoint")
    return job.read(spark)


def resumed_active_devices(
    spark: SparkSession, data_dir: str, group_id: str = "dau_app_group"
) -> DataFrame:
    """Build the active device table, resuming from a consumer group's committed offsets."""
    output_dir = make_unique_path(spark, "resumed-devices")
    log_df = read_table(spark, data_dir, "app_log")
    job = ActiveDeviceJob(f"{output_dir}/visits", f"{output_dir}/rejects")
    consumer = Consumer(
        job, GroupOffsets(f"{output_dir}/offsets", group_id), f"{output_dir}/start"
    )
    committed_offsets = get_group_offsets(
        read_table(spark, data_dir, "saved_offsets"), group_id
    )
    consumer.pin_start(spark, committed_offsets, get_end_offsets(log_df))
    consumer.run_over([log_df], f"{output_dir}/checkpoint")
    return job.read(spark)


def maintained_active_devices(
    spark: SparkSession, data_dir: str, day: str = "2024-03-04", retention_days: int = 7
) -> DataFrame:
    """Build the active device table, pausing on ``day`` to expire old partitions and compact the rest."""
    output_dir = make_unique_path(spark, "maintained-devices")
    log_df = read_table(spark, data_dir, "app_log")
    job = ActiveDeviceJob(f"{output_dir}/visits", f"{output_dir}/rejects")
    earlier_boundaries = compute_slice_boundaries(
        split_by_arrival_time(log_df, [validate_day(day)])[:1], slices=2
    )
    with replayed([log_df], [*earlier_boundaries, day]) as replay:
        for slice_index in replay:
            job.catch_up(replay.streams, f"{output_dir}/checkpoint")
            if slice_index == len(earlier_boundaries):
                report_metrics(
                    spark,
                    output_dir,
                    {
                        "days": maintain(
                            spark, visit_table(job.output), day, retention_days
                        )
                    },
                )
    job.settle(spark)
    return job.read(spark)


def hourly_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new devices by hour of first visit, correcting the counts as late entries arrive."""
    output_dir = make_unique_path(spark, "hourly-devices")
    job = HourlyDevicesJob(
        output_dir,
        buckets=estimate_bucket_count(spark, table_path(data_dir, "app_log")),
    )
    job.run_over([read_table(spark, data_dir, "app_log")], f"{output_dir}/checkpoint")
    return job.read(spark)


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by device and day, keeping the first to arrive.

    A day's state expires 24 hours after its last entry arrives.
    """
    output_dir = make_unique_path(spark, "first-arrivals")
    job = FirstArrivalJob(output_dir)
    job.run_over([read_table(spark, data_dir, "app_log")], f"{output_dir}/checkpoint")
    return job.read(spark)


def online_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices and signed-in users in 10-minute windows that slide every 5 minutes."""
    output_dir = make_unique_path(spark, "online-devices")
    job = OnlineDevicesJob(output_dir)
    job.run_over([read_table(spark, data_dir, "app_log")], f"{output_dir}/checkpoint")
    report_metrics(
        spark, output_dir, {"untimely_events": job.untimely_events(spark).count()}
    )
    return job.read(spark)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's page views with a 30-minute inactivity timeout."""
    output_dir = make_unique_path(spark, "sessions")
    job = SessionizationJob(output_dir)
    job.run_over([read_table(spark, data_dir, "app_log")], f"{output_dir}/checkpoint")
    return job.read(spark)
