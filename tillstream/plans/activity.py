"""Batch reports on the app log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import shift_day, time_literal
from tillstream.operators import activity, dashboard, identity, journeys, sketches
from tillstream.operators.app_log import COMMON_FIELDS, entries, events
from tillstream.operators.profiles import summarize_profiles, build_profiles
from tillstream.plans.defaults import SALE_DAY
from tillstream.runtime import make_unique_path
from tillstream.sinks.buckets import estimate_bucket_count
from tillstream.sinks.flat_log import FlatLogSink
from tillstream.sinks.tables import PartitionedTable
from tillstream.sinks.visits import profile_table, rebuild_day, visit_table
from tillstream.sources.replay import split_evenly
from tillstream.sources.tables import read_table, table_path


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log")


def flat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as typed rows partitioned by day, quarantine invalid records, and return both."""
    output_dir = make_unique_path(spark, "flat-log")
    sink = FlatLogSink(f"{output_dir}/events", f"{output_dir}/rejects")
    sink.add(_read_log(spark, data_dir))
    return sink.read(spark)


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first visit per device and day, computed in a single pass over the log."""
    return activity.first_visits(
        entries(_read_log(spark, data_dir), *COMMON_FIELDS)
    ).select(*activity.VISIT_COLUMNS)


def rebuilt_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Return the active device table as of the end of ``day``, with that day backfilled from the full log."""
    log_df = _read_log(spark, data_dir)
    on_time_df = log_df.filter(F.col("arrived_at") < time_literal(shift_day(day, 1)))
    table = visit_table(make_unique_path(spark, "active-devices"))
    table.merge(entries(on_time_df, *COMMON_FIELDS))
    rebuild_day(table, log_df, day)
    return table.read(spark).select(*activity.VISIT_COLUMNS)


def headline_totals(
    spark: SparkSession, data_dir: str, day: str = SALE_DAY
) -> DataFrame:
    """Count the active and new devices on ``day``."""
    return dashboard.compute_headline_totals(entries(_read_log(spark, data_dir)), day)


def today_vs_yesterday(
    spark: SparkSession, data_dir: str, metric: str = "dau", day: str = SALE_DAY
) -> DataFrame:
    """Count active devices by hour of first visit for ``day`` and the previous day."""
    entries_df = entries(_read_log(spark, data_dir)).filter(
        F.col("dt").isin(dashboard.get_comparison_days(day))
    )
    return dashboard.compare_with_previous_day(
        activity.get_first_visit_hours(entries_df), metric, day
    )


def devices_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices by day and hour of first visit."""
    return activity.count_devices_by_hour(
        activity.get_first_visit_hours(entries(_read_log(spark, data_dir)))
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active, new and cumulative device counts with the day-over-day change."""
    return activity.compute_daily_trend(entries(_read_log(spark, data_dir)))


def devices_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by the area, channel, app version and hour of their first visit."""
    return activity.count_devices_by_segment(
        activity.first_visits(entries(_read_log(spark, data_dir), "ar", "ch", "vc"))
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices."""
    return activity.compute_retention_cohorts(entries(_read_log(spark, data_dir)))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 30-day active device counts."""
    return activity.count_rolling_active_devices(entries(_read_log(spark, data_dir)))


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's active days, longest streak and first channel, merged from incremental batches."""
    table = profile_table(
        make_unique_path(spark, "profiles"),
        estimate_bucket_count(spark, table_path(data_dir, "app_log")),
    )
    for batch_df in split_evenly(_read_log(spark, data_dir)):
        table.merge_unique(build_profiles(entries(batch_df, "ch")))
    table.fold(spark)
    return summarize_profiles(table.read(spark))


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and out-of-order entries would distort daily results based on arrival order."""
    return activity.audit_arrival_order(entries(_read_log(spark, data_dir)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app entries and page-to-page transitions."""
    return journeys.compute_page_transitions(
        events(_read_log(spark, data_dir), "page_id")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step: entry, product, cart, checkout and payment."""
    return journeys.compute_purchase_funnel(
        events(_read_log(spark, data_dir), "page_id")
    )


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into connected components linked by shared user ids."""
    return identity.resolve_device_groups(events(_read_log(spark, data_dir), "uid"))


def estimated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and overall active devices from stored daily sketches."""
    table = PartitionedTable(
        make_unique_path(spark, "device-sketches"), sketches.DAILY_SKETCH_SCHEMA, "dt"
    )
    table.replace(
        sketches.build_daily_device_sketches(entries(_read_log(spark, data_dir)))
    )
    return sketches.estimate_devices_by_period(table.read(spark))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent devices, users and products in the log."""
    return sketches.find_heavy_hitters(
        events(_read_log(spark, data_dir), "uid", "item"), ["mid", "uid", "item"]
    )
