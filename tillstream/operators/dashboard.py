"""Dashboard queries for daily active devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import validate_day, shift_day
from tillstream.functions.values import or_zero
from tillstream.operators.activity import count_devices_by_hour

# Dashboard metric ids and display names for active devices and new devices.
METRIC_NAMES = {"dau": "新增日活", "new_mid": "新增设备"}


def compute_headline_totals(activity: DataFrame, day: str) -> DataFrame:
    """Return two (id, name, value) rows: the counts of devices active on ``day`` and first seen on ``day``."""
    activity_date = F.to_date("dt")
    report_date = F.to_date(F.lit(validate_day(day)))
    totals = (
        activity.filter(F.col("dt") <= day)
        .groupBy("mid")
        .agg(
            F.min(activity_date).alias("first_day"),
            F.max(activity_date).alias("last_day"),
        )
        .agg(
            F.count_if(F.col("last_day") == report_date).alias("dau"),
            F.count_if(F.col("first_day") == report_date).alias("new_mid"),
        )
    )
    return _unpivot_metrics(totals)


def sum_hourly_totals(hourly_counts: DataFrame) -> DataFrame:
    """Sum a day's hourly device counts to match :func:`compute_headline_totals` without scanning the history."""
    sums = {"dau": F.sum("devices"), "new_mid": F.sum("new_devices")}
    return _unpivot_metrics(
        hourly_counts.agg(
            *(or_zero(total).alias(metric) for metric, total in sums.items())
        )
    )


def _unpivot_metrics(totals: DataFrame) -> DataFrame:
    metric_structs = [
        F.struct(
            F.lit(metric).alias("id"),
            F.lit(name).alias("name"),
            F.col(metric).alias("value"),
        )
        for metric, name in METRIC_NAMES.items()
    ]
    return totals.select(F.inline(F.array(*metric_structs)))


def get_comparison_days(day: str) -> list[str]:
    return [validate_day(day), shift_day(day, -1)]


def compare_with_previous_day(visits: DataFrame, metric: str, day: str) -> DataFrame:
    """Count devices by hour of first visit for ``day`` and the previous day. Empty hours are omitted."""
    if metric != "dau":
        raise ValueError(f"only the metric 'dau' is kept by hour, got {metric!r}")
    hourly_counts = count_devices_by_hour(
        visits.filter(F.col("dt").isin(get_comparison_days(day)))
    )
    return hourly_counts.select(
        F.when(F.col("dt") == day, "today").otherwise("yesterday").alias("day_label"),
        "*",
    )
