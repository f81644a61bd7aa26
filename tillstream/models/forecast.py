"""Forecast active devices by hour of first visit."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import share
from tillstream.functions.times import day_text, format_hour, shift_day, time_literal
from tillstream.functions.values import or_zero
from tillstream.operators.activity import count_devices_by_hour, get_first_visit_hours

HORIZON_DAYS = 7


def hourly_forecast(
    entries_df: DataFrame, first_day: str, cutoff: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return hourly ``actual``, ``forecast`` and constant ``baseline`` values for ``horizon_days`` from ``cutoff``.

    The training period runs from ``first_day`` to ``cutoff`` (exclusive). The daily level is the median of past
    days of the same type (weekday or weekend), so promotional spikes do not inflate it. It is allocated to hours
    using the historical distribution of first visits. The baseline is the historical hourly mean.
    """
    last_day = shift_day(cutoff, horizon_days - 1)
    date_span = datetime.date.fromisoformat(last_day) - datetime.date.fromisoformat(
        first_day
    )
    hour_start = time_literal(first_day) + F.make_dt_interval(
        hours=F.col("id").cast("int")
    )
    time_spine_df = entries_df.sparkSession.range(24 * (date_span.days + 1)).select(
        day_text(hour_start).alias("dt"), format_hour(hour_start).alias("hr")
    )
    counts_df = count_devices_by_hour(
        get_first_visit_hours(
            entries_df.filter(F.col("dt").between(first_day, last_day))
        )
    )
    # From here on there is one row per calendar hour, so the windows stay small regardless of input volume.
    hourly_df = (
        time_spine_df.join(counts_df, ["dt", "hr"], "left")
        .withColumn("actual", or_zero("devices"))
        .withColumn("past", F.when(F.col("dt") < cutoff, F.col("actual")))
        .withColumn("baseline", F.avg("past").over(Window.partitionBy()))
        .withColumn("past_day", F.sum("past").over(Window.partitionBy("dt")))
    )
    daily_mean = 24 * F.col("baseline")
    daily_level = F.coalesce(
        F.median("past_day").over(Window.partitionBy(F.weekday("dt") >= 5)), daily_mean
    )
    hour_share = share(F.avg("past").over(Window.partitionBy("hr")), daily_mean)
    forecast_df = hourly_df.select(
        "dt", "hr", "actual", (daily_level * hour_share).alias("forecast"), "baseline"
    )
    return forecast_df.filter(F.col("dt") >= cutoff)


def forecast_errors(forecast_df: DataFrame) -> dict[str, float]:
    """Return the sum of absolute errors for the forecast and for the constant baseline."""
    error_exprs = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecast_df.agg(*error_exprs).first().asDict()
