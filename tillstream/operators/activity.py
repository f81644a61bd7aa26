"""Daily active devices and the figures derived from them.

A device is active on each day on which it has an entry. Functions that take ``activity`` need only ``dt``
and ``mid`` and ignore repeats, so they run on raw entries and on the stored first visits alike.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import percent, share
from tillstream.functions.times import day_key, day_text, previous_day
from tillstream.functions.values import default_if_empty, or_zero
from tillstream.operators.app_log import COMMON_FIELDS
from tillstream.operators.ranking import first_per_key
from tillstream.schemas import POSITION_TYPE

VISIT_COLUMNS = ("dt", "mid", *COMMON_FIELDS, "hr", "ts")
VISIT_SCHEMA = {
    **dict.fromkeys(VISIT_COLUMNS, "string"),
    "ts": "bigint",
    "position": POSITION_TYPE,
}

SEGMENT_COLUMNS = ("ar", "ch", "vc", "hr")
NO_SEGMENT = "(none)"


def first_visits(entries: DataFrame) -> DataFrame:
    """Each device's entry with the smallest ``ts`` of each day; ties go to the first arrival."""
    columns = [name for name in VISIT_SCHEMA if name in entries.columns]
    return first_per_key(entries.select(*columns), ["dt", "mid"], ["ts", "position"])


def get_first_visit_hours(entries: DataFrame) -> DataFrame:
    """Only ``dt``, ``mid`` and ``hr`` of the first visits, which a hash aggregate can find."""
    first_hour = F.min(F.col("hr").cast("int")).cast("string")
    return entries.groupBy("dt", "mid").agg(F.lpad(first_hour, 2, "0").alias("hr"))


def count_devices_by_hour(visits: DataFrame) -> DataFrame:
    """Devices by day and hour of first visit. A day's hours add up to its active devices."""
    return visits.groupBy("dt", "hr").agg(F.count("*").alias("devices"))


def _get_active_days(activity: DataFrame) -> DataFrame:
    """One row per device and day, so that a window over a device is bounded by the calendar."""
    return activity.select("mid", F.to_date("dt").alias("day")).distinct()


def _with_first_day(activity: DataFrame) -> DataFrame:
    return _get_active_days(activity).withColumn(
        "first_day", F.min("day").over(Window.partitionBy("mid"))
    )


def compute_daily_trend(activity: DataFrame) -> DataFrame:
    """Active, new and cumulative devices per day, with the change from the previous calendar day."""
    days = (
        _with_first_day(activity)
        .groupBy(day_text("day").alias("dt"))
        .agg(
            F.count("*").alias("dau"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_devices"),
        )
    )
    # One row per day is left, so a single window over all of them is small at any scale.
    calendar = Window.orderBy("dt")
    follows_on = F.lag("dt").over(calendar) == previous_day("dt")
    return days.select(
        "dt",
        day_key("dt").alias("day_key"),
        previous_day("dt").alias("previous_dt"),
        "dau",
        "new_devices",
        F.sum("new_devices").over(calendar).alias("total_devices"),
        or_zero(F.when(follows_on, F.lag("dau").over(calendar))).alias("previous_dau"),
    ).withColumn(
        "change_percent", percent(F.col("dau") - F.col("previous_dau"), "previous_dau")
    )


def count_devices_by_segment(visits: DataFrame) -> DataFrame:
    """Each day's devices by the area, channel, app version and hour of their first visit."""
    counts = (
        visits.unpivot("dt", list(SEGMENT_COLUMNS), "dimension", "segment")
        .groupBy(
            "dt", "dimension", default_if_empty("segment", NO_SEGMENT).alias("segment")
        )
        .agg(F.count("*").alias("devices"))
    )
    days = counts.groupBy("dt", "dimension").agg(F.sum("devices").alias("day_devices"))
    return counts.join(days, ["dt", "dimension"]).select(
        *counts.columns, share("devices", "day_devices").alias("day_share")
    )


def compute_retention_cohorts(activity: DataFrame) -> DataFrame:
    """How many of each day's new devices are active on each later day."""
    counts = (
        _with_first_day(activity)
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_since"))
        .agg(F.count("*").alias("retained"))
    )
    # The whole cohort is active on its first day, so no later day counts more.
    cohort_size = F.max("retained").over(Window.partitionBy("first_day"))
    return counts.select(
        day_text("first_day").alias("cohort_dt"),
        "days_since",
        cohort_size.alias("cohort_size"),
        "retained",
    ).withColumn("retention", share("retained", "cohort_size"))


def count_rolling_active_devices(activity: DataFrame) -> DataFrame:
    """Exact daily, seven-day and thirty-day active devices for each day with activity.

    On any day a device is represented by its latest active day so far. Active days are therefore counted
    by how long they stay the latest, and only those counts, not the devices, are spread over later days.
    """
    week, month = 7, 30
    next_day = F.lead("day").over(Window.partitionBy("mid").orderBy("day"))
    spells = (
        _get_active_days(activity)
        .select(
            "day",
            F.least(F.datediff(next_day, "day"), F.lit(month)).alias("stays_latest"),
        )
        .groupBy("day", "stays_latest")
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("stays_latest") - 1))
        )
    )
    periods = {"dau": 1, "active_7d": week, "active_30d": month}
    totals = (
        F.sum(F.when(F.col("days_ago") < days, F.col("devices"))).alias(name)
        for name, days in periods.items()
    )
    return (
        spells.groupBy(day_text(F.date_add("day", F.col("days_ago"))).alias("dt"))
        .agg(*totals)
        .filter(F.col("dau").isNotNull())
        .withColumn("stickiness", share("dau", "active_30d"))
    )


def audit_arrival_order(entries: DataFrame) -> DataFrame:
    """Per day, the devices that would be misplaced if arrival order or arrival day were trusted."""
    devices = entries.groupBy("dt", "mid").agg(
        F.min(F.struct("position", "ts", "hr")).alias("first_arrival"),
        F.min(F.struct("ts", "hr")).alias("earliest"),
    )
    arrival_day = day_text("first_arrival.position.arrived_at")
    return devices.groupBy("dt").agg(
        F.count("*").alias("devices"),
        F.count_if(F.col("first_arrival.ts") > F.col("earliest.ts")).alias(
            "not_earliest"
        ),
        F.count_if(F.col("first_arrival.hr") != F.col("earliest.hr")).alias(
            "wrong_hour"
        ),
        F.count_if(arrival_day > F.col("dt")).alias("late_day"),
        F.count_if(arrival_day < F.col("dt")).alias("early_day"),
    )
