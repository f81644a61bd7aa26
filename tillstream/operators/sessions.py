"""Sessionization: split a device's views into sessions using an inactivity timeout.

An *interval* is a ``SESSION_SCHEMA`` row that may represent a partial session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_SCHEMA = {
    "start_ts": "bigint",
    "end_ts": "bigint",
    "view_count": "bigint",
    "reached_payment": "boolean",
}


def _named(*columns: Column) -> list[Column]:
    return [
        column.alias(name) for name, column in zip(SESSION_SCHEMA, columns, strict=True)
    ]


def sessionize(views: DataFrame, idle_ms: int, *keys: str) -> DataFrame:
    """Group each key's deduplicated views (``ts``, ``pays``) into sessions.

    Views in the same ``idle_ms`` time bucket always belong to the same session. Pre-aggregating them limits the
    window input to a few dozen rows per key per day, even for skewed keys.
    """
    buckets = views.groupBy(*keys, F.expr(f"ts div {idle_ms}"))
    return merge_intervals(
        buckets.agg(*_named(F.min("ts"), F.max("ts"), F.count("*"), F.max("pays"))),
        idle_ms,
        *keys,
    )


def merge_intervals(intervals: DataFrame, idle_ms: int, *keys: str) -> DataFrame:
    """Merge each key's disjoint intervals where the gap between them is at most ``idle_ms``."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    return (
        intervals.withColumn(
            "is_apart", F.col("start_ts") - F.lag("end_ts").over(window) > idle_ms
        )
        .withColumn("session_no", F.count_if("is_apart").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            *_named(
                F.min("start_ts"),
                F.max("end_ts"),
                F.sum("view_count"),
                F.max("reached_payment"),
            )
        )
        .drop("session_no")
    )
