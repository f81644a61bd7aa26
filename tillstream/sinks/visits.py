"""Device activity table definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import validate_day
from tillstream.operators.activity import VISIT_SCHEMA, first_visits
from tillstream.operators.app_log import COMMON_FIELDS, entries
from tillstream.operators.profiles import PROFILE_SCHEMA, merge_profiles
from tillstream.sinks.buckets import DEFAULT_BUCKETS, BucketedTable
from tillstream.sinks.merging import UpsertTable, MergeRule


def visit_table(path: str) -> UpsertTable:
    """Return the active device table, which stores each device's first visit per day, partitioned by ``dt``."""
    return UpsertTable(path, VISIT_SCHEMA, "dt", MergeRule(["dt", "mid"], first_visits))


def rebuild_day(
    table: UpsertTable, records: DataFrame, day: str, time_zone: str = "UTC"
) -> None:
    """Rebuild one date partition of the active device table from the log. Other partitions' files are untouched."""
    day_entries = entries(records, *COMMON_FIELDS, time_zone=time_zone).filter(
        F.col("dt") == validate_day(day)
    )
    table.recover(records.sparkSession)
    table.rewrite(first_visits(day_entries), [day])


def profile_table(path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Return the table that stores one activity profile per device."""
    return BucketedTable(path, PROFILE_SCHEMA, "mid", merge_profiles, buckets)
