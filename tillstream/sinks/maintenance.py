"""Retention and compaction for streaming upsert tables. Run only while the writing job is stopped."""

from pyspark.sql import SparkSession

from tillstream.functions.times import shift_day
from tillstream.sinks.merging import UpsertTable

_EMPTY_STATS = {"rows": 0, "files": 0, "bytes": 0}


def maintain(
    spark: SparkSession,
    table: UpsertTable,
    as_of_date: str | None = None,
    retention_days: int | None = None,
) -> list[dict]:
    """Expire partitions dated more than ``retention_days`` before ``as_of_date``, and compact the rest.

    Compaction removes superseded rows and merges small files, skipping partitions that need neither. It is safe
    to interrupt and rerun. Returns each partition's stored row, file and byte counts before and after.
    """
    if (as_of_date is None) != (retention_days is None):
        raise ValueError("give both a day and a retention, or neither")
    table.recover(spark)
    before = table.inventory(spark)
    if as_of_date is not None:
        table.expire(spark, shift_day(as_of_date, -retention_days))
    table.fold(spark)
    table.compact(spark, max_files=1)
    after = table.inventory(spark)
    return [
        {
            table.partition: value,
            "before": _EMPTY_STATS | before[value],
            "after": _EMPTY_STATS | after.get(value, {}),
        }
        for value in sorted(before, key=str)
    ]
