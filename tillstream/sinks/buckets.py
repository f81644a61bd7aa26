"""Hash-bucketed tables for keyed data with no natural date partition, such as dimensions."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillstream import folders
from tillstream.functions.keys import hash_bucket
from tillstream.schemas import Schema
from tillstream.sinks.merging import PENDING_ROWS, UpsertTable, MergeRule
from tillstream.sinks.tables import Transform, collect_partition_values

_BUCKET_PREFIX = "bucket_of_"
_BYTES_PER_BUCKET = 256 * 1024**2
_MAX_BUCKETS = 4096
DEFAULT_BUCKETS = 64


def estimate_bucket_count(spark: SparkSession, source_path: str) -> int:
    """Estimate a table's bucket count from the size of the files at ``source_path``."""
    _, size_bytes = folders.get_disk_usage(spark, source_path)
    return max(2, min(_MAX_BUCKETS, math.ceil(size_bytes / _BYTES_PER_BUCKET)))


class BucketedTable:
    """An upsert table partitioned by the hash bucket of its key.

    ``buckets`` applies only to a new table. The count is encoded in the partition column's name, so an existing
    table keeps its original bucket count.
    """

    def __init__(
        self,
        path: str,
        schema: Schema,
        key: str,
        merge_fn: Transform,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.path = path
        self._schema = schema
        self._key = key
        self._combine = merge_fn
        self._buckets = buckets

    def read(self, spark: SparkSession) -> DataFrame:
        return self.by_bucket(spark).read(spark).select(*self._schema)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the rows for ``keys``, scanning only their buckets."""
        table, add_bucket = self._open(keys.sparkSession)
        df = table.read(
            keys.sparkSession,
            collect_partition_values(add_bucket(keys), table.partition),
        )
        return df.join(keys, self._key, "left_semi").select(*self._schema)

    def merge(self, updates: DataFrame) -> None:
        table, add_bucket = self._open(updates.sparkSession)
        table.merge(add_bucket(updates))

    def merge_unique(self, updates: DataFrame) -> None:
        table, add_bucket = self._open(updates.sparkSession)
        table.merge_unique(add_bucket(updates))

    def fold(self, spark: SparkSession) -> None:
        self.by_bucket(spark).fold(spark)

    def by_bucket(self, spark: SparkSession) -> UpsertTable:
        """Return the underlying table, including its bucket partition column."""
        return self._open(spark)[0]

    def _open(self, spark: SparkSession) -> tuple[UpsertTable, Transform]:
        # Also check the pending rows: they survive an interrupted compaction that left the base buckets missing.
        names = folders.list_names(spark, self.path) + folders.list_names(
            spark, f"{self.path}/{PENDING_ROWS}"
        )
        bucket_dirs = [name for name in names if name.startswith(_BUCKET_PREFIX)]
        bucket_col = (
            bucket_dirs[0].partition("=")[0]
            if bucket_dirs
            else f"{_BUCKET_PREFIX}{self._buckets}"
        )

        def add_bucket(df: DataFrame) -> DataFrame:
            return df.withColumn(
                bucket_col,
                hash_bucket(self._key, int(bucket_col.removeprefix(_BUCKET_PREFIX))),
            )

        rule = MergeRule([self._key], lambda df: add_bucket(self._combine(df)))
        return (
            UpsertTable(
                self.path, {**self._schema, bucket_col: "int"}, bucket_col, rule
            ),
            add_bucket,
        )
