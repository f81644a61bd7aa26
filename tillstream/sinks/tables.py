"""Plain partitioned Parquet tables.

Any Parquet reader can read these tables. Each supports one writer at a time, and a reader that runs while a
partition is being overwritten may have to retry. Rows are only ever deleted through a Spark overwrite of the table.
"""

import secrets
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.schemas import Schema, to_ddl
from tillstream.sources.tables import create_empty_df

Partitions = Collection[str | None]
Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_partition_values(rows: DataFrame, column: str) -> set[str | None]:
    """Collect a partition column's distinct values as strings. These are dates or buckets, so cardinality is low."""
    return {
        value
        for (value,) in rows.select(F.col(column).cast("string")).distinct().collect()
    }


def store_new(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a path that does not exist yet and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append using a unique job attempt id.

    By default all writes to a path share one temporary directory, so a write would also commit any files left
    there by a killed job, duplicating those rows.
    """
    writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    ).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet folder with one subfolder per value of the ``partition`` column."""

    path: str
    schema: Schema
    partition: str

    def stored_partitions(self, spark: SparkSession) -> dict[str | None, str]:
        """Map each stored partition's value, as a string, to its path."""
        partition_paths = {}
        for name in folders.list_names(spark, self.path):
            column, separator, value = name.partition("=")
            if not separator:
                continue
            if column != self.partition:
                raise ValueError(
                    f"{self.path} is partitioned by {column}, not by {self.partition}"
                )
            partition_paths[None if value == _NULL_PARTITION else unquote(value)] = (
                f"{self.path}/{name}"
            )
        return partition_paths

    def folders_of(
        self, spark: SparkSession, partitions: Partitions | None
    ) -> dict[str | None, str]:
        """Like ``stored_partitions``, but filtered to ``partitions``. None selects all partitions."""
        if partitions is None:
            return self.stored_partitions(spark)
        partition_paths = self.stored_partitions(spark) if partitions else {}
        return {
            value: folder
            for value, folder in partition_paths.items()
            if value in partitions
        }

    def sizes(self, spark: SparkSession) -> dict[str | None, int]:
        """Return the size in bytes of each stored partition."""
        return {
            value: folders.get_disk_usage(spark, folder)[1]
            for value, folder in self.stored_partitions(spark).items()
        }

    def inventory(self, spark: SparkSession) -> dict[str | None, Counter]:
        """Return the ``rows``, ``files`` and ``bytes`` counts for each partition."""
        counts_df = (
            PartitionedTable.read(self, spark)
            .groupBy(F.col(self.partition).cast("string"))
            .count()
        )
        row_counts, stats = dict(counts_df.collect()), {}
        for value, folder in self.stored_partitions(spark).items():
            file_count, total_bytes = folders.get_disk_usage(spark, folder)
            stats[value] = Counter(
                rows=row_counts.get(value, 0), files=file_count, bytes=total_bytes
            )
        return stats

    def read(
        self, spark: SparkSession, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, all others are pruned before their files are listed."""
        partition_paths = self.folders_of(spark, partitions)
        if not partition_paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(to_ddl(self.schema)).option("basePath", self.path)
        return reader.parquet(*partition_paths.values()).selectExpr(*self.schema)

    def belongs_in(self, partitions: Partitions) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        non_null_values = [value for value in partitions if value is not None]
        value = F.col(self.partition).cast("string")
        return F.when(value.isNull(), None in partitions).otherwise(
            value.isin(non_null_values)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced = rows.selectExpr(*self.schema).hint("rebalance", self.partition)
        return rebalanced.write.partitionBy(self.partition)

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating them or modifying existing data."""
        append_files(self._writer(rows), self.path)

    def replace(self, rows: DataFrame, partitions: Partitions = ()) -> None:
        """Write ``rows`` using dynamic partition overwrite. Other partitions keep their files.

        Any partition listed in ``partitions`` that receives no rows is truncated.
        """
        spark = rows.sparkSession
        old_files = {
            value: f"{folder}/{name}"
            for value, folder in self.folders_of(spark, partitions).items()
            for name in folders.list_names(spark, folder)[-1:]
        }
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        for value, old_file in old_files.items():
            if folders.exists(spark, old_file):
                self._replace_with_nothing(spark, value)

    def clear(self, spark: SparkSession, partitions: Partitions) -> None:
        """Truncate the given partitions, using a single write if they cover the whole table."""
        existing = self.stored_partitions(spark).keys()
        if existing and existing <= set(partitions):
            empty_writer = create_empty_df(spark, self.schema).write.partitionBy(
                self.partition
            )
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(self.path)
        else:
            for value in existing & set(partitions):
                self._replace_with_nothing(spark, value)

    def _replace_with_nothing(self, spark: SparkSession, value: str | None) -> None:
        spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({self.partition} = :value) SELECT * FROM {{nothing}}",
            args={"value": value},
            table=spark.read.schema(to_ddl(self.schema)).parquet(self.path),
            nothing=create_empty_df(spark, self.schema).drop(self.partition),
        )
