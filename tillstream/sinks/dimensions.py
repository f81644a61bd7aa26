"""Dimension store for user and province lookups."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import id_of_rowkey, rowkey
from tillstream.functions.values import calendar_date
from tillstream.operators.changes import get_dimension_name, with_primary_key
from tillstream.operators.dimensions import (
    DIMENSION_SCHEMA,
    changes_to_dimension_rows,
    explode_dimension_fields,
    merge_dimension_rows,
    scan_dimension,
)
from tillstream.operators.orders import PROVINCE_COLUMNS
from tillstream.sinks.buckets import DEFAULT_BUCKETS, BucketedTable


class Dimensions(Protocol):
    """Interface for dimension lookups. Each call reads the current data, with the source table's columns."""

    def users(self, spark: SparkSession, ids: DataFrame | None = None) -> DataFrame:
        """Return all users, or at least those whose ``id`` is in ``ids``. ``ids`` may be evaluated twice."""

    def provinces(self, spark: SparkSession) -> DataFrame: ...


def dimension_table(path: str, num_buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(
        path, DIMENSION_SCHEMA, "key", merge_dimension_rows, num_buckets
    )


@dataclass(frozen=True)
class DimensionStore:
    """Stores one dimension table per source table under ``root``, with row keys derived from the primary key."""

    root: str
    buckets: int = DEFAULT_BUCKETS
    apply_deletes: bool = False

    def table(self, source_table: str) -> BucketedTable:
        return dimension_table(
            f"{self.root}/{get_dimension_name(source_table)}", self.buckets
        )

    def apply(self, source_table: str, changes: DataFrame) -> None:
        """Upsert a source table's CDC changes by primary key, merging field by field."""
        updates = changes_to_dimension_rows(
            with_primary_key(changes), rowkey("primary_key"), self.apply_deletes
        )
        self.table(source_table).merge(updates)

    def get(
        self, spark: SparkSession, source_table: str, primary_key: str
    ) -> dict[str, str]:
        """Return one row's fields, or an empty dict if the key is not found."""
        key_df = spark.range(1).select(rowkey(F.lit(primary_key)).alias("key"))
        return dict(
            explode_dimension_fields(self.table(source_table).fetch(key_df))
            .drop("key")
            .collect()
        )

    def fold(self, spark: SparkSession, source_table: str) -> None:
        """Compact a table's pending changes, which also purges the values of deleted rows from its files."""
        self.table(source_table).fold(spark)

    def users(self, spark: SparkSession, ids: DataFrame | None = None) -> DataFrame:
        table = self.table("user_info")
        df = (
            table.read(spark)
            if ids is None
            else table.fetch(ids.select(rowkey("id").alias("key")).distinct())
        )
        users = scan_dimension(df, ["birthday", "gender"])
        return users.select(
            id_of_rowkey("key").alias("id"),
            calendar_date("birthday").alias("birthday"),
            "gender",
        )

    def provinces(self, spark: SparkSession) -> DataFrame:
        provinces = scan_dimension(
            self.table("base_province").read(spark), list(PROVINCE_COLUMNS)
        )
        return provinces.select(id_of_rowkey("key").alias("id"), *PROVINCE_COLUMNS)
