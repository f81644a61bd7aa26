"""Append-only index tables for lookups by integer id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import Schema
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import collect_partition_values

IDS_PER_RANGE = 2**20
_NUM_STRIPES = 256


@dataclass(frozen=True)
class IdIndex:
    """An index on ``key`` that assigns id ranges round-robin to a fixed number of partitions (stripes).

    Ids mostly increase over time, so a batch touches only a few stripes, whereas hash partitioning would spread
    it across all of them. Rows are not deduplicated.
    """

    path: str
    schema: Schema
    key: str

    @property
    def _table(self) -> RewritableTable:
        return RewritableTable(self.path, {**self.schema, "stripe": "int"}, "stripe")

    @property
    def _stripe(self) -> Column:
        return F.expr(f"int(pmod({self.key} div {IDS_PER_RANGE}, {_NUM_STRIPES}))")

    def add(self, df: DataFrame) -> None:
        self._table.compact(df.sparkSession)
        self._table.append(df.withColumn("stripe", self._stripe))

    def forget(self, spark: SparkSession, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected stripes."""
        self._table.recover(spark)
        if stripes := collect_partition_values(
            self._table.read(spark).filter(condition), "stripe"
        ):
            self._table.rewrite(
                self._table.read(spark, stripes).filter(~condition.eqNullSafe(True)),
                stripes,
            )

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up the rows for the given distinct keys, scanning only their stripes. ``keys`` is evaluated twice."""
        key_stats = keys.agg(
            F.collect_set(self._stripe.cast("string")), F.min(self.key), F.max(self.key)
        )
        stripes, min_key, max_key = key_stats.collect()[0]
        candidates = self._table.read(keys.sparkSession, stripes).filter(
            F.col(self.key).between(min_key, max_key)
        )
        return candidates.join(keys, self.key, "left_semi")
