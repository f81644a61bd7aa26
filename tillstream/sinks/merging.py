"""Upserts into plain partitioned Parquet tables, with a cost proportional to the batch size, not the table size.

Parquet does not support updates, so these tables use merge-on-read: a merge only appends its rows to a *pending*
table, and readers combine those with the base rows. ``fold`` compacts the pending rows into the base table. A
partition is compacted once its pending data is large enough relative to its base data, which keeps rewrites
proportional to the updates, and the whole table is compacted at long intervals.
Other Parquet readers see the table as of its last compaction.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.times import validate_day
from tillstream.operators.ranking import get_last_per_key
from tillstream.runtime import cached
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import (
    PartitionedTable,
    Partitions,
    Transform,
    collect_partition_values,
)
from tillstream.sources.tables import create_empty_df

# With five-second batches: every two minutes, and every six hours.
TIDY_EVERY_MERGES = 24
FOLD_EVERY_MERGES = 4320

PENDING_ROWS = "_pending/rows"
_PENDING_SHARE = 0.25


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same ``keys`` are merged.

    ``combine`` reduces rows to one per key. Its input has a ``merge_no`` column, which is higher for later merges.
    If it is idempotent and order-independent, then so are merges into the table, and a batch can be replayed
    safely. A combined row that fails the ``keeps`` condition is deleted from the table.
    """

    keys: Sequence[str]
    combine: Transform
    keeps: str = "true"


def keep_latest(
    keys: Sequence[str], version: Sequence[str] = (), ties_replace: bool = False
) -> MergeRule:
    """Build a rule that keeps the whole row with the highest ``version`` for each key.

    Ties keep the stored row, unless ``ties_replace`` is set or no ``version`` is given.
    """

    def combine(rows: DataFrame) -> DataFrame:
        ranked = (
            rows
            if ties_replace or not version
            else rows.withColumn("merge_no", -F.col("merge_no"))
        )
        return get_last_per_key(ranked, keys, [*version, "merge_no"])

    return MergeRule(keys, combine)


@dataclass(frozen=True)
class SummaryTable:
    """A derived table, recomputed per partition from a source table with the same partition values."""

    table: PartitionedTable
    compute: Transform

    def refresh(self, rows: DataFrame, partitions: Partitions) -> None:
        self.table.replace(self.compute(rows), partitions)


@dataclass(frozen=True)
class UpsertTable(RewritableTable):
    """A table with one row per key, where the key determines the partition. Upserts do not read existing rows."""

    rule: MergeRule
    summaries: tuple[SummaryTable, ...] = ()

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates`` and refresh the ``summaries`` of the affected partitions."""
        self.merge_unique(self.rule.combine(self._numbered(updates, 0)))

    def merge_unique(self, updates: DataFrame) -> None:
        """Like ``merge``, for updates that are already deduplicated by key."""
        spark = updates.sparkSession
        self.recover(spark)
        if self._is_new(spark):
            self._fill(
                updates.filter(self.rule.keeps).filter(self._is_unexpired(spark))
            )
            affected_partitions = self.partitions(spark)
        else:
            merge_no = folders.increment_counter(spark, f"{self.path}/_pending/merges")
            affected_partitions = self._add_pending(
                self._numbered(updates, merge_no), merge_no
            )
            if merge_no % FOLD_EVERY_MERGES == 0:
                self.fold(spark)
            elif merge_no % TIDY_EVERY_MERGES == 0:
                self._tidy(spark)
        if affected_partitions:
            for summary in self.summaries:
                summary.refresh(
                    self.read(spark, affected_partitions), affected_partitions
                )

    def fold(self, spark: SparkSession) -> None:
        """Compact all pending rows into the base table, so that no file contains a superseded value."""
        self.recover(spark)
        self._rewrite_as_read(spark, self._pending.partitions(spark))

    def expire(self, spark: SparkSession, kept_from: str) -> None:
        """Drop the date partitions before ``kept_from`` and ignore any rows that arrive for them later."""
        self.recover(spark)
        folders.create_marker(
            spark, f"{self.path}/_kept_from/{validate_day(kept_from)}"
        )
        if expired := {
            day for day in self.partitions(spark) if day is not None and day < kept_from
        }:
            self.rewrite(create_empty_df(spark, self.schema), expired)

    def inventory(self, spark: SparkSession) -> dict[str | None, Counter]:
        base = super().inventory(spark)
        pending = self._pending.inventory(spark)
        return {
            value: base.get(value, Counter()) + pending.get(value, Counter())
            for value in base | pending
        }

    def partitions(self, spark: SparkSession) -> set[str | None]:
        return super().partitions(spark) | self._pending.partitions(spark)

    def recover(self, spark: SparkSession) -> None:
        self._pending.recover(spark)
        super().recover(spark)

    @property
    def _pending(self) -> RewritableTable:
        return RewritableTable(
            f"{self.path}/{PENDING_ROWS}",
            {**self.schema, "merge_no": "bigint"},
            self.partition,
        )

    def _is_new(self, spark: SparkSession) -> bool:
        return not self.partitions(spark)

    def _is_unexpired(self, spark: SparkSession) -> str:
        cutoff_date = max(
            folders.list_names(spark, f"{self.path}/_kept_from"), default=None
        )
        return (
            f"({self.partition} < '{cutoff_date}') IS NOT TRUE"
            if cutoff_date
            else "true"
        )

    def _fill(self, rows: DataFrame) -> None:
        self.append(rows)

    def _numbered(self, rows: DataFrame, merge_no: int) -> DataFrame:
        return rows.selectExpr(*self.schema, f"{merge_no}L AS merge_no")

    def _add_pending(self, updates: DataFrame, merge_no: int) -> set[str | None]:
        """Append the updates of merge ``merge_no`` and return the partitions whose summaries may need a refresh."""
        updates = updates.filter(self._is_unexpired(updates.sparkSession))
        if not self.summaries:
            self._pending.append(updates)
            return set()
        with cached(updates):
            self._pending.append(updates)
            return collect_partition_values(updates, self.partition)

    def _tidy(self, spark: SparkSession) -> None:
        base_sizes = self.sizes(spark)
        pending_sizes = self._pending.sizes(spark)
        due = {
            value
            for value, size in pending_sizes.items()
            if size >= _PENDING_SHARE * base_sizes.get(value, 0)
        }
        self._rewrite_as_read(spark, due)
        self._pending.compact(spark)

    def _read_in_place(
        self, spark: SparkSession, partitions: Partitions | None
    ) -> DataFrame:
        to_merge = [
            value
            for value in self._pending.partitions(spark)
            if partitions is None or value in partitions
        ]
        if not to_merge:
            return super()._read_in_place(spark, partitions)
        pending = self._pending.read(spark, to_merge)
        return self._resolved(super()._read_in_place(spark, partitions), pending)

    def _resolved(self, base: DataFrame, pending: DataFrame) -> DataFrame:
        candidates = self._numbered(
            self._matched(base, pending, "left_semi"), 0
        ).unionByName(pending)
        merged = (
            self.rule.combine(candidates)
            .filter(self.rule.keeps)
            .selectExpr(*self.schema)
        )
        return self._matched(base, pending, "left_anti").union(merged)

    @property
    def _place(self) -> list[str]:
        return list(dict.fromkeys([self.partition, *self.rule.keys]))

    def _matched(self, base: DataFrame, pending: DataFrame, how: str) -> DataFrame:
        """Filter ``base`` by the pending keys. Spark broadcasts a small key set, which avoids shuffling ``base``."""
        keys = pending.selectExpr(
            *(f"{name} AS pending_{name}" for name in self._place)
        )
        return base.join(
            keys,
            F.expr(" AND ".join(f"{name} <=> pending_{name}" for name in self._place)),
            how,
        )

    def _swap_in(self, content: DataFrame, partitions: Partitions) -> None:
        super()._swap_in(content, partitions)
        self._pending.clear(content.sparkSession, partitions)
