"""Incremental aggregates over a table of orders or lines, with a cost proportional to each batch's changes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.schemas import Schema
from tillstream.sinks.merging import UpsertTable, MergeRule, SummaryTable
from tillstream.sinks.moving import MergeChangeSet, CrossPartitionUpsertTable
from tillstream.sinks.tables import Partitions


@dataclass(frozen=True)
class AggregateSpec:
    """Defines a ``row_count`` and ``sums`` over the rows that match ``condition``, grouped by ``groups``.

    The first grouping column is the source's partition column. ``sums`` maps each total to its data type and the
    SQL expression to sum. ``report`` is recomputed from the totals of each changed partition.
    """

    path: str
    groups: Schema
    sums: Mapping[str, tuple[str, str]]
    report: SummaryTable
    condition: str = "true"

    @property
    def _all_sums(self) -> Mapping[str, tuple[str, str]]:
        return {"row_count": ("bigint", "1"), **self.sums}

    @property
    def _table(self) -> UpsertTable:
        schema = {
            **self.groups,
            **{name: dtype for name, (dtype, _) in self._all_sums.items()},
        }
        rule = MergeRule(list(self.groups), self._added_up, keeps="row_count != 0")
        return UpsertTable(
            self.path, schema, next(iter(self.groups)), rule, (self.report,)
        )

    def _terms(self, rows: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign} * coalesce({expr}, 0) AS {name}"
            for name, (_, expr) in self._all_sums.items()
        )
        return rows.filter(self.condition).selectExpr(*self.groups, *delta_exprs)

    def _added_up(self, deltas: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, (dtype, _) in self._all_sums.items()
        )
        return deltas.groupBy(*self.groups).agg(*sums)

    def adjust(self, added: DataFrame, removed: DataFrame) -> None:
        self._table.merge(self._terms(added, 1).union(self._terms(removed, -1)))

    def recount(self, rows: DataFrame, partitions: Partitions) -> None:
        spark = rows.sparkSession
        self._table.recover(spark)
        self._table.rewrite(self._added_up(self._terms(rows, 1)), partitions)
        self.report.refresh(self._table.read(spark, partitions), partitions)


@dataclass(frozen=True)
class IncrementalAggregateTable(CrossPartitionUpsertTable):
    """A cross-partition upsert table that incrementally updates ``totals`` for each row it replaces or inserts.

    Applying deltas is not idempotent, so a marker records whether the last merge completed. Replaying an
    interrupted merge recomputes the totals for its partitions instead.
    """

    totals: AggregateSpec = field(kw_only=True)

    def _marker(self, state: str) -> str:
        return f"{self.path}/_totals/{state}"

    def _fill(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        super()._fill(rows)
        self._recount(spark, self.partitions(spark))

    def _apply(self, changes: MergeChangeSet, merge_no: int) -> None:
        spark = changes.rows.sparkSession
        if not folders.exists(spark, self._marker("in_step")):
            super()._apply(changes, merge_no)
            self._recount(spark, changes.partitions)
        elif changes.kinds:
            folders.rename(spark, self._marker("in_step"), self._marker("in_doubt"))
            self.totals.adjust(
                changes.new_versions("stays"),
                changes.rows.filter("old IS NOT NULL").select("old.*"),
            )
            super()._apply(changes, merge_no)
            folders.rename(spark, self._marker("in_doubt"), self._marker("in_step"))

    def _recount(self, spark: SparkSession, partitions: Partitions) -> None:
        folders.create_marker(spark, self._marker("in_doubt"))
        self.totals.recount(self.read(spark, partitions), partitions)
        folders.rename(spark, self._marker("in_doubt"), self._marker("in_step"))
