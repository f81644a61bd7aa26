"""Upserts by id into tables whose rows can move between partitions, such as orders whose date is updated."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.operators.ranking import get_last_per_key
from tillstream.runtime import cached
from tillstream.sinks.indexes import IdIndex
from tillstream.sinks.merging import UpsertTable
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import store_new

_MERGE_FLAGS = ("stays", "arrives", "departs")
_CHANGE_KINDS = (*_MERGE_FLAGS, "debuts")


@dataclass(frozen=True)
class MergeChangeSet:
    """The changes made by one merge. Each row in ``rows`` has an ``old`` and a ``new`` version and three flags.

    The flags mark whether the row is retained in the table (``stays``), added to a partition (``arrives``) and
    removed from one (``departs``). ``debuts`` holds inserts: plain rows with ids that the table has never contained.
    ``kinds`` lists which of these four change types occur, and ``partitions`` lists every partition that the merge
    or an earlier attempt may affect. ``departed`` holds the old versions of the rows flagged ``departs``.
    """

    rows: DataFrame
    debuts: DataFrame
    departed: DataFrame
    kinds: set[str]
    partitions: set[str | None]

    def new_versions(self, flag: str) -> DataFrame:
        """Return the inserts and the new version of each row that has ``flag`` set."""
        return self.rows.filter(flag).select("new.*").union(self.debuts)


@dataclass(frozen=True)
class CrossPartitionUpsertTable(UpsertTable):
    """An upsert table with a single non-null integer key that does not determine the partition.

    A narrow index maps each id to every partition it has been in, so a merge reads only the partitions for its ids.
    It appends only changed rows, and writes a tombstone in the old partition of each moved or deleted row. The
    index is written before the rows and the tombstones after them, so that no stored row is ever missing from the
    index, and a merge retried after a crash still finds the rows that it has to combine.

    Most rows in a batch fall outside the range of the batch's already indexed ids. They have no earlier version, so
    they are appended directly to the base table and bypass the pending table.
    """

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up stored rows by distinct ids, for use by the table's writer. ``keys`` is evaluated several times."""
        return self._locate(keys)[0]

    def expire(self, spark: SparkSession, kept_from: str) -> None:
        super().expire(spark, kept_from)
        self._homes.forget(spark, F.col("home") < kept_from)

    @property
    def _key(self) -> str:
        (key,) = self.rule.keys
        return key

    @property
    def _homes(self) -> IdIndex:
        return IdIndex(
            f"{self.path}/_homes/rows",
            {self._key: "bigint", "home": "string"},
            self._key,
        )

    @property
    def _indexed(self) -> str:
        return f"{self.path}/_homes/complete"

    @property
    def _pending(self) -> RewritableTable:
        return replace(
            super()._pending,
            schema={**self.schema, "merge_no": "bigint", "has_left": "boolean"},
        )

    def _is_new(self, spark: SparkSession) -> bool:
        return not folders.exists(spark, self._indexed) and super()._is_new(spark)

    def _index(self, rows: DataFrame) -> None:
        self._homes.add(rows.selectExpr(self._key, f"string({self.partition}) AS home"))

    def _fill(self, rows: DataFrame) -> None:
        super()._fill(rows)
        self._complete_index(rows.sparkSession)

    def _complete_index(self, spark: SparkSession) -> None:
        if not folders.exists(spark, self._indexed):
            self._index(self.read(spark))
            folders.create_marker(spark, self._indexed)

    def _locate(self, keys: DataFrame) -> tuple[DataFrame, set[str | None], Column]:
        """Return the ids' stored rows, their current and past partitions, and a range filter for the indexed ids."""
        spark = keys.sparkSession
        self._complete_index(spark)
        # Wrap each value in an array, because collect_set would drop the null partition.
        index_stats = self._homes.find(keys).agg(
            F.collect_set(F.array("home")), F.min(self._key), F.max(self._key)
        )
        wrapped_partitions, min_id, max_id = index_stats.collect()[0]
        partitions = {value for (value,) in wrapped_partitions}
        in_range = (
            F.col(self._key).between(min_id, max_id) if partitions else F.lit(False)
        )
        return (
            self.read(spark, partitions)
            .filter(in_range)
            .join(keys, self._key, "left_semi"),
            partitions,
            in_range,
        )

    def _add_pending(self, updates: DataFrame, merge_no: int) -> set[str | None]:
        spark = updates.sparkSession
        # Write the updates instead of caching them to truncate their lineage, which every plan below would repeat.
        with folders.staging_folder(spark, self._staging) as staged:
            updates = store_new(updates, f"{staged}/updates")
            existing, source_partitions, in_range = self._locate(
                updates.select(self._key)
            )
            inserts = (
                updates.filter(~in_range)
                .filter(self._stays(spark))
                .selectExpr(*self.schema)
            )
            with cached(
                self._changed_rows(existing, updates.filter(in_range))
            ) as changed:
                kinds, target_partitions = self._outline(changed, inserts)
                removed = changed.filter("departs").select("old.*")
                if {
                    "stays",
                    "departs",
                } <= kinds and source_partitions & self._pending.partitions(spark):
                    # The cached plan reads the pending table, so appending the retained rows invalidates the cache.
                    removed = store_new(removed, f"{staged}/departed")
                self._apply(
                    MergeChangeSet(
                        changed,
                        inserts,
                        removed,
                        kinds,
                        source_partitions | target_partitions,
                    ),
                    merge_no,
                )
        return source_partitions | target_partitions

    def _outline(
        self, rows: DataFrame, inserts: DataFrame
    ) -> tuple[set[str], set[str | None]]:
        """Return the change types that occur and the partitions that receive rows."""
        changed = rows.selectExpr(
            f"string(new.{self.partition}) AS home", *_MERGE_FLAGS
        )
        added = inserts.selectExpr(
            f"string({self.partition}) AS home", "true AS debuts"
        )
        change_summary = (
            changed.unionByName(added, allowMissingColumns=True).distinct().collect()
        )
        kinds = {kind for row in change_summary for kind in _CHANGE_KINDS if row[kind]}
        return kinds, {row.home for row in change_summary if row.stays or row.debuts}

    def _apply(self, changes: MergeChangeSet, merge_no: int) -> None:
        if changes.kinds & {"arrives", "debuts"}:
            self._index(changes.new_versions("arrives"))
        for kind, rows in (
            ("stays", changes.rows.filter("stays").select("new.*")),
            ("departs", changes.departed),
        ):
            if kind in changes.kinds:
                self._pending.append(
                    self._numbered(rows, merge_no).withColumn(
                        "has_left", F.lit(kind == "departs")
                    )
                )
        if "debuts" in changes.kinds:
            self.append(changes.debuts)

    def _tidy(self, spark: SparkSession) -> None:
        super()._tidy(spark)
        self.compact(spark)

    def _stays(self, spark: SparkSession) -> str:
        return f"({self.rule.keeps}) IS TRUE AND {self._is_unexpired(spark)}"

    def _changed_rows(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        row_struct = f"struct({', '.join(self.schema)})"
        same_partition = f"old.{self.partition} <=> new.{self.partition}"
        # The join shuffles the existing rows by key anyway. Reuse that shuffle in combine to avoid a second scan.
        existing = existing.repartition(self._key)
        merged = self.rule.combine(self._numbered(existing, 0).union(updates))
        return (
            merged.selectExpr(
                self._key,
                f"{row_struct} AS new",
                f"{self._stays(updates.sparkSession)} AS stays",
            )
            .join(
                existing.selectExpr(self._key, f"{row_struct} AS old"),
                self._key,
                "left",
            )
            .filter("NOT old <=> new")
            .selectExpr(
                "*",
                f"stays AND (old IS NULL OR NOT {same_partition}) AS arrives",
                f"old IS NOT NULL AND NOT (stays AND {same_partition}) AS departs",
            )
        )

    def _resolved(self, base: DataFrame, pending: DataFrame) -> DataFrame:
        latest = get_last_per_key(pending, self._place, ["merge_no"]).filter(
            "NOT has_left"
        )
        return self._matched(base, pending, "left_anti").union(
            latest.selectExpr(*self.schema)
        )
