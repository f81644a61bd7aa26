"""Order table definitions, all partitioned by date and keyed by id."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import snapshot_position
from tillstream.operators.changes import (
    FACT_TABLES,
    OPERATIONS,
    get_table_changes,
    with_integer_id,
)
from tillstream.operators.joins import skew_join
from tillstream.operators.orders import (
    HEADER_SCHEMA,
    LINE_SCHEMA,
    WIDE_LINE_SCHEMA,
    header_columns,
    line_columns,
    with_line_date,
    fill_numeric_nulls,
)
from tillstream.runtime import cached, run_concurrently
from tillstream.schemas import (
    ORDER_DETAIL_SCHEMA,
    ORDER_INFO_SCHEMA,
    POSITION_TYPE,
    Schema,
)
from tillstream.sinks.indexes import IdIndex
from tillstream.sinks.merging import keep_latest
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.totals import IncrementalAggregateTable, AggregateSpec

_JOIN_VERSION_SCHEMA = {
    "line_position": POSITION_TYPE,
    "header_position": POSITION_TYPE,
}

# Rows are soft-deleted so that replaying an older change cannot restore them.
ROW_VERSION_SCHEMA = {"position": POSITION_TYPE, "deleted": "boolean"}


def wide_table(path: str) -> CrossPartitionUpsertTable:
    """Return the wide order table, which keeps the latest row per ``detail_id`` by line, then header, position."""
    rule = keep_latest(["detail_id"], list(_JOIN_VERSION_SCHEMA))
    return CrossPartitionUpsertTable(
        path,
        {**WIDE_LINE_SCHEMA, **_JOIN_VERSION_SCHEMA, "repaired": "boolean"},
        "create_date",
        rule,
    )


def backfill(table: CrossPartitionUpsertTable, wide_lines: DataFrame) -> None:
    """Load wide lines built from the snapshot. They replace an earlier backfill but never a streamed row."""
    backfill_table = replace(
        table,
        rule=keep_latest(
            table.rule.keys, list(_JOIN_VERSION_SCHEMA), ties_replace=True
        ),
    )
    versioned = wide_lines.withColumns(
        dict.fromkeys(_JOIN_VERSION_SCHEMA, snapshot_position())
    )
    backfill_table.merge_unique(versioned.withColumn("repaired", F.lit(False)))
    table.fold(wide_lines.sparkSession)


def versioned_table(
    path: str,
    columns: Schema,
    key: str,
    date_col: str,
    totals: AggregateSpec | None = None,
) -> CrossPartitionUpsertTable:
    """Return a table that keeps the latest full version of each row, partitioned by ``date_col``."""
    table_args = (
        path,
        {key: "bigint", **columns, **ROW_VERSION_SCHEMA, date_col: "string"},
        date_col,
        keep_latest([key], ["position"]),
    )
    return (
        IncrementalAggregateTable(*table_args, totals=totals)
        if totals
        else CrossPartitionUpsertTable(*table_args)
    )


def header_table(
    path: str, columns: Schema = HEADER_SCHEMA
) -> CrossPartitionUpsertTable:
    return versioned_table(path, columns, "order_id", "create_date")


def snapshot_to_versions(snapshot: DataFrame) -> DataFrame:
    """Add version columns to snapshot rows so that any change record supersedes them."""
    return snapshot.withColumns(
        {"position": snapshot_position(), "deleted": F.lit(False)}
    )


def _extract_versions(
    changes: DataFrame, table: str, build_columns: Callable[[str], list[Column]]
) -> DataFrame:
    table_changes = changes.filter(F.col("source_table") == table)
    return table_changes.select(
        *build_columns("fields"),
        "position",
        (F.col("change_type") == "DELETE").alias("deleted"),
    )


def extract_header_versions(changes: DataFrame) -> DataFrame:
    return _extract_versions(changes, "order_info", header_columns)


def extract_line_versions(changes: DataFrame) -> DataFrame:
    return _extract_versions(changes, "order_detail", line_columns)


@dataclass(frozen=True)
class JoinedOrders:
    """A materialized join of order lines and headers, maintained under inserts, updates and deletes on either side.

    Both sides are stored alongside the join, so a line is joined whenever its header arrives or is reinserted.
    ``columns`` selects the columns to store in addition to the ids and the order date.
    """

    root: str
    columns: Collection[str] = (*LINE_SCHEMA, *HEADER_SCHEMA)

    def _kept(self, schema: Schema) -> Schema:
        selected_columns = {"detail_id", "order_id", "create_date", *self.columns}
        return {
            name: dtype for name, dtype in schema.items() if name in selected_columns
        }

    @property
    def _headers(self) -> CrossPartitionUpsertTable:
        return header_table(f"{self.root}/headers", self._kept(HEADER_SCHEMA))

    @property
    def _lines(self) -> CrossPartitionUpsertTable:
        return versioned_table(
            f"{self.root}/lines", self._kept(LINE_SCHEMA), "detail_id", "line_date"
        )

    @property
    def _lines_by_order(self) -> IdIndex:
        """An index from each order to every line that has ever belonged to it."""
        return IdIndex(
            f"{self.root}/lines_by_order",
            {"order_id": "bigint", "detail_id": "bigint"},
            "order_id",
        )

    @property
    def _joined(self) -> CrossPartitionUpsertTable:
        rule = replace(keep_latest(["detail_id"]), keeps="order_id IS NOT NULL")
        return CrossPartitionUpsertTable(
            f"{self.root}/joined",
            self._kept({**LINE_SCHEMA, **HEADER_SCHEMA}),
            "create_date",
            rule,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._joined.read(spark)

    def load_snapshot(self, headers: DataFrame, lines: DataFrame) -> None:
        """Load the initial snapshot into the empty tables."""
        joined = skew_join(lines, headers, "order_id", spread_by="detail_id")
        run_concurrently(
            headers.sparkSession,
            partial(self._headers.merge_unique, snapshot_to_versions(headers)),
            partial(
                self._lines.merge_unique, with_line_date(snapshot_to_versions(lines))
            ),
            partial(self._lines_by_order.add, lines),
            partial(self._joined.merge_unique, fill_numeric_nulls(joined)),
        )

    def apply(self, records: DataFrame) -> None:
        """Apply a batch of CDC records, then rejoin the affected lines."""
        parsed = get_table_changes(
            records,
            *FACT_TABLES,
            types=OPERATIONS,
            fields={**ORDER_INFO_SCHEMA, **ORDER_DETAIL_SCHEMA},
        )
        with cached(
            with_integer_id(parsed).select(
                "source_table", "change_type", "position", "fields"
            )
        ) as changes:
            headers = extract_header_versions(changes)
            lines = extract_line_versions(changes)
            # This write materializes the cache. Otherwise the concurrent writers would each read and parse the batch.
            self._lines_by_order.add(lines.select("order_id", "detail_id").distinct())
            run_concurrently(
                records.sparkSession,
                partial(self._headers.merge, headers),
                partial(self._lines.merge, with_line_date(lines)),
            )
            header_line_ids = self._lines_by_order.find(
                headers.select("order_id").distinct()
            ).select("detail_id")
            with cached(
                header_line_ids.union(lines.select("detail_id")).distinct()
            ) as affected_ids:
                with cached(self._lines.fetch(affected_ids)) as affected_lines:
                    self._joined.merge_unique(self._rejoin(affected_lines))

    def settle(self, spark: SparkSession) -> None:
        """Compact the joined table's pending rows so that any Parquet reader sees current data."""
        self._joined.fold(spark)

    def _rejoin(self, lines: DataFrame) -> DataFrame:
        """Join lines to their current headers. Rows to delete from the joined table get a null ``order_id``."""
        headers = self._headers.fetch(lines.select("order_id").distinct()).filter(
            "NOT deleted"
        )
        headers = headers.drop(*ROW_VERSION_SCHEMA).withColumn("found", F.lit(True))
        joined = fill_numeric_nulls(
            skew_join(lines, headers, "order_id", "left", spread_by="detail_id")
        )
        return joined.withColumn(
            "order_id", F.when(F.col("found") & ~F.col("deleted"), F.col("order_id"))
        )
