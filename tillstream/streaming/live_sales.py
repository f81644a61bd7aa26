"""Real-time sales aggregates that stay correct when orders are updated, moved to another day or deleted.

Each job stores the latest version of every order or line. A batch updates the totals incrementally, retracting
replaced versions and adding new ones, then refreshes the summaries for the affected days from those totals.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import sales
from tillstream.operators.changes import get_header_changes
from tillstream.operators.orders import (
    parse_header_messages,
    parse_line_messages,
    with_line_date,
    with_province,
    fill_numeric_nulls,
)
from tillstream.schemas import MONEY, MONEY_TOTAL
from tillstream.sinks.dimensions import Dimensions
from tillstream.sinks.merging import SummaryTable
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.orders import (
    extract_header_versions,
    snapshot_to_versions,
    versioned_table,
)
from tillstream.sinks.tables import PartitionedTable
from tillstream.sinks.totals import AggregateSpec
from tillstream.streaming.job import StreamJob

_PROVINCE_HOUR_SCHEMA = {
    "create_date": "string",
    "create_hour": "string",
    "province_id": "bigint",
    "province_name": "string",
    "order_count": "bigint",
    "amount": MONEY_TOTAL,
}


@dataclass(frozen=True)
class ProvinceSalesJob(StreamJob):
    """Maintains hourly order counts and sales per province from the header stream, counting each order once."""

    dimensions: Dimensions
    output: str

    @property
    def _hours(self) -> PartitionedTable:
        return PartitionedTable(
            f"{self.output}/hours", _PROVINCE_HOUR_SCHEMA, "create_date"
        )

    def _named(self, totals: DataFrame) -> DataFrame:
        hourly_sales = totals.withColumnRenamed("row_count", "order_count")
        return with_province(
            hourly_sales, self.dimensions.provinces(totals.sparkSession)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        group_columns = {
            "create_date": "string",
            "create_hour": "string",
            "province_id": "bigint",
        }
        sums = {"amount": (MONEY_TOTAL, "total_amount")}
        columns = {**group_columns, "total_amount": MONEY}
        agg_spec = AggregateSpec(
            f"{self.output}/totals",
            group_columns,
            sums,
            SummaryTable(self._hours, self._named),
        )
        valid_headers = fill_numeric_nulls(
            parse_header_messages(batch).dropna(subset="ordered_at")
        ).withColumn("deleted", F.lit(False))
        versioned_table(
            f"{self.output}/orders", columns, "order_id", "create_date", agg_spec
        ).merge(valid_headers)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._hours.read(spark)


_LEADERBOARD_SCHEMA = {
    "line_date": "string",
    "rank_no": "int",
    "sku_id": "bigint",
    "amount": MONEY_TOTAL,
    "units": "bigint",
}


@dataclass(frozen=True)
class BestSellersJob(StreamJob):
    """Maintains a daily leaderboard of best-selling products from the order line stream, counting each line once."""

    output: str
    size: int = sales.LEADERBOARD_SIZE

    @property
    def _board(self) -> PartitionedTable:
        return PartitionedTable(
            f"{self.output}/board", _LEADERBOARD_SCHEMA, "line_date"
        )

    def _ranked(self, totals: DataFrame) -> DataFrame:
        return sales.rank_top_products(totals, "line_date", self.size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        group_columns = {"line_date": "string", "sku_id": "bigint"}
        columns = {**group_columns, "sku_num": "bigint", "split_total_amount": MONEY}
        sums = {
            "amount": (MONEY_TOTAL, "split_total_amount"),
            "units": ("bigint", "sku_num"),
        }
        agg_spec = AggregateSpec(
            f"{self.output}/totals",
            group_columns,
            sums,
            SummaryTable(self._board, self._ranked),
        )
        valid_lines = with_line_date(parse_line_messages(batch)).dropna(
            subset=["sku_id", "line_date"]
        )
        lines_table = versioned_table(
            f"{self.output}/lines", columns, "detail_id", "line_date", agg_spec
        )
        lines_table.merge(valid_lines.withColumn("deleted", F.lit(False)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._board.read(spark)


_DAILY_NET_SALES_SCHEMA = {
    "create_date": "string",
    "order_count": "bigint",
    "gross_amount": MONEY_TOTAL,
    "lost_orders": "bigint",
    "net_amount": MONEY_TOTAL,
}
_IS_CANCELLED_OR_REFUNDED = "order_status IN ('CANCELLED', 'REFUNDED')"
_NET_SALES_SUMS = {
    "gross_amount": (MONEY_TOTAL, "total_amount"),
    "lost_orders": ("bigint", f"if({_IS_CANCELLED_OR_REFUNDED}, 1, 0)"),
    "net_amount": (MONEY_TOTAL, f"if({_IS_CANCELLED_OR_REFUNDED}, 0, total_amount)"),
}


@dataclass(frozen=True)
class NetSalesJob(StreamJob):
    """Maintains daily gross and net sales from the change topic."""

    output: str

    @property
    def _days(self) -> PartitionedTable:
        return PartitionedTable(
            f"{self.output}/days", _DAILY_NET_SALES_SCHEMA, "create_date"
        )

    @property
    def _orders(self) -> CrossPartitionUpsertTable:
        columns = {"order_status": "string", "total_amount": MONEY}
        daily_summary = SummaryTable(
            self._days,
            lambda totals: totals.withColumnRenamed("row_count", "order_count"),
        )
        row_filter = "NOT deleted AND create_date IS NOT NULL"
        agg_spec = AggregateSpec(
            f"{self.output}/totals",
            {"create_date": "string"},
            _NET_SALES_SUMS,
            daily_summary,
            row_filter,
        )
        return versioned_table(
            f"{self.output}/orders", columns, "order_id", "create_date", agg_spec
        )

    def load_snapshot(self, headers: DataFrame) -> None:
        """Backfill the orders that predate the change topic."""
        self._orders.merge_unique(snapshot_to_versions(headers))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.merge(extract_header_versions(get_header_changes(batch)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._days.read(spark)
