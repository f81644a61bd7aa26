"""Alerts for orders that are not paid by their payment deadline."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import MIN_CHANGE_TIME
from tillstream.functions.times import day_text, time_literal, time_text
from tillstream.functions.values import integer, money, or_zero, wall_time
from tillstream.operators.changes import UPSERTS, get_header_changes
from tillstream.runtime import cached
from tillstream.schemas import MONEY, POSITION_TYPE, TIME, to_struct_ddl
from tillstream.sinks.merging import MergeRule, keep_latest
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.streaming.job import StreamJob
from tillstream.streaming.state import BatchStateStore

_ORDER_STATE_SCHEMA = {
    "order_id": "bigint",
    "placed": to_struct_ddl(
        {
            "position": POSITION_TYPE,
            "expires_at": TIME,
            "user_id": "bigint",
            "total_amount": MONEY,
        }
    ),
    "paid_at": TIME,
    "due_date": "string",
}
_ALERT_SCHEMA = {
    "order_id": "bigint",
    "user_id": "bigint",
    "total_amount": MONEY,
    "expire_time": "string",
    "paid_time": "string",
}


def _with_due_date(orders: DataFrame) -> DataFrame:
    """Add the ``due_date`` partition column, falling back to the payment date if the order has not arrived yet."""
    return orders.withColumn(
        "due_date", day_text(F.coalesce("placed.expires_at", "paid_at"))
    )


def _extract_placements_and_payments(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    is_insert = F.col("change_type") == "INSERT"
    placement = F.struct(
        "position",
        wall_time(fields["expire_time"]).alias("expires_at"),
        or_zero(integer(fields["user_id"])).alias("user_id"),
        or_zero(money(fields["total_amount"])).alias("total_amount"),
    )
    order_events = get_header_changes(records, UPSERTS).select(
        F.col("id").alias("order_id"),
        F.when(is_insert, placement).alias("placed"),
        F.when(
            ~is_insert & (fields["order_status"] == "PAID"),
            wall_time(fields["operate_time"]),
        ).alias("paid_at"),
    )
    return _with_due_date(order_events.dropna(how="all", subset=["placed", "paid_at"]))


def _get_first_placement_and_payment(rows: DataFrame) -> DataFrame:
    return _with_due_date(
        rows.groupBy("order_id").agg(
            *(F.min(name).alias(name) for name in ("placed", "paid_at"))
        )
    )


def _evaluate_payment_deadlines(orders: DataFrame, current_time: str) -> DataFrame:
    """Convert orders to alert rows. ``expire_time`` is null for orders that are not overdue."""
    deadline = F.col("placed.expires_at")
    paid_at = F.col("paid_at")
    is_overdue = (deadline < time_literal(current_time)) & (
        paid_at.isNull() | (paid_at > deadline)
    )
    return orders.select(
        "order_id",
        "placed.user_id",
        "placed.total_amount",
        F.when(is_overdue, time_text(deadline)).alias("expire_time"),
        time_text(paid_at).alias("paid_time"),
        "due_date",
    )


@dataclass(frozen=True)
class UnpaidOrdersJob(StreamJob):
    """Emits an alert when an order misses its payment deadline, and retracts it if an on-time payment arrives late.

    Stream time is the latest arrival timestamp in the CDC topic, so a replay produces the same alerts as the live
    run. Each batch re-evaluates only the orders it updates and those whose deadline passed since the previous batch.
    """

    output: str

    @property
    def _orders(self) -> CrossPartitionUpsertTable:
        rule = MergeRule(["order_id"], _get_first_placement_and_payment)
        return CrossPartitionUpsertTable(
            f"{self.output}/orders", _ORDER_STATE_SCHEMA, "due_date", rule
        )

    @property
    def _alerts(self) -> CrossPartitionUpsertTable:
        rule = replace(keep_latest(["order_id"]), keeps="expire_time IS NOT NULL")
        return CrossPartitionUpsertTable(
            f"{self.output}/alerts",
            {**_ALERT_SCHEMA, "due_date": "string"},
            "due_date",
            rule,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_time_store = BatchStateStore(f"{self.output}/clock", {"reached": TIME})
        timestamps = batch.select("arrived_at").unionByName(
            stream_time_store.receive(spark, batch_id), allowMissingColumns=True
        )
        previous_time, current_time = timestamps.selectExpr(
            "string(max(reached))", "string(max(greatest(reached, arrived_at)))"
        ).first()
        if current_time is None:
            return
        with cached(_extract_placements_and_payments(batch)) as order_events:
            self._orders.merge(order_events)
            due_orders = self._due_between(
                spark, previous_time or MIN_CHANGE_TIME, current_time
            )
            updated_orders = self._orders.fetch(
                order_events.select("order_id").distinct()
            )
            self._alerts.merge(
                _evaluate_payment_deadlines(
                    updated_orders.union(due_orders), current_time
                )
            )
        stream_time_store.leave(
            spark.range(0, 1, 1, 1).select(time_literal(current_time).alias("reached")),
            batch_id,
        )

    def _due_between(
        self, spark: SparkSession, start_time: str, end_time: str
    ) -> DataFrame:
        dates = [
            date
            for date in self._orders.partitions(spark)
            if date and start_time[:10] <= date <= end_time[:10]
        ]
        is_due = F.col("placed.expires_at").between(
            time_literal(start_time), time_literal(end_time)
        )
        return self._orders.read(spark, dates).filter(is_due)

    def settle(self, spark: SparkSession) -> None:
        self._alerts.fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._alerts.read(spark).select(*_ALERT_SCHEMA)
