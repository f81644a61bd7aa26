"""Attribution of orders to app visits. A visit matches a buyer when its ``uid`` is the user id as a decimal string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_money, share
from tillstream.functions.times import from_epoch_ms, period_start_ms
from tillstream.functions.values import non_empty, or_zero
from tillstream.operators.ranking import first_per_key
from tillstream.operators.timelines import with_timeline_aggregates, last_before

LOOKBACK_HOURS = 24


def _filter_signed_in(entries: DataFrame) -> DataFrame:
    return entries.filter(non_empty("uid").isNotNull())


def attribute_orders_to_last_visit(
    order_headers: DataFrame, entries: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """As-of join each order to its buyer's latest entry within the preceding ``lookback_hours``, if any.

    Visits and orders are scanned together on each buyer's timeline, so a very active buyer costs
    O(visits + orders) rather than O(visits * orders).
    """
    visits = first_per_key(
        _filter_signed_in(entries).select("uid", "ts", "position", "mid", "ch"),
        ["uid", "ts"],
        ["position"],
    ).select(
        "uid",
        from_epoch_ms("ts").alias("at"),
        F.struct(F.col("ts").alias("visit_ts"), "mid", "ch").alias("visit"),
    )
    orders = order_headers.select(
        F.col("user_id").cast("string").alias("uid"),
        F.col("ordered_at").alias("at"),
        "order_id",
        or_zero("total_amount").alias("total_amount"),
    )
    has_join_keys = F.col("uid").isNotNull() & F.col("at").isNotNull()
    # A visit has a null order id, so it sorts before an order with the same timestamp.
    timeline = with_timeline_aggregates(
        orders.filter(has_join_keys).unionByName(visits, allowMissingColumns=True),
        ["uid"],
        order=F.struct("at", "order_id"),
        chunk=period_start_ms("at", 60),
        latest=last_before("visit"),
    )
    is_within_lookback = from_epoch_ms("latest.visit_ts") >= F.col(
        "at"
    ) - F.make_dt_interval(hours=F.lit(lookback_hours))
    return (
        timeline.filter(F.col("order_id").isNotNull())
        .withColumn("visit", F.when(is_within_lookback, F.col("latest")))
        .unionByName(orders.filter(~has_join_keys), allowMissingColumns=True)
        .select("order_id", "total_amount", "visit.*")
    )


def compute_daily_conversion(order_headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the conversion rate, order count and revenue of signed-in visitors for each day with orders."""
    visitors = (
        _filter_signed_in(entries)
        .select("dt", "uid")
        .distinct()
        .withColumn("active", F.lit(True))
    )
    buyers = (
        order_headers.filter(F.col("ordered_at").isNotNull())
        .groupBy(
            F.col("create_date").alias("dt"),
            F.col("user_id").cast("string").alias("uid"),
        )
        .agg(F.count("*").alias("orders"), sum_money("total_amount").alias("spent"))
    )
    is_active = F.col("active")
    return (
        visitors.join(buyers, ["dt", "uid"], "full")
        .groupBy("dt")
        .agg(
            F.count("orders").alias("all_buyers"),
            F.count(is_active).alias("active_users"),
            F.count(F.when(is_active, F.col("orders"))).alias("buying_users"),
            or_zero(F.sum(F.when(is_active, F.col("orders")))).alias("order_count"),
            sum_money(F.when(is_active, F.col("spent"))).alias("amount"),
        )
        .filter(F.col("all_buyers") > 0)
        .drop("all_buyers")
        .withColumn("conversion", share("buying_users", "active_users"))
    )
