"""Batch reports on orders and sales."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import attribution, baskets, centrality, sales, sketches
from tillstream.operators.app_log import entries
from tillstream.operators.changes import UPSERTS, get_header_changes
from tillstream.runtime import make_unique_path
from tillstream.sinks.tables import store_new
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header and line amounts do not reconcile, or whose header or lines are missing."""
    snapshot = Snapshot(data_dir)
    return sales.reconcile_orders(snapshot.headers(spark), snapshot.lines(spark))


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each buyer and province key referenced by orders, reporting its match status and order count."""
    snapshot = Snapshot(data_dir)
    return sales.compute_dimension_coverage(
        snapshot.headers(spark), snapshot.users(spark), snapshot.provinces(spark)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of each order status transition in the change stream."""
    return sales.compute_status_transitions(
        get_header_changes(read_table(spark, data_dir, "db_changes"), UPSERTS)
    )


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by province, including area and ISO codes for maps."""
    snapshot = Snapshot(data_dir)
    return sales.province_sales(
        snapshot.headers(spark), snapshot.lines(spark), snapshot.provinces(spark)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return sales for every combination of day, province, age band and gender."""
    snapshot = Snapshot(data_dir)
    cube = sales.sales_cube(snapshot.headers_with_buyers(spark), snapshot.lines(spark))
    return store_new(cube, make_unique_path(spark, "sales-cube"))


def province_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each province."""
    return sales.best_sellers(Snapshot(data_dir).order_lines(spark), "province_id")


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of its buyer's latest visit within a 24-hour lookback window."""
    visits = entries(read_table(spark, data_dir, "app_log"), "uid", "ch")
    return attribution.attribute_orders_to_last_visit(
        Snapshot(data_dir).headers(spark), visits
    )


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day conversion rate and order amount for each day's signed-in visitors."""
    visits = entries(read_table(spark, data_dir, "app_log"), "uid")
    return attribution.compute_daily_conversion(
        Snapshot(data_dir).headers(spark), visits
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per province and overall."""
    return sketches.estimate_order_amount_quantiles(Snapshot(data_dir).headers(spark))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return baskets.find_frequent_itemsets(Snapshot(data_dir).lines(spark))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return centrality.compute_copurchase_rank(Snapshot(data_dir).lines(spark))
