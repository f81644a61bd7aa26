"""Market basket analysis. A *basket* is the set of distinct products in an order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import look_up, semi_join
from tillstream.runtime import materialise


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    return order_lines.select("order_id", "sku_id").dropna().distinct()


def find_frequent_itemsets(
    order_lines: DataFrame,
    max_size: int = 4,
    min_orders: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` products, with their lift.

    Itemsets grow by one product at a time (pattern growth). Baskets are filtered to frequent products, of which
    there are at most the mean basket size divided by ``min_support``, and identical baskets are merged. After each
    step, only products that gave a frequent extension are kept, so rare combinations are never enumerated.
    """
    items = materialise(get_basket_items(order_lines))
    num_baskets = items.select("order_id").distinct().count()
    is_frequent = F.col("order_count") >= max(
        min_orders, math.ceil(num_baskets * min_support)
    )
    frequent_items = materialise(
        items.groupBy("sku_id")
        .agg(F.count("*").alias("order_count"))
        .filter(is_frequent)
    )
    projected_baskets = materialise(
        semi_join(items, frequent_items, ["sku_id"])
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("sku_id")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(
            F.count("*").alias("orders"), F.array().cast("array<bigint>").alias("stem")
        )
    )
    itemsets_by_size = []
    num_partitions = int(
        order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for _ in range(2, max_size + 1):
        extended = projected_baskets.select(
            "*", F.posexplode("rest").alias("at", "sku_id")
        ).select(
            F.array_append("stem", F.col("sku_id")).alias("stem"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
            "orders",
        )
        # Spread a large basket's projections across tasks. An explicit partition count prevents AQE coalescing.
        repartitioned = extended.filter(F.size("rest") > 0).repartition(
            num_partitions, "stem", "rest"
        )
        projected_baskets = materialise(
            repartitioned.groupBy("stem", "rest").agg(F.sum("orders").alias("orders"))
        )
        itemsets = materialise(
            projected_baskets.withColumn("sku_id", F.explode("rest"))
            .groupBy("stem", "sku_id")
            .agg(F.sum("orders").alias("order_count"))
            .filter(is_frequent)
        )
        itemsets_by_size.append(itemsets)
        extensions = itemsets.groupBy("stem").agg(
            F.collect_list("sku_id").alias("extensions")
        )
        projected_baskets = (
            look_up(
                projected_baskets, extensions.filter(F.size("extensions") > 1), ["stem"]
            )
            .select(
                "stem", F.array_intersect("rest", "extensions").alias("rest"), "orders"
            )
            .filter(F.size("rest") > 1)
        )
    return _with_lift(
        reduce(DataFrame.union, itemsets_by_size), frequent_items, num_baskets
    )


def _with_lift(
    itemsets: DataFrame, frequent_items: DataFrame, num_baskets: int
) -> DataFrame:
    itemset_counts = itemsets.select(
        F.array_append("stem", F.col("sku_id")).alias("members"), "order_count"
    )
    item_support = frequent_items.select(
        "sku_id", (F.col("order_count") / num_baskets).alias("share")
    )
    return (
        itemset_counts.withColumn("sku_id", F.explode("members"))
        .join(item_support, "sku_id")
        .groupBy("members", "order_count")
        .agg(F.product("share").alias("share_by_chance"))
        .select(
            F.array_join(F.col("members").cast("array<string>"), ",").alias("sku_ids"),
            F.size("members").alias("set_size"),
            "order_count",
            (F.col("order_count") / num_baskets / F.col("share_by_chance")).alias(
                "lift"
            ),
        )
    )
