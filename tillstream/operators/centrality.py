"""PageRank over the product co-purchase graph.

The edge between two products is weighted by the number of orders containing both. An order with a thousand products
yields a million edges, so scores are computed from (order, product) rows and neighbour counts from bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import or_zero
from tillstream.operators.baskets import get_basket_items
from tillstream.operators.joins import look_up
from tillstream.operators.ranking import number_rows
from tillstream.runtime import materialise

DAMPING = 0.85

_MAX_ITERATIONS = 500
# Target number of products per salt bucket when joining a basket to its own bitmap.
_PRODUCTS_PER_SALT = 256


def compute_copurchase_rank(
    order_lines: DataFrame, damping: float = DAMPING, tolerance: float = 1e-8
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each product that shares an order with another.

    The relative error of every score is at most ``tolerance``.
    """
    items = materialise(get_basket_items(order_lines))
    items = items.join(materialise(_deduplicate_baskets(items)), "order_id")
    products = items.groupBy("sku_id").agg(
        F.sum("copies").alias("orders"),
        F.sum(F.col("copies") * (F.col("size") - 1)).alias("weight"),
        F.max(F.struct("size", "order_id")).alias("home"),
    )
    products, product_count = number_rows(products, ["home", "sku_id"], "product")
    if not product_count:
        return products.selectExpr(
            "sku_id", "weight AS neighbours", "double(weight) AS score"
        )
    indexed_items = items.join(products, "sku_id").withColumn(
        "is_home", F.expr("order_id = home.order_id")
    )
    items = materialise(
        indexed_items.select("order_id", "size", "copies", "product", "is_home")
    )
    scores = _solve_pagerank(items, products, product_count, damping, tolerance)
    return (
        _count_neighbours(items, products)
        .join(scores, "product")
        .select("sku_id", "neighbours", "score")
    )


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Deduplicate multi-product baskets by 128-bit digest, keeping one ``order_id`` and the number of ``copies``."""
    digest = (
        F.bit_xor(F.xxhash64(F.lit(half), "sku_id")).alias(half)
        for half in ("low", "high")
    )
    baskets = (
        items.groupBy("order_id")
        .agg(F.count("*").alias("size"), *digest)
        .filter("size > 1")
    )
    by_digest = baskets.groupBy("size", "low", "high")
    return by_digest.agg(
        F.max("order_id").alias("order_id"), F.count("*").alias("copies")
    ).drop("low", "high")


def build_basket_bitmaps(items: DataFrame) -> DataFrame:
    """Encode each basket's product indices as a bitmap, with one row per non-zero ``word`` of 64 ``bits``."""
    return items.groupBy(
        "order_id", "size", F.expr("product div 64").alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(product % 64)))").alias("bits"))


def join_basket_bitmaps(items: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join each item to every word of its basket's bitmap.

    Large baskets are salted because adaptive query execution (AQE) cannot detect skew in a join's output.
    """
    num_salts = F.ceil(F.col("size") / _PRODUCTS_PER_SALT)
    return (
        items.select(
            "order_id", "product", F.pmod(F.xxhash64("product"), num_salts).alias("lot")
        )
        .repartition(
            items.sparkSession.sparkContext.defaultParallelism, "order_id", "lot"
        )
        .join(
            bitmaps.withColumn("lot", F.explode(F.sequence(F.lit(0), num_salts - 1))),
            ["order_id", "lot"],
        )
    )


def _count_neighbours(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact number of distinct neighbours of each product.

    A product's largest basket (``home``) is counted from its size alone. The bitmaps of its other baskets are
    ORed together, and only bits missing from ``home`` add to the count. Products are indexed in ``home`` order,
    so a large basket spans few bitmap words.
    """
    bitmaps = build_basket_bitmaps(items)
    other_basket_bitmaps = (
        join_basket_bitmaps(items.filter("NOT is_home"), bitmaps)
        .groupBy("product", "word")
        .agg(F.bit_or("bits").alias("met"))
        .join(products.select("product", "home.order_id"), "product")
    )
    extra_counts = (
        look_up(other_basket_bitmaps, bitmaps, ["order_id", "word"], "left")
        .groupBy("product")
        .agg(F.expr("sum(bit_count(met & ~coalesce(bits, 0)))").alias("added"))
    )
    neighbours = F.col("home.size") - 1 + or_zero("added")
    return products.join(extra_counts, "product", "left").select(
        "product", "sku_id", neighbours.alias("neighbours")
    )


def _sum_by_basket(items: DataFrame, values: DataFrame) -> DataFrame:
    """For each item, sum ``value`` over all copies of its basket."""
    basket_sums = (
        items.join(values, "product")
        .groupBy("order_id")
        .agg(F.expr("sum(value * copies) AS basket_sum"))
    )
    return look_up(items, basket_sums, ["order_id"]).select("product", "basket_sum")


def _solve_pagerank(
    items: DataFrame,
    products: DataFrame,
    product_count: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve the PageRank equations with the preconditioned conjugate gradient method.

    Substituting ``score = weight * y`` gives ``(weight - damping * adjacency) y = teleport``, a symmetric positive
    definite system. Solving it takes far fewer iterations than power iteration, and the Chronopoulos and Gear
    (1989) variant needs two Spark actions per iteration: one for the matrix-vector product and one for the sums.

    Each product's state holds its ``y``, the ``residual`` of its equation, the search ``direction`` and that
    direction's ``image`` under the matrix. Scores depend positively on the teleport terms, so once every residual
    is within ``tolerance`` relative to its teleport term, every score's relative error is within ``tolerance`` too.
    """
    teleport = (1 - damping) / product_count
    weight, residual, direction, image = map(
        F.col, ("weight", "residual", "direction", "image")
    )
    scaled_residual = residual / weight
    matvec = (weight + damping * F.col("orders")) * scaled_residual - damping * F.col(
        "basket_sum"
    )
    state = products.select("product", "orders", "weight").withColumns(
        {
            "residual": F.lit(teleport),
            **dict.fromkeys(("y", "direction", "image"), F.lit(0.0)),
        }
    )
    state_aggs = [
        F.sum(name).alias(name) for name in (*state.columns[1:], "basket_sum")
    ]
    previous_norm = alpha = None
    for _ in range(_MAX_ITERATIONS):
        sums = _sum_by_basket(
            items, state.select("product", scaled_residual.alias("value"))
        )
        state = materialise(
            state.unionByName(sums, allowMissingColumns=True)
            .groupBy("product")
            .agg(*state_aggs)
        )
        norm, curvature, max_residual = state.agg(
            F.sum(residual * scaled_residual),
            F.sum(matvec * scaled_residual),
            F.max(F.abs(residual)),
        ).first()
        if max_residual <= tolerance * teleport:
            return state.select("product", (weight * F.col("y")).alias("score"))
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha if alpha else curvature)
        previous_norm = norm
        state = (
            state.withColumns(
                {
                    "direction": scaled_residual + beta * direction,
                    "image": matvec + beta * image,
                }
            )
            .withColumns(
                {
                    "y": F.col("y") + alpha * direction,
                    "residual": residual - alpha * image,
                }
            )
            .drop("basket_sum")
        )
    raise RuntimeError(f"PageRank did not converge in {_MAX_ITERATIONS} passes")
