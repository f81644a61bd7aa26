"""Sales reports over typed order headers and lines.

Where possible, lines are pre-aggregated per order before being joined to headers, so that the join is
one-to-one and each order contributes a single row regardless of its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.keys import rowkey
from tillstream.functions.numbers import sum_money, percent
from tillstream.functions.times import day_text, epoch_seconds
from tillstream.functions.values import non_empty, default_if_empty, or_zero, wall_time
from tillstream.operators.orders import with_province
from tillstream.operators.ranking import get_top_n_per_group
from tillstream.operators.shares import age_band, encode_gender
from tillstream.operators.timelines import MINUTE_MS, get_arrival_chunk, find_run_starts
from tillstream.schemas import MONEY_TOTAL

LEADERBOARD_SIZE = 10


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``amount`` per ``order_id``."""
    return (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_money("split_total_amount").alias("amount"),
        )
    )


def _get_dated_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    return headers.filter(F.col("ordered_at").isNotNull()).join(
        compute_line_totals(lines), "order_id"
    )


def reconcile_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, or a total excluding freight that differs from the sum of the lines."""
    subtotal = (
        or_zero("total_amount") - or_zero("feight_fee") + or_zero("feight_fee_reduce")
    )
    orders = (
        headers.select("order_id", subtotal.cast(MONEY_TOTAL).alias("header_amount"))
        .join(compute_line_totals(lines), "order_id", "full")
        .withColumns(
            {"line_count": or_zero("line_count"), "line_amount": or_zero("amount")}
        )
        .withColumn(
            "difference",
            (F.col("header_amount") - F.col("line_amount")).cast(MONEY_TOTAL),
        )
    )
    problem = (
        F.when(F.col("header_amount").isNull(), "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("difference") != 0, "amount_differs")
    )
    return orders.select(
        "order_id",
        problem.alias("problem"),
        "line_count",
        "line_amount",
        "header_amount",
        "difference",
    ).filter(F.col("problem").isNotNull())


def province_sales(
    headers: DataFrame, lines: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers and sales per day and province, with province codes for map visualizations."""
    daily_sales = (
        _get_dated_orders(headers, lines)
        .groupBy("create_date", or_zero("province_id").alias("province_id"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            sum_money("amount").alias("amount"),
        )
        .withColumn(
            "day_amount", F.sum("amount").over(Window.partitionBy("create_date"))
        )
    )
    return with_province(daily_sales, provinces).select(
        "create_date",
        "province_id",
        "province_name",
        "province_area_code",
        "province_iso_code",
        "province_3166_2_code",
        "order_count",
        "buyers",
        "amount",
        or_zero(percent("amount", "day_amount")).alias("percent_of_day"),
    )


def sales_cube(headers_with_buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a sales cube over day, province, age band and gender. Rolled-up dimensions have the value 'all'."""
    dimensions = {
        "create_date": F.col("create_date"),
        "province": F.col("province_id").cast("string"),
        "age_band": F.get(F.lit(["<20", "20-29", ">=30"]), age_band(F.col("user_age"))),
        "gender": F.get(F.lit(["male", "female"]), encode_gender(F.col("user_gender"))),
    }
    return (
        _get_dated_orders(headers_with_buyers, lines)
        .withColumns(
            {
                name: default_if_empty(value, "unknown")
                for name, value in dimensions.items()
            }
        )
        .cube(*dimensions)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            sum_money("amount").alias("amount"),
        )
        .fillna("all", subset=list(dimensions))
    )


def best_sellers(
    lines: DataFrame, group_col: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` products by sales per group, each with its last non-empty title by ``detail_id``."""
    products = lines.dropna(subset=[group_col, "sku_id"]).groupBy(group_col, "sku_id")
    title = F.max_by(
        "sku_name", F.when(non_empty("sku_name").isNotNull(), F.col("detail_id"))
    ).alias("sku_name")
    amount = sum_money("split_total_amount").alias("amount")
    units = or_zero(F.sum("sku_num")).alias("units")
    return rank_top_products(products.agg(title, amount, units), group_col, n)


def rank_top_products(
    products: DataFrame, group_col: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top ``n`` products per group by ``amount``. ``group_col`` must be the first column of ``products``."""
    top_products = get_top_n_per_group(
        products, [group_col], [F.desc("amount"), "sku_id"], n
    )
    return top_products.select(group_col, "rank_no", *products.columns[1:])


def compute_status_transitions(header_changes: DataFrame) -> DataFrame:
    """Compute the count and the mean and maximum duration in seconds of each order status transition."""
    fields = F.col("fields")
    statuses = (
        header_changes.select(
            "id",
            "position",
            non_empty(fields["order_status"]).alias("to_status"),
            epoch_seconds(
                wall_time(F.coalesce(fields["operate_time"], fields["create_time"]))
            ).alias("since"),
        )
        .dropna()
        .distinct()
    )
    run_starts = find_run_starts(
        statuses, ["id"], "position", get_arrival_chunk(MINUTE_MS), "to_status", "since"
    )
    transitions = run_starts.filter("previous IS NOT NULL").withColumn(
        "from_status", F.col("previous.to_status")
    )
    duration_s = F.col("since") - F.col("previous.since")
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("moves"),
        F.avg(duration_s).alias("mean_seconds"),
        F.max(duration_s).alias("max_seconds"),
    )


def compute_dimension_coverage(
    headers: DataFrame, users: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return each user and province referenced by orders, with its dimension lookup result and order count."""

    def join_dimension(name: str, dimension: DataFrame) -> DataFrame:
        order_counts = headers.groupBy(F.col(f"{name}_id").alias("id")).agg(
            F.count("*").alias("order_count")
        )
        joined = order_counts.dropna().join(
            dimension.withColumn("found", F.lit(True)), "id", "left"
        )
        return joined.withColumn("dimension", F.lit(name))

    user_dim = users.select(
        "id",
        day_text("birthday").alias("birthday"),
        non_empty("gender").alias("gender"),
    )
    province_dim = provinces.select("id", non_empty("name").alias("province_name"))
    coverage = join_dimension("user", user_dim).unionByName(
        join_dimension("province", province_dim), allowMissingColumns=True
    )
    return coverage.select(
        "dimension",
        "id",
        rowkey("id").alias("rowkey"),
        F.col("found").isNotNull().alias("found"),
        "birthday",
        "gender",
        "province_name",
        "order_count",
    )
