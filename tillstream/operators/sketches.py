"""Approximate aggregations using mergeable, bounded-size sketches, so no task holds all of a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import day_text, epoch_ms
from tillstream.functions.values import default_if_empty
from tillstream.schemas import MONEY

DAILY_SKETCH_SCHEMA = {"dt": "string", "sketch": "binary"}

# 2**15 HyperLogLog registers: at most 32 kB per day and a standard error of about 0.6 percent.
_HLL_BITS = 15

# A frequent-items sketch's maximum count error is this factor * total rows / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_device_sketches(activity: DataFrame) -> DataFrame:
    return activity.groupBy("dt").agg(
        F.hll_sketch_agg("mid", _HLL_BITS).alias("sketch")
    )


def estimate_devices_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active devices per day, week (starting Monday), month and overall."""
    period_starts = {
        "day": F.col("dt"),
        "week": day_text(F.trunc("dt", "week")),
        "month": day_text(F.trunc("dt", "month")),
        "all": F.lit("all"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot("sketch", list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices_estimate"))
    )


def _estimate_quantiles(
    df: DataFrame, group_col: str, value: Column, points: Sequence[int], scale: int
) -> DataFrame:
    """Return the group ``size`` and a quantile ``estimate`` of the integer ``value`` per group and ``point``.

    Each estimate is a value from the group, with a relative rank error of at most ``1 / (10 * scale)``.
    """
    estimates = F.percentile_approx(
        value, [point / scale for point in points], 10 * scale
    )
    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        estimates.alias("all"),
    )
    # Clamp to the group's min and max: the sketch stores doubles, which can round a 16-digit value out of range.
    return group_stats.select("*", F.posexplode("all").alias("place", "rough")).select(
        group_col,
        F.lit(list(points))[F.col("place")].alias("point"),
        "size",
        F.greatest("low", F.least("rough", "high")).alias("estimate"),
    )


def estimate_order_amount_quantiles(
    headers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order amount percentiles per province and overall ('all')."""
    province = default_if_empty(F.col("province_id").cast("string"), "unknown")
    orders = headers.filter(F.col("total_amount").isNotNull()).select(
        (F.col("total_amount") * 100).cast("bigint").alias("cents"),
        F.explode(F.array(province, F.lit("all"))).alias("province"),
    )
    return _estimate_quantiles(
        orders, "province", F.col("cents"), percentiles, 100
    ).select(
        "province",
        F.col("point").alias("percentile_no"),
        F.col("size").alias("order_count"),
        (F.col("estimate").cast("decimal(18,0)") / 100)
        .cast(MONEY)
        .alias("amount_estimate"),
    )


def estimate_arrival_delay_quantiles(
    events: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of the delay between event time and arrival time, per arrival date."""
    delays = events.select(
        day_text("arrived_at").alias("arrival_date"),
        (epoch_ms("arrived_at") - F.col("ts")).alias("delay"),
    )
    estimates = _estimate_quantiles(
        delays, "arrival_date", F.col("delay"), per_milles, 1000
    )
    return estimates.toDF(
        "arrival_date", "per_mille", "event_count", "delay_ms_estimate"
    )


def find_heavy_hitters(
    events: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return, per field, every value with a relative frequency of at least ``min_share`` and none below half of it.

    The frequent-items sketch tracks enough values to keep its error below ``min_share / 4``, and the
    threshold is set midway between the two bounds.
    """
    max_tracked = round(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = round(2 / min_share)
    field_values = events.unpivot([], list(fields), "field_name", "field_value").filter(
        F.col("field_value") != ""
    )
    return (
        field_values.groupBy("field_name", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(field_value, {max_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.sum("n").alias("field_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            "field_name",
            "field_total",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("field_total"))
        .selectExpr(
            "field_name",
            "item AS field_value",
            "count AS count_estimate",
            "field_total",
        )
    )
