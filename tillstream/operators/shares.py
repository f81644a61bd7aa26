"""Sales shares of search hits by age band and gender, and the sale detail report that shows them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_money, percent
from tillstream.functions.times import validate_day
from tillstream.functions.values import or_zero
from tillstream.operators import search
from tillstream.operators.orders import WIDE_LINE_SCHEMA
from tillstream.runtime import cached, materialise

# Titles and slice labels for the dashboard's two pie charts. The age slices are under
# 20, 20 to 29, and 30 or more; the gender slices are male and female.
CHART_TITLES = {"age": "用户年龄占比", "gender": "用户性别占比"}
CHART_LABELS = {"age": ("20岁以下", "20岁到30岁", "30岁以上"), "gender": ("男", "女")}

TOP_AGES = 10
TOP_GENDERS = 2


def age_band(age: Column) -> Column:
    """Bucket an age as 0 (under 20), 1 (20 to 29) or 2 (30 and over); null if unknown."""
    return F.when(age < 20, 0).when(age < 30, 1).when(age >= 30, 2)


def encode_gender(gender: Column) -> Column:
    """Encode exactly 'M' as 0 and any other recorded gender as 1; null if unknown."""
    return (gender != "M").cast("int")


def _aggregate_slice_amounts(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum sales by ``keys`` for each slice and the denominator (``base``), over all ages and over the top ages."""
    buckets = (
        hits.groupingSets(
            [[*keys, "user_age"], [*keys, "user_gender"]],
            *keys,
            "user_age",
            "user_gender",
        )
        .agg(
            F.count("*").alias("hits"), sum_money("split_total_amount").alias("amount")
        )
        .filter(F.col("user_age").isNotNull() | F.col("user_gender").isNotNull())
    )
    is_age = F.col("user_age").isNotNull()
    frequency_window = Window.partitionBy(*keys, is_age).orderBy(
        F.desc("hits"), "user_age", "user_gender"
    )
    ranked = buckets.withColumn("place", F.row_number().over(frequency_window))
    conditions = {"base": is_age}
    for chart, slice_expr in (
        ("age", age_band(F.col("user_age"))),
        ("gender", encode_gender(F.col("user_gender"))),
    ):
        conditions.update(
            {
                f"{chart}_{index}": slice_expr == index
                for index in range(len(CHART_LABELS[chart]))
            }
        )
    totals = [
        F.struct(
            sum_money(F.when(condition, F.col("amount"))).alias("all_ages"),
            sum_money(
                F.when(condition & (F.col("place") <= TOP_AGES), F.col("amount"))
            ).alias("top_ages"),
        ).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        ranked.filter(is_age | (F.col("place") <= TOP_GENDERS))
        .groupBy(*keys)
        .agg(*totals)
    )


def _unpivot_slices(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def percent_of_base(slice_col: str, scope: str) -> Column:
        return or_zero(percent(f"{slice_col}.{scope}", f"base.{scope}"))

    slices = [
        F.struct(
            F.lit(chart).alias("chart"),
            F.lit(index).alias("slice_no"),
            F.lit(label).alias("label"),
            F.col(f"{chart}_{index}").alias("part"),
        )
        for chart, labels in CHART_LABELS.items()
        for index, label in enumerate(labels)
    ]
    return amounts.select(*keys, "base", F.inline(F.array(*slices))).select(
        *keys,
        "chart",
        "slice_no",
        "label",
        percent_of_base("part", "all_ages").alias("share_percent"),
        percent_of_base("part", "top_ages").alias("top_ages_percent"),
    )


def compute_sales_shares(hits: DataFrame) -> DataFrame:
    """Compute each slice's sales as a percentage of sales to buyers of known age. Always returns five rows.

    Only the two most frequent genders are included. ``top_ages_percent`` limits the age slices and the denominator
    to the ten most frequent ages. Gender slices include buyers of any or unknown age, so they can exceed 100%.
    """
    return _unpivot_slices(_aggregate_slice_amounts(hits, []), [])


def compute_daily_sales_shares(hits: DataFrame, days: DataFrame) -> DataFrame:
    """Like ``compute_sales_shares``, but per ``create_date`` in ``days``, with zeros on days without hits."""
    keys = ["create_date"]
    return _unpivot_slices(
        days.join(_aggregate_slice_amounts(hits, keys), keys, "left"), keys
    )


@dataclass(frozen=True)
class SaleDetail:
    """The result of an order search: the total hit count, one page of hits, and the data for both charts."""

    total: DataFrame
    page: DataFrame
    shares: DataFrame

    def as_rows(self) -> DataFrame:
        """Flatten the result into rows with the sections 'total', 'detail', 'age' and 'gender'."""
        total = self.total.selectExpr(
            "'total' AS section", "'hits' AS label", "double(total) AS value"
        )
        detail = self.page.selectExpr(
            "'detail' AS section",
            "string(rank_no) AS label",
            "double(split_total_amount) AS value",
            "detail_id",
            "sku_name",
        )
        charts = self.shares.selectExpr(
            "chart AS section", "label", "share_percent AS value"
        )
        return total.unionByName(charts).unionByName(detail, allowMissingColumns=True)

    def as_json(self) -> str:
        """Serialize to a JSON document with ``total``, the page's wide lines as ``detail`` and charts as ``stat``."""

        def collect_sorted(sort_col: str, item: Column, condition: Column) -> Column:
            return F.sort_array(
                F.collect_list(
                    F.when(condition, F.struct(sort_col, item.alias("item")))
                )
            )["item"]

        option = F.struct(
            F.col("label").alias("name"), F.col("share_percent").alias("value")
        )
        charts = (
            F.struct(
                F.lit(title).alias("title"),
                collect_sorted("slice_no", option, F.col("chart") == chart).alias(
                    "options"
                ),
            )
            for chart, title in CHART_TITLES.items()
        )
        document = F.struct(
            "total",
            self.page.agg(
                collect_sorted("rank_no", F.struct(*WIDE_LINE_SCHEMA), F.lit(True))
            )
            .scalar()
            .alias("detail"),
            self.shares.agg(F.array(*charts)).scalar().alias("stat"),
        )
        return self.total.select(
            F.to_json(document, {"ignoreNullFields": "false"})
        ).first()[0]


def sale_detail(
    wide_lines: DataFrame, day: str, keyword: str, page: int, page_size: int
) -> SaleDetail:
    """Search one day's wide lines for all tokens of a keyword. Results are paginated in order of relevance."""
    search.validate_page(page, page_size)
    with cached(
        wide_lines.filter(F.col("create_date") == validate_day(day)).select(
            *WIDE_LINE_SCHEMA
        )
    ) as day_lines:
        hits = materialise(search.score_hits(day_lines, keyword))
    return SaleDetail(
        total=hits.agg(F.count("*").alias("total")),
        page=search.get_page(hits, search.get_relevance_order(), page, page_size),
        shares=compute_sales_shares(hits),
    )
