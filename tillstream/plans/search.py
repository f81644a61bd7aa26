"""Order searches on the database snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.values import or_zero
from tillstream.operators import search, shares
from tillstream.operators.app_log import searches
from tillstream.operators.orders import with_buyer
from tillstream.operators.ranking import number_rows, get_top_n_per_group
from tillstream.operators.sales import compute_line_totals
from tillstream.plans.defaults import ALL_WORDS_KEYWORD, ANY_WORD_KEYWORD, SALE_DAY
from tillstream.runtime import cached, materialise
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table

FACET_SIZES = {"create_hour": 24, "user_gender": 2, "user_age": 10, "province_id": 10}

_HEADER_FACTS = ("province_id", "ordered_at", "create_date", "create_hour")


def _get_hits_with_buyers(
    spark: SparkSession, data_dir: str, keyword: str
) -> DataFrame:
    """Return search hits with header and buyer attributes, filtering by title first so only hits are joined."""
    snapshot = Snapshot(data_dir)
    hits = search.match_all(snapshot.lines(spark), keyword).join(
        snapshot.headers(spark), "order_id"
    )
    hits = materialise(
        hits.select("detail_id", "split_total_amount", "user_id", *_HEADER_FACTS)
    )
    return with_buyer(hits, snapshot.users(spark), spread_by="detail_id")


def sale_detail(
    spark: SparkSession,
    data_dir: str,
    day: str = SALE_DAY,
    keyword: str = ALL_WORDS_KEYWORD,
    page: int = 2,
    size: int = 5,
) -> DataFrame:
    """Return one day's search results: the hit count, a page of hits, and sales shares by age band and gender."""
    return shares.sale_detail(
        Snapshot(data_dir).wide_lines(spark, day), day, keyword, page, size
    ).as_rows()


def paged_hits(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD, size: int = 20
) -> DataFrame:
    """Paginate the order lines that match all keyword terms, newest first."""
    lines = read_table(spark, data_dir, "order_detail").selectExpr(
        "id AS detail_id", "sku_name", "create_time"
    )
    sort_order = [F.desc_nulls_last("create_time"), F.col("detail_id")]
    return search.paginate_hits(
        search.match_all(lines, keyword), sort_order, size
    ).drop("create_time")


def any_word_hits(
    spark: SparkSession,
    data_dir: str,
    keyword: str = ANY_WORD_KEYWORD,
    fields: tuple[str, ...] = ("detail_id", "sku_name", "order_price"),
) -> DataFrame:
    """Return the selected fields of the order lines that match any keyword term."""
    return search.match_any(Snapshot(data_dir).lines(spark), keyword, fields)


def largest_hits(
    spark: SparkSession, data_dir: str, keyword: str = ANY_WORD_KEYWORD, size: int = 2
) -> DataFrame:
    """Return the top ``size`` hits by amount for each day."""
    dated_lines = (
        Snapshot(data_dir).order_lines(spark).filter(F.col("ordered_at").isNotNull())
    )
    hits = search.match_any(dated_lines, keyword).withColumn(
        "split_total_amount", or_zero("split_total_amount")
    )
    top_hits = get_top_n_per_group(
        hits, ["create_date"], [F.desc("split_total_amount"), "detail_id"], size
    )
    return top_hits.select(
        "create_date", "rank_no", "detail_id", "sku_name", "split_total_amount"
    )


def highlighted_hits(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD
) -> DataFrame:
    """Return the titles that match any keyword term, with the matching terms highlighted."""
    return search.highlight(Snapshot(data_dir).lines(spark), keyword).select(
        "detail_id", "highlighted", "marks"
    )


def ranked_hits(
    spark: SparkSession,
    data_dir: str,
    day: str = SALE_DAY,
    keyword: str = ALL_WORDS_KEYWORD,
) -> DataFrame:
    """Rank one day's hits by BM25 relevance."""
    with cached(
        Snapshot(data_dir)
        .order_lines(spark, day)
        .select("detail_id", search.TITLE_COLUMN)
    ) as lines:
        hits = search.score_hits(lines, keyword).select("detail_id", "score")
        ranked, _ = number_rows(hits, search.get_relevance_order(), "rank_no")
    return ranked


def amount_by_age(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD
) -> DataFrame:
    """Aggregate sales matching the keyword by day and buyer age."""
    return search.aggregate_sales_by(
        _get_hits_with_buyers(spark, data_dir, keyword), "create_date", "user_age"
    )


def amount_by_gender(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD
) -> DataFrame:
    """Aggregate sales matching the keyword by day and recorded gender."""
    return search.aggregate_sales_by(
        _get_hits_with_buyers(spark, data_dir, keyword), "create_date", "user_gender"
    )


def daily_shares(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD
) -> DataFrame:
    """Compute a keyword's sales shares by age band and gender for every day with an order line."""
    snapshot = Snapshot(data_dir)
    days = (
        snapshot.headers(spark)
        .join(compute_line_totals(snapshot.lines(spark)), "order_id")
        .select("create_date")
    )
    sales_shares = shares.compute_daily_sales_shares(
        _get_hits_with_buyers(spark, data_dir, keyword), days.dropna().distinct()
    )
    return sales_shares.drop("chart", "slice_no")


def facets(
    spark: SparkSession, data_dir: str, keyword: str = ALL_WORDS_KEYWORD
) -> DataFrame:
    """Return the most frequent hours, genders, ages and provinces among a keyword's hits, with their sales."""
    return search.compute_facets(
        _get_hits_with_buyers(spark, data_dir, keyword), FACET_SIZES
    )


def keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every search keyword in the app log against all order lines in one batch."""
    return search.compute_keyword_demand(
        searches(read_table(spark, data_dir, "app_log")),
        Snapshot(data_dir).lines(spark),
    )
