"""Keyword search over the titles (``sku_name``) of order lines."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstream.functions import text
from tillstream.functions.numbers import sum_money
from tillstream.functions.payloads import payload_digest
from tillstream.functions.values import non_empty, or_zero
from tillstream.operators.app_log import deduplicate_by_payload
from tillstream.operators.joins import look_up, salted_join
from tillstream.operators.ranking import number_rows, get_top_n_per_group
from tillstream.runtime import materialise

TITLE_COLUMN = "sku_name"

# Standard BM25 parameters for term saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def match_all(lines: DataFrame, keyword: str) -> DataFrame:
    """Return the lines whose title contains every token of the keyword."""
    return lines.filter(
        text.matches_all(
            TITLE_COLUMN, text.keyword_patterns(lines.sparkSession, keyword)
        )
    )


def match_any(
    lines: DataFrame, keyword: str, fields: Sequence[str] = ("*",)
) -> DataFrame:
    """Return ``fields`` and a ``matched_terms`` count for lines whose title contains any token of the keyword."""
    terms = text.keyword_patterns(lines.sparkSession, keyword)
    hits = lines.filter(text.matches_any(TITLE_COLUMN, terms))
    return hits.select(
        *fields, text.matched_terms(TITLE_COLUMN, terms).alias("matched_terms")
    )


def highlight(
    lines: DataFrame, keyword: str, opening: str = "<em>", closing: str = "</em>"
) -> DataFrame:
    """Return the lines that match any token, with the ``highlighted`` title and its highlight count, ``marks``."""
    terms = text.keyword_patterns(lines.sparkSession, keyword)
    return lines.filter(text.matches_any(TITLE_COLUMN, terms)).withColumns(
        {
            "highlighted": text.highlight_terms(TITLE_COLUMN, terms, opening, closing),
            "marks": text.occurrences(TITLE_COLUMN, *terms),
        }
    )


def score_hits(documents: DataFrame, keyword: str) -> DataFrame:
    """Return the lines that match every token, with their BM25 ``score``. Reads the corpus ``documents`` twice."""
    terms = text.keyword_patterns(documents.sparkSession, keyword)
    doc_length = text.token_count(TITLE_COLUMN)
    # Titles are heavily duplicated, so compute corpus statistics over distinct titles weighted by count.
    titles = documents.groupBy(TITLE_COLUMN).count().withColumn("length", doc_length)
    metrics = [
        F.col("length") > 0,
        F.col("length"),
        *map(F.col(TITLE_COLUMN).rlike, terms),
    ]
    totals = (
        or_zero(F.sum(metric.cast("bigint") * F.col("count"))) for metric in metrics
    )
    doc_count, total_tokens, *doc_freqs = titles.agg(*totals).first()
    length_norm = BM25_K1 * (
        1
        - BM25_B
        + BM25_B * doc_length / (total_tokens / doc_count if doc_count else 1.0)
    )
    score = F.lit(0.0)
    for term, doc_freq in zip(terms, doc_freqs):
        idf = math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = text.occurrences(TITLE_COLUMN, term)
        score += idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    return documents.filter(text.matches_all(TITLE_COLUMN, terms)).withColumn(
        "score", score
    )


def get_relevance_order() -> list[Column]:
    """Return the sort order for scored hits. Scores are rounded so floating-point error cannot reorder ties."""
    return [F.round("score", 6).desc(), F.col("detail_id")]


def validate_page(page: int, page_size: int) -> None:
    if page < 1 or page_size < 1:
        raise ValueError(
            f"page number and page size start at 1, got page {page} of size {page_size}"
        )


def get_page(
    hits: DataFrame, order: Sequence[Column], page: int, page_size: int
) -> DataFrame:
    """Return one page of hits with their overall ``rank_no``. Spark plans this as a top-k, not a full sort."""
    validate_page(page, page_size)
    offset = (page - 1) * page_size
    page_hits = hits.orderBy(*order).offset(offset).limit(page_size)
    return page_hits.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*order)) + offset
    )


def paginate_hits(
    hits: DataFrame, order: Sequence[Column], page_size: int
) -> DataFrame:
    """Add the 1-based ``page_no`` and ``page_row``, and the ``total`` hit count, to every hit."""
    validate_page(1, page_size)
    numbered, total = number_rows(hits, order, "rank_no")
    return numbered.select(
        *hits.columns,
        F.expr(f"(rank_no - 1) div {page_size} + 1").alias("page_no"),
        ((F.col("rank_no") - 1) % page_size + 1).cast("int").alias("page_row"),
        F.lit(total).cast("bigint").alias("total"),
    )


def aggregate_sales_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate line count and sales by ``keys``, dropping lines where any key is null."""
    return (
        lines.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            sum_money("split_total_amount").alias("amount"),
        )
    )


def compute_facets(hits: DataFrame, facet_sizes: Mapping[str, int]) -> DataFrame:
    """Compute each facet's N most frequent values and their sales in one pass. ``facet_sizes`` maps column to N."""

    def build_bucket(column: str) -> Column:
        is_numeric = isinstance(hits.schema[column].dataType, NumericType)
        return F.struct(
            F.lit(column).alias("facet"),
            F.lit(facet_sizes[column]).alias("size"),
            (F.col(column) if is_numeric else F.lit(0)).cast("bigint").alias("number"),
            non_empty(F.col(column).cast("string")).alias("bucket_value"),
        )

    facet_values = hits.select(
        "split_total_amount", F.inline(F.array(*map(build_bucket, facet_sizes)))
    )
    buckets = aggregate_sales_by(
        facet_values, "facet", "size", "number", "bucket_value"
    )
    order = [F.desc("line_count"), "number", "bucket_value"]
    return (
        get_top_n_per_group(buckets, ["facet"], order, max(facet_sizes.values()))
        .filter(F.col("rank_no") <= F.col("size"))
        .select("facet", "rank_no", "bucket_value", "line_count", "amount")
    )


def compute_keyword_demand(searches: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the search count, distinct devices and sales of matching lines for each in-app search keyword.

    Keywords and titles are deduplicated first. Each keyword is then joined only to the titles that contain
    its rarest token, since every match must contain it.
    """
    keywords = materialise(
        deduplicate_by_payload(searches, "keyword", "mid")
        .groupBy(F.array_join(text.token_set("keyword"), " ").alias("terms"))
        .agg(F.count("*").alias("searches"), F.count_distinct("mid").alias("devices"))
        .filter(F.col("terms") != "")
    )
    keyword_tokens = keywords.select(
        "terms", F.explode(F.split("terms", " ")).alias("token")
    )
    titles = materialise(
        _aggregate_sales_by_token_set(lines, keyword_tokens.select("token").distinct())
    )
    postings = titles.withColumn("token", F.explode("tokens"))
    rarest_tokens = (
        look_up(
            keyword_tokens,
            postings.groupBy("token").agg(F.count("*").alias("titles")),
            ["token"],
            "left",
        )
        .groupBy("terms")
        .agg(F.min(F.struct(or_zero("titles"), "token"))["token"].alias("token"))
    )
    sales = (
        salted_join(postings, rarest_tokens, ["token"], spread_by="tokens")
        .filter(F.size(F.array_except(F.split("terms", " "), "tokens")) == 0)
        .groupBy("terms")
        .agg(
            F.sum("line_count").alias("line_count"), sum_money("amount").alias("amount")
        )
    )
    return keywords.join(sales, "terms", "left").withColumns(
        {"line_count": or_zero("line_count"), "amount": or_zero("amount")}
    )


def _aggregate_sales_by_token_set(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate sales by set of searched tokens, merging titles that differ only in out-of-vocabulary tokens."""
    title_tokens = aggregate_sales_by(lines, TITLE_COLUMN).select(
        payload_digest(TITLE_COLUMN).alias("title"),
        "line_count",
        "amount",
        F.explode(text.token_set(TITLE_COLUMN)).alias("token"),
    )
    return (
        look_up(title_tokens, vocabulary, ["token"], "left_semi")
        .groupBy("title", "line_count", "amount")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .groupBy("tokens")
        .agg(
            F.sum("line_count").alias("line_count"), sum_money("amount").alias("amount")
        )
    )
