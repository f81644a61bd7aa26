"""Line deduplication by per-host frequency, using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import document_key
from tillstream.llm.lines import (
    count_documents_per_line,
    hash_lines,
    lines_by_document,
    remove_lines,
)
from tillstream.operators.joins import look_up
from tillstream.runtime import scratch_tables, materialize

_WHITE_SPACE = " \t\n\v\f\r"


def drop_boilerplate(
    docs: DataFrame, host: str = "source", *, ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines that appear on more than ``ratio`` of their host's pages, and add ``n_removed_lines``.

    A boilerplate line is removed from every page of that host only. It must also appear on at least ``min_pages``
    pages, otherwise every line of a small site would qualify. Lines exactly at the ratio are kept.

    Lines are split on line feeds and trimmed before comparison; blank lines are kept. A line counts once per page,
    and duplicate rows count as one page. Null or empty text counts as a page and is returned unchanged. Rows with
    a null host are grouped as a single host.
    """
    totals = docs.groupBy(F.xxhash64(host).alias("host")).agg(
        F.count_distinct(document_key(host)).alias("pages")
    )
    with scratch_tables(docs.sparkSession) as store:
        lines = store(
            hash_lines(
                docs, host, lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
            ).drop("content")
        )
        frequent_lines = count_documents_per_line(lines).filter(
            F.col("documents") >= min_pages
        )
        boilerplate = look_up(frequent_lines, totals, ["host"]).filter(
            F.col("documents") / F.col("pages") > ratio
        )
        return remove_lines(
            docs,
            host,
            materialize(lines_by_document(lines, store(boilerplate.select("line")))),
        )
