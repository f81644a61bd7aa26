"""Find and remove lines repeated across a host's documents, using only built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import join_annotations, bind, document_key


def hash_lines(
    docs: DataFrame, host_col: str, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc``, ``host``, ``position`` and ``content`` for each line that is non-empty after normalisation.

    ``line`` is a 64-bit hash of the host and the normalised line. Rows with a null host are treated as one host.
    """
    keyed = docs.select(
        document_key(host_col).alias("doc"), F.xxhash64(host_col).alias("host"), "text"
    )
    lines = keyed.select(
        "doc", "host", F.posexplode(F.split("text", "\n")).alias("position", "content")
    )
    # Drop empty lines with explode, because a filter would make Spark normalise each line twice.
    normalised = F.explode(F.array_remove(F.array(normalise(F.col("content"))), ""))
    return lines.withColumn("line", normalised).withColumn(
        "line", F.xxhash64("host", "line")
    )


def count_documents_per_line(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the distinct ``documents`` for each ``host`` and ``line``, and compute any ``extra_aggs``.

    Spark counts distinct values in two stages, so partial aggregation limits skew from a line found on every page.
    """
    return lines.groupBy("host", "line").agg(
        F.count_distinct("doc").alias("documents"), *extra_aggs
    )


def lines_by_document(
    lines: DataFrame, lines_to_remove: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Group the lines matching ``lines_to_remove`` by ``doc``, with their ``positions`` and any ``extra_aggs``."""
    matched = (
        lines.join(lines_to_remove, "line", "left_semi").drop("host", "line").distinct()
    )
    return matched.groupBy("doc").agg(
        F.collect_list("position").alias("positions"), *extra_aggs
    )


def remove_lines(docs: DataFrame, host_col: str, removals: DataFrame) -> DataFrame:
    """Remove the lines listed by :func:`lines_by_document`, adding ``n_removed_lines`` and its extra counts."""

    def build_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            positions = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removal["positions"]
            )
            return F.array_join(
                F.transform(positions, lambda position: lines[position]), "\n"
            )

        counts = {"n_removed_lines": F.array_size(removal["positions"])}
        counts |= {name: removal[name] for name in removals.columns[2:]}
        text = F.when(removal.isNull(), F.col("text")).otherwise(
            bind(F.split("text", "\n"), join_remaining_lines)
        )
        return {"text": text} | {
            name: F.coalesce(count, F.lit(0)).cast("long")
            for name, count in counts.items()
        }

    return join_annotations(docs, document_key(host_col), removals, build_columns)
