"""First/last per key, top-N and row numbering, without shuffling a whole group into a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.runtime import cached, materialise


def _get_extreme_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [*order, *(name for name in rows.columns if name not in (*keys, *order))]
    aggregated = rows.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) AS _chosen")
    )
    return aggregated.selectExpr(
        *(name if name in keys else f"_chosen.{name}" for name in rows.columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation reduces skewed keys before the shuffle."""
    return _get_extreme_per_key(rows, keys, order, "min")


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation reduces skewed keys before the shuffle."""
    return _get_extreme_per_key(rows, keys, order, "max")


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default) Spark applies the
    limit in every input partition, so at most ``n`` rows per group and partition are shuffled.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered from 1 by ``order``, which must be a total ordering, and the row count.

    The rows are range-partitioned and sorted, then each partition's local row numbers are offset by the row
    counts of the preceding partitions. Only per-partition statistics are collected to the driver.
    """
    index_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Cache the input because the sort reads it twice, first to sample the range boundaries.
    with cached(rows):
        sorted_rows = materialise(rows.orderBy(*order).withColumns(index_cols))
    partition_stats = sorted(
        sorted_rows.groupBy("_partition").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total = 0
    for partition_id, row_count, first_serial in partition_stats:
        offsets[partition_id] = total + 1 - first_serial
        total += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_partition"
    )
    return (
        sorted_rows.select(
            *rows.columns, (F.col("_serial") + offset).alias(output_col)
        ),
        total,
    )
