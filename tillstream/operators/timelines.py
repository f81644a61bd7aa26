"""Skew-resistant window aggregates over the preceding or following rows of each key.

A window partitioned only by key sorts all rows of a hot key in one task. These operators split each key's
history into time chunks, aggregate each chunk, combine the partial aggregates using one boundary row per
chunk, and propagate the result to the chunk's other rows. Each window partition therefore holds either
one chunk of a key or one row per chunk.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.times import epoch_ms
from tillstream.functions.values import as_column, or_zero

MINUTE_MS = 60_000

_CHUNKS_PER_BATCH = 4096


@dataclass(frozen=True)
class TimelineAggregate:
    """An aggregate over the preceding rows, or over the following rows if ``ahead`` is set.

    ``gather`` aggregates ``value`` from the farthest row to the nearest; ``join`` merges two partial
    aggregates and takes the one for the nearer rows first.
    """

    value: Column
    gather: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    ahead: bool = False

    def over_one_side(self, value: Column, window: WindowSpec, order: str) -> Column:
        sort_order = F.desc(order) if self.ahead else F.asc(order)
        return self.gather(value).over(
            window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)
        )


def _nearest(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def last_before(value: Column | str) -> TimelineAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return TimelineAggregate(as_column(value), _nearest, F.coalesce)


def first_after(value: Column | str) -> TimelineAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return TimelineAggregate(as_column(value), _nearest, F.coalesce, ahead=True)


def count_before() -> TimelineAggregate:
    """Build an aggregate that counts the preceding rows."""
    return TimelineAggregate(
        F.lit(1).cast("bigint"),
        F.sum,
        lambda left, right: or_zero(left) + or_zero(right),
    )


def with_timeline_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    chunk: Column,
    **aggregates: TimelineAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order``.

    ``chunk`` must be non-null and non-decreasing in ``order``, such as a truncated timestamp.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk")
    # Boundary rows have a null _lane, so they share one partition per key. Other rows stay partitioned by chunk.
    cross_chunk_window = Window.partitionBy(*keys, "_lane")

    def is_chunk_boundary(agg: TimelineAggregate) -> Column:
        offset_fn = F.lag if agg.ahead else F.lead
        return offset_fn("_chunk").over(chunk_window.orderBy("_order")).isNull()

    in_chunk_cols = {
        name: agg.over_one_side(agg.value, chunk_window, "_order")
        for name, agg in aggregates.items()
    }
    summary_cols = {
        f"_summary_{name}": F.when(
            is_chunk_boundary(agg), agg.join(agg.value, in_chunk_cols[name])
        )
        for name, agg in aggregates.items()
    }
    cross_chunk_cols = {
        f"_far_{name}": F.when(
            F.col(f"_ends_{name}"),
            agg.over_one_side(F.col(f"_summary_{name}"), cross_chunk_window, "_order"),
        )
        for name, agg in aggregates.items()
    }
    boundary_flags = {
        f"_ends_{name}": is_chunk_boundary(agg) for name, agg in aggregates.items()
    }
    merged_cols = {
        name: agg.join(F.col(name), _nearest(F.col(f"_far_{name}")).over(chunk_window))
        for name, agg in aggregates.items()
    }
    return (
        rows.withColumns({"_order": as_column(order), "_chunk": chunk})
        .withColumns({**in_chunk_cols, **summary_cols, **boundary_flags})
        .withColumn(
            "_lane",
            F.when(~F.array_contains(F.array(*boundary_flags), True), F.col("_chunk")),
        )
        .withColumns(cross_chunk_cols)
        .withColumns(merged_cols)
        .select(*rows.columns, *aggregates)
    )


def find_run_starts(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: str,
    *extra_cols: str,
) -> DataFrame:
    """Return each key's first row and every row where its non-null ``value`` changes.

    ``chunk`` has the same requirements as in ``with_timeline_aggregates``. The ``previous`` column holds
    ``value`` and ``extra_cols`` from the previous run start. Only a chunk's first row can continue a run from
    an earlier chunk, so only its first two run starts and its last one need to be compared across chunks.
    """
    chunk_window, cross_chunk_window = (
        Window.partitionBy(*keys, col).orderBy(order) for col in ("_chunk", "_lane")
    )
    previous = F.lag(F.struct(value, *extra_cols))
    row_num = F.col("_number")

    def has_changed(window: WindowSpec) -> Column:
        return ~F.lag(value).over(window).eqNullSafe(F.col(value))

    return (
        rows.withColumn("_chunk", chunk)
        .withColumn("_is_start", has_changed(chunk_window))
        .filter("_is_start")
        .withColumns(
            {
                "_number": F.row_number().over(chunk_window),
                "previous": previous.over(chunk_window),
            }
        )
        .withColumn("_lane", F.when(row_num > 2, F.lead("_chunk").over(chunk_window)))
        .withColumn("_is_start", (row_num > 1) | has_changed(cross_chunk_window))
        .filter("_is_start")
        .withColumn(
            "previous",
            F.when(row_num > 2, F.col("previous")).otherwise(
                previous.over(cross_chunk_window)
            ),
        )
        .select(*rows.columns, "previous")
    )


def choose_chunk_ms(arrival_range: tuple[str, str]) -> int:
    """Return a chunk length in milliseconds that splits even a short batch into thousands of chunks."""
    start, end = map(datetime.datetime.fromisoformat, arrival_range)
    return min(
        MINUTE_MS,
        (end - start) // datetime.timedelta(milliseconds=_CHUNKS_PER_BATCH) + 1,
    )


def get_arrival_chunk(chunk_ms: int) -> Column:
    return F.floor(epoch_ms("position.arrived_at") / chunk_ms)


def with_arrival_order_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk_ms: int = MINUTE_MS,
    **aggregates: TimelineAggregate,
) -> DataFrame:
    """Apply ``with_timeline_aggregates`` in arrival order.

    Rows must have distinct topic positions. The default one-minute chunks suit a history spanning days.
    """
    return with_timeline_aggregates(
        rows, keys, "position", get_arrival_chunk(chunk_ms), **aggregates
    )
