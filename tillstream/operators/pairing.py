"""Join the order header feed with the order line feed.

Both feeds are unioned into one table of *order records*: ``side`` ('header' or 'line'), ``id``, ``order_id``,
``created_s`` (creation time in epoch seconds), ``position`` and the raw ``payload``. A header and a line match
when they share the join key ``order_id`` and their creation times are within the maximum gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import topic_position
from tillstream.functions.numbers import share
from tillstream.functions.payloads import json_object, string_struct_type
from tillstream.functions.reuse import built_once
from tillstream.functions.times import epoch_seconds, period_start_ms
from tillstream.functions.values import integer, wall_time
from tillstream.operators.joins import look_up, semi_join
from tillstream.operators.monitoring import BATCH_SECONDS
from tillstream.operators.orders import header_columns, line_columns
from tillstream.operators.timelines import (
    with_timeline_aggregates,
    first_after,
    last_before,
)
from tillstream.runtime import materialise
from tillstream.schemas import ORDER_DETAIL_SCHEMA, ORDER_INFO_SCHEMA

HEADER, LINE = "header", "line"
MAX_GAP_SECONDS = 600
RETENTION_CHOICES = (5, 60, 600, 3600, 21600, 86400)


def union_feeds(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the two feeds, batch or streaming, tagging each record with its ``side``."""
    return headers.withColumn("side", F.lit(HEADER)).unionByName(
        lines.withColumn("side", F.lit(LINE))
    )


@built_once
def _build_keys_and_reject_reason() -> tuple[dict[str, Column], Column]:
    order_id = F.when(F.col("side") == HEADER, F.col("body.id")).otherwise(
        F.col("body.order_id")
    )
    keys = {
        "id": integer("body.id"),
        "order_id": integer(order_id),
        "created_s": epoch_seconds(wall_time("body.create_time")),
    }
    reason = (
        F.when(F.col("body").isNull(), "bad_json")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("order_id").isNull(), "bad_order_id")
        .when(F.col("created_s").isNull(), "bad_create_time")
    )
    return keys, reason


def parse_order_records(feeds: DataFrame) -> DataFrame:
    """Parse the fields needed for the join. ``reason`` holds the reject reason, or null for a valid record."""
    keys, reason = _build_keys_and_reject_reason()
    parsed = feeds.withColumn(
        "body",
        json_object("payload", string_struct_type(["id", "order_id", "create_time"])),
    )
    return (
        parsed.withColumns({"position": topic_position(feeds), **keys})
        .withColumn("reason", reason)
        .drop("body")
    )


def _split_headers_and_lines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    keyed_records = records.filter("id IS NOT NULL AND order_id IS NOT NULL")
    return keyed_records.filter(f"side = '{HEADER}'"), keyed_records.filter(
        f"side = '{LINE}'"
    )


def _find_candidate_headers(
    headers: DataFrame, lines: DataFrame, max_gap: int
) -> DataFrame:
    """Return up to two candidate headers per order and line creation time, including the latest match.

    Time is bucketed into blocks the size of a line's join window. Each window then covers the end of one
    block and the start of the next, so a running maximum at each window bound finds its latest header. An
    order with many lines and many resent headers thus costs O(lines + headers), not O(lines * headers).
    """
    window_bounds = lines.selectExpr(
        "order_id", "created_s", "explode(array(-1, 1)) AS edge"
    )
    timeline = (
        headers.selectExpr("*", "0 AS edge")
        .unionByName(window_bounds, allowMissingColumns=True)
        .groupBy("order_id", "created_s", "edge")
        .agg(F.max("header").alias("header"))
        .selectExpr("*", f"created_s + edge * {max_gap} AS second")
        .selectExpr("*", f"floor(second / {2 * max_gap + 1}) AS block")
    )
    partition_clause = "PARTITION BY order_id, block"
    candidate_expr = f"""CASE edge WHEN 1 THEN max(header) OVER ({partition_clause} ORDER BY second)
                WHEN -1 THEN max(header) OVER ({partition_clause} ORDER BY second DESC) END AS header"""
    return timeline.selectExpr("order_id", "created_s", candidate_expr).filter(
        "header IS NOT NULL"
    )


def get_latest_pairs(
    records: DataFrame, max_gap: int = MAX_GAP_SECONDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest pair for each matched line id, by line arrival and then header arrival.

    Columns ``line`` and ``header`` are structs of ``position``, the ``carry`` columns and ``payload``.
    """
    record = F.struct("position", *carry, "payload")
    headers, lines = _split_headers_and_lines(records)
    headers = headers.select("order_id", "created_s", record.alias("header"))
    lines = lines.select("id", "order_id", "created_s", record.alias("line"))
    return _get_latest_pair_per_line(
        lines.join(
            _find_candidate_headers(headers, lines, max_gap), ["order_id", "created_s"]
        )
    )


def get_latest_pairs_unbounded(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Like :func:`get_latest_pairs` without a time bound. Assumes ``lines`` is much smaller than ``headers``."""
    record = F.struct("position", "payload")
    latest_headers = (
        semi_join(headers, lines, ["order_id"])
        .groupBy("order_id")
        .agg(F.max(record).alias("header"))
    )
    lines = lines.select("id", "order_id", record.alias("line"))
    return _get_latest_pair_per_line(look_up(lines, latest_headers, ["order_id"]))


def _get_latest_pair_per_line(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("id")
        .agg(F.max(F.struct("line", "header")).alias("pair"))
        .select("pair.*")
    )


def unpack_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten pairs into typed line and header columns, plus ``line_position`` and ``header_position``."""
    _, *header_attributes = header_columns("header_fields")
    return (
        pairs.withColumn(
            "line_fields",
            json_object("line.payload", string_struct_type(ORDER_DETAIL_SCHEMA)),
        )
        .withColumn(
            "header_fields",
            json_object("header.payload", string_struct_type(ORDER_INFO_SCHEMA)),
        )
        .select(
            *line_columns("line_fields"),
            *header_attributes,
            F.col("line.position").alias("line_position"),
            F.col("header.position").alias("header_position"),
        )
    )


def find_unmatched_ids(records: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return header and line ids that never match, with the time gap to the nearest counterpart, if any."""
    created_s = F.col("created_s")
    timeline = records.groupBy("order_id", "created_s").agg(
        *(
            F.max(F.when(F.col("side") == side, created_s)).alias(f"{side}_now")
            for side in (HEADER, LINE)
        )
    )
    aggregates = {}
    for side in (HEADER, LINE):
        aggregates[f"{side}_before"] = last_before(f"{side}_now")
        aggregates[f"{side}_after"] = first_after(f"{side}_now")
    timeline = with_timeline_aggregates(
        timeline, ["order_id"], "created_s", F.floor(created_s / 3600), **aggregates
    )
    gap_to = {
        side: F.least(
            *(
                F.abs(F.col(f"{side}_{suffix}") - created_s)
                for suffix in ("before", "now", "after")
            )
        )
        for side in (HEADER, LINE)
    }
    gap = F.when(F.col("side") == HEADER, gap_to[LINE]).otherwise(gap_to[HEADER])
    min_gaps = (
        records.join(timeline, ["order_id", "created_s"])
        .groupBy("side", "id")
        .agg(F.min(gap).alias("gap_seconds"))
    )
    reason = F.when(F.col("gap_seconds").isNull(), "no_partner").when(
        F.col("gap_seconds") > max_gap, "too_far"
    )
    return min_gaps.select("side", "id", reason.alias("reason"), "gap_seconds").filter(
        F.col("reason").isNotNull()
    )


def join_within_batches(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the full outer join of the headers and lines that arrive in the same batch interval.

    Implemented as a left join plus an anti join, because Spark cannot split a skewed key in a full outer join.
    """
    join_keys = ["batch_ms", "order_id"]
    batch_start = period_start_ms("arrived_at", batch_seconds).alias("batch_ms")
    headers, lines = _split_headers_and_lines(
        materialise(records.select("side", batch_start, "order_id", "id").distinct())
    )
    joined_lines = lines.join(
        headers.select(*join_keys, F.lit("both").alias("found")), join_keys, "left"
    ).select(
        *join_keys,
        F.col("id").alias("detail_id"),
        F.coalesce("found", F.lit("line_only")).alias("match_status"),
    )
    unmatched_headers = headers.join(
        lines.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(*join_keys, F.lit("header_only").alias("match_status"))
    return joined_lines.unionByName(unmatched_headers, allowMissingColumns=True)


def compute_retention_curve(
    records: DataFrame, retentions: Sequence[int] = RETENTION_CHOICES
) -> DataFrame:
    """Count the lines that would match their header for each state retention period, in seconds from arrival."""
    headers, lines = _split_headers_and_lines(records)
    arrivals = look_up(
        lines.groupBy("order_id", "id").agg(F.min("arrived_at").alias("line_at")),
        headers.groupBy("order_id").agg(F.min("arrived_at").alias("header_at")),
        ["order_id"],
        "left",
    )
    points = []
    for seconds in retentions:
        is_matched = F.abs(F.col("line_at") - F.col("header_at")) <= F.make_dt_interval(
            secs=F.lit(seconds)
        )
        point = F.struct(
            F.lit(seconds).alias("retention_seconds"),
            F.count("*").alias("total_lines"),
            F.count_if(is_matched).alias("matched_lines"),
            F.count_if(is_matched & (F.col("line_at") < F.col("header_at"))).alias(
                "line_first"
            ),
        )
        points.append(point)
    curve = arrivals.agg(F.array(*points).alias("points")).select(F.inline("points"))
    return curve.withColumn("matched_share", share("matched_lines", "total_lines"))
