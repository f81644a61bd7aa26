"""Backfill the wide order table with order lines left unmatched by the time-bounded join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import pairing
from tillstream.operators.orders import fill_numeric_nulls
from tillstream.runtime import cached
from tillstream.sinks.dimensions import Dimensions
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.rewriting import RewritableTable
from tillstream.streaming.order_wide import enrich_and_upsert


def repair_wide_table(
    target_table: CrossPartitionUpsertTable,
    unmatched_table: RewritableTable,
    headers: DataFrame,
    dimensions: Dimensions,
) -> dict[str, int]:
    """Join unmatched lines to ``headers`` with no time bound, and insert those missing from ``target_table``.

    Existing rows are not updated, and lines that still have no header remain in ``unmatched_table`` for a later
    repair. Run this only while the wide order job is stopped. Returns the ``repaired`` and ``still_lost`` line counts.
    """
    spark = headers.sparkSession
    target_table.recover(spark)
    unmatched_table.recover(spark)
    lines = unmatched_table.read(spark, [pairing.LINE])
    with cached(
        fill_numeric_nulls(
            pairing.unpack_pairs(pairing.get_latest_pairs_unbounded(headers, lines))
        )
    ) as matched:
        with cached(
            matched.join(
                target_table.fetch(matched.select("detail_id")),
                "detail_id",
                "left_anti",
            )
        ) as missing:
            repaired_count = missing.count()
            enrich_and_upsert(
                missing.withColumn("repaired", F.lit(True)), dimensions, target_table
            )
        if matched.count():
            unmatched_table.rewrite(
                lines.join(matched.selectExpr("detail_id AS id"), "id", "left_anti"),
                [pairing.LINE],
            )
    return {
        "repaired": repaired_count,
        "still_lost": unmatched_table.read(spark, [pairing.LINE])
        .select("id")
        .distinct()
        .count(),
    }
