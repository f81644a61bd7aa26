"""Streaming jobs that join the order header and order line feeds into the wide order table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.times import day_text, from_epoch_ms
from tillstream.operators import pairing
from tillstream.operators.joins import look_up, semi_join
from tillstream.operators.orders import (
    WIDE_LINE_SCHEMA,
    with_buyer,
    with_province,
    fill_numeric_nulls,
)
from tillstream.runtime import cached, run_concurrently
from tillstream.schemas import POSITION_TYPE
from tillstream.sinks.dimensions import Dimensions
from tillstream.sinks.journals import REJECT_SCHEMA, IdempotentAppendTable
from tillstream.sinks.moving import CrossPartitionUpsertTable
from tillstream.sinks.orders import wide_table
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import store_new
from tillstream.streaming.job import StreamJob

_ORDER_RECORD_SCHEMA = {
    "side": "string",
    "id": "bigint",
    "order_id": "bigint",
    "position": POSITION_TYPE,
    "payload": "string",
}
_JOIN_BUFFER_SCHEMA = {
    **_ORDER_RECORD_SCHEMA,
    "created_s": "bigint",
    "batch_id": "bigint",
    "created_on": "string",
}
_UNMATCHED_SCHEMA = {
    **_ORDER_RECORD_SCHEMA,
    "reason": "string",
    "gap_seconds": "bigint",
}


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return from_epoch_ms(seconds * 1000).cast("date")


def _join_buffer_table(path: str) -> RewritableTable:
    return RewritableTable(path, _JOIN_BUFFER_SCHEMA, "created_on")


def read_buffered_headers(spark: SparkSession, buffer_path: str) -> DataFrame:
    return (
        _join_buffer_table(buffer_path)
        .read(spark)
        .filter(F.col("side") == pairing.HEADER)
    )


def unmatched_table(path: str) -> RewritableTable:
    return RewritableTable(path, _UNMATCHED_SCHEMA, "side")


def write_unmatched_records(
    spark: SparkSession,
    buffer_path: str,
    output_path: str,
    max_gap_seconds: int = pairing.MAX_GAP_SECONDS,
) -> DataFrame:
    """Write and return the buffered records whose ids are still unmatched, including their payloads for repair."""
    records = _join_buffer_table(buffer_path).read(spark)
    unmatched = look_up(
        records, pairing.find_unmatched_ids(records, max_gap_seconds), ["side", "id"]
    )
    table = unmatched_table(output_path)
    table.replace(
        unmatched.select(*_UNMATCHED_SCHEMA).distinct(), [pairing.HEADER, pairing.LINE]
    )
    return table.read(spark)


def enrich_and_upsert(
    lines: DataFrame, dimensions: Dimensions, table: CrossPartitionUpsertTable
) -> None:
    """Enrich matched lines with the buyer and province dimensions, and upsert them into the wide table."""
    spark = lines.sparkSession
    # Staging the lines gives Spark accurate size statistics, so it can look up buyers without shuffling the dimension.
    with folders.staging_folder(spark, f"{table.path}/_lines") as staging_path:
        lines = store_new(lines, f"{staging_path}/rows")
        buyers = dimensions.users(spark, lines.selectExpr("user_id AS id"))
        table.merge_unique(
            with_province(
                with_buyer(lines, buyers, spread_by="detail_id"),
                dimensions.provinces(spark),
            )
        )


@dataclass(frozen=True)
class OrderIntakeJob(StreamJob):
    """Appends valid headers and lines to a join buffer partitioned by creation date, and quarantines invalid ones.

    Buffering records in a table instead of a watermarked join lets them match however late the other side
    arrives. Old partitions are only read when a late record needs them.
    """

    waiting: str
    rejects: str

    @property
    def table(self) -> RewritableTable:
        return _join_buffer_table(self.waiting)

    @property
    def quarantine(self) -> IdempotentAppendTable:
        return IdempotentAppendTable(
            self.rejects,
            {**REJECT_SCHEMA, "side": "string"},
            source=("side",),
            compacts=True,
        )

    def prepare(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        return pairing.union_feeds(headers, lines)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(pairing.parse_order_records(batch)) as records:
            run_concurrently(
                batch.sparkSession,
                partial(self.store, records, batch_id),
                partial(self.set_aside, records),
            )

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Append valid records to the join buffer. A replayed batch appends duplicates, which the join ignores."""
        self.table.recover(records.sparkSession)
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "created_on": day_text(_epoch_seconds_to_date(F.col("created_s"))),
        }
        self.table.append(
            records.filter("reason IS NULL").withColumns(metadata_columns)
        )

    def set_aside(self, records: DataFrame) -> None:
        self.quarantine.add(records.filter("reason IS NOT NULL"))


@dataclass(frozen=True)
class OrderWideJob(StreamJob):
    """Joins lines to headers created within ``max_gap_seconds``, enriches them with buyer and province, and upserts.

    Enrichment uses the dimension values that are current when the later side of the join arrives.
    """

    intake: OrderIntakeJob
    dimensions: Dimensions
    output: str
    max_gap_seconds: int = pairing.MAX_GAP_SECONDS

    def prepare(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        return self.intake.prepare(headers, lines)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(pairing.parse_order_records(batch)) as records:
            # This action materializes the cache. Otherwise each concurrent action would read and parse the batch.
            dates, in_id_range = self._reach_of(records.filter("reason IS NULL"))
            run_concurrently(
                batch.sparkSession,
                partial(self._pair, records, batch_id, dates, in_id_range),
                partial(self.intake.set_aside, records),
            )

    def _pair(
        self, records: DataFrame, batch_id: int, dates: list[str], in_id_range: Column
    ) -> None:
        spark = records.sparkSession
        valid_records = records.filter("reason IS NULL")
        self.intake.table.recover(spark)
        # List the buffer's files before appending: this batch is already cached, so only earlier ones need reading.
        buffered = (
            self.intake.table.read(spark, dates).filter(in_id_range).drop("created_on")
        )
        self.intake.store(records, batch_id)
        with cached(semi_join(buffered, valid_records, ["order_id"])) as prior_records:
            batch_records = valid_records.withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            ).select(*prior_records.columns)
            # count() materializes the cache, which the join reads from several concurrent stages.
            candidates = (
                batch_records.union(prior_records)
                if prior_records.count()
                else batch_records
            )
            pairs = pairing.get_latest_pairs(
                candidates, self.max_gap_seconds, carry=["batch_id"]
            )
            new_pairs = pairs.filter(f"{batch_id} IN (line.batch_id, header.batch_id)")
            lines = fill_numeric_nulls(pairing.unpack_pairs(new_pairs)).withColumn(
                "repaired", F.lit(False)
            )
            enrich_and_upsert(lines, self.dimensions, wide_table(self.output))
        self.intake.table.compact(spark, dates)

    def _reach_of(self, records: DataFrame) -> tuple[list[str], Column]:
        """Return the date partitions that may hold matches for ``records``, and a predicate on their order id range."""
        start_date, end_date = (
            _epoch_seconds_to_date(F.col("created_s") + gap)
            for gap in (-self.max_gap_seconds, self.max_gap_seconds)
        )
        candidate_dates = records.select(
            "order_id", F.explode(F.sequence(start_date, end_date)).alias("day")
        )
        dates, min_id, max_id = candidate_dates.agg(
            F.collect_set(day_text("day")), F.min("order_id"), F.max("order_id")
        ).first()
        return dates, F.col("order_id").between(min_id, max_id)

    def settle(self, spark: SparkSession) -> None:
        wide_table(self.output).fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return wide_table(self.output).read(spark).select(*WIDE_LINE_SCHEMA)
