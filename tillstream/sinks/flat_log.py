"""Sink that flattens the app log into a typed table, so analysts can query it without parsing JSON."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.app_log import (
    COMMON_FIELDS,
    FLAT_LOG_SCHEMA,
    parse_log,
    get_rejected_records,
    drop_event_payloads,
)
from tillstream.runtime import cached, run_concurrently
from tillstream.sinks.journals import quarantine
from tillstream.sinks.merging import UpsertTable, MergeRule


@dataclass(frozen=True)
class FlatLogSink:
    """Writes valid events to ``output``, partitioned by date, and the rest to ``rejects``. Both are deduplicated."""

    output: str
    rejects: str
    time_zone: str = "UTC"

    @property
    def events(self) -> UpsertTable:
        dedup_rule = MergeRule(
            ["dt", "partition_no", "msg_offset"],
            lambda df: df.drop("merge_no").distinct(),
        )
        return UpsertTable(self.output, FLAT_LOG_SCHEMA, "dt", dedup_rule)

    def add(self, records: DataFrame) -> None:
        parsed = parse_log(records, *COMMON_FIELDS, "page_id", time_zone=self.time_zone)
        with cached(drop_event_payloads(parsed).drop("position")) as log:
            run_concurrently(
                records.sparkSession,
                partial(self.events.merge, log.filter(F.col("status") == "ok")),
                partial(quarantine(self.rejects).add, get_rejected_records(log)),
            )
        self.events.fold(records.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per record. Rejected records have their reason as ``status`` and null event columns."""
        rejects = (
            quarantine(self.rejects)
            .read(spark)
            .selectExpr("partition_no", "msg_offset", "reason AS status")
        )
        return self.events.read(spark).unionByName(rejects, allowMissingColumns=True)
