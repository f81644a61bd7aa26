"""Deduplicate app entries to the first arrival per device and day, using state with a time to live (TTL)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import SECONDS_PER_DAY, period_start_ms
from tillstream.operators.app_log import entries
from tillstream.runtime import cached
from tillstream.schemas import TIME
from tillstream.sinks.merging import UpsertTable, keep_latest
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import collect_partition_values
from tillstream.streaming.job import StreamJob

_EMITTED_ENTRY_SCHEMA = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "dt": "string",
    "mid": "string",
    "ts": "bigint",
}


@dataclass(frozen=True)
class FirstArrivalJob(StreamJob):
    """Appends an entry unless its device is in that day's deduplication state. Emitted entries are never updated.

    A day's state expires after ``ttl_seconds`` without any entry for that day. This splits the day's arrivals into
    session windows, each identified by its first arrival time, ``since``. A session's state is the set of emitted
    entries with that ``since``, so it is distributed across the cluster like any table. Each session's first and
    last arrival times are also stored, so a redelivered entry is assigned to its original session.
    """

    output: str
    ttl_seconds: int = SECONDS_PER_DAY
    time_zone: str = "UTC"

    @property
    def _passed(self) -> RewritableTable:
        return RewritableTable(
            f"{self.output}/passed", {**_EMITTED_ENTRY_SCHEMA, "since": TIME}, "dt"
        )

    @property
    def _known_spells(self) -> UpsertTable:
        schema = {"dt": "string", "since": TIME, "last": TIME}
        return UpsertTable(
            f"{self.output}/spells",
            schema,
            "dt",
            keep_latest(["dt", "since"], ["last"]),
        )

    @property
    def _ttl(self) -> Column:
        return F.make_dt_interval(secs=F.lit(self.ttl_seconds))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # No gap within a TTL-length period can exceed the TTL, so each period belongs to a single session.
        period = period_start_ms("arrived_at", self.ttl_seconds).alias("period")
        first_arrivals = (
            entries(batch, time_zone=self.time_zone)
            .groupBy("dt", period, "mid")
            .agg(
                F.min(F.struct("position", "ts")).alias("first"),
                F.max("arrived_at").alias("last"),
            )
        )
        with cached(first_arrivals):
            days = collect_partition_values(first_arrivals, "dt")
            self._passed.compact(spark, days)
            with cached(
                self._spells(first_arrivals, self._known_spells.read(spark, days))
            ) as sessions:
                self._passed.append(
                    first_arrivals.join(
                        sessions.select("dt", "period", "since"), ["dt", "period"]
                    )
                    .groupBy("dt", "since", "mid")
                    .agg(F.min("first").alias("first"))
                    .join(
                        self._passed.read(spark, days),
                        ["dt", "since", "mid"],
                        "left_anti",
                    )
                    .select("*", "first.position.*", "first.ts")
                )
                self._known_spells.merge(sessions.filter(F.col("period").isNotNull()))

    def _spells(
        self, first_arrivals: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Assign each day's arrival periods to sessions. Rows from ``stored_sessions`` have a null ``period``."""
        periods = first_arrivals.groupBy("dt", "period").agg(
            F.min("first.position.arrived_at").alias("since"),
            F.max("last").alias("last"),
        )
        arrival_window = Window.partitionBy("dt").orderBy("since", "period")
        gap = F.col("since") - F.max("last").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.when(gap.isNull() | (gap > self._ttl), F.col("since"))
        return (
            periods.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("start", session_start)
            .select(
                "dt",
                "period",
                F.max("start").over(arrival_window).alias("since"),
                "last",
            )
        )

    def remembered_days(self, spark: SparkSession) -> DataFrame:
        """Return the sessions that had not expired as of the latest arrival."""
        sessions = self._known_spells.read(spark)
        return sessions.filter(
            sessions.agg(F.max("last")).scalar() - F.col("last") <= self._ttl
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._passed.read(spark).select(*_EMITTED_ENTRY_SCHEMA)
