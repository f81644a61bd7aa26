"""Event-time windows and sessions over the app log.

Both jobs store the event fields they need in a table partitioned by event date, and use it to recompute the windows
or devices affected by each batch. There is no watermark, so a source partition can lag indefinitely. Results do not
depend on batch ids, so a run with a new checkpoint can continue writing to the same output.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payloads import payload_digest
from tillstream.functions.times import SECONDS_PER_DAY, day_text, from_epoch_ms
from tillstream.operators.app_log import events
from tillstream.operators.joins import semi_join
from tillstream.operators.sessions import SESSION_SCHEMA, merge_intervals, sessionize
from tillstream.runtime import cached, run_concurrently
from tillstream.schemas import POSITION_SCHEMA, to_struct_ddl
from tillstream.sinks.journals import IdempotentAppendTable
from tillstream.sinks.merging import UpsertTable, keep_latest
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import collect_partition_values
from tillstream.streaming.job import StreamJob

_EVENT_SCHEMA = {**POSITION_SCHEMA, "mid": "string", "ts": "bigint"}
_METRIC_NAMES = ("devices", "signed_in_users")


@dataclass(frozen=True)
class ClockSkewFilterJob(StreamJob):
    """Quarantines events whose event time differs from their arrival time by more than ``tolerance_seconds``."""

    output: str
    tolerance_seconds: int

    @abstractmethod
    def _events(self, records: DataFrame) -> DataFrame:
        """Extract events with the ``_EVENT_SCHEMA`` columns plus any job-specific columns."""

    @abstractmethod
    def _add(self, valid_events: DataFrame) -> None: ...

    @property
    def _untimely(self) -> IdempotentAppendTable:
        return IdempotentAppendTable(
            f"{self.output}/untimely", _EVENT_SCHEMA, compacts=True
        )

    def untimely_events(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated quarantined events, which are partitioned by arrival date."""
        return self._untimely.read(spark)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tolerance = F.make_dt_interval(secs=F.lit(self.tolerance_seconds))
        is_within_tolerance = (
            F.abs(from_epoch_ms("ts") - F.col("arrived_at")) <= tolerance
        )
        with cached(self._events(batch)) as batch_events:
            run_concurrently(
                batch.sparkSession,
                partial(self._add, batch_events.filter(is_within_tolerance)),
                partial(self._untimely.add, batch_events.filter(~is_within_tolerance)),
            )


@dataclass(frozen=True)
class OnlineDevicesJob(ClockSkewFilterJob):
    """Computes exact distinct counts of devices and signed-in users over sliding windows."""

    tolerance_seconds: int = 600
    window_seconds: int = 600
    slide_seconds: int = 300

    @property
    def _members(self) -> RewritableTable:
        schema = {
            "window_start_ms": "bigint",
            "kind": "string",
            "id": "string",
            "dt": "string",
        }
        return RewritableTable(f"{self.output}/members", schema, "dt")

    @property
    def _windows(self) -> UpsertTable:
        schema = {
            "window_start_ms": "bigint",
            **dict.fromkeys(_METRIC_NAMES, "bigint"),
            "dt": "string",
        }
        return UpsertTable(
            f"{self.output}/windows",
            schema,
            "dt",
            keep_latest(["dt", "window_start_ms"]),
        )

    def _events(self, records: DataFrame) -> DataFrame:
        return events(records, "uid").select("position.*", "mid", "ts", "uid")

    def _add(self, valid_events: DataFrame) -> None:
        spark = valid_events.sparkSession
        window_ms = 1000 * self.window_seconds
        slide_ms = 1000 * self.slide_seconds
        members = (
            valid_events.selectExpr(
                "ts", "stack(2, 'devices', mid, 'signed_in_users', uid) AS (kind, id)"
            )
            .filter(f"id != '' AND ts % {slide_ms} < {window_ms}")
            .withColumn(
                "window_start_ms",
                F.expr(
                    f"explode(sequence(ts - ts % {slide_ms}, ts - {window_ms} + 1, -{slide_ms}))"
                ),
            )
            .select(
                "window_start_ms",
                "kind",
                "id",
                day_text(from_epoch_ms("window_start_ms")).alias("dt"),
            )
        )
        with cached(members.distinct()) as members:
            bounds = members.agg(
                F.collect_set("dt"), F.min("window_start_ms"), F.max("window_start_ms")
            )
            dates, min_start_ms, max_start_ms = bounds.collect()[0]
            self._members.compact(spark, dates)
            self._members.append(members)
            candidates = self._members.read(spark, dates).filter(
                F.col("window_start_ms").between(min_start_ms, max_start_ms)
            )
            affected_windows = (
                semi_join(candidates, members, ["window_start_ms"])
                .distinct()
                .groupBy("dt", "window_start_ms")
            )
            self._windows.merge_unique(
                affected_windows.agg(
                    *(
                        F.count_if(F.col("kind") == metric).alias(metric)
                        for metric in _METRIC_NAMES
                    )
                )
            )

    def settle(self, spark: SparkSession) -> None:
        self._windows.fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._windows.read(spark).drop("dt")


@dataclass(frozen=True)
class SessionizationJob(ClockSkewFilterJob):
    """Sessionizes each device's page views. A late-arriving view can extend a session or merge two sessions.

    Sessions are stored by device and date. A session that spans midnight is stored in parts, which ``read`` merges.
    """

    tolerance_seconds: int = SECONDS_PER_DAY
    idle_ms: int = 30 * 60 * 1000

    @property
    def _views(self) -> RewritableTable:
        schema = {
            "mid": "string",
            "ts": "bigint",
            "view": "binary",
            "pays": "boolean",
            "dt": "string",
        }
        return RewritableTable(f"{self.output}/views", schema, "dt")

    @property
    def _sessions(self) -> UpsertTable:
        schema = {
            "mid": "string",
            "sessions": f"array<{to_struct_ddl(SESSION_SCHEMA)}>",
            "dt": "string",
        }
        return UpsertTable(
            f"{self.output}/sessions", schema, "dt", keep_latest(["dt", "mid"])
        )

    def _events(self, records: DataFrame) -> DataFrame:
        view_digest = payload_digest("payload").alias("view")
        is_payment_page = F.col("page_id").eqNullSafe("payment").alias("pays")
        return (
            events(records, "page_id")
            .filter("is_view")
            .select("position.*", "mid", "ts", "dt", view_digest, is_payment_page)
        )

    def _add(self, valid_events: DataFrame) -> None:
        spark = valid_events.sparkSession
        dates = collect_partition_values(valid_events, "dt")
        self._views.compact(spark, dates)
        self._views.append(valid_events)
        views = semi_join(
            self._views.read(spark, dates), valid_events, ["dt", "mid"]
        ).distinct()
        sorted_sessions = F.sort_array(F.collect_list(F.struct(*SESSION_SCHEMA))).alias(
            "sessions"
        )
        self._sessions.merge_unique(
            sessionize(views, self.idle_ms, "dt", "mid")
            .groupBy("dt", "mid")
            .agg(sorted_sessions)
        )

    def settle(self, spark: SparkSession) -> None:
        self._sessions.fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return merge_intervals(
            self._sessions.read(spark).select("mid", F.inline("sessions")),
            self.idle_ms,
            "mid",
        )
