"""Streaming jobs that compute daily active devices from the app log."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import day_text
from tillstream.operators.activity import VISIT_COLUMNS, get_first_visit_hours
from tillstream.operators.app_log import (
    COMMON_FIELDS,
    entries,
    parse_log,
    get_rejected_records,
    drop_event_payloads,
)
from tillstream.operators.ranking import first_per_key
from tillstream.runtime import cached, run_concurrently
from tillstream.schemas import TIME
from tillstream.sinks.buckets import DEFAULT_BUCKETS, BucketedTable
from tillstream.sinks.journals import quarantine
from tillstream.sinks.merging import UpsertTable, MergeRule, SummaryTable, keep_latest
from tillstream.sinks.tables import PartitionedTable, Partitions
from tillstream.sinks.visits import visit_table
from tillstream.streaming.job import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ActiveDeviceJob(StreamJob):
    """Maintains a table of each device's first visit per day.

    The output table is the job's only state, and the earliest entry is kept regardless of arrival order. There is
    no watermark to drop late entries, and no state store that could get out of sync with the table.
    """

    output: str
    rejects: str
    time_zone: str = "UTC"

    @property
    def _counts(self) -> UpsertTable:
        schema = {
            "batch_id": "bigint",
            "last_arrival": TIME,
            "entries": "bigint",
            "arrival_date": "string",
        }
        merge_rule = keep_latest(["arrival_date", "last_arrival", "batch_id"])
        return UpsertTable(
            f"{self.output}/_entry_counts/rows", schema, "arrival_date", merge_rule
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log(batch, *COMMON_FIELDS, time_zone=self.time_zone)
        with cached(
            drop_event_payloads(parsed.filter("is_entry OR status != 'ok'"))
        ) as entries_and_rejects:
            entry_events = entries_and_rejects.filter("is_entry")
            log.info(
                "batch %d: %d entries before deduplication",
                batch_id,
                entry_events.count(),
            )
            batch_stats = entry_events.selectExpr(
                f"{batch_id}L batch_id",
                "max(arrived_at) last_arrival",
                "count(*) entries",
            )
            run_concurrently(
                batch.sparkSession,
                partial(visit_table(self.output).merge, entry_events),
                partial(
                    quarantine(self.rejects).add,
                    get_rejected_records(entries_and_rejects),
                ),
                partial(
                    self._counts.merge_unique,
                    batch_stats.withColumn("arrival_date", day_text("last_arrival")),
                ),
            )

    def settle(self, spark: SparkSession) -> None:
        visit_table(self.output).fold(spark)

    def entry_counts(self, spark: SparkSession) -> DataFrame:
        """Each batch's number of entries before deduplication, and when the last of them arrived."""
        return self._counts.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return visit_table(self.output).read(spark).select(*VISIT_COLUMNS)


_FIRST_VISIT_SCHEMA = {"dt": "string", "mid": "string", "hr": "string"}
_DEVICE_DAY_SCHEMA = {**_FIRST_VISIT_SCHEMA, "is_new": "boolean"}
_HOURLY_DEVICES_SCHEMA = {
    "dt": "string",
    "hr": "string",
    "devices": "bigint",
    "new_devices": "bigint",
    "devices_so_far": "bigint",
}


def _merge_device_days(rows: DataFrame) -> DataFrame:
    """Merge rows per day and device. A late entry can only move a visit to an earlier hour or clear ``is_new``."""
    return rows.groupBy("dt", "mid").agg(
        F.min("hr").alias("hr"), F.bool_and("is_new").alias("is_new")
    )


def _count_devices_by_hour(device_days: DataFrame) -> DataFrame:
    hourly_counts = device_days.groupBy("dt", "hr").agg(
        F.count("*").alias("devices"), F.count_if("is_new").alias("new_devices")
    )
    return hourly_counts.withColumn(
        "devices_so_far", F.sum("devices").over(Window.partitionBy("dt").orderBy("hr"))
    )


@dataclass(frozen=True)
class HourlyDevicesJob(StreamJob):
    """Maintains hourly active and new device counts for the dashboard, recomputing only days that change."""

    output: str
    time_zone: str = "UTC"
    buckets: int = DEFAULT_BUCKETS

    @property
    def _debuts(self) -> BucketedTable:
        """Table of each device's first-seen date, with the hour of a visit on that date."""
        keep_earliest = partial(first_per_key, keys=["mid"], order=["dt"])
        return BucketedTable(
            f"{self.output}/debuts",
            _FIRST_VISIT_SCHEMA,
            "mid",
            keep_earliest,
            self.buckets,
        )

    @property
    def _hours(self) -> PartitionedTable:
        return PartitionedTable(f"{self.output}/hours", _HOURLY_DEVICES_SCHEMA, "dt")

    @property
    def _device_days(self) -> UpsertTable:
        merge_rule = MergeRule(["dt", "mid"], _merge_device_days)
        hourly_summary = SummaryTable(self._hours, _count_devices_by_hour)
        return UpsertTable(
            f"{self.output}/devices",
            _DEVICE_DAY_SCHEMA,
            "dt",
            merge_rule,
            summaries=(hourly_summary,),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert visits and flag new devices, correcting the stored first-seen date if an earlier visit arrives."""
        with cached(
            get_first_visit_hours(entries(batch, time_zone=self.time_zone))
        ) as visits:
            first_seen = self._debuts.fetch(visits.select("mid")).withColumn(
                "was_new", F.lit(True)
            )
            candidates = visits.unionByName(first_seen, allowMissingColumns=True)
            flagged = candidates.withColumn(
                "is_new", F.col("dt") == F.min("dt").over(Window.partitionBy("mid"))
            )
            with cached(
                flagged.filter(F.col("was_new").isNull() | ~F.col("is_new"))
            ) as updates:
                # Update first-seen dates last, so a retried batch still finds the old row that it must correct.
                self._device_days.merge(updates)
                self._debuts.merge_unique(updates.filter("is_new"))

    def read(self, spark: SparkSession, days: Partitions | None = None) -> DataFrame:
        return self._hours.read(spark, days)
