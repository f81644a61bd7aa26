"""Consumer group offset management: resume a job from committed offsets and commit its progress."""

from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.operators.offsets import (
    OFFSETS_SCHEMA,
    get_end_offsets,
    coalesce_offsets,
    filter_from_offsets,
)
from tillstream.operators.ranking import get_last_per_key
from tillstream.schemas import SAVED_OFFSETS_SCHEMA, to_ddl
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import store_new
from tillstream.streaming.job import StreamJob


@dataclass(frozen=True)
class GroupOffsets:
    """Reads and commits one consumer group's offsets in a shared table with schema ``SAVED_OFFSETS_SCHEMA``."""

    path: str
    group_id: str

    @property
    def _name(self) -> str:
        return "group-" + quote(self.group_id, safe="")

    @property
    def _table(self) -> RewritableTable:
        return RewritableTable(
            self.path, SAVED_OFFSETS_SCHEMA, "group_id", writer=self._name
        )

    @property
    def begun_marker(self) -> str:
        return f"{self.path}/_begun/{self._name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the next offset to process for each partition."""
        return self._table.read(spark, [self.group_id or None]).select(*OFFSETS_SCHEMA)

    def advance(self, offsets: DataFrame) -> None:
        """Commit offsets. Committed offsets never decrease, so the commit is idempotent on batch replay."""
        spark = offsets.sparkSession
        self._table.recover(spark)
        latest_offsets = get_last_per_key(
            offsets.unionByName(self.read(spark)),
            ["topic", "partition_no"],
            ["next_offset"],
        )
        self._table.rewrite(
            latest_offsets.withColumn("group_id", F.lit(self.group_id)),
            [self.group_id or None],
        )

    def advance_to(
        self, spark: SparkSession, offsets: Iterable[tuple[str, int, int]]
    ) -> None:
        self.advance(spark.createDataFrame(list(offsets), to_ddl(OFFSETS_SCHEMA)))


@dataclass(frozen=True)
class Consumer(StreamJob):
    """Runs a job on file-based topics as a consumer group member, committing offsets after each batch's writes.

    An existing checkpoint is the source of truth for what was processed. A run with a new checkpoint needs only
    the committed offsets. ``start_path`` stores the starting offsets and shares the checkpoint's lifecycle.
    """

    job: StreamJob
    offsets: GroupOffsets
    start_path: str

    def pin_start(self, spark: SparkSession, *initial_offsets: DataFrame) -> None:
        """Pin the starting offsets to the group's committed offsets. Only the first call per ``start_path`` applies.

        A new group initializes each partition from the first of ``initial_offsets`` that contains it. Any other
        partition is newer than the group and is read from the beginning, so no records are lost between runs.
        """
        if not folders.exists(spark, self.offsets.begun_marker):
            if initial_offsets:
                self.offsets.advance(coalesce_offsets(*initial_offsets))
            folders.create_marker(spark, self.offsets.begun_marker)
        if not folders.exists(spark, f"{self.start_path}/pinned"):
            self.offsets.read(spark).write.mode("append").parquet(
                f"{self.start_path}/offsets"
            )
            folders.create_marker(spark, f"{self.start_path}/pinned")

    def start_offsets(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(to_ddl(OFFSETS_SCHEMA))
            .parquet(f"{self.start_path}/offsets")
            .distinct()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        start_offsets = self.start_offsets(streams[0].sparkSession)
        return self.job.prepare(
            *(filter_from_offsets(stream, start_offsets) for stream in streams)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            if self.job.rereads_batch:
                # Stage the batch: each topic scan also reads the skipped records, and a backlog may be too large to cache.
                staging_path = stack.enter_context(
                    folders.staging_folder(
                        batch.sparkSession, f"{self.start_path}/_staging"
                    )
                )
                batch = store_new(batch, f"{staging_path}/rows")
            self.job.process(batch, batch_id)
            self.offsets.advance(get_end_offsets(batch))

    def settle(self, spark: SparkSession) -> None:
        self.job.settle(spark)
