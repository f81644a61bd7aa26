"""End-to-end order pipeline that builds wide order lines from a snapshot and a change stream."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillstream import folders
from tillstream.operators.changes import FACT_TABLES, get_fact_topic
from tillstream.sinks.buckets import DEFAULT_BUCKETS
from tillstream.sinks.dimensions import DimensionStore
from tillstream.sinks.topics import FolderPublisher
from tillstream.sources.topics import subscribe_folder
from tillstream.streaming.change_router import (
    CHANGE_TOPIC,
    ChangeRouterJob,
    publish_snapshot,
)
from tillstream.streaming.order_wide import OrderIntakeJob, OrderWideJob


@dataclass(frozen=True)
class OrderPipeline:
    """Orchestrates the router, ingest and wide-table jobs, with all tables, topics and checkpoints under ``root``."""

    root: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def dimensions(self) -> DimensionStore:
        return DimensionStore(f"{self.root}/dimensions", self.buckets)

    @property
    def topics(self) -> FolderPublisher:
        return FolderPublisher(f"{self.root}/topics")

    @property
    def router(self) -> ChangeRouterJob:
        return ChangeRouterJob(
            self.dimensions, self.topics, f"{self.root}/rejects/changes"
        )

    @property
    def wide(self) -> OrderWideJob:
        ingest_job = OrderIntakeJob(
            f"{self.root}/waiting", f"{self.root}/rejects/orders"
        )
        return OrderWideJob(ingest_job, self.dimensions, f"{self.root}/order_wide")

    def checkpoint_of(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"

    def bootstrap(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        topic: str = CHANGE_TOPIC,
    ) -> None:
        """Publish full table snapshots to a change topic and load them through the router."""
        publish_snapshot(tables, self.topics, topic)
        router = replace(self.router, dimension_tables=tuple(tables))
        router.catch_up(
            [self._subscribe(spark, topic)], self.checkpoint_of(f"bootstrap-{topic}")
        )
        router.settle(spark)

    def run(
        self,
        tables: Mapping[str, DataFrame],
        changes: DataFrame,
        arrivals: Iterable = (0,),
    ) -> None:
        """Bootstrap the dimensions, route the ``changes`` stream, then join the routed header and line inserts.

        The router catches up once per item in ``arrivals``, which can be a ``StreamReplay``. Each stage
        resumes from its own checkpoint, so rerunning the pipeline processes only new data.
        """
        spark = changes.sparkSession
        self.bootstrap(spark, tables)
        for _ in arrivals:
            self.router.catch_up([changes], self.checkpoint_of("router"))
        self.router.settle(spark)
        insert_streams = [
            self._subscribe(spark, get_fact_topic(table, "INSERT"))
            for table in FACT_TABLES
        ]
        self.wide.catch_up(insert_streams, self.checkpoint_of("wide"))
        self.wide.settle(spark)

    def _subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        folders.create_folder(spark, self.topics.folder_of(topic))
        return subscribe_folder(spark, self.topics.folder_of(topic))
