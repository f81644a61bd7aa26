"""Publishers that route each message to the topic named in its ``topic`` column."""

from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.keys import hash_bucket, topic_position
from tillstream.functions.times import day_text
from tillstream.functions.values import or_zero
from tillstream.operators.joins import look_up
from tillstream.operators.timelines import (
    choose_chunk_ms,
    count_before,
    with_arrival_order_aggregates,
)
from tillstream.runtime import cached
from tillstream.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA, Schema
from tillstream.sinks.buckets import DEFAULT_BUCKETS, BucketedTable
from tillstream.sinks.journals import (
    IdempotentAppendTable,
    get_arrival_range,
    arrived_between,
    deduplicate_against_stored,
)
from tillstream.sinks.rewriting import RewritableTable
from tillstream.sinks.tables import append_files
from tillstream.sources.tables import create_empty_df
from tillstream.sources.topics import POSITION_HEADER


class Publisher(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Deliver every message or raise. ``messages`` may be evaluated twice."""

    def published(
        self, spark: SparkSession, topic: str, arrival_range: tuple[str, str]
    ) -> DataFrame:
        """Return the messages known to be in the topic whose arrival time is within ``arrival_range``."""


@dataclass(frozen=True)
class FolderPublisher:
    """Publishes to Parquet folders under ``root``. Each source position is written to a topic exactly once."""

    root: str

    def folder_of(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def topics(self, spark: SparkSession) -> list[str]:
        names = folders.list_names(spark, self.root)
        return [
            name.removeprefix("topic=") for name in names if name.startswith("topic=")
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored messages from all topics."""
        topic_dfs = (
            self._journal(topic).read(spark).withColumn("topic", F.lit(topic))
            for topic in self.topics(spark)
        )
        return reduce(
            DataFrame.union,
            (df.select(*MESSAGE_SCHEMA) for df in topic_dfs),
            create_empty_df(spark, MESSAGE_SCHEMA),
        )

    def publish(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        arrival_range = get_arrival_range(messages)
        if not arrival_range:
            return
        position_dfs = (
            self.published(spark, topic, arrival_range).select(
                "topic", *POSITION_SCHEMA
            )
            for topic in self.topics(spark)
        )
        published = reduce(
            DataFrame.union,
            position_dfs,
            create_empty_df(spark, {"topic": "string", **POSITION_SCHEMA}),
        )
        new_messages = deduplicate_against_stored(messages, published, "topic").select(
            *MESSAGE_SCHEMA, day_text("arrived_at").alias("arrival_date")
        )
        append_files(new_messages.write.partitionBy("topic", "arrival_date"), self.root)

    def published(
        self, spark: SparkSession, topic: str, arrival_range: tuple[str, str]
    ) -> DataFrame:
        return (
            self._journal(topic)
            .arrived_within(spark, arrival_range)
            .withColumn("topic", F.lit(topic))
        )

    def _journal(self, topic: str) -> IdempotentAppendTable:
        return IdempotentAppendTable(self.folder_of(topic), MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaPublisher:
    """Publishes to Kafka at least once: a replayed batch is sent again. Requires Spark's Kafka connector."""

    servers: str

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_rows(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "kafka.enable.idempotence", True
        ).save()

    def published(
        self, spark: SparkSession, topic: str, arrival_range: tuple[str, str]
    ) -> DataFrame:
        return create_empty_df(spark, MESSAGE_SCHEMA)


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert to the Kafka sink schema, partitioned so that one task sends all of a key's messages in source order.

    A header carries the source position, which consumers use to order and deduplicate messages.
    """
    position = topic_position(messages)
    position_json = F.to_json(
        position.withField("arrived_at", F.col("arrived_at").cast("string"))
    )
    header = F.struct(
        F.lit(POSITION_HEADER).alias("key"), position_json.cast("binary").alias("value")
    )
    return (
        messages.repartition("topic", "msg_key")
        .sortWithinPartitions(position)
        .select("topic", "msg_key", "payload", F.array(header))
        .toDF("topic", "key", "value", "headers")
    )


@dataclass(frozen=True)
class KeyedTopic:
    """A file-backed topic that keeps each key's messages in one partition and in source order.

    ``out_partition`` depends only on ``msg_key``, ``out_offset`` numbers a partition's messages from 0, and
    ``key_seq`` numbers a key's messages from 1. ``headers`` defines additional columns to store with each message.
    """

    path: str
    partitions: int
    headers: Schema = field(default_factory=dict)
    counter_buckets: int = DEFAULT_BUCKETS

    @property
    def _table(self) -> RewritableTable:
        sequence_schema = {
            "key_seq": "bigint",
            "out_partition": "int",
            "out_offset": "bigint",
        }
        schema = {
            **POSITION_SCHEMA,
            "msg_key": "string",
            **self.headers,
            **sequence_schema,
            "payload": "string",
        }
        return RewritableTable(self.path, schema, "out_partition")

    @property
    def _counters(self) -> BucketedTable:
        """The table of cumulative message counts per partition and per key."""
        schema = {"counter": "string", "used": "bigint"}
        return BucketedTable(
            f"{self.path}/_counters/rows",
            schema,
            "counter",
            _get_max_counters,
            self.counter_buckets,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def publish(self, messages: DataFrame) -> None:
        """Append the messages that are not stored yet, continuing the existing offsets and sequence numbers.

        Only stored messages within the batch's arrival time range are read.
        """
        spark = messages.sparkSession
        with cached(messages):
            if not (arrival_range := get_arrival_range(messages)):
                return
            self._table.compact(spark)
            existing = self.read(spark).filter(arrived_between(arrival_range))
            new_messages = deduplicate_against_stored(messages, existing).withColumn(
                "out_partition", hash_bucket("msg_key", self.partitions)
            )
            with cached(
                new_messages.withColumn("position", topic_position(new_messages))
            ) as new_messages:
                # An attempt that failed after appending left the counters stale, but its messages are in `existing`.
                counter_keys = new_messages.selectExpr(
                    f"explode(array({', '.join(_COUNTER_KEY_EXPRS.values())})) AS counter"
                ).distinct()
                counters = _get_max_counters(
                    self._counters.fetch(counter_keys).union(
                        _unpivot_counters(existing)
                    )
                )
                self._table.append(
                    _numbered(new_messages, counters, choose_chunk_ms(arrival_range))
                )
        self._counters.merge(
            _unpivot_counters(self.read(spark).filter(arrived_between(arrival_range)))
        )


# SQL expressions for the counter key of each sequence column.
_COUNTER_KEY_EXPRS = {
    "out_offset": "string(out_partition)",
    "key_seq": "concat('key ', msg_key)",
}


def _unpivot_counters(messages: DataFrame) -> DataFrame:
    stack_args = "{out_offset}, out_offset + 1, {key_seq}, key_seq".format(
        **_COUNTER_KEY_EXPRS
    )
    return messages.selectExpr(f"stack(2, {stack_args}) AS (counter, used)")


def _get_max_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy("counter").agg(F.max("used").alias("used"))


def _numbered(messages: DataFrame, counters: DataFrame, chunk_ms: int) -> DataFrame:
    for sequence_col, key_expr in _COUNTER_KEY_EXPRS.items():
        keyed = messages.withColumn("counter", F.expr(key_expr))
        ranked = with_arrival_order_aggregates(
            keyed, ["counter"], chunk_ms, **{sequence_col: count_before()}
        )
        joined = look_up(ranked, counters, ["counter"], "left")
        messages = joined.withColumn(
            sequence_col, F.col(sequence_col) + or_zero("used")
        ).drop("counter", "used")
    return messages.withColumn("key_seq", F.col("key_seq") + 1)
