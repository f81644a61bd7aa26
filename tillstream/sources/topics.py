"""Readers for Kafka and folder topics. All streams have the columns of ``MESSAGE_SCHEMA``."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payloads import string_struct_type
from tillstream.functions.times import from_epoch_ms
from tillstream.schemas import MESSAGE_SCHEMA, POSITION_TYPE, POSITION_SCHEMA, to_ddl

# Kafka header that stores a republished message's position in its original topic.
POSITION_HEADER = "source-position"

_KAFKA_LATEST_OFFSET = -1


def _fill_message_defaults(records: DataFrame, path: str) -> DataFrame:
    """Default ``row_pos`` to 0 for unsplit records, and derive ``topic`` from the folder name for published messages."""
    return records.fillna(
        {
            "row_pos": 0,
            "topic": path.rstrip("/").rpartition("/")[2].removeprefix("topic="),
        }
    )


def subscribe_folder(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream records from a folder of Parquet files, starting with the earliest file."""
    reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return _fill_message_defaults(reader.parquet(path), path)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder topic's current records as a batch DataFrame."""
    return _fill_message_defaults(
        spark.read.schema(to_ddl(MESSAGE_SCHEMA))
        .option("recursiveFileLookup", True)
        .parquet(path),
        path,
    )


def build_kafka_options(
    bootstrap_servers: str,
    topic: str,
    offsets: Mapping[int, int] | None = None,
    partitions: Iterable[int] = (),
    max_batch_records: int | None = None,
) -> dict[str, str]:
    """Build Kafka reader options that start at ``offsets``. Any other ``partitions`` start at the latest offset."""
    starting_offsets = (
        json.dumps(
            {topic: dict.fromkeys(partitions, _KAFKA_LATEST_OFFSET) | dict(offsets)}
        )
        if offsets
        else "latest"
    )
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
    }
    if max_batch_records:
        options["maxOffsetsPerTrigger"] = str(max_batch_records)
    return options


def fetch_kafka_partitions(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> range:
    """Fetch a topic's partition IDs from the brokers. Requires Spark's Kafka connector."""
    with closing(
        spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            {"bootstrap.servers": bootstrap_servers}
        )
    ) as admin:
        return range(
            admin.describeTopics([topic])
            .allTopicNames()
            .get()[topic]
            .partitions()
            .size()
        )


def parse_kafka_end_offsets(
    source_offsets: Iterable[Mapping | None],
) -> Iterator[tuple[str, int, int]]:
    """Yield (topic, partition, next offset) from the end offsets in a query's progress, skipping non-Kafka sources."""
    for offsets in filter(None, source_offsets):
        for topic, partition_offsets in offsets.items():
            if isinstance(partition_offsets, Mapping):
                yield from (
                    (topic, int(partition), offset)
                    for partition, offset in partition_offsets.items()
                )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``MESSAGE_SCHEMA``, taking the position from ``POSITION_HEADER`` when present."""
    kafka_position = F.struct(
        from_epoch_ms(F.unix_millis("timestamp")), "partition", "offset", F.lit(0)
    )
    header_value = F.get(
        F.filter("headers", lambda header: header["key"] == POSITION_HEADER), 0
    )["value"]
    source_position = F.from_json(
        header_value.cast("string"), string_struct_type(POSITION_SCHEMA)
    )
    with_position = kafka_df.withColumn(
        "position",
        F.coalesce(
            source_position.cast(POSITION_TYPE), kafka_position.cast(POSITION_TYPE)
        ),
    )
    messages = with_position.selectExpr(
        "position.*", "topic", "string(key) AS msg_key", "string(value) AS payload"
    )
    return messages.select(*MESSAGE_SCHEMA)


def subscribe_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a Kafka topic using options from ``build_kafka_options``. Requires Spark's Kafka connector."""
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())
