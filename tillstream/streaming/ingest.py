"""Jobs that ingest topics into tables without aggregation."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import topic_position
from tillstream.operators.monitoring import PREVIEW_ROWS
from tillstream.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from tillstream.sinks.journals import IdempotentAppendTable
from tillstream.streaming.job import StreamJob


@dataclass(frozen=True)
class RecorderJob(StreamJob):
    """Stores each record from its input topics exactly once, for replay or reporting."""

    output: str

    rereads_batch = True

    @property
    def _journal(self) -> IdempotentAppendTable:
        return IdempotentAppendTable(
            self.output, {**MESSAGE_SCHEMA, "batch_id": "bigint"}, source=("topic",)
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, streams)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._journal.add(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored records, each with the ID of the batch that ingested it."""
        return self._journal.read(spark).select(*RECORD_SCHEMA, "batch_id")


def print_preview(batch: DataFrame, batch_id: int) -> None:
    """Print the first records of a batch. Intended as a batch hook for monitoring a job."""
    print(f"Batch {batch_id}")
    batch.orderBy(topic_position(batch)).show(PREVIEW_ROWS, truncate=False)
