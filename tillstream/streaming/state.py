"""Job state persisted between micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import Schema
from tillstream.sinks.tables import PartitionedTable


@dataclass(frozen=True)
class BatchStateStore:
    """A small state table written by each batch and read by the next.

    Writes alternate between two partitions, so a replayed batch can still read the previous batch's state.
    """

    path: str
    schema: Schema

    @property
    def _slots(self) -> PartitionedTable:
        return PartitionedTable(self.path, {**self.schema, "slot": "int"}, "slot")

    def receive(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._slots.read(spark, [str((batch_id - 1) % 2)]).drop("slot")

    def leave(self, state: DataFrame, batch_id: int) -> None:
        self._slots.replace(
            state.withColumn("slot", F.lit(batch_id % 2)), [str(batch_id % 2)]
        )
