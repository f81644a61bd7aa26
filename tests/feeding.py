"""Test harness that drives a streaming job one micro-batch at a time."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.builders import records
from tillstream.sources.topics import subscribe_folder
from tillstream.streaming.drills import crash_before_offset_commit
from tillstream.streaming.job import StreamJob


class MicroBatchFeeder:
    """Feeds micro-batches to a job. ``send`` and ``crash`` take one list of (arrival time, payload) per topic."""

    def __init__(
        self, spark: SparkSession, job: StreamJob, base_dir: Path, topics: int = 1
    ):
        self._spark, self._job = spark, job
        self._folders = [base_dir / f"topic-{i}" for i in range(topics)]
        for topic_dir in self._folders:
            topic_dir.mkdir(parents=True)
        self._streams = [
            subscribe_folder(spark, str(topic_dir)) for topic_dir in self._folders
        ]
        self.checkpoint = str(base_dir / "checkpoint")

    def _publish(self, batches) -> None:
        for topic_dir, batch in zip(self._folders, batches, strict=True):
            records(self._spark, *batch).coalesce(1).write.mode("append").parquet(
                str(topic_dir)
            )

    def resume(self) -> None:
        self._job.catch_up(self._streams, self.checkpoint)

    def send(self, *batches: list) -> None:
        self._publish(batches)
        self.resume()

    def crash(self, *batches: list) -> None:
        """Simulate a crash after the batch is written but before its offsets are committed."""
        self._publish(batches)
        crash_before_offset_commit(self._job, self._streams, self.checkpoint)
        n_planned, n_committed = (
            len(list(Path(self.checkpoint, log).glob("[0-9]*")))
            for log in ("offsets", "commits")
        )
        assert n_planned == n_committed + 1
