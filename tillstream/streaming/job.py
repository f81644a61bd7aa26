"""Base class and helpers for starting streaming jobs, monitoring them and running them over recorded topics."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.replay import replayed

log = logging.getLogger(__name__)

BatchHook = Callable[[DataFrame, int], None]

LIVE_TRIGGER_INTERVAL = "5 seconds"

_MAX_ATTEMPTS = 5
_MISSING_FILE_ERRORS = ("FILE_NOT_EXIST", "PATH_NOT_FOUND", "FileNotFoundException")


class StreamJob(ABC):
    """Base class for jobs that write record streams to tables in micro-batches.

    Spark commits a batch's offsets only after ``process`` has returned, and redelivers the same batch
    after a failure, so ``process`` must be idempotent.
    """

    # Whether ``process`` scans its batch more than once instead of caching the data it needs.
    rereads_batch = False

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None: ...

    def settle(self, spark: SparkSession) -> None:
        """Compact pending rows into the output tables. Call once the input has ended and the job has stopped."""

    def start(
        self,
        streams: Sequence[DataFrame],
        checkpoint: str,
        every: str | None = LIVE_TRIGGER_INTERVAL,
        after_batch: BatchHook | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If it is None, process available data and stop.

        ``after_batch`` runs after each batch is written and before its offsets are committed.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self._process_patiently(batch, batch_id)
            if after_batch:
                after_batch(batch, batch_id)

        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", checkpoint
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(write_batch).start()

    def catch_up(
        self,
        streams: Sequence[DataFrame],
        checkpoint: str,
        after_batch: BatchHook | None = None,
    ) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(
            streams, checkpoint, every=None, after_batch=after_batch
        ).awaitTermination()

    def run_over(
        self,
        recordings: Sequence[DataFrame],
        checkpoint: str,
        cuts: Sequence[str] | None = None,
    ) -> None:
        """Replay recorded topics through the job, which stops after each slice and resumes for the next."""
        with replayed(recordings, cuts) as replay:
            for _ in replay:
                self.catch_up(replay.streams, checkpoint)
        self.settle(recordings[0].sparkSession)

    def _process_patiently(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch, retrying if another job overwrites a table, such as a dimension, during a read."""
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                return self.process(batch, batch_id)
            except Exception as error:
                if not retries_left or not any(
                    marker in str(error) for marker in _MISSING_FILE_ERRORS
                ):
                    raise
                log.warning(
                    "batch %d: a file was replaced while being read; trying again",
                    batch_id,
                )


def poll_committed_offsets(
    query: StreamingQuery, poll_seconds: int = 5
) -> Iterator[list]:
    """Yield the sources' end offsets whenever they change, until the query terminates. Query failures propagate."""
    last_offsets, terminated = None, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        if progress := query.lastProgress:
            end_offsets = [
                source["endOffset"] for source in json.loads(progress.json)["sources"]
            ]
            if end_offsets != last_offsets:
                yield (last_offsets := end_offsets)
