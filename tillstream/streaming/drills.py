"""Fault injection for verifying that a job recovers from a crash between its write and its offset commit."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstream.streaming.job import StreamJob


class InjectedFailure(Exception):
    """Raised deliberately to simulate a job failure."""


def crash_before_offset_commit(
    job: StreamJob, streams: Sequence[DataFrame], checkpoint: str
) -> None:
    """Let the job write its next batch, then fail it before the batch's offsets are committed."""
    failure_injected = False

    def inject_failure(_: DataFrame, batch_id: int) -> None:
        nonlocal failure_injected
        failure_injected = True
        raise InjectedFailure(
            f"recovery drill: batch {batch_id} is written and its position is not saved"
        )

    try:
        job.catch_up(streams, checkpoint, after_batch=inject_failure)
    except StreamingQueryException:
        if not failure_injected:
            raise
