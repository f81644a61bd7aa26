"""Replay recorded topics as streams, for backfills and testing."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.times import time_literal
from tillstream.runtime import run_concurrently, get_shared_dir
from tillstream.sources.topics import subscribe_folder

DEFAULT_SLICES = 3

_MIN_FILE_ROWS = 5000


def compute_slice_boundaries(
    recordings: Sequence[DataFrame], slices: int = DEFAULT_SLICES
) -> list[str]:
    """Return the arrival times that split the recordings into slices of roughly equal size."""
    if slices < 2:
        return []
    arrival_times = reduce(
        DataFrame.union, (records.select("arrived_at") for records in recordings)
    )
    quantiles = F.percentile_approx(
        "arrived_at", [i / slices for i in range(1, slices)], 100
    )
    return arrival_times.agg(quantiles.cast("array<string>")).first()[0] or []


def split_by_arrival_time(records: DataFrame, cuts: Sequence[str]) -> list[DataFrame]:
    """Split records into ``len(cuts) + 1`` slices by arrival time, using each cut as an exclusive upper bound."""
    slices = []
    for boundary in cuts:
        is_before_boundary = F.col("arrived_at") < time_literal(boundary)
        slices.append(records.filter(is_before_boundary))
        records = records.filter(~is_before_boundary)
    return [*slices, records]


def split_evenly(records: DataFrame, slices: int = DEFAULT_SLICES) -> list[DataFrame]:
    return split_by_arrival_time(records, compute_slice_boundaries([records], slices))


class StreamReplay:
    """Replays each recording into its own folder topic, advancing all topics one slice at a time.

    ``streams`` holds a streaming DataFrame per topic. Each iteration releases the next slice and yields its index,
    so the caller can let a job catch up between slices.
    """

    def __init__(
        self, folder: str, recordings: Sequence[DataFrame], cuts: Sequence[str]
    ):
        self._spark = recordings[0].sparkSession
        self._folder = folder
        self._topics = range(len(recordings))
        self._due = iter(range(len(cuts) + 1))
        run_concurrently(
            self._spark,
            *(partial(self._hold, *topic, cuts) for topic in enumerate(recordings)),
        )
        self.folders = [
            f"{self._folder}/live/{topic_index}" for topic_index in self._topics
        ]
        for folder in self.folders:
            folders.create_folder(self._spark, folder)
        self.streams = [
            subscribe_folder(self._spark, folder) for folder in self.folders
        ]

    def _hold(self, topic_index: int, records: DataFrame, cuts: Sequence[str]) -> None:
        """Stage a recording's slices, writing enough files per slice for reads to use every core."""
        slices = split_by_arrival_time(records, cuts)
        rows_per_file = max(
            _MIN_FILE_ROWS,
            records.count()
            // (len(slices) * self._spark.sparkContext.defaultParallelism),
        )
        write_tasks = (
            partial(
                df.write.option("maxRecordsPerFile", rows_per_file).parquet,
                self._path("held", topic_index, slice_index),
            )
            for slice_index, df in enumerate(slices)
        )
        run_concurrently(self._spark, *write_tasks)

    def __iter__(self) -> Iterator[int]:
        return self

    def __next__(self) -> int:
        slice_index = next(self._due)
        for topic_index in self._topics:
            folders.rename(
                self._spark,
                self._path("held", topic_index, slice_index),
                self._path("live", topic_index, slice_index),
            )
        return slice_index

    def release_all(self) -> None:
        for _ in self:
            pass

    def _path(self, stage: str, topic_index: int, slice_index: int) -> str:
        return f"{self._folder}/{stage}/{topic_index}/{slice_index}"


@contextmanager
def replayed(
    recordings: Sequence[DataFrame], cuts: Sequence[str] | None = None
) -> Iterator[StreamReplay]:
    """Yield a ``StreamReplay`` and delete its staged files on exit. Slices are evenly sized by default."""
    spark = recordings[0].sparkSession
    with folders.staging_folder(spark, get_shared_dir(spark)) as folder:
        yield StreamReplay(
            folder,
            recordings,
            compute_slice_boundaries(recordings) if cuts is None else cuts,
        )
