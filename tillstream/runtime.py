"""Helpers for shared scratch storage, lineage truncation and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstream import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETTINGS_LOCKS = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    Clusters must configure it with ``spark.checkpoint.dir``. Only local sessions may omit it, falling
    back to a temporary directory that is deleted when this process exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillstream-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result can be reused even after executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, by default in the shared directory.

    Unlike a checkpoint, a table gives Spark accurate size statistics for join planning and supports column pruning.
    """
    return materialize_at(
        rows,
        f"{parent_dir or get_shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}",
    )


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the new directory ``path``. Shuffle files are cleaned up after the write."""
    spark = rows.sparkSession
    with settings_applied(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits."""
    with folders.staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        yield lambda rows: materialize(rows, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, allowing AQE to coalesce the cached partitions."""
    with settings_applied(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _SETTINGS_LOCKS.setdefault(spark, threading.RLock()):
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before the first failure is raised, so a retry never races with an in-flight write.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
