"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM so that listing thousands of partitions takes only a few Py4J calls.
    paths = _java_class(spark.sparkContext, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _java_class(spark.sparkContext, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
    )
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\n") if entry)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path, and their total size in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(json.dumps(value).encode()))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def increment_counter(spark: SparkSession, path: str) -> int:
    """Increment and return a 1-based counter, stored as the name of the only file in ``path``. Single writer only."""
    names = list_names(spark, path)
    if not names:
        create_marker(spark, f"{path}/1")
        return 1
    rename(spark, f"{path}/{names[0]}", f"{path}/{int(names[0]) + 1}")
    return int(names[0]) + 1


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging folder that is deleted on success and left in place on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
