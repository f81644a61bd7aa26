"""Builders for small synthetic test inputs."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import RECORD_SCHEMA, to_ddl

BASE_TIME = datetime.datetime(2024, 3, 1, 12)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a local DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def after(**offset: float) -> datetime.datetime:
    return BASE_TIME + datetime.timedelta(**offset)


def to_epoch_millis(timestamp: datetime.datetime) -> int:
    return (timestamp - datetime.datetime(1970, 1, 1)) // datetime.timedelta(
        milliseconds=1
    )


def records(
    spark: SparkSession, *messages: tuple[datetime.datetime, dict | str | None]
) -> DataFrame:
    """Build records for one topic partition. Each offset is the arrival time in epoch millis plus the message index."""
    rows = [
        (
            to_epoch_millis(timestamp) + i,
            0,
            "topic",
            timestamp,
            None,
            json.dumps(body) if isinstance(body, dict) else body,
        )
        for i, (timestamp, body) in enumerate(messages)
    ]
    return table(spark, to_ddl(RECORD_SCHEMA), rows)


def view(
    mid: str, event_time: datetime.datetime, uid: str | None = None, **page: str
) -> dict:
    """Build a page view event. It counts as an entry page unless ``last_page_id`` is given."""
    return {
        "common": {"mid": mid, "uid": uid},
        "page": page,
        "ts": to_epoch_millis(event_time),
    }


def build_cdc_envelope(source_table: str, change_type: str, *rows: dict) -> dict:
    return {
        "database": "shop",
        "table": source_table,
        "type": change_type,
        "pkNames": ["id"],
        "data": rows,
    }


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``rows_read`` is incremented every time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def list_data_files(directory: Path | str) -> set[Path]:
    return {
        file
        for file in Path(directory).rglob("*.parquet")
        if "_staging" not in file.parts
    }


def plant_corrupt_files(*directories: Path | str) -> None:
    """Write a corrupt Parquet file to each existing directory, so that any read of that directory fails."""
    for directory in directories:
        Path(directory, "broken.parquet").write_text("not Parquet")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()))
