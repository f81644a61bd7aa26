"""Helpers for running NumPy code on size-bounded slices in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_binary_array, sizes_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input slice.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 512
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTOR_BLOCK_SIZE = 4096


def prepare_workers(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH and limit the Arrow batch size unless already configured."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(8 * SLICE_BYTES))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(filter(len, batches))), schema)


def _assign_slice_ids(values: pa.Array, slice_bytes: int) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    return sizes_to_offsets(lengths + _ROW_BYTES)[:-1] // slice_bytes


def iter_slices(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices with about ``slice_bytes`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        for start, end in pairwise(
            run_offsets(_assign_slice_ids(batch[column], slice_bytes))
        ):
            yield batch[start:end]


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    return map_partitions(
        df, lambda batches: map(func, iter_slices(batches, column)), schema
    )


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string, binary or numeric array column."""
    prepare_workers(spark)

    def apply_to_slices(values: pa.Array) -> pa.Array:
        offsets = run_offsets(_assign_slice_ids(values, SLICE_BYTES))
        return pa.concat_arrays(
            [func(values[start:end]) for start, end in pairwise(offsets)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def map_groups(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of complete groups, keyed by the bigint column ``group``.

    Small groups are batched together. The caller is responsible for bounding the group size.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        buffer = []
        for batch in iter_slices(batches, column):
            group_ids = batch["group"].to_numpy()
            last_group_start = run_offsets(group_ids)[-2]
            if (
                last_group_start
                or buffer
                and buffer[0]["group"][0].as_py() != group_ids[0]
            ):
                yield from func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from func(pa.concat_batches(buffer))

    return map_partitions(
        df.repartition("group").sortWithinPartitions("group"), apply_to_groups, schema
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``func`` to each partition and sum the resulting vectors.

    The vectors are shuffled in blocks and summed on the executors, so only the total is collected to the driver.
    """
    offsets = np.append(np.arange(0, size, _VECTOR_BLOCK_SIZE), size)

    def split_into_blocks(vector: np.ndarray) -> Batches:
        blocks = {
            "block": np.arange(len(offsets) - 1),
            "values": to_binary_array(vector.astype(np.float64), offsets),
        }
        yield pa.record_batch(blocks).filter(
            np.logical_or.reduceat(vector != 0, offsets[:-1])
        )

    def sum_blocks(batches: Batches) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for block, values in zip(
                batch["block"].to_pylist(), batch["values"].to_pylist()
            ):
                total[offsets[block] : offsets[block + 1]] += np.frombuffer(values)
        return total

    schema = "block long, values binary"
    blocks_df = map_partitions(
        df, lambda batches: split_into_blocks(func(batches)), schema
    ).repartition("block")
    return sum_blocks(
        map_partitions(
            blocks_df, lambda batches: split_into_blocks(sum_blocks(batches)), schema
        )
        .toArrow()
        .to_batches()
    )
