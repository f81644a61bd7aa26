"""Pack many small records into a few rows to reduce shuffle overhead.

A record is one row of a uint64 matrix. Spark's per-row overhead far exceeds the cost of a few bytes, so each task
packs its records for one hash range, a *group*, into a single binary value before the shuffle.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    to_binary_array,
    group_duplicate_hashes,
    get_byte_buffers,
    run_offsets,
)
from tillstream.llm.tasks import Batches, map_groups, map_partitions

SCHEMA = "group long, records binary"

_FIELDS_PER_RECORD = 3
_MIN_GROUPS = 256
_RECORDS_PER_GROUP = 1 << 19


def assign_hash_groups(hashes: np.ndarray, num_groups: int) -> np.ndarray:
    """Assign each hash to one of ``num_groups`` equal-width hash ranges."""
    return ((hashes >> 32) * num_groups >> 32).view(np.int64)


def bundle_records(records: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Pack consecutive three-field records that belong to the same group into one row."""
    runs = run_offsets(groups)
    return pa.record_batch(
        {
            "group": groups[runs[:-1]],
            "records": to_binary_array(records.ravel(), runs * _FIELDS_PER_RECORD),
        }
    )


def records_in(bundles: pa.RecordBatch) -> np.ndarray:
    return (
        get_byte_buffers(bundles["records"])[0]
        .view(np.uint64)
        .reshape(-1, _FIELDS_PER_RECORD)
    )


def map_with_duplicate_flags(
    df: DataFrame,
    extract_records: Callable[
        [Batches], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ],
    func: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Apply ``func`` to batches of records, flagging each record whose hash is duplicated in any partition.

    ``extract_records`` converts input rows to bounded-size batches of records: a hash column and two more 64-bit
    integer columns. ``func`` receives each record exactly once, with signed fields. ``expected_records`` is only
    used to choose the number of groups.
    """
    num_groups = _MIN_GROUPS + expected_records // _RECORDS_PER_GROUP

    def partition_by_hash(batches: Batches) -> Batches:
        for columns in extract_records(batches):
            records = np.column_stack([column.view(np.uint64) for column in columns])
            records = records.take(np.argsort(columns[0].view(np.uint64)), axis=0)
            # Two records suffice to detect a duplicate. The rest go to a separate group to avoid hot-key skew.
            is_overflow = np.zeros(len(records), bool)
            is_overflow[2:] = records[2:, 0] == records[:-2, 0]
            primary = records.compress(~is_overflow, axis=0)
            overflow = records.compress(is_overflow, axis=0)
            yield bundle_records(primary, assign_hash_groups(primary[:, 0], num_groups))
            yield bundle_records(
                overflow,
                np.full(
                    len(overflow), ~(xxhash.xxh3_64_intdigest(overflow.ravel()) >> 1)
                ),
            )

    def flag_and_apply(bundles: pa.RecordBatch) -> Batches:
        records = records_in(bundles)
        offsets = get_byte_buffers(bundles["records"])[1]
        is_duplicate = np.repeat(
            bundles["group"].to_numpy() < 0,
            np.diff(offsets) // (_FIELDS_PER_RECORD * records.itemsize),
        )
        is_duplicate[group_duplicate_hashes(records[:, 0])[0]] = True
        yield func(records.view(np.int64), is_duplicate)

    return map_groups(
        map_partitions(df, partition_by_hash, SCHEMA), "records", flag_and_apply, schema
    )
