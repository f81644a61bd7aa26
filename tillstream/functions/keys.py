"""Row keys, hash buckets and topic positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.reuse import built_once
from tillstream.functions.times import time_literal
from tillstream.functions.values import as_column, integer
from tillstream.schemas import POSITION_TYPE

ROWKEY_WIDTH = 10

# Sentinel arrival time for snapshot rows, so that every CDC event sorts as newer.
MIN_CHANGE_TIME = "0001-01-01 00:00:00"


@built_once
def rowkey(key: Column | str) -> Column:
    """Zero-pad the key to ten characters without truncating, then reverse it: 123 becomes 3210000000."""
    key_str = as_column(key).cast("string")
    return F.reverse(
        F.lpad(key_str, F.greatest(F.length(key_str), F.lit(ROWKEY_WIDTH)), "0")
    )


@built_once
def id_of_rowkey(key: Column | str) -> Column:
    """Decode a row key to its integer id, or null if no id maps to it."""
    candidate_id = integer(F.regexp_replace(F.reverse(key), r"\A0+(?=.)", ""))
    return F.when(rowkey(candidate_id) == as_column(key), candidate_id)


@built_once
def hash_bucket(key: Column | str, buckets: int) -> Column:
    """Hash the key to a deterministic bucket number from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def topic_position(df: DataFrame) -> Column:
    """Return a sort key for the topic position of each record, or of each row exploded from a record."""
    row_pos = "row_pos" if "row_pos" in df.columns else "0 AS row_pos"
    return F.expr(f"struct(arrived_at, partition_no, msg_offset, {row_pos})")


@built_once
def snapshot_position() -> Column:
    """Return a sentinel position that sorts before that of any record."""
    return F.struct(time_literal(MIN_CHANGE_TIME), F.lit(0), F.lit(0), F.lit(0)).cast(
        POSITION_TYPE
    )
