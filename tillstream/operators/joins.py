"""Join helpers for large DataFrames with potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import hash_bucket

# A key is hot if its row count exceeds the total divided by this value, which also bounds the number of hot keys.
_HOT_KEY_DIVISOR = 200


def is_small_enough_to_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within Spark's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find keys that account for a large share of rows, using a top-k sketch in one pass over the key column."""
    top_k = F.expr(f"approx_top_k({key}, {_HOT_KEY_DIVISOR}, {4 * _HOT_KEY_DIVISOR})")
    total, candidates = (
        df.filter(F.col(key).isNotNull()).agg(F.count("*"), top_k).first()
    )
    return [value for value, count in candidates if count * _HOT_KEY_DIVISOR > total]


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Perform an inner or left join that distributes rows with hot or null keys across tasks.

    Adaptive query execution (AQE) measures compressed bytes, so it misses hot keys whose rows compress well. These
    rows are salted by the ``spread_by`` column, and only their matches in ``right`` are replicated. Finding hot keys
    takes an extra pass over ``left``, so this suits table scans rather than expensive intermediate results.
    """
    if is_small_enough_to_broadcast(left) or is_small_enough_to_broadcast(right):
        return left.join(right, key, how)
    num_salts = 8 * left.sparkSession.sparkContext.defaultParallelism
    is_hot = F.col(key).isin(find_hot_keys(left, key))
    needs_salt = is_hot | F.col(key).isNull()
    salted = left.withColumn(
        "_salt", F.when(needs_salt, hash_bucket(spread_by, num_salts)).otherwise(0)
    )
    replicated = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame just aggregated by ``keys``, while still allowing AQE to split skewed partitions.

    AQE broadcasts ``aggregated`` if it is small at runtime and otherwise splits the skewed partitions of ``df``,
    but it can only split when both sides come directly from a shuffle. The join would normally reuse the
    aggregate's output partitioning, so the keys are wrapped in no-op expressions to force a shuffle.
    """
    return df.join(
        aggregated.withColumns({key: F.greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return look_up(left, right.select(*keys).distinct(), keys, "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: int = 32,
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each key across ``num_salts`` tasks.

    AQE detects skew from a join's input size, so it misses keys that are skewed only in the output.
    ``right`` is replicated once per salt and should be the smaller side.
    """
    salted = left.withColumn("_salt", hash_bucket(spread_by, num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
