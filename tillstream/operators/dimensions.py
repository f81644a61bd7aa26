"""Dimension tables: keyed rows of string fields, each holding its latest non-null, non-empty value.

Every field stores the position of the change that set it. Merges are therefore order-independent and
idempotent, and replaying an old change cannot overwrite a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import snapshot_position
from tillstream.functions.times import epoch_ms
from tillstream.functions.values import as_column, non_empty
from tillstream.operators.changes import build_field_map
from tillstream.operators.timelines import (
    MINUTE_MS,
    with_timeline_aggregates,
    get_arrival_chunk,
    count_before,
    first_after,
    with_arrival_order_aggregates,
    last_before,
)
from tillstream.schemas import POSITION_TYPE

DIMENSION_SCHEMA = {
    "key": "string",
    "fields": f"map<string,struct<position:{POSITION_TYPE},value:string>>",
    "deleted_at": POSITION_TYPE,
}


def snapshot_to_changes(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to INSERT changes that sort before all live changes."""
    return snapshot.select(
        "id",
        build_field_map(snapshot).alias("fields"),
        F.lit("INSERT").alias("change_type"),
        snapshot_position().alias("position"),
    )


def changes_to_dimension_rows(
    changes: DataFrame, key: Column | str, apply_deletes: bool = False
) -> DataFrame:
    """Convert each change to a dimension row containing the fields it sets.

    By default a DELETE is treated as an upsert, because historical orders still need to join to their user.
    """
    is_delete_sql = "change_type <=> 'DELETE'" if apply_deletes else "false"
    values_sql = (
        f"map_filter(fields, (name, value) -> value != '' AND NOT {is_delete_sql})"
    )
    return changes.withColumn("key", as_column(key)).selectExpr(
        "key",
        f"transform_values({values_sql}, (name, value) -> struct(position, value AS value)) AS fields",
        f"if({is_delete_sql}, position, NULL) AS deleted_at",
    )


def merge_dimension_rows(rows: DataFrame) -> DataFrame:
    """Merge to one row per key, keeping each field's latest value unless a delete supersedes it.

    A deleted key keeps a tombstone with the position of the delete, so replayed changes cannot restore it.
    """
    last_delete = F.expr("max(deleted_at) AS deleted_at")
    fields = F.expr(
        "map_from_entries(collect_list(if(name IS NULL, NULL, struct(name, cell)))) AS fields"
    )
    live_fields_sql = "map_filter(fields, (name, cell) -> deleted_at IS NULL OR cell.position > deleted_at) AS fields"
    return (
        rows.selectExpr("key", "deleted_at", "explode_outer(fields) AS (name, cell)")
        .groupBy("key", "name")
        .agg(F.max("cell").alias("cell"), last_delete)
        .groupBy("key")
        .agg(fields, last_delete)
        .selectExpr("key", live_fields_sql, "deleted_at")
    )


def scan_dimension(dimension: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per live key, with a string column for each of ``fields``."""
    columns = (F.col("fields")[name]["value"].alias(name) for name in fields)
    return dimension.filter(F.size("fields") > 0).select("key", *columns)


def explode_dimension_fields(dimension: DataFrame) -> DataFrame:
    """Explode a dimension into one row per key and stored field, without requiring a list of fields."""
    exploded = dimension.select("key", F.explode("fields").alias("field_name", "cell"))
    return exploded.select(
        "key", "field_name", F.col("cell.value").alias("field_value")
    )


def _extract_field_updates(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return deduplicated changes with one column per field, null where the change does not set the field."""
    values = (non_empty(F.col("fields")[name]).alias(name) for name in fields)
    return changes.select(*keys, "position", *values).distinct()


def build_version_history(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 history of ``fields`` for each ``id``, with validity intervals based on arrival time."""
    lag_aggs = {f"old_{name}": last_before(name) for name in fields}
    updates = with_arrival_order_aggregates(
        _extract_field_updates(changes, ["id"], fields),
        ["id"],
        step=count_before(),
        **lag_aggs,
    )
    old_state = F.struct(*(F.col(f"old_{name}").alias(name) for name in fields))
    new_state = F.struct(
        *(F.coalesce(name, f"old_{name}").alias(name) for name in fields)
    )
    valid_from = F.when(
        F.col("position") != snapshot_position(), epoch_ms("position.arrived_at")
    )
    versions = updates.filter((F.col("step") == 0) | (new_state != old_state)).select(
        "id", "position", new_state.alias("state"), valid_from.alias("valid_from_ms")
    )
    versions = with_arrival_order_aggregates(
        versions, ["id"], older=count_before(), valid_to_ms=first_after("valid_from_ms")
    )
    version_no = (F.col("older") + 1).cast("int").alias("version_no")
    return versions.select("id", version_no, "state.*", "valid_from_ms", "valid_to_ms")


def join_fields_as_of(
    lookups: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    chunk_ms: int = MINUTE_MS,
) -> DataFrame:
    """As-of join each lookup row to its key's field values just before the arrival time in its ``position``.

    Lookups and changes are unioned and scanned in time order per key, which avoids a many-to-many join.
    """
    lookup_rows = lookups.withColumn("is_change", F.lit(False))
    change_rows = _extract_field_updates(changes, keys, fields).withColumn(
        "is_change", F.lit(True)
    )
    forward_filled = with_timeline_aggregates(
        lookup_rows.unionByName(change_rows, allowMissingColumns=True),
        keys,
        order=F.struct("position.arrived_at", "is_change", "position"),
        chunk=get_arrival_chunk(chunk_ms),
        **{f"then_{name}": last_before(name) for name in fields},
    )
    values = (F.col(f"then_{name}").alias(name) for name in fields)
    return forward_filled.filter(~F.col("is_change")).select(*lookups.columns, *values)
