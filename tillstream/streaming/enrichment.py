"""Point-in-time enrichment of order headers from dimensions that change while the job runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import age_at, day_text, time_literal
from tillstream.functions.values import calendar_date
from tillstream.operators.changes import get_table_changes, with_integer_id
from tillstream.operators.dimensions import join_fields_as_of, snapshot_to_changes
from tillstream.operators.joins import look_up, semi_join
from tillstream.operators.orders import parse_header_messages
from tillstream.operators.timelines import choose_chunk_ms
from tillstream.runtime import cached
from tillstream.schemas import POSITION_TYPE, TIME
from tillstream.sinks.dimensions import Dimensions
from tillstream.sinks.indexes import IdIndex
from tillstream.sinks.journals import get_arrival_range
from tillstream.sinks.merging import UpsertTable, keep_latest
from tillstream.sources.tables import create_empty_df
from tillstream.streaming.job import StreamJob

# Maps each dimension table to the header's foreign key column and the fields to look up.
_DIMENSION_LOOKUPS = {
    "user_info": ("user_id", ("birthday", "gender")),
    "base_province": ("province_id", ("name", "iso_3166_2")),
}
_DIMENSION_KEY_COLUMNS = ["source_table", "id"]
_CHANGE_SCHEMA = {
    "source_table": "string",
    "id": "bigint",
    "position": POSITION_TYPE,
    "fields": "map<string,string>",
}
_HEADER_SCHEMA = {
    "position": POSITION_TYPE,
    "order_id": "bigint",
    "ordered_at": TIME,
    "user_id": "bigint",
    "province_id": "bigint",
}
_ENRICHMENT_SCHEMA = {
    "user_age": "int",
    "user_gender": "string",
    "province_name": "string",
    "province_3166_2_code": "string",
}


def _explode_dimension_keys(headers: DataFrame) -> DataFrame:
    """Explode each header into one row per dimension key that it references."""
    map_args = ", ".join(
        f"'{table}', {foreign_key}"
        for table, (foreign_key, _) in _DIMENSION_LOOKUPS.items()
    )
    return headers.selectExpr(
        *_HEADER_SCHEMA, f"explode(map({map_args})) AS (source_table, id)"
    )


@dataclass(frozen=True)
class HeaderEnrichmentJob(StreamJob):
    """Enriches each header with its buyer and province attributes as of the header's arrival time.

    The job consumes both the header and change topics and stores the history of dimension changes on top of
    ``snapshot``. The as-of join depends only on arrival times. If a lagging topic or partition delivers a change
    after later headers have been processed, those headers are re-enriched and upserted, replacing their previous
    version. Headers therefore never wait on a partition that may simply be idle.
    """

    snapshot: Dimensions
    output: str

    @property
    def _history(self) -> IdIndex:
        return IdIndex(f"{self.output}/dimension_changes", _CHANGE_SCHEMA, "id")

    @property
    def _headers(self) -> UpsertTable:
        schema = {**_HEADER_SCHEMA, **_ENRICHMENT_SCHEMA, "arrival_date": "string"}
        merge_rule = keep_latest(["arrival_date", "position"])
        return UpsertTable(f"{self.output}/headers", schema, "arrival_date", merge_rule)

    def prepare(self, headers: DataFrame, changes: DataFrame) -> DataFrame:
        return headers.withColumn("is_header", F.lit(True)).unionByName(
            changes.withColumn("is_header", F.lit(False))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = with_integer_id(
            get_table_changes(batch.filter("NOT is_header"), *_DIMENSION_LOOKUPS)
        ).select(*_CHANGE_SCHEMA)
        with cached(changes):
            self._history.add(changes)
            headers = (
                parse_header_messages(batch.filter("is_header"))
                .select(*_HEADER_SCHEMA)
                .union(self._overtaken(changes))
            )
            with cached(_explode_dimension_keys(headers.distinct())) as lookups:
                if arrival_range := get_arrival_range(lookups.select("position.*")):
                    self._headers.merge_unique(
                        self._enrich(lookups, choose_chunk_ms(arrival_range))
                    )

    def _overtaken(self, changes: DataFrame) -> DataFrame:
        """Return stored headers that arrived after a matching change in ``changes`` and need re-enrichment."""
        spark = changes.sparkSession
        arrival_range = get_arrival_range(changes.select("position.*"))
        if not arrival_range:
            return create_empty_df(spark, _HEADER_SCHEMA)
        days = [
            day
            for day in self._headers.partitions(spark)
            if day >= arrival_range[0][:10]
        ]
        later_headers = self._headers.read(spark, days).filter(
            F.col("position.arrived_at") > time_literal(arrival_range[0])
        )
        earliest_changes = changes.groupBy(*_DIMENSION_KEY_COLUMNS).agg(
            F.min("position.arrived_at").alias("changed_at")
        )
        return (
            look_up(
                _explode_dimension_keys(later_headers),
                earliest_changes,
                _DIMENSION_KEY_COLUMNS,
            )
            .filter("changed_at < position.arrived_at")
            .select(*_HEADER_SCHEMA)
        )

    def _changes_of(self, keys: DataFrame) -> DataFrame:
        spark = keys.sparkSession
        changes = self._history.find(keys.select("id").distinct()).select(
            *_CHANGE_SCHEMA
        )
        users = self.snapshot.users(
            spark, keys.filter("source_table = 'user_info'").select("id")
        )
        for table, snapshot_df in {
            "user_info": users,
            "base_province": self.snapshot.provinces(spark),
        }.items():
            changes = changes.union(
                snapshot_to_changes(snapshot_df)
                .withColumn("source_table", F.lit(table))
                .select(*_CHANGE_SCHEMA)
            )
        return semi_join(changes, keys, _DIMENSION_KEY_COLUMNS)

    def _enrich(self, lookups: DataFrame, chunk_ms: int) -> DataFrame:
        table_by_field = {
            field: table
            for table, (_, fields) in _DIMENSION_LOOKUPS.items()
            for field in fields
        }
        agg_exprs = (
            F.max(F.when(F.col("source_table") == table, F.col(field))).alias(field)
            for field, table in table_by_field.items()
        )
        return (
            join_fields_as_of(
                lookups,
                self._changes_of(lookups.select(*_DIMENSION_KEY_COLUMNS)),
                _DIMENSION_KEY_COLUMNS,
                list(table_by_field),
                chunk_ms,
            )
            .groupBy(*_HEADER_SCHEMA)
            .agg(*agg_exprs)
            .select(
                *_HEADER_SCHEMA,
                age_at(calendar_date("birthday"), "ordered_at").alias("user_age"),
                F.col("gender").alias("user_gender"),
                F.col("name").alias("province_name"),
                F.col("iso_3166_2").alias("province_3166_2_code"),
                day_text("position.arrived_at").alias("arrival_date"),
            )
        )

    def settle(self, spark: SparkSession) -> None:
        self._headers.fold(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._headers.read(spark).select(
            "position.partition_no",
            "position.msg_offset",
            "order_id",
            *_ENRICHMENT_SCHEMA,
        )
