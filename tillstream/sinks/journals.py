"""Append-only tables of topic records, partitioned by arrival date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import topic_position
from tillstream.functions.times import day_text, time_literal
from tillstream.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA, RECORD_SCHEMA, Schema
from tillstream.sinks.rewriting import RewritableTable

REJECT_SCHEMA = {**MESSAGE_SCHEMA, "reason": "string"}


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with no key or deduplication: redelivered records are stored again."""

    path: str
    schema: Schema

    @property
    def table(self) -> RewritableTable:
        return RewritableTable(
            self.path, {**self.schema, "arrival_date": "string"}, "arrival_date"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def add(self, df: DataFrame) -> None:
        self.table.append(df.withColumn("arrival_date", day_text("arrived_at")))


@dataclass(frozen=True)
class IdempotentAppendTable(AppendOnlyTable):
    """An append-only table that deduplicates writes by topic position.

    A replayed batch appends only the rows that the failed attempt did not write. The table can be used as a
    streaming source unless ``compacts`` enables small-file compaction. If it holds several topics, ``source``
    names the columns that distinguish them.
    """

    source: tuple[str, ...] = ()
    compacts: bool = False

    def add(self, df: DataFrame) -> None:
        """Append the rows whose position is not stored yet. ``df`` is evaluated twice."""
        spark = df.sparkSession
        time_range = get_arrival_range(df)
        if not time_range:
            return
        if self.compacts:
            self.table.compact(spark, self._days_within(spark, time_range))
        super().add(
            deduplicate_against_stored(
                df, self.arrived_within(spark, time_range), *self.source
            )
        )

    def arrived_within(
        self, spark: SparkSession, time_range: tuple[str, str]
    ) -> DataFrame:
        """Return the rows that arrived within ``time_range``, scanning only the matching date partitions."""
        return self.table.read(spark, self._days_within(spark, time_range)).filter(
            arrived_between(time_range)
        )

    def _days_within(
        self, spark: SparkSession, time_range: tuple[str, str]
    ) -> list[str]:
        return [
            day
            for day in self.table.partitions(spark)
            if time_range[0][:10] <= day <= time_range[1][:10]
        ]


def arrived_between(time_range: tuple[str, str]) -> Column:
    return F.col("arrived_at").between(*map(time_literal, time_range))


def get_arrival_range(df: DataFrame) -> tuple[str, str] | None:
    """Return the earliest and latest arrival times as strings, or None if ``df`` is empty."""
    earliest, latest = df.selectExpr(
        "string(min(arrived_at))", "string(max(arrived_at))"
    ).collect()[0]
    return (earliest, latest) if earliest else None


def deduplicate_against_stored(
    df: DataFrame, stored_df: DataFrame, *source_cols: str
) -> DataFrame:
    """Deduplicate ``df`` by topic position and drop the positions already in ``stored_df``."""
    dedup_keys = [*source_cols, *POSITION_SCHEMA]
    with_row_pos = df.withColumn("row_pos", topic_position(df)["row_pos"])
    return with_row_pos.dropDuplicates(dedup_keys).join(
        stored_df, dedup_keys, "left_anti"
    )


def raw_archive(path: str) -> AppendOnlyTable:
    return AppendOnlyTable(path, RECORD_SCHEMA)


def quarantine(path: str, extra_columns: Schema | None = None) -> IdempotentAppendTable:
    """Return a dead-letter table that stores rejected records with their position, raw payload and ``reason``."""
    return IdempotentAppendTable(
        path, {**REJECT_SCHEMA, **(extra_columns or {})}, compacts=True
    )
