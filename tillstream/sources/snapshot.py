"""Read the database snapshot into the schemas that the order operators expect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import validate_day, shift_day, time_literal
from tillstream.operators import orders
from tillstream.operators.joins import skew_join, semi_join
from tillstream.sources.tables import read_table


@dataclass(frozen=True)
class Snapshot:
    """Reads the four database tables in ``data_dir``. Can be used as any job's dimension reader."""

    data_dir: str

    def users(self, spark: SparkSession, ids: DataFrame | None = None) -> DataFrame:
        users = read_table(spark, self.data_dir, "user_info")
        return users if ids is None else semi_join(users, ids, ["id"])

    def provinces(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.data_dir, "base_province")

    def headers(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        """Return order headers, optionally for a single day. The filter is pushed down to the Parquet scan."""
        df = read_table(spark, self.data_dir, "order_info")
        if day is not None:
            create_time = df["create_time"]
            df = df.filter(
                (create_time >= time_literal(validate_day(day)))
                & (create_time < time_literal(shift_day(day, 1)))
            )
        return orders.snapshot_to_headers(df)

    def lines(self, spark: SparkSession) -> DataFrame:
        return orders.snapshot_to_lines(
            read_table(spark, self.data_dir, "order_detail")
        )

    def headers_with_buyers(
        self, spark: SparkSession, day: str | None = None
    ) -> DataFrame:
        return orders.with_buyer(self.headers(spark, day), self.users(spark))

    def _lines_of(self, headers: DataFrame, day: str | None) -> DataFrame:
        lines = self.lines(headers.sparkSession)
        if day is None:
            return skew_join(lines, headers, "order_id", spread_by="detail_id")
        # With a single day's headers, a broadcast join or Spark's runtime filter prunes the lines at the scan.
        # Detecting skewed keys across all lines would cost more than the join itself.
        return lines.join(headers, "order_id")

    def order_lines(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        """Join order lines to their headers, optionally for a single day's orders."""
        return self._lines_of(self.headers(spark, day), day)

    def wide_lines(self, spark: SparkSession, day: str | None = None) -> DataFrame:
        """Return one wide row per line that has a header. Headers, the smaller side, are enriched before the join."""
        headers = orders.with_province(
            self.headers_with_buyers(spark, day), self.provinces(spark)
        )
        return orders.fill_numeric_nulls(self._lines_of(headers, day)).select(
            *orders.WIDE_LINE_SCHEMA
        )
