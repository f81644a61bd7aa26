"""Readers for the shop's Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import TABLE_SCHEMAS, Schema, to_ddl, to_struct_ddl


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the named tables in full, inferring their schemas from the files."""
    return {
        name: spark.read.parquet(table_path(data_dir, name)) for name in table_names
    }


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any plan that uses it."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS {to_struct_ddl(schema)}) AS blank) LIMIT 0"
    )
