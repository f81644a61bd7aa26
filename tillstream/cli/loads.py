"""Batch commands that load or repair tables."""

import datetime
import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from tillstream.cli.options import (
    DATA_HELP,
    TOPICS_HELP,
    add_command,
    add_time_zone_option,
    day,
    positive,
    create_publisher,
)
from tillstream.functions.keys import MIN_CHANGE_TIME
from tillstream.functions.times import day_text
from tillstream.operators.changes import DIMENSION_TABLES
from tillstream.operators.monitoring import compute_archive_volume
from tillstream.operators.pairing import MAX_GAP_SECONDS
from tillstream.sinks.dimensions import DimensionStore, dimension_table
from tillstream.sinks.flat_log import FlatLogSink
from tillstream.sinks.journals import raw_archive
from tillstream.sinks.maintenance import maintain
from tillstream.sinks.orders import backfill, wide_table
from tillstream.sinks.tables import collect_partition_values
from tillstream.sinks.visits import rebuild_day, visit_table
from tillstream.sources.jdbc import Database
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_raw_tables
from tillstream.sources.topics import read_folder, subscribe_folder
from tillstream.streaming.change_router import CHANGE_TOPIC, DATABASE, publish_snapshot
from tillstream.streaming.order_chain import OrderPipeline
from tillstream.streaming.order_repair import repair_wide_table
from tillstream.streaming.order_wide import (
    unmatched_table,
    read_buffered_headers,
    write_unmatched_records,
)

_TABLES_OF_DAYS = {"devices": visit_table, "wide-orders": wide_table}
_LOG_HELP = "the recorded app log, a Parquet file or folder"
_PROPERTIES_HELP = (
    "a local JSON file of connection properties, such as user and password"
)


def _get_database(options: Namespace) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(options.jdbc_url, properties)


def bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Publish full table snapshots to the CDC topic as inserts."""
    if options.data:
        tables = read_raw_tables(spark, options.data, options.tables)
    else:
        database = _get_database(options)
        tables = {
            name: database.query(spark, f"SELECT * FROM {name}", "id", options.splits)
            for name in options.tables
        }
    publish_snapshot(
        tables,
        create_publisher(options.topics),
        options.topic,
        options.database,
        str(options.taken_at),
    )


def export_query(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the shop's database and export the result as Parquet."""
    _get_database(options).query(
        spark, options.query, options.split_by, options.splits
    ).write.parquet(options.output)


def order_chain(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap the dimensions, route the available CDC events, and build wide order lines from the inserts."""
    tables = read_raw_tables(spark, options.data, DIMENSION_TABLES)
    OrderPipeline(options.output).run(tables, subscribe_folder(spark, options.changes))


def backfill_wide(spark: SparkSession, options: Namespace) -> None:
    """Backfill the wide order table with order history from the database snapshot."""
    backfill(wide_table(options.table), Snapshot(options.data).wide_lines(spark))


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild one date partition of the active device table from the recorded log."""
    rebuild_day(
        visit_table(options.table),
        read_folder(spark, options.log),
        options.date,
        options.time_zone,
    )


def flatten_log(spark: SparkSession, options: Namespace) -> None:
    """Flatten a recorded log and add it to the typed event table."""
    FlatLogSink(options.output, options.rejects, options.time_zone).add(
        read_folder(spark, options.log)
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Append a batch of records, unchanged, to the raw archive, and print the total volume for the affected dates."""
    store = raw_archive(options.output)
    batch_df = read_folder(spark, options.records)
    store.add(batch_df)
    days = collect_partition_values(
        batch_df.select(day_text("arrived_at").alias("day")), "day"
    )
    for row in (
        compute_archive_volume(store.table.read(spark, days))
        .orderBy("arrival_date", "partition_no")
        .toLocalIterator()
    ):
        print(json.dumps(row.asDict()))


def lost_orders(spark: SparkSession, options: Namespace) -> None:
    """Write the order headers and lines that the wide order job left unmatched."""
    write_unmatched_records(
        spark, options.waiting, options.output, options.max_gap_seconds
    )


def repair_orders(spark: SparkSession, options: Namespace) -> None:
    """Join unmatched lines to their headers, ignoring the creation time gap, and add them to the wide order table."""
    target = wide_table(options.table)
    unmatched = unmatched_table(options.lost)
    headers_df = read_buffered_headers(spark, options.waiting)
    print(
        json.dumps(
            repair_wide_table(
                target, unmatched, headers_df, DimensionStore(options.dimensions)
            )
        )
    )


def maintain_table(spark: SparkSession, options: Namespace) -> None:
    """Compact a table, expire old date partitions, and print the changes. The table's job must be stopped."""
    if options.kind != "dimension":
        table = _TABLES_OF_DAYS[options.kind](options.table)
    elif options.date:
        raise SystemExit("a dimension has no days to expire")
    else:
        table = dimension_table(options.table).by_bucket(spark)
    for partition_stats in maintain(spark, table, options.date, options.retention_days):
        print(json.dumps(partition_stats))


def add_commands(subparsers) -> None:
    bootstrap_parser = add_command(
        subparsers, "bootstrap", bootstrap, topics=TOPICS_HELP
    )
    source_group = bootstrap_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=DATA_HELP)
    source_group.add_argument("--jdbc-url")
    bootstrap_parser.add_argument("--tables", nargs="+", default=DIMENSION_TABLES)
    bootstrap_parser.add_argument("--topic", default=CHANGE_TOPIC)
    bootstrap_parser.add_argument(
        "--database", default=DATABASE, help="the database name to put in the envelopes"
    )
    bootstrap_parser.add_argument(
        "--taken-at",
        type=datetime.datetime.fromisoformat,
        default=MIN_CHANGE_TIME,
        help="the UTC time of the snapshot, if it is to supersede earlier changes",
    )

    export_parser = add_command(
        subparsers,
        "export-query",
        export_query,
        jdbc_url="the database",
        query="SQL",
        output="a new folder",
    )
    export_parser.add_argument(
        "--split-by", help="an integer column by which to divide the read"
    )
    for parser in (bootstrap_parser, export_parser):
        parser.add_argument("--jdbc-properties", type=Path, help=_PROPERTIES_HELP)
        parser.add_argument(
            "--splits", type=positive, default=8, help="parallel database connections"
        )

    add_command(
        subparsers,
        "order-chain",
        order_chain,
        data=DATA_HELP,
        changes="a folder topic",
        output="a folder",
    )
    add_command(
        subparsers,
        "archive",
        archive,
        records="a Parquet file or folder",
        output="the raw archive",
    )
    add_command(
        subparsers,
        "backfill",
        backfill_wide,
        data=DATA_HELP,
        table="the wide order table",
    )

    rebuild_parser = add_command(
        subparsers,
        "rebuild-day",
        rebuild,
        log=_LOG_HELP,
        table="the active device table",
    )
    rebuild_parser.add_argument("--date", type=day, required=True)
    add_time_zone_option(rebuild_parser)
    add_time_zone_option(
        add_command(
            subparsers,
            "flatten-log",
            flatten_log,
            log=_LOG_HELP,
            output="a table",
            rejects="a table",
        )
    )

    unmatched_parser = add_command(
        subparsers,
        "lost-orders",
        lost_orders,
        waiting="as given to order-wide",
        output="a table",
    )
    unmatched_parser.add_argument(
        "--max-gap-seconds", type=positive, default=MAX_GAP_SECONDS
    )

    repair_options = {
        "lost": "the output of lost-orders",
        "waiting": "as given to order-wide",
        "dimensions": "their store",
    }
    add_command(
        subparsers,
        "repair-orders",
        repair_orders,
        table="the wide order table",
        **repair_options,
    )

    maintain_parser = add_command(
        subparsers, "maintain", maintain_table, table="the table's folder"
    )
    maintain_parser.add_argument(
        "--kind", choices=[*_TABLES_OF_DAYS, "dimension"], required=True
    )
    maintain_parser.add_argument(
        "--date", type=day, help="the day from which the retention counts back"
    )
    maintain_parser.add_argument("--retention-days", type=positive)
