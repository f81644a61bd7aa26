"""CLI entry point: ``python -m tillstream COMMAND``, or ``spark-submit tillstream/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.cli import jobs, loads, reports
from tillstream.session import create_cluster_session, create_local_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Real-time analytics for an online shop."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine instead of through spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (jobs, loads, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    if spark is None:
        spark = (
            create_local_session(options.local)
            if options.local
            else create_cluster_session(f"tillstream {options.command}")
        )
    options.run(spark, options)
