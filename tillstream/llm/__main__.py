"""CLI entry point: ``python -m tillstream.llm REPORT`` or ``spark-submit tillstream/llm/__main__.py REPORT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.cli.reports import add_plan, discover_plans, run_plan
from tillstream.llm import plans
from tillstream.session import create_cluster_session, create_local_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one report, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="tillstream.llm", description="Reports on a corpus of training texts."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine instead of through spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, plan in discover_plans(plans).items():
        add_plan(
            subparsers,
            name,
            plan,
            "the folder that holds documents.parquet and embeddings.parquet",
        )
    args = parser.parse_args(argv)
    if spark is None:
        spark = (
            create_local_session(args.local)
            if args.local
            else create_cluster_session(args.plan.__name__)
        )
    run_plan(spark, args)


if __name__ == "__main__":
    main()
