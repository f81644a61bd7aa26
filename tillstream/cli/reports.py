"""Reporting commands: dashboard queries and lookups with JSON output, and the built-in plans."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillstream.cli.options import DATA_HELP, add_command, day, positive
from tillstream.operators import dashboard, shares
from tillstream.plans import (
    activity,
    changes,
    live_activity,
    live_orders,
    orders,
    predictions,
    sales,
    search,
    topics,
)
from tillstream.sinks.dimensions import DimensionStore
from tillstream.sinks.orders import wide_table
from tillstream.sinks.visits import visit_table
from tillstream.streaming.active_devices import HourlyDevicesJob

_PLAN_MODULES = (
    activity,
    live_activity,
    topics,
    changes,
    orders,
    live_orders,
    sales,
    search,
    predictions,
)


def totals(spark: SparkSession, options: Namespace) -> None:
    """Print a day's active and new device counts."""
    if options.hourly:
        totals_df = dashboard.sum_hourly_totals(
            HourlyDevicesJob(options.hourly).read(spark, [options.date])
        )
    else:
        totals_df = dashboard.compute_headline_totals(
            visit_table(options.table).read(spark), options.date
        )
    print(json.dumps([row.asDict() for row in totals_df.collect()], ensure_ascii=False))


def hourly(spark: SparkSession, options: Namespace) -> None:
    """Print active device counts by hour of first visit, for a day and the day before."""
    visits_df = visit_table(options.table).read(
        spark, dashboard.get_comparison_days(options.date)
    )
    hourly_counts = {"yesterday": {}, "today": {}}
    for row in sorted(
        dashboard.compare_with_previous_day(
            visits_df, options.metric, options.date
        ).collect()
    ):
        hourly_counts[row.day_label][row.hr] = row.devices
    print(json.dumps(hourly_counts))


def sale_detail(spark: SparkSession, options: Namespace) -> None:
    """Print the hit count, one page of order lines and the two sales charts for an order search."""
    lines_df = wide_table(options.table).read(spark, [options.date])
    print(
        shares.sale_detail(
            lines_df, options.date, options.keyword, options.page, options.size
        ).as_json()
    )


def lookup(spark: SparkSession, options: Namespace) -> None:
    """Print the dimension row for a key, or an empty object if the key is not found."""
    row = DimensionStore(options.dimensions).get(spark, options.table, options.key)
    print(json.dumps(row, ensure_ascii=False, sort_keys=True))


def discover_plans(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: plan
        for name, plan in functions
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plans in ``tillstream.plans``, keyed by qualified name, such as ``search.compute_facets``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": plan
        for module in _PLAN_MODULES
        for name, plan in discover_plans(module).items()
    }


def run_plan(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report or job over a folder of the shop's tables."""
    result_df = options.plan(
        spark,
        options.data,
        **{name: getattr(options, name) for name in options.parameters},
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def add_plan(
    subparsers, name: str, plan: Callable[..., DataFrame], data_help: str = DATA_HELP
) -> None:
    """Register a plan as a subcommand, exposing its parameters after ``(spark, data_dir)`` as options."""
    parser = subparsers.add_parser(
        name, help=inspect.getdoc(plan).partition("\n")[0], description=plan.__doc__
    )
    parser.add_argument("--data", required=True, help=data_help)
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    parameters = list(inspect.signature(plan).parameters.values())[2:]
    for parameter in parameters:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            type=int if isinstance(parameter.default, int) else str,
            nargs="+" if isinstance(parameter.default, tuple) else None,
            help="default: %(default)s",
        )
    parser.set_defaults(
        plan=plan, parameters=[parameter.name for parameter in parameters]
    )


def add_commands(subparsers) -> None:
    visits_help = "the active device table"
    totals_parser = add_command(subparsers, "totals", totals)
    source_group = totals_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--hourly",
        help="the output of hourly-devices, of which just the day's hours are read",
    )
    source_group.add_argument(
        "--table", help=f"{visits_help}, of which all days up to the date are read"
    )
    hourly_parser = add_command(subparsers, "hourly", hourly, table=visits_help)
    hourly_parser.add_argument("--metric", choices=["dau"], default="dau")
    detail_parser = add_command(
        subparsers,
        "sale-detail",
        sale_detail,
        table="the wide order table",
        keyword="words to find",
    )
    detail_parser.add_argument("--page", type=positive, default=1)
    detail_parser.add_argument("--size", type=positive, default=20)
    for parser in (totals_parser, hourly_parser, detail_parser):
        parser.add_argument("--date", type=day, required=True)

    add_command(
        subparsers,
        "lookup",
        lookup,
        dimensions="the dimension store",
        table="such as user_info",
        key="an id",
    )

    plan_subparsers = add_command(subparsers, "plan", run_plan).add_subparsers(
        required=True, metavar="PLAN"
    )
    for name, plan in available_plans().items():
        add_plan(plan_subparsers, name, plan)
