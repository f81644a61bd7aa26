"""Options that several commands share."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillstream.functions.times import validate_day
from tillstream.sinks.topics import FolderPublisher, KafkaPublisher, Publisher

KAFKA_SCHEME = "kafka://"
TOPIC_HELP = f"a folder of Parquet records, or {KAFKA_SCHEME}SERVERS/TOPIC"
TOPICS_HELP = f"the folder that holds the topics, or {KAFKA_SCHEME}SERVERS"
DATA_HELP = "the folder that holds the shop's tables as NAME.parquet"


def add_command(
    subparsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **required: str,
) -> ArgumentParser:
    """Register a subcommand with the ``required`` options, using the docstring of ``run`` as its help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in required.items():
        parser.add_argument(
            "--" + option.replace("_", "-"), required=True, help=help_text
        )
    return parser


def add_time_zone_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time-zone",
        default="UTC",
        help="the zone in which days and hours are counted",
    )


def day(text: str) -> str:
    try:
        return validate_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"expected 1 or more, got {text}")
    return int(text)


def create_publisher(location: str) -> Publisher:
    if location.startswith(KAFKA_SCHEME):
        return KafkaPublisher(location.removeprefix(KAFKA_SCHEME))
    return FolderPublisher(location)
