"""Parse string message fields into typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.reuse import built_once
from tillstream.schemas import MONEY, TIME

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


@built_once
def integer(text: Column | str) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_if_matches(text, "-?[0-9]+", "bigint")


def parse_epoch_millis(text: Column | str) -> Column:
    """Parse a device timestamp in epoch milliseconds. Accepts 1 to 13 digits, which rules out microseconds."""
    return _cast_if_matches(text, "[0-9]{1,13}", "bigint")


def money(text: Column | str) -> Column:
    """Parse a monetary amount to the nearest cent, rounding ties away from zero."""
    return as_column(text).try_cast(MONEY)


@built_once
def wall_time(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}", TIME)


@built_once
def calendar_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE, "date")


@built_once
def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(non_empty(text), F.lit(default))


@built_once
def or_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))
