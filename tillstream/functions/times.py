"""Date, hour, epoch and age expressions. Timestamps are timezone-naive and represent UTC."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.reuse import built_once
from tillstream.functions.values import as_column
from tillstream.schemas import TIME

SECONDS_PER_DAY = 86_400
_SECONDS_PER_YEAR_OF_AGE = 365 * SECONDS_PER_DAY


def validate_day(day: str) -> str:
    """Return ``day`` if it is a valid ``yyyy-MM-dd`` date, otherwise raise ``ValueError``."""
    try:
        if datetime.date.fromisoformat(day).isoformat() == day:
            return day
    except (TypeError, ValueError):
        pass
    raise ValueError(f"expected a date as yyyy-MM-dd, got {day!r}")


def shift_day(day: str, days: int) -> str:
    return (
        datetime.date.fromisoformat(validate_day(day)) + datetime.timedelta(days)
    ).isoformat()


@built_once
def time_literal(text: str) -> Column:
    return F.lit(text).cast(TIME)


def _exact_epoch_seconds(time: Column | str) -> Column:
    return (as_column(time) - time_literal("1970-01-01")).cast("decimal(18,6)")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.floor(_exact_epoch_seconds(time)).cast("bigint")


@built_once
def epoch_ms(time: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(_exact_epoch_seconds(time) * 1000).cast("bigint")


@built_once
def period_start_ms(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` and return it as epoch milliseconds."""
    epoch_secs = epoch_seconds(time)
    return (epoch_secs - F.pmod(epoch_secs, F.lit(seconds))) * 1000


@built_once
def from_epoch_ms(ms: Column | str, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a local timestamp in ``time_zone``."""
    utc = time_literal("1970-01-01") + F.expr("INTERVAL '0.001' SECOND") * as_column(ms)
    return (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )


@built_once
def day_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return as_column(time).cast("date").cast("string")


def format_hour(time: Column | str) -> Column:
    """Format the hour of a timestamp as ``HH``."""
    return F.lpad(F.hour(time).cast("string"), 2, "0")


@built_once
def time_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def day_key(day: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` string to a ``yyyyMMdd`` date key."""
    return F.replace(day, F.lit("-"))


def previous_day(day: Column | str) -> Column:
    return day_text(F.date_sub(as_column(day).cast("date"), 1))


@built_once
def age_at(birthday: Column | str, time: Column | str) -> Column:
    """Return the age at ``time`` in 365-day years, truncated toward zero."""
    seconds = (as_column(time) - as_column(birthday).cast(TIME)).cast("bigint")
    return F.call_function("div", seconds, F.lit(_SECONDS_PER_YEAR_OF_AGE)).cast("int")
