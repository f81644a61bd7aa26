"""Totals, ratios and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.values import as_column, or_zero
from tillstream.schemas import MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def share(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total``, or 0 if ``total`` is 0."""
    return F.coalesce(F.try_divide(as_column(part).cast("double"), total), F.lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is 0.

    Ties round toward positive infinity. Rounding uses exact remainders, because rounding the quotient
    first can cause double rounding errors.
    """
    part, total = (as_column(value).cast("decimal(28,2)") for value in (part, total))
    numerator = F.when(total < 0, -part).otherwise(part) * 2000 + F.abs(total)
    denominator = F.when(total != 0, F.abs(total) * 2)
    tenths = (numerator - F.pmod(numerator, denominator)) / denominator
    return tenths.cast("double") / 10
