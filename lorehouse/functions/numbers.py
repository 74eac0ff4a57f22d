"""Numeric string parsing and exact decimal arithmetic. Nothing here uses floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column
from lorehouse.functions.text import is_known
from lorehouse.schema import MEASURE_TYPE, PERCENTAGE_TYPE

_MEASURE_PATTERN = r"\A *[+-]?[0-9]{1,7}(\.[0-9]{1,10})? *\z"
_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"

# Wide enough for any number matching the measure pattern, while still fitting in one machine word.
EXACT_MEASURE = "decimal(17,10)"
# Wide enough for the sum of 10^15 such numbers.
EXACT_SUM = "decimal(32,10)"


def strip_commas(text: ColumnOrName) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def to_measure(text: ColumnOrName) -> Column:
    """Parse a plain decimal with an optional sign and space padding. Return null for any other text."""
    text = as_column(text)
    return F.when(text.rlike(_MEASURE_PATTERN), text.try_cast(EXACT_MEASURE))


def is_malformed_measure(text: ColumnOrName) -> Column:
    """Return true for text that is neither null nor ``unknown`` but cannot be parsed as a measure."""
    return is_known(text) & ~as_column(text).rlike(_MEASURE_PATTERN)


def digits_to_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long. Return null for any other text."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a count such as a population, allowing thousands separators and padding."""
    return digits_to_long(F.trim(strip_commas(text)))


def round_to_two_places(value: ColumnOrName) -> Column:
    """Round a decimal to the two places used in the marts, with ties rounded away from zero."""
    return F.round(value, 2).cast(MEASURE_TYPE)


def exact_sum(measure: ColumnOrName) -> Column:
    """Sum a measure using a decimal type wide enough to avoid overflow on any table."""
    return F.sum(as_column(measure).cast("decimal(22,10)"))


def exact_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` to two decimal places, or null if ``denominator`` is zero.

    Decimal division already rounds its result, so double rounding could round up a value just below the midpoint.
    Truncating to three places first avoids this.
    """
    thousandths = F.call_function(
        "div", as_column(numerator).cast(EXACT_SUM) * 1000, F.nullifzero(denominator)
    )
    return round_to_two_places(thousandths.cast("decimal(19,0)") / 1000)


def exact_mean(measure: ColumnOrName) -> Column:
    """Average a measure to two decimal places, ignoring nulls. Return null if there are no values."""
    return exact_divide(exact_sum(measure), F.count(measure))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return exact_divide(as_column(part) * 100, total).cast(PERCENTAGE_TYPE)
