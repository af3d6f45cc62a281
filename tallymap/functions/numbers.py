"""Column expressions for computing, parsing and formatting counts and percentages."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    rint,
    signum,
    try_divide,
    try_sum,
    when,
)

from tallymap.functions import ColumnOrName, as_column

NOT_AVAILABLE = "n/a"
COUNT_PATTERN = r"\A[0-9]{1,18}\z"
MAX_COUNT = 2**63 - 1

# Multiplier that splits a double into 26-bit high and low parts (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
# Maximum decimal places for which either part can be multiplied by the power of ten exactly.
MAX_EXACT_DECIMALS = 11


def zero_if_null(count: ColumnOrName) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def total(count: ColumnOrName) -> Column:
    """Aggregate function: sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(count))


def try_total(count: ColumnOrName) -> Column:
    """Aggregate function: like :func:`total`, but return null instead of raising on bigint overflow."""
    return try_sum(zero_if_null(count))


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back. Used for turnout figures."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def round_exact(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even based on the exact binary value. Used for precinct labels and coordinates.

    This differs from :func:`round_scaled` only when floating-point error in the scaling step produces a tie. In that
    case the multiplication error, recovered exactly, determines which side of the tie the true value is on.
    """
    if not 0 <= decimals <= MAX_EXACT_DECIMALS:
        raise ValueError(
            f"decimals must be between 0 and {MAX_EXACT_DECIMALS}, not {decimals}"
        )
    value, scale = as_column(value), 10.0**decimals
    scaled = value * scale
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled)) / scale


def percent(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    decimals: int = 1,
    rounding: Callable[[Column, int], Column] = round_scaled,
) -> Column:
    """Return ``numerator`` as a rounded percentage of ``denominator``, or null if the denominator is 0."""
    return rounding(try_divide(numerator, denominator) * 100, decimals)


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def parse_count(text: ColumnOrName, grouped: bool = False) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, or return null. ``grouped`` also allows comma separators."""
    digits = replace(text, lit(",")) if grouped else as_column(text)
    return when(digits.rlike(COUNT_PATTERN), digits.try_cast("bigint"))


def is_invalid_count(text: ColumnOrName) -> Column:
    """Return whether a value is non-null and cannot be parsed as a count."""
    return as_column(text).isNotNull() & parse_count(text).isNull()


def format_count_label(count: ColumnOrName) -> Column:
    """Format a count without separators, or as ``n/a`` if null."""
    return coalesce(as_column(count).cast("bigint").cast("string"), lit(NOT_AVAILABLE))


def format_percent_label(
    percentage: ColumnOrName, count: ColumnOrName | None = None, grouped: bool = False
) -> Column:
    """Format a percentage to one decimal place: ``33.1%``, ``33.1% (4)`` with a count, or ``n/a`` if null."""
    parts = [as_column(percentage).cast("decimal(30,1)").cast("string"), lit("%")]
    if count is not None:
        parts += [
            lit(" ("),
            format_count(count) if grouped else format_count_label(count),
            lit(")"),
        ]
    return coalesce(concat(*parts), lit(NOT_AVAILABLE))
