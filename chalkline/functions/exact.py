"""Deterministic arithmetic that is independent of summation order.

Scores have one decimal place. Summing them as doubles accumulates floating-point error that varies with the
partitioning and can change a rounded mean, so they are summed as integer tenths and divided once at the end.

The integers are stored as doubles, whose sums are exact up to ``MAX_EXACT_INTEGER``. Valid scores never reach that
limit. An extreme value such as 1e18 can't overflow and fail a job; affected results are accurate to 15 digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, rint, try_divide, when

ColumnOrName = Column | str

MAX_EXACT_INTEGER = 2.0**53
MAX_VALUE = 1e270


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_tenths(value: ColumnOrName) -> Column:
    """Convert a value with one decimal place to integer tenths, first capping its magnitude at ``MAX_VALUE``."""
    return rint(clamp(as_column(value), -MAX_VALUE, MAX_VALUE) * 10)


def exact_difference(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Subtract two scores without floating-point error: 130.2 - 100.2 gives 30.0 rather than 29.999..."""
    return (to_tenths(later) - to_tenths(earlier)) / 10


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as an unrounded percentage of ``total``, or null if the total is 0."""
    return try_divide(as_column(count) * 100, total)


def mean_of_tenths(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded mean of ``count`` values whose sum in tenths is ``total``, or null if the count is 0."""
    return try_divide(total, as_column(count) * 10)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 1,
    half_even: bool = False,
) -> Column:
    """Divide two integers and round using decimal arithmetic. Return null if the denominator is 0.

    Ties round away from zero, as in SQL. Set ``half_even`` for banker's rounding, as in numpy and pandas.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    round_fn = bround if half_even else F.round
    exact = round_fn(
        try_divide(numerator.cast("decimal(19,0)"), denominator.cast("decimal(18,0)")),
        places,
    )
    approximate = round_fn(try_divide(numerator, denominator), places)
    return when(F.abs(numerator) <= MAX_EXACT_INTEGER, exact.cast("double")).otherwise(
        approximate
    )


def rounded_percent(
    count: ColumnOrName, total: ColumnOrName, half_even: bool = False
) -> Column:
    return rounded_ratio(as_column(count) * 100, total, half_even=half_even)


def rounded_mean_of_tenths(
    total: ColumnOrName, count: ColumnOrName, places: int = 1, half_even: bool = False
) -> Column:
    return rounded_ratio(total, as_column(count) * 10, places, half_even)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
