"""Safe arithmetic expressions that never raise, and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    format_number,
    format_string,
    lit,
    pmod,
    try_divide,
    when,
)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 unless the denominator is positive."""
    return when(_to_double(denominator) > 0, ratio(numerator, denominator)).otherwise(
        0.0
    )


def mean(value: Column | str) -> Column:
    """Compute the mean from an exact sum, since the built-in ``avg`` rounds monetary decimals to six places."""
    return ratio(F.sum(value), count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def fixed_bin(value: Column, width: int = 10) -> Column:
    """Return the lower bound of the value's fixed-width bin, e.g. 0 for 9.99 and -10 for -0.01."""
    floored = floor(value).cast("long")
    return floored - pmod(floored, lit(width))


def format_money(amount: Column, symbol: str = "£") -> Column:
    """Format an amount as currency, e.g. £1,234.50 or £-5.00."""
    return concat(lit(symbol), format_number(amount, 2))


def format_percent(percent: Column) -> Column:
    """Format a percentage to one decimal place, e.g. 12.3%."""
    return when(percent.isNotNull(), format_string("%.1f%%", percent.cast("double")))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
