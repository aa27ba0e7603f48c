"""Numeric expressions for the reports.

Billed amounts stay decimals until they are formatted, so sums are independent of partitioning
and rounding ties are represented exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, try_divide

from turnwise.functions.columns import ColumnOrName, as_column


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, digits: int = 2
) -> Column:
    """Divide an amount by a count as decimals, rounding half away from zero; null if count is 0."""
    amount = as_column(dividend).cast("decimal(22,2)")
    return F.round(try_divide(amount, as_column(divisor).cast("decimal(19,0)")), digits)


def minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to decimal minutes, rounded to two places."""
    return rounded_ratio(seconds, lit(60))


def format_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format a ratio as a percentage (``33.33%``, ``12.5%``, ``100.0%``); null if undefined."""
    return concat(F.round(try_divide(part, whole) * 100, 2).cast("string"), lit("%"))


def total(values: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
