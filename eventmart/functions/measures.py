"""Sums, means and ratios with consistent result types and null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(20,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 for empty or all-null input."""
    return total(amount).cast(REVENUE_TYPE)


def mean_amount(revenue: Column, count: Column) -> Column:
    """Return the mean amount, ``revenue / count``, or null if ``count`` is 0.

    The result is rounded to six decimals and then to cents, like ``round(avg(amount), 2)``.
    However, Spark's ``avg`` sums these amounts as doubles, whereas this is exact for any row
    count. The integer division keeps a seventh decimal, which determines the first rounding.
    """
    scaled_mean = F.call_function("div", revenue * 10**7, F.nullif(count, F.lit(0)))
    truncated_mean = scaled_mean.cast("decimal(18,0)") / 10**7
    return F.round(F.round(truncated_mean, 6), 2).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
