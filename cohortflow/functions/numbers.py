"""Exact rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Return ``numerator / denominator`` to two decimal places, rounding half away from zero.

    Both arguments must be integers or decimals. A zero denominator returns null. Rounding uses
    integer hundredths because floating point would round 1.005 to 1.00.
    """
    denominator = F.lit(denominator)
    offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return F.when(
        denominator > 0,
        integer_divide(numerator * 200 + offset, denominator * 2) / 100.0,
    )


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total``, exact to two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(
        as_column(count).cast("bigint") * 100, as_column(total).cast("bigint")
    )


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion; exactly 0 or 1 at the extremes."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
