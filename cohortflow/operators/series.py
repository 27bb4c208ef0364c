"""Helpers for aggregated time series, which have at most one row per calendar period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.times import DAILY, Period


def fill_gaps(
    series: DataFrame,
    date_col: str,
    period: Period = DAILY,
    by: Sequence[str] = (),
    through: str | None = None,
) -> DataFrame:
    """Zero-fill the missing periods in a time series of counts.

    Each series, identified by ``by``, is filled from its first period through its last, or through
    the period in the ``through`` column, which must be included in ``by``. All columns other than
    ``date_col`` and ``by`` are treated as counts.
    """
    count_cols = [
        name for name in series.columns if name != date_col and name not in by
    ]
    start = F.col(date_col)
    next_start = F.lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    missing_periods = F.coalesce(
        period.between(start, next_start) - 1,
        period.between(start, F.col(through or date_col)),
    )
    offset = F.col("_offset")
    return (
        series.withColumn("_missing", missing_periods)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_missing")))
        .select(
            *by,
            period.plus(start, offset).alias(date_col),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def running_total(
    value: Column | str, order_by: Column | str, by: Sequence[str] = ()
) -> Column:
    """Return a window expression for the cumulative sum of ``value``, including the current row."""
    return F.sum(value).over(Window.partitionBy(*by).orderBy(order_by))
