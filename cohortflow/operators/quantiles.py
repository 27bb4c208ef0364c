"""Exact duration quantiles, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans 2**24 microseconds, about 17 seconds.
_BUCKET_BITS = 24


def exact_quantiles(
    df: DataFrame,
    micros_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Compute linearly interpolated quantiles of the integer column ``micros_col``, ignoring nulls.

    Returns ``by``, ``sample_size`` and an exact decimal column for each entry of
    ``probabilities``. The grouping columns in ``by`` must not be null.
    """
    values = df.select(*by, F.col(micros_col).cast("bigint").alias("value"))
    for name in values.columns:
        values = values.filter(F.col(name).isNotNull())
    counts = values.groupBy(*by, "value").agg(F.count("*").alias("n"))
    return quantiles_of_counts(counts, probabilities, by)


def quantiles_of_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute ``exact_quantiles`` from one row per group and ``value``, with its frequency ``n``.

    Spark's ``percentile`` holds all of a group's values in memory. This function uses a histogram
    to find the buckets containing the target ranks and ranks only those. Regardless of row count,
    a window processes at most 2 million buckets per year of duration, or the 17 million distinct
    values that fit into one bucket.
    """
    counts = counts.withColumn("bucket", F.shiftright("value", _BUCKET_BITS))
    positions = {
        name: (F.col("sample_size") - 1) * F.lit(Decimal(str(probability)))
        for name, probability in probabilities.items()
    }
    ranks = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]

    target_buckets = (
        counts.groupBy(*by, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "sample_size": F.sum("n").over(Window.partitionBy(*by)),
                "first_rank": _rows_before(by, "bucket"),
            }
        )
        .filter(F.greatest(*map(_contains_rank, ranks)))
        .drop("n")
    )
    ranked = counts.join(target_buckets, [*by, "bucket"]).withColumn(
        "first_rank", F.col("first_rank") + _rows_before([*by, "bucket"], "value")
    )
    return ranked.groupBy(*by, "sample_size").agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _rows_before(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*partition_by).orderBy(order_by)) - F.col(
        "n"
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("first_rank") <= rank) & (rank < F.col("first_rank") + F.col("n"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * (position % 1)
