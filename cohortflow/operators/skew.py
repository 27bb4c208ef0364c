"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
most common case here, joining events to a per-user aggregate, does not qualify, so it is salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum average number of rows per split of a hot key. Does not affect results.
MIN_SPLIT_ROWS_SETTING = "spark.cohortflow.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 20_000

# Broadcast threshold in bytes, compared against a DataFrame's measured size.
BROADCAST_BYTES_SETTING = "spark.cohortflow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_SPLITS_PER_PARTITION = 16
_MAX_SAMPLE_ROWS = 500_000
_ROW_OVERHEAD_BYTES = 16


def sample_limit(spark: SparkSession) -> int:
    """Return the row limit for ``bounded_sample``, sized to balance the session's shuffles."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions * _SPLITS_PER_PARTITION - 1, _MAX_SAMPLE_ROWS)


def bounded_sample(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a uniform sample of distinct ``columns`` that is always small enough to broadcast.

    Rows are hashed into ``sample_limit`` buckets, each keeping the row with the lowest hash. This
    bounds the size without a count and is deterministic if a task is recomputed. Each key is
    sampled roughly in proportion to its row count.
    """
    spark = df.sparkSession
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )
    row_hash = F.xxhash64(*columns)
    return (
        df.filter(row_hash % min_split_rows == 0)
        .groupBy(F.pmod(F.hash(*columns), F.lit(sample_limit(spark))))
        .agg(F.min(F.struct(row_hash.alias("draw"), *columns)).alias("winner"))
        .select(*(f"winner.{name}" for name in columns))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``left`` to a ``right`` with few rows per join key, salting the hot keys.

    Each hot key gets one salt bucket per sampled row. Rows are assigned to buckets by hashing
    ``spread_by``, which should distinguish rows within a key. Rows of ``right`` are replicated
    only for hot keys. ``how`` must be ``inner`` or one of the left join types.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    on = list(on)
    hot_keys = F.broadcast(
        bounded_sample(left, [*on, *spread_by])
        .groupBy(*on)
        .agg(F.count("*").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = left.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = right.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join the already materialized ``right`` if it is small, or use ``salted_join``."""
    if is_broadcastable(right):
        return left.join(F.broadcast(right), list(on), how)
    return salted_join(left, right, on, spread_by, how)


def find_existing_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``existing`` that also appear in the already materialized ``incoming``.

    Any shuffle is limited to the key columns and to rows where the two key ranges overlap.
    """

    def filter_to_key_range(df: DataFrame, other: DataFrame) -> DataFrame:
        bounds = (other.agg(agg_fn(keys[0])).scalar() for agg_fn in (F.min, F.max))
        return df.filter(F.col(keys[0]).between(*bounds))

    existing = existing.select(*keys)
    incoming = incoming.select(*keys)
    if is_broadcastable(incoming):
        return existing.join(F.broadcast(incoming), list(keys), "left_semi")
    candidates = broadcast_if_small(filter_to_key_range(incoming, existing))
    return filter_to_key_range(existing, incoming).join(
        candidates, list(keys), "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the already materialized ``df`` if it is small enough."""
    return F.broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold.

    Supports fixed-width, string, binary and numeric array columns.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for name, column_type in df.dtypes:
        if column_type in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif column_type.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)
