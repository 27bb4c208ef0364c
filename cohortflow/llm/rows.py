"""Helpers for identifying input rows and passing them through an operator.

Ids may be null or duplicated, and other columns may have any name. To avoid name collisions, an
operator packs each input row into a struct, adds its own working columns, and unpacks it at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.scratch import materialize_to_parquet

# Writer options for intermediate tables that contain text.
TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a struct named ``row`` and add ``extra_cols`` computed from the input."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``result_cols``, which replace fields of the same name."""
    replaced = {name.lower() for name in result_cols}
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_cols
    )


def content_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns of a row, regardless of type, including a null indicator for each."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    parts = (
        part for column in columns for part in (column.isNull(), column.cast("string"))
    )
    return F.xxhash64(F.lit(seed), *parts)


def materialize_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add an arbitrary unique id and materialize ``df`` so ids are stable across task retries."""
    return materialize_to_parquet(
        df.withColumn(id_col, F.monotonically_increasing_id()),
        "pinned",
        TEXT_WRITE_OPTIONS,
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_number`` in sort order, and its row count.

    Range partitions are sorted and materialized in parallel, and only per-partition statistics are
    collected. Tied rows get adjacent numbers. The source partition id is part of the range key, so
    a large number of ties does not skew a single partition.
    """
    partitioned = (
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    materialized = materialize_with_ids(partitioned, "_place")
    partition_stats = sorted(
        materialized.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    partition_starts = list(
        accumulate((size for _, _, size in partition_stats), initial=0)
    )
    offsets = create_small_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(
                partition_stats, partition_starts
            )
        ],
        "_range int, _shift bigint",
    )
    numbered = materialized.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_number")
    )
    return numbered, partition_starts[-1]


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to a materialized ``df``, like a window but safe for huge groups.

    The aggregates are materialized before the join, which lets AQE split a skewed key.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.join(
        materialize_to_parquet(df.groupBy(key).agg(*agg_exprs), f"by-{key}"), key
    )
