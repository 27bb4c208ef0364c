"""Streaming sources that read deliveries from a landing directory or replay an archive."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import time_literal
from cohortflow.schemas import EVENT_FEED

# Approximate maximum number of deliveries per replay batch.
_ROWS_PER_WAVE = 200_000_000


def stream_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir``. By default, a micro-batch reads all pending files.

    Writes arrive in receipt order, but files within a write may be unordered. While a job is
    running, write to a subdirectory prefixed with ``_`` and then rename it, so the files appear
    atomically. Set ``files_per_batch`` only if each write produces a single file.
    """
    reader = spark.readStream.schema(EVENT_FEED).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_deliveries(
    feed: DataFrame, input_dir: str, min_waves: int = 2
) -> Iterator[DataFrame]:
    """Append archived deliveries to ``input_dir`` in batches, yielding the stream after each.

    Batches cover equal ``received_at`` intervals in chronological order. Each is written by
    multiple tasks and read as one micro-batch, within which jobs sort deliveries by column values.
    """
    received_at = F.col("received_at")
    row_count, min_ts, max_ts = feed.agg(
        F.count("*"), F.min(received_at), F.max(received_at)
    ).first()
    num_batches = (
        max(min_waves, math.ceil(row_count / _ROWS_PER_WAVE)) if row_count else 1
    )
    boundaries: list[datetime] = [
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    ]
    for start, end in zip([None, *boundaries], [*boundaries, None], strict=True):
        batch_df = feed.filter(received_at >= time_literal(start)) if start else feed
        batch_df = batch_df.filter(received_at < time_literal(end)) if end else batch_df
        batch_df.write.mode("append").parquet(input_dir)
        yield stream_deliveries(feed.sparkSession, input_dir)
