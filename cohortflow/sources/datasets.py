"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow import schemas


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(
        f"{data_dir}/raw_events.parquet"
    )


def read_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated, at-least-once event deliveries received after the initial load."""
    return spark.read.schema(schemas.EVENT_FEED).parquet(
        f"{data_dir}/event_feed.parquet"
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one row per line."""
    return spark.read.schema(schemas.CSV_LINES).parquet(
        f"{data_dir}/event_csv_lines.parquet"
    )


def read_funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-defined funnels, one row per step."""
    return spark.read.schema(schemas.FUNNEL_STEPS).parquet(
        f"{data_dir}/funnel_steps.parquet"
    )


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log of the shop, a separate product with its own schema and event names."""
    return spark.read.schema(schemas.SHOP_EVENTS).parquet(f"{data_dir}/events.parquet")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
