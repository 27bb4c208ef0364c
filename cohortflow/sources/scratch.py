"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on executors, so losing one never loses a result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import is_local


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cohortflow-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use this for aggregates reused by several downstream steps."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint ``df`` as Parquet to enable column pruning and size estimates for joins.

    ``options`` are passed to the Parquet writer.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
