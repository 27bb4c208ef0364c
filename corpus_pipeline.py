"""From raw documents to shuffled training shards.

Removes toxic, near-duplicate and benchmark-contaminated documents, then resamples the rest to match
the source weights and shuffles them into shards. Each stage takes the Spark session, the previous
stage's output, and the data directory, which also contains ``labels`` and ``benchmark``.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.decontamination import drop_contaminated
from cohortflow.llm.minhash import Similarity
from cohortflow.llm.mixing import mix_sources, repeating_weights
from cohortflow.llm.near_duplicates import drop_near_duplicates
from cohortflow.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table, toxicity_model
from cohortflow.llm.sharding import assign_shards, write_shards
from cohortflow.llm.toxicity import drop_toxic
from cohortflow.session import build_session
from cohortflow.sources.scratch import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic. Null and empty texts count as clean."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts follow the weights."""
    return mix_sources(docs, repeating_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including upsampled copies."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
