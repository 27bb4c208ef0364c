"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import pii
from cohortflow.llm.decontamination import find_contamination
from cohortflow.llm.line_dedup import remove_site_boilerplate, visible_text
from cohortflow.llm.lm_scoring import cross_entropy_difference
from cohortflow.llm.minhash import Similarity
from cohortflow.llm.mixing import assign_copies, repeating_weights
from cohortflow.llm.near_duplicates import find_near_duplicates
from cohortflow.llm.quality import score_quality
from cohortflow.llm.sharding import assign_shards
from cohortflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cohortflow.llm.url_filter import classify_urls, create_rule_table
from cohortflow.operators.skew import broadcast_if_small

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels in ``data_dir``, excluding the holdout."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text checksum and position in 40 shuffled shards of equal row count.

    A null text counts as zero bytes. Sharding is by row count, so ``grown_shard`` is always null.
    """
    text = F.coalesce("text", F.lit(""))
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, probability of being good, and ``kept`` flag."""
    return score_quality(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), cycling source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sampling_plan = assign_copies(docs, repeating_weights(docs, SOURCE_WEIGHTS))
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between those labelled good and the corpus.

    Lower scores mean that a document is more similar to those labelled good.
    """
    good_labels = (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~is_held_out())
        .select("doc_id", F.lit(True).alias("is_good"))
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled_docs = docs.join(broadcast_if_small(good_labels), "doc_id", "left")
    return cross_entropy_difference(labelled_docs, target=F.col("is_good"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leak count, item ids and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_leaks"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "leaked_items"
        ),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(width=4, percent=80))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
    return remove_site_boilerplate(texts).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
