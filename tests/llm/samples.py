"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.datasets import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row id content component node hits lines words _range _place _salt a.b".split()
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a single source."""
    return create_small_df(
        spark, [(i, text, "web") for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and huge texts, and duplicate IDs/texts/rows."""
    rng = random.Random(5)
    duplicate_text = random_sentence(rng, 60)
    unique_text = random_sentence(rng, 40)
    return [
        (1, duplicate_text, "a"),
        (1, duplicate_text, "a"),
        (1, unique_text, "b"),
        (2, duplicate_text, None),
        (3, None, "a"),
        (3, None, "a"),
        (4, "", "b"),
        (5, " \t\n\x0b\x0c\r", ""),
        (6, "one", "é"),
        (7, "Ünï 😀 çödé\u00a0x \x00 İß\u2028end", "Z"),
        (8, random_sentence(rng, 200_000), "a"),
        (9, "again " * 50_000, "b"),
        (None, random_sentence(rng, 30), "b"),
        (None, None, None),
        (-(2**63), random_sentence(rng, 20), "a"),
        (2**63 - 1, random_sentence(rng, 20), "a"),
    ]


def with_clashing_columns(df: DataFrame, extra_names: Sequence[str] = ()) -> DataFrame:
    """Add columns holding their own names, plus a map column, which cannot be sorted or hashed."""
    clashing_columns = [
        F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names)
    ]
    return df.select(
        "*", *clashing_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_columns_preserved(result: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that the ``with_clashing_columns`` columns are unchanged and all names are unique."""
    assert len(result.columns) == len({name.lower() for name in result.columns})
    names = [name for name in CLASHING_NAMES if name not in replaced]
    rows = result.select(*(f"`{name}`" for name in names), "tags").collect()
    assert rows and all(tuple(row) == (*names, {"k": 1}) for row in rows)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def area_under_curve(scores: Sequence[float], labels: Sequence[int]) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
