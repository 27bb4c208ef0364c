"""Tests for tokenization, array expressions and row numbering."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.llm.expressions import prefix_scan, sorted_contains
from cohortflow.llm.rows import add_row_numbers
from cohortflow.llm.tokens import (
    TokenizedTexts,
    chunk_slices,
    split_alphanumeric,
    split_on_whitespace,
)
from cohortflow.sources.datasets import create_small_df
from tests.llm.samples import tokenize_alphanumeric

CHARACTERS = "aAbé€😀É“1 \t\n\x00\xa0."
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=40), min_size=1, max_size=6)


def words_per_text(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.strings().to_pylist()
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_tokenizers_match_reference_implementations(texts):
    array = pa.array(texts, pa.string())
    whitespace_tokens = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    assert words_per_text(split_on_whitespace(array)) == whitespace_tokens
    alphanumeric_tokens = [tokenize_alphanumeric(text) for text in texts]
    assert words_per_text(split_alphanumeric(array)) == alphanumeric_tokens


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=40))
@settings(deadline=None)
def test_token_hashes_are_consistent_and_do_not_collide(words):
    hashes = split_on_whitespace(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_chunks_partition_batch_and_split_after_long_text():
    texts = pa.array(["x" * 300, None, "x" * 5000, "", "x" * 900, "x"])
    chunk_indices = [
        np.arange(6)[chunk].tolist() for chunk in chunk_slices(texts, 1000)
    ]
    assert sum(chunk_indices, []) == list(range(6)) and chunk_indices[0] == [0, 1, 2]


def test_running_totals_and_binary_search(spark):
    arrays = [list(range(0, 2 * size, 2)) for size in range(19)]
    values = F.col("values")
    matches_col = F.filter(
        F.sequence(F.lit(-1), F.lit(40)), lambda x: sorted_contains(values, x)
    )
    df = create_small_df(
        spark, [(array,) for array in (*arrays, None)], "values array<int>"
    )
    for array, totals, matches in df.select(
        values, prefix_scan(values), matches_col
    ).collect():
        assert totals == (None if array is None else list(accumulate(array)))
        assert matches == (array or [])


def test_row_numbers_follow_sort_order_and_spread_ties_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(4000, numPartitions=16).select(
        F.least("id", F.lit(400)).alias("key")
    )
    numbered_df, n_rows = add_row_numbers(df, ["key"])
    assert n_rows == 4000
    assert sorted(numbered_df.collect()) == [(min(i, 400), i) for i in range(4000)]
    partition_ids = (
        spark.read.parquet(*numbered_df.inputFiles()).select("_range").collect()
    )
    assert max(Counter(partition_ids).values()) < 1600
