"""Tests for the CGK index against reference embedding and edit distance implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.cgk import MIN_KEY_WORDS, PERIOD, CgkIndex, HashTable, Walk
from cohortflow.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from cohortflow.llm.tokens import split_alphanumeric
from cohortflow.sources.datasets import create_small_df
from tests.llm.samples import (
    tokenize_alphanumeric,
    assert_columns_preserved,
    documents,
    random_words,
    edge_case_rows,
    random_sentence,
    table,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def fewest_edits(item: list[str], text: list[str], match_substring: bool = True) -> int:
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def reference_keys(walk: Walk, words: list[int]) -> dict[tuple, int]:
    """Embed ``words`` step by step and map each period's key to its first sampled position."""
    path = [0]
    while path[-1] < len(words) and len(path) < 3 * len(words):
        multiplier = int(walk.coins[(len(path) - 1) % PERIOD])
        path.append(path[-1] + (words[path[-1]] * multiplier % 2**64 >> 63))
    keys = {}
    for start in range(0, len(path) - 1 - walk.coordinates[-1], PERIOD):
        positions = [path[start + step] for step in walk.coordinates]
        if len(set(positions)) >= MIN_KEY_WORDS:
            keys[(start, *(words[pos] for pos in positions))] = positions[0]
    return keys


def test_hash_table_finds_all_reference_embedding_collisions():
    rng, n_collisions = np.random.default_rng(1), 0
    alphabet = rng.integers(0, 2**64, 6, np.uint64)
    item = rng.choice(alphabet, 30)
    text = rng.choice(alphabet, 1500)
    for walk in (Walk.draw(rng) for _ in range(10)):
        batches = HashTable(walk, item, np.array([0, 30])).collisions(text)
        collisions = {
            pair for positions, anchors in batches for pair in zip(positions, anchors)
        }
        item_keys = reference_keys(walk, item.tolist())
        for start in range(len(text) - 30):
            for key, pos in reference_keys(
                walk, text[start : start + 30].tolist()
            ).items():
                n_collisions += key in item_keys
                assert (
                    key not in item_keys or (start + pos, item_keys[key]) in collisions
                )
    assert n_collisions > 20


@pytest.mark.parametrize("length", [5, 10, 15, 40, 300])
def test_recall_at_max_edit_distance(length):
    rng = random.Random(length)
    items = [random_words(rng, length) for _ in range(50)]
    words = split_alphanumeric(pa.array(map(" ".join, items)))
    index = CgkIndex(
        words.hashes(), words.bounds, max_edit_ratio=0.2, target_recall=0.99
    )
    variants = (
        " ".join(apply_random_edits(rng, item, length // 5)) for item in items * 10
    )
    texts = split_alphanumeric(
        pa.array(
            f"{random_sentence(rng, 9)} {x} {random_sentence(rng, 9)}" for x in variants
        )
    )
    matches = index.search(texts.hashes(), texts.bounds)
    assert np.count_nonzero(matches[:, 0] % 50 == matches[:, 1]) >= 0.97 * 500


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000])
def test_leaks_match_reference_edit_distances(spark, block_bytes):
    rng = random.Random(2)
    items = [random_words(rng, rng.randrange(10, 45)) for _ in range(12)]
    variants = [
        " ".join(apply_random_edits(rng, item, edits))
        for item in items
        for edits in (0, 1, 2, 5, 14)
    ]
    texts = [
        f"{random_sentence(rng, 12)} {variant.upper()}!! {random_sentence(rng, 12)}"
        for variant in variants
    ]
    texts += [
        variants[0],
        f"{variants[5]}\n{variants[10]}",
        *(random_sentence(rng, 60) for _ in range(10)),
    ]
    texts += [" ".join(items[3][:9]), " ".join(items[3][9:])]
    benchmark = create_small_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    docs = documents(spark, texts).coalesce(2)
    n_expected = n_found = 0
    for row in find_contamination(docs, benchmark, block_bytes=block_bytes).collect():
        words = tokenize_alphanumeric(row.text)
        distances = {i: fewest_edits(item, words) for i, item in enumerate(items)}
        expected = {
            i: edits for i, edits in distances.items() if edits <= len(items[i]) // 5
        }
        for item_id, edits, start, end in row.leaks:
            assert (
                edits
                == expected[item_id]
                == fewest_edits(items[item_id], words[start:end], False)
            )
        assert row.contaminated == bool(row.leaks)
        assert {i for i in expected if not expected[i]} <= {
            leak.item_id for leak in row.leaks
        }
        n_expected = n_expected + len(expected)
        n_found = n_found + len(row.leaks)
    assert n_found >= 0.97 * n_expected > 0


def test_query_finds_all_exact_matches_in_realistic_documents(spark, medium_data):
    items = {
        row["item_id"]: tokenize_alphanumeric(row["text"])
        for row in table(medium_data, "benchmark")
    }
    docs = {
        row["doc_id"]: tokenize_alphanumeric(row["text"])
        for row in table(medium_data, "documents")
    }
    rows = queries.benchmark_leaks(spark, medium_data).collect()
    assert len(rows) == len(docs) and any(row.contaminated for row in rows)
    for row in rows:
        words, leaked_ids = docs[row.doc_id], {
            int(i) for i in row.leaked_items.split(",") if i
        }
        text = " ".join(words)
        assert {i for i, item in items.items() if " ".join(item) in text} <= leaked_ids
        assert all(
            fewest_edits(items[i], words) <= len(items[i]) // 5 for i in leaked_ids
        )


def test_skips_invalid_utf8_bytes(spark):
    # The text deliberately contains invalid UTF-8.
    text = F.lit(b"one two \xff three four \xc3 five").cast("string").alias("text")
    df = spark.range(1).select(F.col("id").alias("item_id"), text)
    assert find_contamination(df, df).select("leaks").first()[0] == [(0, 0, 0, 5)]


def test_handles_edge_cases(spark, odd_docs, no_docs):
    texts = {doc_id: text for doc_id, text, _ in edge_case_rows()}
    items = [(1, texts[8][-200:]), (1, texts[8][-200:]), (None, "again " * 12)]
    benchmark = create_small_df(
        spark, [*items, (2, None), (3, ""), (4, "one")], BENCHMARK_SCHEMA
    )
    result = find_contamination(odd_docs.withColumn("leaks", F.lit("x")), benchmark)
    assert_columns_preserved(result)
    contaminated_rows = (
        result.filter("contaminated").select("doc_id", "leaks.item_id").collect()
    )
    assert sorted(contaminated_rows) == [(8, [1]), (9, [None])]
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert (
        clean_docs.columns == odd_docs.columns
        and clean_docs.count() == len(edge_case_rows()) - 2
    )
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        edge_case_rows()
    )
    assert find_contamination(no_docs, benchmark).collect() == []
    zero_token_rows = find_contamination(
        documents(spark, [None, "", "..."]), benchmark
    ).collect()
    assert [row.leaks for row in zero_token_rows] == [[], [], []]
