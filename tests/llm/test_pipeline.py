"""Tests for each pipeline stage on a corpus seeded with known cases. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import random_sentence
from tests.llm.test_sharding import assert_balanced_and_contiguous

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "row": "int8",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(data_dir, **tables) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    benchmark_text = random_sentence(rng, 25)
    clean = [(i, random_sentence(rng, 150), "abc"[i % 3]) for i in range(90)]
    clean += [(90, None, "a"), (91, "", None), (None, random_sentence(rng, 50), "b")]
    toxic = [
        (100 + i, f"grobnik {random_sentence(rng, 50)} grobnik", "a") for i in range(12)
    ]
    toxic.append((120, f"You st0pid morron! {random_sentence(rng, 50)}", "b"))
    duplicates = [
        (200, clean[0][1].upper(), "b"),
        (201, f"{clean[1][1]} And more.", "c"),
        clean[2],
    ]
    contaminated = [
        (300, f"{random_sentence(rng, 80)} {benchmark_text}", "a"),
        (301, benchmark_text.replace(" ", " well, ", 1), "b"),
    ]
    labels = [(row[0], int(row in toxic)) for row in (*clean[:90], *toxic[:10])]
    documents = [*clean, *toxic, *duplicates, *contaminated]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_text)]
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, input_dir):
            assert docs_df.columns == list(SCHEMAS["documents"])
            stage_inputs.append(Counter(tuple(row[:3]) for row in docs_df.collect()))
            return stage(session, docs_df, input_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()

    raw, non_toxic, deduplicated, decontaminated, mixed = stage_inputs
    assert raw - non_toxic == Counter(toxic)
    assert non_toxic - deduplicated == Counter(duplicates)
    assert deduplicated - decontaminated == Counter(contaminated)
    assert set(mixed) <= set(clean) and max(mixed.values()) == 2
    word_counts = Counter()
    for _, text, source in mixed.elements():
        word_counts[source] += len((text or "").split())
    for source, weight in zip("abc", (5, 2, 1)):
        assert abs(word_counts[source] - 13_550 * weight / 8) <= 75
    assert Counter(tuple(row[:3]) for row in sharded_rows) == mixed
    assert_balanced_and_contiguous(sharded_rows, 40)


def test_empty_tables_produce_no_shards(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.collect() == [] and {"text", "shard", "slot"} <= set(
        result_df.columns
    )
