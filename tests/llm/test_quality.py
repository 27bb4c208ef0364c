"""Tests for text metrics, the label model and quality classification."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from cohortflow.llm.quality import TEXT_METRICS, score_quality, add_text_metrics
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    random_words,
    random_sentence,
    split,
    table,
)


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a ",
        "A\t",
        "ab ",
        "\n",
        "\r\n",
        " \n",
        "é😀 ",
        "#| ",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments[:n], k=rng.randrange(60)))
        for n in [2, 6, 11] * 100
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "ab c d e f a bc d e f",
    ]
    for row in (
        add_text_metrics(documents(spark, texts))
        .select("text", *TEXT_METRICS[:5])
        .collect()
    ):
        assert row[1:] == reference_metrics(row.text)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracy_on_good = (0.95, 0.8, 0.9, 0.6)
    accuracy_on_bad = (0.7, 0.9, 0.85, 0.55)
    abstain_rates = (0, 0.3, 0.5, 0.1)

    def sample_votes() -> tuple[int, ...]:
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.75 else (BAD, accuracy_on_bad)
        )
        return tuple(
            (
                ABSTAIN
                if rng.random() < abstain_rate
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy, abstain_rate in zip(accuracies, abstain_rates)
        )

    model = LabelModel.from_counts(Counter(sample_votes() for _ in range(60_000)), 4)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_keeps_documents_failing_one_rule_and_rejects_those_failing_several(spark):
    rng = random.Random(3)
    unterminated = [random_sentence(rng, 80).rstrip(".") for _ in range(10)]
    low_quality = ["### ".join(random_words(rng, 50)).upper() for _ in range(20)]
    texts = [
        *unterminated,
        *low_quality,
        *(random_sentence(rng, 80) for _ in range(100)),
    ]
    rows = score_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(row.votes.sentences == BAD for row in rows[:10])
    assert [row.kept for row in rows] == [True] * 10 + [False] * 20 + [True] * 100


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    docs_df = documents(
        spark, [random_sentence(rng, rng.randrange(20, 300)) for _ in range(200)]
    )
    assert score_quality(docs_df).filter("NOT kept").isEmpty()


def test_predictions_match_unseen_labels(spark, medium_data):
    labels = {row["doc_id"]: row["quality"] for row in table(medium_data, "labels")}
    rows = (
        queries.quality_verdicts(spark, medium_data).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_handles_edge_case_rows(odd_docs, no_docs):
    scored_df = score_quality(
        odd_docs.withColumns({"n_words": F.lit("x"), "kept": F.lit("x")})
    )
    assert_columns_preserved(scored_df)
    rows = scored_df.collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert tuple(row[name] for name in TEXT_METRICS[:5]) == reference_metrics(
            row.text
        )
        assert (
            row.base_failed == (row.n_words < 10 or row.doc_id == 9) == (not row.kept)
        )
        assert 0 <= row.quality <= 1
    assert score_quality(no_docs).collect() == []
