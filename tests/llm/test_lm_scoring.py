"""Tests for cross-entropy difference scoring against reference n-gram models."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.lm_scoring import cross_entropy_difference
from tests.llm.samples import (
    tokenize_alphanumeric,
    area_under_curve,
    documents,
    random_sentence,
    table,
)


def reference_losses(texts, doc_id: int, corpus_filters, order: int) -> list[float]:
    """Train both models with ``doc_id`` held out and return its mean loss under each."""
    docs = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    vocab_size = len({word for doc in docs for word in doc})
    words = docs[doc_id]
    corpora = [
        [doc for i, doc in enumerate(docs) if in_corpus(i) and i != doc_id]
        for in_corpus in corpus_filters
    ]
    min_corpus_size = min(sum(map(len, corpus)) for corpus in corpora)
    losses = []
    for corpus in corpora:
        scale = min_corpus_size / sum(map(len, corpus))
        counts = Counter(
            tuple(doc[i : i + n])
            for doc in corpus
            for n in range(1, order + 1)
            for i in range(len(doc) - n + 1)
        )
        total_loss = 0.0
        for end in range(1, len(words) + 1):
            prob = (scale * counts[(words[end - 1],)] + 0.5) / (
                min_corpus_size + 0.5 * vocab_size
            )
            for n in range(2, min(order, end) + 1):
                ngram = tuple(words[end - n : end])
                prob = (scale * counts[ngram] + 3 * prob) / (
                    scale * counts[ngram[:-1]] + 3
                )
            total_loss -= math.log2(prob)
        losses.append(total_loss / len(words))
    return losses


@pytest.mark.parametrize(
    "order, block_tokens, fan_out", [(1, 9999, 9), (2, 100, 4), (3, 300, 99)]
)
def test_losses_match_reference_models(spark, order, block_tokens, fan_out):
    rng = random.Random(order)
    words = [
        "the",
        "The",
        "of",
        "été,",
        "a",
        "b",
        "c",
        "d.",
        *(f"w{i}" for i in range(30)),
    ]
    texts = [
        " ".join(rng.choices(words[:n], k=rng.randrange(1, 60))) for n in [5, 38] * 20
    ]
    scores = cross_entropy_difference(
        documents(spark, texts),
        target=F.col("doc_id") % 3 == 0,
        background=F.col("doc_id") > 4,
        order=order,
        context_prior=3.0,
        block_tokens=block_tokens,
        max_fan_out=fan_out,
    ).collect()
    assert sorted(row.doc_id for row in scores) == list(range(40))
    for row in scores:
        expected = reference_losses(
            texts, row.doc_id, (lambda i: i % 3 == 0, lambda i: i > 4), order
        )
        assert [row.target_loss, row.background_loss] == pytest.approx(expected)
        assert row.score == pytest.approx(expected[0] - expected[1])


def test_unseen_in_domain_documents_score_lowest(spark):
    rng = random.Random(4)
    topic_words = "orbit comet lunar solar rocket crater".split()
    in_domain_texts = [
        f"{random_sentence(rng, 30)} {' '.join(rng.choices(topic_words, k=20))}"
        for _ in range(40)
    ]
    docs = documents(
        spark, [*in_domain_texts, *(random_sentence(rng, 50) for _ in range(160))]
    )
    scores = cross_entropy_difference(docs, F.col("doc_id") < 20).filter("doc_id >= 20")
    assert {row.doc_id for row in scores.orderBy("score").take(20)} == set(
        range(20, 40)
    )


def test_held_out_low_quality_documents_score_higher(spark, large_data):
    is_low_quality = {
        row["doc_id"]: 1 - row["quality"] for row in table(large_data, "labels")
    }
    held_out = (
        queries.target_likeness(spark, large_data)
        .filter(queries.is_held_out())
        .collect()
    )
    rows = [row for row in held_out if row.doc_id in is_low_quality]
    assert (
        area_under_curve(
            [row.score for row in rows], [is_low_quality[row.doc_id] for row in rows]
        )
        > 0.6
    )


def test_handles_edge_cases(spark, odd_docs, no_docs):
    rows = cross_entropy_difference(
        odd_docs, F.col("source") == "a", block_tokens=5000
    ).collect()
    expected = Counter(
        (row.doc_id, bool(tokenize_alphanumeric(row.text)))
        for row in odd_docs.collect()
    )
    assert Counter((row.doc_id, row.n_tokens > 0) for row in rows) == expected
    assert all(
        math.isfinite(row.score) if row.n_tokens else row.score is None for row in rows
    )
    empty_target_scores = cross_entropy_difference(
        documents(spark, ["a b", "b c", None]), F.lit(False)
    )
    assert [row.score for row in empty_target_scores.orderBy("doc_id").collect()] == [
        0,
        0,
        None,
    ]
    assert cross_entropy_difference(no_docs, F.lit(True)).collect() == []
