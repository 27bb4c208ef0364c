"""Tests for toxicity fuzzy matching, context scoring and training. All abusive text is synthetic."""

from __future__ import annotations

import random
from functools import cache

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.levenshtein import LexiconAutomaton
from cohortflow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cohortflow.sources.datasets import create_small_df
from tests.llm.samples import (
    area_under_curve,
    assert_columns_preserved,
    documents,
    random_sentence,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TERMS = st.tuples(st.from_regex(r"[abc]{1,6}\*?", fullmatch=True), st.integers(0, 2))
LEXICONS = st.lists(TERMS, max_size=6, unique_by=lambda term: term[0])


def scores(spark, texts, model=ToxicityModel()) -> list[float]:
    scored_df = score_toxicity(documents(spark, texts).coalesce(1), model)
    return [row.score for row in scored_df.collect()]


@cache
def fewest_typos(term: str, word: str) -> int:
    """Return the edit distance (insertions, deletions, substitutions, adjacent transpositions)."""
    if not term or not word:
        return len(term) + len(word)
    costs = [
        fewest_typos(term[1:], word[1:]) + (term[0] != word[0]),
        fewest_typos(term[1:], word) + 1,
        fewest_typos(term, word[1:]) + 1,
    ]
    if len(term) > 1 and term[:2] == word[1::-1]:
        costs.append(fewest_typos(term[2:], word[2:]) + 1)
    return min(costs)


@given(LEXICONS, st.lists(st.text("abcd", max_size=8)))
@example([("abcab", 1), ("cbacb*", 2)], ["bacab", "abcba", "bacba", "bcabcdd"])
@settings(deadline=None, max_examples=300)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words:
        matches = []
        for term_index, (term, max_edits) in enumerate(terms):
            prefix_lengths = range(len(word) + 1) if term.endswith("*") else [len(word)]
            edits = min(
                fewest_typos(term.rstrip("*"), word[:length])
                for length in prefix_lengths
            )
            matches += [(edits, term_index)] * (edits <= max_edits)
        assert automaton.match(word) == min(matches, default=None)


def test_misspelled_abuse_scores_high_and_quotations_score_low(spark):
    toxic = [
        "You are an idiot.",
        "you STUPIID mor0n",
        "What a 1d10t, such a scumbaag!",
        'He left. "Fine," I thought, that moron can stay "home" now.',
        "Don't bother, it's that idiot's fault.",
    ]
    benign = [
        'The word "idiot" comes from Greek.',
        "She wrote “you stupid moron” on the wall, the report says.",
        "The term moron was once medical.",
        "The scrum met at 10 to plan the week.",
    ]
    actual = scores(spark, toxic + benign)
    assert min(actual[: len(toxic)]) > 0.5 > max(actual[len(toxic) :])


def test_matches_terms_with_transposed_and_repeated_letters(spark):
    expected = {
        "idoit": [("idiot", 1)],
        "tsupid": [("stupid", 1)],
        "stuuuuupid": [("stupid", 1)],
        "sccccuuuuum": [("scum", 1)],
        "jackassssss": [("jackass", 1)],
        "m00000r0n": [("moron", 1)],
        "stpuiiiiid": [("stupid", 2)],
        "sucm": [],
        "sooooo goooood, 1000000 times": [],
        "z" * 500_000: [],
    }
    rows = score_toxicity(documents(spark, expected).coalesce(1)).collect()
    assert [[(hit.term, hit.edits) for hit in row.hits] for row in rows] == list(
        expected.values()
    )
    assert [row.score > 0.5 for row in rows] == [
        bool(hits) for hits in expected.values()
    ]


def test_hits_include_matched_word_and_context_from_same_document(spark):
    docs_df = documents(spark, ["it is you", "Morron, été!", "you again"]).coalesce(1)
    hits = [row.hits for row in score_toxicity(docs_df).collect()]
    assert hits[0] == hits[2] == []
    hit = hits[1][0]
    assert (hit.term, hit.word, hit.edits) == ("moron", "morron", 1)
    assert (hit.before, hit.after, hit.context) == ("", ", été!", 1.0)


def test_tolerates_invalid_utf8(spark):
    # The text is corrupted on purpose.
    docs_df = spark.range(1).select(
        F.lit(b"\xff idiot \xc3").cast("string").alias("text")
    )
    assert score_toxicity(docs_df).select("hits.term").first()[0] == ["idiot"]


def test_training_learns_new_terms_and_suppresses_false_positives(spark):
    rng = random.Random(1)
    duplicate_text = f"{random_sentence(rng, 40)} bystander grobnik grobnik"
    toxic = [duplicate_text] * 15 + [
        f"grobnik {random_sentence(rng, 40)} snarfle grobnik" for _ in range(30)
    ]
    benign = [f"{random_sentence(rng, 40)} closer closer" for _ in range(200)]
    labels_df = create_small_df(
        spark, [(i, int(i < 45)) for i in range(245)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, toxic + benign), labels_df)
    texts = ["grobnik snarfle", "grobnick snarffle", "closer closer", "nothing here"]
    assert [score > 0.5 for score in scores(spark, texts, model)] == [
        True,
        True,
        False,
        False,
    ]
    assert [score > 0.5 for score in scores(spark, texts)] == [
        False,
        False,
        True,
        False,
    ]


def test_held_out_accuracy(spark, large_data):
    labels = {row["doc_id"]: row["toxic"] for row in table(large_data, "labels")}
    scored_rows = queries.toxicity_scores(spark, large_data).collect()
    rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    true_labels = [labels[row.doc_id] for row in rows]
    assert area_under_curve([row.score for row in rows], true_labels) > 0.95
    assert sum(
        row.predicted == label for row, label in zip(rows, true_labels)
    ) > 0.98 * len(rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, small_data
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels_df = create_small_df(
        spark, [(1, 0), (1, 0), (3, 0), (4, None), (None, 1), (6, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(odd_docs.withColumn("toxic", F.lit("x")), labels_df)
    scored_df = score_toxicity(odd_docs.withColumn("score", F.lit("x")), model)
    assert_columns_preserved(scored_df, replaced=["hits"])
    assert [0 < row.score < 0.5 for row in scored_df.collect()] == [
        True
    ] * odd_docs.count()
    assert_columns_preserved(drop_toxic(odd_docs, model))
    assert fit_toxicity(no_docs, labels_df) == ToxicityModel()
    assert score_toxicity(no_docs).collect() == []
