"""Text quality scoring with weak supervision.

Heuristic rules vote good or bad, or abstain. Their accuracies are estimated from their agreement
across the corpus, and each document gets a probability of being good. Unlike a filter that requires
every rule to pass, this does not drop a document because of a single wrong vote.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.expressions import WHITESPACE, bind, words
from cohortflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from cohortflow.llm.rows import TEXT_WRITE_OPTIONS, pack_rows, unpack_rows
from cohortflow.sources.scratch import materialize_to_parquet

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_short_words",
    "n_lines",
    "n_sentence_lines",
    "n_capitals",
    "n_non_letters",
)

_SYMBOL = "[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_SHORT_WORD = r" \p{Ll}{1,3}+(?=[ ,])"
_SENTENCE_END = "[.!?…。][\"'”»)]?$"

Rule = Callable[[], Column]


def max_ratio_rule(numerator: str, denominator: str, good: float, bad: float) -> Rule:
    """Build a rule that votes good if a metric ratio is <= ``good`` and bad if it is > ``bad``."""
    return lambda: _vote(
        F.try_divide(numerator, denominator) <= good,
        F.try_divide(numerator, denominator) > bad,
    )


def min_ratio_rule(numerator: str, denominator: str, good: float, bad: float) -> Rule:
    """Build a rule that votes good if a metric ratio is >= ``good`` and bad if it is < ``bad``."""
    return lambda: _vote(
        F.try_divide(numerator, denominator) >= good,
        F.try_divide(numerator, denominator) < bad,
    )


def _word_length_rule() -> Column:
    mean_length = F.try_divide("word_chars", "n_words")
    return _vote(mean_length.between(4, 7), ~mean_length.between(3, 10))


def _lexical_diversity_rule() -> Column:
    """Vote on Herdan's C, which is far less sensitive to text length than the type-token ratio."""
    diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return _vote(diversity >= 0.88, diversity < 0.78)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(good, GOOD).when(bad, BAD).otherwise(ABSTAIN)


RULES: Mapping[str, Rule] = {
    "symbols": max_ratio_rule("n_symbols", "n_words", good=0.02, bad=0.1),
    "non_letters": max_ratio_rule("n_non_letters", "word_chars", good=0.08, bad=0.2),
    "capitals": max_ratio_rule("n_capitals", "word_chars", good=0.1, bad=0.3),
    "repeated_lines": max_ratio_rule("n_dup_lines", "n_lines", good=0.05, bad=0.3),
    "repeated_words": max_ratio_rule("n_repeat_words", "n_words", good=0.05, bad=0.2),
    "function_words": min_ratio_rule("n_short_words", "n_words", good=0.1, bad=0.03),
    "sentences": min_ratio_rule("n_sentence_lines", "n_lines", good=0.8, bad=0.3),
    "word_length": _word_length_rule,
    "vocabulary": _lexical_diversity_rule,
}


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``TEXT_METRICS``, the rules' ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of being good. ``base_failed`` flags texts that fail
    the hard filters: fewer than 10 words (including null and empty texts), or more than 20%
    repeated words. All others are ``kept`` if their quality is at least ``threshold``. Duplicate
    rows each contribute their votes.

    The rows and their metrics are materialized for fitting and scoring. Use ``carry`` to pass
    through only some of the input columns.
    """
    with_metrics = add_text_metrics(docs)
    if carry is not None:
        with_metrics = with_metrics.select(*carry, *TEXT_METRICS)
    with_metrics = materialize_to_parquet(with_metrics, "measures", TEXT_WRITE_OPTIONS)
    votes = [rule().alias(name) for name, rule in rules.items()]
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_metrics.withColumns(
        {
            "votes": F.struct(*votes),
            "quality": LabelModel.fit(with_metrics, votes).probability(votes),
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``TEXT_METRICS`` counts, computed over the full ``text``. All are 0 for a null text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 5-gram,
    including its first occurrence. ``n_short_words`` counts words of up to three lowercase letters,
    a proxy for function words in European languages.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")

    def trim_line(line: Column) -> Column:
        return F.btrim(line, F.lit(WHITESPACE))

    def ends_sentence(line: Column) -> Column:
        return F.right(trim_line(line), F.lit(2)).rlike(_SENTENCE_END)

    tokenized = pack_rows(docs, text=F.coalesce(text, F.lit(""))).withColumns(
        {
            "words": words(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: trim_line(x) != ""),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind(tokens, _count_repeated_words),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_short_words": F.regexp_count(text, F.lit(_SHORT_WORD)),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(F.filter(lines, ends_sentence)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
    }
    with_metrics = tokenized.withColumns(
        {name: counts[name].cast("bigint") for name in TEXT_METRICS}
    )
    return unpack_rows(with_metrics, *TEXT_METRICS)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, which a cheap hash check detects. Only the rest need their n-grams sorted.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, i - 1)
            next_entry = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        def get_positions(entry: Column) -> Column:
            return F.sequence(entry["start"], entry["start"] + (REPEAT_WINDOW - 1))

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(F.filter(sorted_ngrams, is_duplicate), get_positions)
                )
            )
        )

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(tokens) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(tokens) - REPEAT_WINDOW, 0)
        .otherwise(
            bind(F.sort_array(F.transform(starts, build_entry)), count_covered_words)
        )
    )
