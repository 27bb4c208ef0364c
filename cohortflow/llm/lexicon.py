"""Abusive-term lexicon: fuzzy matching in text, and learning new terms from labelled examples."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.expressions import bind
from cohortflow.llm.levenshtein import STEM_MARK, LexiconAutomaton
from cohortflow.llm.tokens import TokenizedTexts, map_texts, split_alphanumeric
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.scratch import materialize_to_parquet

CONTEXT_WORDS = 6
MAX_TERMS = 5000

# Common insults in English, German, French and Spanish, used as the initial lexicon.
SEED_WORDS = """
    asshole bastard bitch cretin dumbass fuck fucker idiot imbecile jackass jerk loser moron
    motherfucker scum scumbag slut stupid whore
    arschloch dummkopf hurensohn schlampe vollidiot wichser
    abruti connard connasse crétin enculé imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")

# A character repeated for emphasis. Normal spelling rarely has the same letter three times in a row.
_REPEATED_CHARS = re.compile(r"(.)\1\1+")

_SEED_WEIGHT, _TYPO_DISCOUNT = 0.9, 0.8
_PRIOR_EXAMPLES = 2
_MIN_WEIGHT = 0.15
_MIN_LOG_LIKELIHOOD_RATIO = 6
_STEM_LETTERS = (5, 7)
_NOMINATIONS, _MIN_NOMINATED_SHARE = 4, 0.1
_HITS_SCHEMA = (
    "array<struct<term: string, word: string, edits: int, weight: double, "
    "before: string, after: string>>"
)


class Term(NamedTuple):
    """A lexicon entry: a lower-case word, or a stem ending in ``*``, and its match weight.

    Fuzzy matches use ``typo_weight``. A weight of 0 allowlists a benign word that would
    otherwise match as a misspelt term.
    """

    text: str
    weight: float
    typo_weight: float = 0.0

    @property
    def max_edits(self) -> int:
        """Maximum edit distance: 1 from five letters, 2 from nine, and 0 if ``typo_weight`` is 0.

        Shorter terms must match exactly, because most of their neighbours are other words.
        """
        return (len(self.text) >= 5) + (len(self.text) >= 9) if self.typo_weight else 0


SEED_LEXICON = tuple(
    Term(word, _SEED_WEIGHT, _SEED_WEIGHT * _TYPO_DISCOUNT) for word in SEED_WORDS
)


def lexicon_hits(text: Column, lexicon: Sequence[Term]) -> Column:
    """Return the words of ``text`` that match a lexicon term, in order of occurrence.

    Each hit has the ``term``, the lower-cased ``word``, their edit distance ``edits``, a ``weight``,
    and ``CONTEXT_WORDS`` words ``before`` and ``after`` it. The closest term is used, with ties
    broken by lexicon order. Leetspeak digits cost no edits, and all elongated letters in a word
    together cost one.
    """
    automaton = LexiconAutomaton(
        [(t.text.translate(_LEETSPEAK_TABLE), t.max_edits) for t in lexicon]
    )

    def match_word(word: str) -> tuple | None:
        normalized = (
            word
            if word.isalpha() or word.isdigit()
            else word.translate(_LEETSPEAK_TABLE)
        )
        if (
            match := automaton.match(normalized)
            or _match_elongated_word(automaton, normalized)
        ) is None:
            return None
        edits, term = match[0], lexicon[match[1]]
        weight = term.typo_weight if edits else term.weight
        return (term.text, word, edits, weight) if weight else None

    def find_hits(texts: pa.Array) -> pa.Array:
        words = split_alphanumeric(texts)
        encoded = words.strings().dictionary_encode()
        matches = list(map(match_word, encoded.dictionary.to_pylist()))
        word_ids = encoded.indices.to_numpy()
        positions = np.flatnonzero(
            np.array([hit is not None for hit in matches], np.bool_)[word_ids]
        )
        rows = [
            (*matches[word_id], *context)
            for word_id, context in zip(
                word_ids[positions], _context_windows(words, positions)
            )
        ]
        fields = zip(
            ("term", "word", "edits", "weight", "before", "after"),
            (
                pa.string(),
                pa.string(),
                pa.int32(),
                pa.float64(),
                pa.string(),
                pa.string(),
            ),
        )
        values = pa.array(rows, pa.struct(list(fields)))
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.bounds), values
        )

    return map_texts(F.regexp_replace(text, "[“”„«»]", '"'), find_hits, _HITS_SCHEMA)


def learn_lexicon(
    examples: DataFrame,
    seeds: Sequence[Term] = SEED_LEXICON,
    max_terms: int = MAX_TERMS,
) -> tuple[Term, ...]:
    """Extend and reweight ``seeds`` using labelled examples.

    ``examples`` is a materialized table of ``example`` id, ``text`` and ``toxic``. Adds at most
    ``max_terms`` terms and as many allowlisted words, preferring those with the highest support.
    Returns the seeds unchanged unless both classes are present.
    """
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return tuple(seeds)
    forms = examples.select(
        "example", "toxic", F.explode(_words_and_stems(F.col("text"))).alias("form")
    )
    form_counts = forms.groupBy("form").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )
    is_seed = F.col("form").isin([term.text for term in seeds])
    candidates = materialize_to_parquet(
        form_counts.withColumn("support", _log_likelihood_ratio(base_rate)).filter(
            is_seed | (F.col("support") >= _MIN_LOG_LIKELIHOOD_RATIO)
        ),
        "suspect-words",
    )
    priors = {term.text: term.weight for term in seeds}
    weights = dict(priors)
    for row in [
        *candidates.filter(is_seed).collect(),
        *_select_candidate_terms(forms, candidates, max_terms),
    ]:
        weights[row.form] = _excess_toxic_rate(
            row.n_toxic, row.n, base_rate, priors.get(row.form, 0.0)
        )
    whole_words_first = sorted(
        weights, key=lambda t: (t.endswith(STEM_MARK), -weights[t], t)
    )
    terms = [
        Term(
            t, weights[t], 0.0 if t.endswith(STEM_MARK) else weights[t] * _TYPO_DISCOUNT
        )
        for t in whole_words_first
    ]
    return _learn_typo_weights(terms, examples, base_rate, max_terms)


def _match_elongated_word(
    automaton: LexiconAutomaton, word: str
) -> tuple[int, int] | None:
    """Match ``word`` with its repeated letters collapsed to one or two, at the cost of one edit."""
    if not _REPEATED_CHARS.search(word):
        return None
    matches = (
        automaton.match(_REPEATED_CHARS.sub(repl, word)) for repl in (r"\1", r"\1\1")
    )
    return min(
        ((edits + 1, term) for edits, term in filter(None, matches)), default=None
    )


def _context_windows(
    words: TokenizedTexts, positions: np.ndarray
) -> list[tuple[str, str]]:
    """Return the text before and after each position, with punctuation, clipped to its document."""
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    first = positions - CONTEXT_WORDS
    last = positions + CONTEXT_WORDS
    starts = np.where(
        first >= words.bounds[text_idx],
        words.starts.take(first, mode="clip"),
        words.text_starts[text_idx],
    )
    ends = np.where(
        last < words.bounds[text_idx + 1],
        words.ends.take(last, mode="clip"),
        words.text_starts[text_idx + 1] - 1,
    )
    spans = np.column_stack(
        [starts, words.starts[positions], words.ends[positions], ends]
    ).tolist()
    return [
        (words.data[a:b].decode(), words.data[c:d].decode()) for a, b, c, d in spans
    ]


def _words_and_stems(text: Column) -> Column:
    """Return the distinct words and stems of a text."""

    def extract_stems(words: Column, stem_length: int) -> Column:
        long_words = F.filter(words, lambda word: F.length(word) > stem_length)
        return F.transform(
            long_words,
            lambda word: F.concat(word.substr(1, stem_length), F.lit(STEM_MARK)),
        )

    def with_stems(words: Column) -> Column:
        return F.array_distinct(
            F.concat(words, *(extract_stems(words, n) for n in _STEM_LETTERS))
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return bind(F.array_distinct(words), with_stems)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word form's own toxic rate against the base rate.

    The result is null unless that rate is at least halfway from the base rate to 1.
    """
    n, n_toxic = F.col("n"), F.col("n_toxic")
    non_toxic_llr = F.zeroifnull(
        (n - n_toxic) * F.log((n - n_toxic) / n / (1 - base_rate))
    )
    return F.when(
        n_toxic / n >= (1 + base_rate) / 2,
        n_toxic * F.log(n_toxic / n / base_rate) + non_toxic_llr,
    )


def _select_candidate_terms(
    forms: DataFrame, candidates: DataFrame, max_terms: int
) -> list:
    """Select the candidates that often rank near the top by support within their toxic examples.

    Every rare word in a heavily duplicated toxic text correlates with toxicity, but real insults
    rank higher.
    """
    supported = candidates.filter(F.col("support") >= _MIN_LOG_LIKELIHOOD_RATIO)
    sort_order = [F.desc("support"), "form"]
    return (
        lookup_join(forms.filter("toxic = 1"), supported, ["form"], ["example"])
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("example").orderBy(*sort_order))
        )
        .filter(F.col("rank") <= _NOMINATIONS)
        .groupBy(*candidates.columns)
        .count()
        .filter(
            F.col("count")
            >= F.greatest(F.lit(2), _MIN_NOMINATED_SHARE * F.col("n_toxic"))
        )
        .orderBy(*sort_order)
        .take(max_terms)
    )


def _learn_typo_weights(
    terms: Sequence[Term],
    examples: DataFrame,
    base_rate: float,
    max_allowlist_size: int,
) -> tuple[Term, ...]:
    """Estimate typo weights from the toxic rate of fuzzy matches, and allowlist the benign ones."""
    fuzzy_matches = materialize_to_parquet(
        examples.select("toxic", F.inline(lexicon_hits(F.col("text"), terms)))
        .filter("edits > 0")
        .groupBy("term", "word")
        .agg(F.count("*").alias("n"), F.avg("toxic").alias("rate")),
        "near-misses",
    )
    term_stats = (
        fuzzy_matches.groupBy("term")
        .agg(F.round(F.sum("rate"), 6), F.count("*"))
        .collect()
    )
    discounts = {
        term: _excess_toxic_rate(rate_sum, n, base_rate, _TYPO_DISCOUNT)
        for term, rate_sum, n in term_stats
    }
    terms = [
        (
            term._replace(typo_weight=term.weight * discounts[term.text])
            if term.text in discounts
            else term
        )
        for term in terms
    ]
    allowlist = (
        fuzzy_matches.filter(
            F.col("term").isin([term.text for term in terms if term.typo_weight])
        )
        .filter(F.col("rate") < (1 + base_rate) / 2)
        .orderBy(F.desc("n"), "word")
        .take(max_allowlist_size)
    )
    return (*terms, *(Term(row.word, 0.0) for row in allowlist))


def _excess_toxic_rate(n_toxic: float, n: int, base_rate: float, prior: float) -> float:
    """Return the smoothed toxic rate, rescaled so that the base rate is 0 and always toxic is 1.

    Values below ``_MIN_WEIGHT`` are returned as 0.
    """
    excess_count = (n_toxic - base_rate * n) / (1 - base_rate)
    smoothed_rate = (excess_count + prior * _PRIOR_EXAMPLES) / (n + _PRIOR_EXAMPLES)
    return smoothed_rate if smoothed_rate >= _MIN_WEIGHT else 0.0
