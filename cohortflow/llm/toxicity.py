"""Lexicon-based toxicity scoring with fuzzy matching for misspellings.

Each hit is weighted by its context: an insult that is quoted or only mentioned is down-weighted,
and one aimed at the reader is up-weighted. A logistic model maps a document's total weight and
length to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.lexicon import (
    MAX_TERMS,
    SEED_LEXICON,
    Term,
    learn_lexicon,
    lexicon_hits,
)
from cohortflow.llm.rows import TEXT_WRITE_OPTIONS, pack_rows, unpack_rows
from cohortflow.sources.scratch import materialize_to_parquet

MAX_EXAMPLES = 50_000

# Words indicating that a term is mentioned rather than used, and words that address the reader.
MENTION_WORDS = """
    called insult labelled offensive phrase quote quoted said says slur term word wrote
    begriff beleidigung nannte sagte wort
    insulte mot terme traité
    dijo insulto llamó palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself bist dich dir toi tu vous eres tú usted".split()
)

_QUOTED, _MENTIONED, _ADDRESSED = 0.2, 0.35, 1.5
_TYPICAL_CHARACTERS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic coefficients for the intercept, log evidence and log length."""

    lexicon: Sequence[Term] = SEED_LEXICON
    coefficients: Sequence[float] = (-3.0, 6.0, -1.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the ``hits`` in each full ``text``, their summed ``evidence`` and a ``score`` in [0, 1].

    Hits come from ``lexicon_hits``, each with an added ``context`` factor. The score depends only
    on the text. Null and empty texts have no hits and score like a short clean text.
    """
    return unpack_rows(_with_scores(docs, model), "hits", "evidence", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return unpack_rows(_with_scores(docs, model).filter(F.col("score") < threshold))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Refit ``base_model`` on ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled IDs are sampled by hash. Null IDs and labels are ignored. A
    duplicated ID is toxic if any of its labels is, and its lexicographically smallest text is used.
    The model is returned unchanged unless both classes are present.
    """
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize_to_parquet(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy(F.col("doc_id").alias("example"), "toxic")
        .agg(F.min("text").alias("text")),
        "examples",
        TEXT_WRITE_OPTIONS,
    )
    model = replace(
        base_model, lexicon=learn_lexicon(examples, base_model.lexicon, max_terms)
    )
    table = _with_scores(examples, model).select("row.toxic", *_features()).toArrow()
    toxic, *features = (column.to_numpy() for column in table.columns)
    if len(set(toxic)) < 2:
        return model
    fitted = _fit_logistic(
        np.column_stack(features), toxic, np.array(base_model.coefficients)
    )
    return replace(model, coefficients=tuple(fitted.round(6).tolist()))


def context_factor(before: Column, after: Column) -> Column:
    """Return a hit's weight multiplier, given the lowercased context windows on either side."""

    def has_nearby(words: Sequence[str]) -> Column:
        return F.concat_ws(" ", before, after).rlike(rf"(?U)\b(?:{'|'.join(words)})\b")

    def is_enclosed_by(quote: str) -> Column:
        """Check for enclosing quotes, with no whitespace directly inside either quote mark."""
        content = rf"(?:[^{quote}]|(?<=\w){quote}(?=\w))*+"
        has_opening_quote = before.rlike(rf"(?U)(?<![\w.,!?]){quote}(?!\s){content}\z")
        return has_opening_quote & after.rlike(rf"(?U)\A{content}(?<!\s){quote}")

    is_quoted = is_enclosed_by('"') | is_enclosed_by("'")
    is_mentioned = has_nearby(MENTION_WORDS)
    return (
        F.when(is_quoted, F.when(is_mentioned, _QUOTED * _MENTIONED).otherwise(_QUOTED))
        .when(has_nearby(SECOND_PERSON_WORDS), _ADDRESSED)
        .when(is_mentioned, _MENTIONED)
        .otherwise(1.0)
    )


def _with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    hits = F.transform(
        lexicon_hits(F.col("row.text"), model.lexicon),
        lambda hit: hit.withField(
            "context", context_factor(hit["before"], hit["after"])
        ),
    )
    evidence = F.aggregate(
        "hits", F.lit(0.0), lambda acc, h: acc + h["weight"] * h["context"]
    )
    log_odds = sum(
        coef * feature for coef, feature in zip(model.coefficients, _features())
    )
    return (
        pack_rows(docs)
        .withColumn("hits", hits)
        .withColumn("evidence", evidence)
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
    )


def _features() -> list[Column]:
    length = F.zeroifnull(F.length("row.text")) / _TYPICAL_CHARACTERS
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(length)]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP coefficients with a unit-variance normal prior, using step-halving Newton updates."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + ((coefficients - prior) ** 2).sum() / 2

    coefficients, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + coefficients - prior
        )
        while loss(coefficients - step) > loss(coefficients) + 1e-9:
            step /= 2
        coefficients = coefficients - step
    return coefficients
