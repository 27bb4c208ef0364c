"""Logistic regression with MLlib and exact ROC AUC evaluation."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.operators.series import running_total
from cohortflow.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Rounding scores masks floating-point differences caused by task summation order, and bounds the
# number of distinct scores to rank for the AUC.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. ``examples`` and ``positives`` are training set counts."""

    features: Mapping[str, Column]
    coefficients: Mapping[str, float]
    intercept: float
    examples: int
    positives: int

    @property
    def saw_both_outcomes(self) -> bool:
        return 0 < self.positives < self.examples

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            self.features[name].cast("double") * b
            for name, b in self.coefficients.items()
        )
        return F.round(
            1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), SCORE_DECIMALS
        )


def fit_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    tolerance: float = 1e-6,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression with an unpenalised intercept.

    The objective is the summed log loss plus half the sum of squared coefficients. Identical
    examples are aggregated into weighted rows first; with binary and small count features, this
    leaves far fewer rows than users. If only one class is present, the model predicts a constant,
    Laplace-smoothed rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features.values()))
    weighted_examples = checkpoint(
        examples.groupBy(
            feature_array.alias("values"), label.cast("double").alias("label")
        ).count()
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    negatives = class_counts.get(0.0, 0)
    positives = class_counts.get(1.0, 0)
    total = negatives + positives
    if not (negatives and positives):
        log_odds = math.log((positives + 1) / (negatives + 1))
        return LogisticModel(
            features, dict.fromkeys(features, 0.0), log_odds, total, positives
        )

    # MLlib averages the loss, so the penalty is divided by the number of examples.
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        tol=tolerance,
        maxIter=300,
    ).fit(weighted_examples.withColumn("features", array_to_vector(F.col("values"))))
    coefficients = dict(
        zip(features, map(float, model.coefficients.toArray()), strict=True)
    )
    return LogisticModel(features, coefficients, model.intercept, total, positives)


def roc_auc(df: DataFrame, label: Column, **scores: Column) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score, or ``None`` if either class is missing.

    Ties count as 0.5. Rows are grouped by score value, so scores should have low cardinality:
    small integers or values with few decimals.
    """
    scored = (
        named_struct(name=name, score=score.cast("double"))
        for name, score in scores.items()
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = running_total(negatives, "score", by=["name"]) - negatives / 2
    auc_by_name = (
        df.select(label.alias("outcome"), explode_records(scored))
        .groupBy("name", "score")
        .agg(
            F.count_if("outcome").cast("double").alias("positives"),
            F.count_if(~F.col("outcome")).cast("double").alias("negatives"),
        )
        .withColumn("pairs_won", positives * negatives_below)
        .groupBy("name")
        .agg(F.try_divide(F.sum("pairs_won"), F.sum(positives) * F.sum(negatives)))
    )
    return dict.fromkeys(scores) | dict(auc_by_name.collect())


@dataclass(frozen=True)
class Scoring:
    """Scores for held-out users, with the AUC of the model and of a rule-based baseline."""

    scores: DataFrame
    model: LogisticModel
    model_auc: float | None
    baseline_auc: float | None

    @classmethod
    def evaluate(
        cls,
        scores: DataFrame,
        model: LogisticModel,
        label: str,
        score: str,
        baseline: str,
    ) -> Scoring:
        auc = roc_auc(
            scores, F.col(label) == 1, model=F.col(score), baseline=F.col(baseline)
        )
        log.info(
            "AUC of %s: %s; of %s: %s", score, auc["model"], baseline, auc["baseline"]
        )
        return cls(scores, model, auc["model"], auc["baseline"])
