"""Usage-based user segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, is_event
from cohortflow.functions.rows import named_struct
from cohortflow.lifecycle import ACTIVITY_EVENTS
from cohortflow.sources.scratch import checkpoint

_MEASURES = ("logins", "feature_uses", "active_days")
_MAX_INIT_ATTEMPTS = 5


def behaviour_segments(
    events: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each active user's login, feature use and active day counts, and their segment.

    Users are clustered on the log-transformed, standardised counts. Segments are numbered from
    lowest to highest usage.
    """
    usage = checkpoint(
        events.filter(is_event(*ACTIVITY_EVENTS))
        .groupBy("user_id")
        .agg(
            F.count_if(is_event("login")).alias("logins"),
            F.count_if(is_event("feature_use")).alias("feature_uses"),
            F.count_distinct(event_date()).cast("int").alias("active_days"),
        )
    )
    features = _standardised_logs(usage)
    # Group identical counts into weighted points, so iteration cost barely grows with user count.
    weighted_points = checkpoint(
        usage.groupBy(*_MEASURES)
        .count()
        .sortWithinPartitions(*_MEASURES)
        .select("count", array_to_vector(F.array(*features)).alias("features"))
    )
    centres = _fit_cluster_centres(
        weighted_points, min(n_segments, weighted_points.count()), seed
    )
    if not centres:
        return usage.withColumn("segment", F.lit(0))
    distances = (
        named_struct(
            distance=sum((x - c) ** 2 for x, c in zip(features, centre)),
            segment=segment,
        )
        for segment, centre in enumerate(sorted(centres, key=sum))
    )
    return usage.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def _fit_cluster_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centres, retrying with a new seed if any cluster is empty."""
    if k < 2:
        return []
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, weightCol="count", seed=seed + attempt, maxIter=100, tol=1e-3
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return [centre.tolist() for centre in model.clusterCenters()]


def _standardised_logs(usage: DataFrame) -> list[Column]:
    log_cols = [F.log1p(name) for name in _MEASURES]
    stats = usage.agg(*(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_cols)).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
