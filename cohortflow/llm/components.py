"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, even for long chains, and the edge
count never grows. A node's neighbours are only ever aggregated to their minimum, so high-degree
nodes need no dedicated task. Each iteration is materialized to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.skew import salted_join
from cohortflow.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest nodes themselves have no output row. Self-loops and duplicate edges are ignored.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize_to_parquet(edges.filter("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges), "edges")), "edges"
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined_df = salted_join(edges, min_neighbour_df, ["low"], ["high"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = salted_join(edges, min_neighbour_df, ["high"], ["low"])
    return joined_df.select(
        child.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees_df.filter("hangs = 1 AND edges > 1").count() == 0
