"""Mixing sources to target weights by pivotal dependent rounding.

Upsampling a source by 1.4 requires 1.4 copies of each document. Rounding each fraction independently
would miss the target through sampling noise. The pivotal method (Deville and Tillé, 1998) pairs
two fractions and moves mass between them, at random and without bias, until one is an integer;
the other is paired with the next. Mass is measured in words, so each step preserves the source total.

The leaves of a tree do this in parallel, and each passes its one unresolved document to its parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.expressions import word_count
from cohortflow.llm.rows import (
    content_hash,
    add_row_numbers,
    pack_rows,
    materialize_with_ids,
    unpack_rows,
)
from cohortflow.operators.skew import broadcast_if_small, lookup_join
from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.scratch import materialize_to_parquet

# Maximum number of documents processed by one tree node.
FAN_IN = 1024

Weights = Mapping[str | None, float] | DataFrame


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated according to ``assign_copies``."""
    planned = _plan(docs, weights, **options)
    return unpack_rows(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def assign_copies(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` size and the number of ``copies``.

    ``weights`` maps each ``source`` to its weight, or is a table of ``source`` and ``weight``. Null
    is a valid source, and sources without a positive weight get no copies. The options are:

    - ``size``: a document's size, by default its word count. Null is treated as 0.
    - ``share``: the output size, as a multiple of the corpus size. Defaults to 1.
    - ``max_copies``: the maximum copies per document, which caps each target at this multiple of
      its source's size. The excess is redistributed to the other sources by weight. Defaults to 3.
    - ``seed``, and the tree's ``fan_in``.

    Each document gets ``target / source_size`` copies, rounded up or down, and each source ends
    within half a document of its target. Duplicate rows are separate documents. Documents of size 0
    have no mass, so they are rounded independently; a source with only such documents gets no copies.
    The result does not depend on the order or partitioning of the rows.
    """
    return unpack_rows(
        _plan(docs, weights, **options), "size", "source_size", "target", "copies"
    )


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources, in code point order with null last."""
    sources = docs.select("source", F.isnull("source").alias("missing")).distinct()
    numbered, _ = add_row_numbers(sources, ["missing", "source"])
    pattern_idx = (F.col("row_number") % len(pattern)).cast("int")
    return numbered.select("source", F.lit(list(pattern))[pattern_idx].alias("weight"))


def _plan(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    if not isinstance(weights, DataFrame):
        weights = create_small_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    keyed = pack_rows(
        docs, source=_source_key(), size=size, content=content_hash(docs, seed)
    )
    rows = materialize_with_ids(keyed, "id")
    targets = _compute_source_targets(rows, weights, share, max_copies)

    numbered, n_rows = add_row_numbers(rows.drop("row"), ["source", "content"])
    with_targets = lookup_join(numbered, targets, ["source"], ["row_number"])
    fraction = F.col("rate") % 1
    fractional_rows = with_targets.select(
        "source", "row_number", "size", (fraction * F.col("size")).alias("mass")
    ).filter(F.col("mass") > 0)
    rounded = _round_copies_in_tree(fractional_rows, n_rows, fan_in, seed)
    rounds_up = F.coalesce("rounds_up", _deterministic_uniform(seed, 0) < fraction)
    copies = (F.floor("rate").cast("int") + rounds_up.cast("int")).alias("copies")
    plan = with_targets.join(rounded, "row_number", "left").select(
        "id", "source_size", "target", copies
    )
    return rows.join(broadcast_if_small(materialize_to_parquet(plan, "mix-plan")), "id")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``rate`` (``target / source_size``)."""
    source_weights = weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize_to_parquet(
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))),
        "sources",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies

    # Water-filling: the size per unit of weight rises each time more sources reach their cap.
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_budget = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_size_per_weight, n_capped = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if next_size_per_weight is None or n_capped == prev_n_capped:
            break
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_n_capped = n_capped

    target = F.least(weight * size_per_weight, cap.cast("double"))
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _round_copies_in_tree(
    fractional_rows: DataFrame, n_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Compute ``rounds_up`` for each ``row_number``. Each node covers a range of one source's rows."""
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    rounded_dfs, span = [], 1
    while span < n_rows:
        span *= fan_in
        node = F.call_function("div", F.col("row_number"), F.lit(span))
        level = materialize_to_parquet(
            fractional_rows.withColumns(
                {"node": node, "draw": _deterministic_uniform(seed, span)}
            )
            .groupBy("source", "node")
            .applyInArrow(_round_copies_in_node, fractional_rows.schema.toNullable()),
            "pivots",
        )
        rounded_dfs.append(level.filter(~is_fractional))
        fractional_rows = level.filter(is_fractional)
    # The row remaining at a source's root cannot be paired, so round it to the nearest integer.
    return reduce(DataFrame.unionByName, rounded_dfs, fractional_rows).select(
        "row_number", (2 * F.col("mass") >= F.col("size")).alias("rounds_up")
    )


def _round_copies_in_node(node: pa.Table) -> pa.Table:
    """Round a node's documents, largest first so that the unresolved one tends to be small."""
    node = node.sort_by([("size", "descending"), ("row_number", "ascending")])
    masses = pivot(*(node[name].to_pylist() for name in ("mass", "size", "draw")))
    projected = node.select(["source", "row_number", "size"])
    return projected.append_column("mass", pa.array(masses, pa.float64()))


def pivot(
    masses: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Apply pivotal rounding until at most one mass is neither 0 nor its full size.

    Preserves the total mass and the expected value of each entry.
    """
    masses, carry_idx = list(masses), 0
    for i in range(1, len(masses)):
        total = masses[carry_idx] + masses[i]
        upper = min(total, sizes[carry_idx])
        lower = max(total - sizes[i], 0)
        if draws[i] * (upper - lower) < masses[carry_idx] - lower:
            masses[carry_idx], masses[i] = upper, total - upper
        else:
            masses[carry_idx], masses[i] = lower, min(total, sizes[i])
        if not 0 < masses[carry_idx] < sizes[carry_idx]:
            carry_idx = i
    return masses


def _deterministic_uniform(seed: int, stream: int) -> Column:
    """Return a per-row uniform value in [0, 1) that is stable across task retries."""
    bits = F.xxhash64(F.lit(seed), F.lit(stream), "row_number")
    return F.shiftrightunsigned(bits, 11) / float(2**53)
