"""Tiled document comparison within groups of any size, without materializing candidate pairs.

Some members of a group are probes, and each probe is compared with all other members. This
comparison matrix is partitioned into tiles of bounded size. Each tile is prefiltered using only odd
sketches. Text is fetched only for members with a candidate match, and only edges that merge
distinct components are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.minhash import Similarity, hamming_distances
from cohortflow.llm.rows import with_group_aggregates
from cohortflow.llm.tokens import offsets
from cohortflow.operators.skew import broadcast_if_small
from cohortflow.sources.scratch import materialize_to_parquet

# Approximate number of shingles per side of a tile. Each member also adds a fixed overhead.
TILE_SHINGLES = 2**18
_MEMBER_SHINGLES = 256

_TILE = ("group", "tile")


def link_within_groups(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return edges between components that connect each probe to all similar members of its group.

    Both inputs must be materialized. ``members`` has ``group``, ``node``, ``n_shingles``,
    ``is_probe`` and the current ``component``; members of the same component are not compared.
    ``nodes`` has the ``sketch`` and ``text`` of each ``node``.
    """
    sketched = _assign_tiles(members, tile_shingles).join(
        nodes.select("node", "sketch"), "node"
    )
    candidates = sketched.groupBy(*_TILE).applyInArrow(
        lambda tile: _filter_by_sketch(tile, similarity), sketched.schema.toNullable()
    )
    return (
        nodes.select("node", "text")
        .join(
            broadcast_if_small(materialize_to_parquet(candidates, "plausible")), "node"
        )
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, similarity), "a bigint, b bigint"
        )
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each probe to a row of tiles (``asks``) and each member to a column (``answers``)."""
    load = (
        F.least(F.col("n_shingles") + _MEMBER_SHINGLES, F.lit(tile_shingles))
        / tile_shingles
    )
    with_grid_size = with_group_aggregates(
        members,
        "group",
        height=F.ceil(F.sum(F.when(F.col("is_probe"), load))),
        width=F.ceil(F.sum(load)),
    )
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    col_tiles = F.sequence(column, height * width - 1, width)

    def is_in_row(tile_id: Column) -> Column:
        return F.call_function("div", tile_id, width) == row

    return with_grid_size.withColumn(
        "tile",
        F.explode(
            F.when(F.col("is_probe"), F.array_union(row_tiles, col_tiles)).otherwise(
                col_tiles
            )
        ),
    ).select(
        *_TILE,
        "node",
        "component",
        "is_probe",
        (F.col("is_probe") & is_in_row(tile)).alias("asks"),
        (tile % width == column).alias("answers"),
    )


def _iter_candidate_matches(
    tile: pa.Table, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query row with the rows in other ``components`` that have a similar sketch."""
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    nodes, is_probe, is_query, is_target = (
        tile[name].to_numpy() for name in ("node", "is_probe", "asks", "answers")
    )
    max_distance = similarity.max_odd_bits
    for row in np.flatnonzero(is_query):
        # Each pair of probes appears twice in the grid; only the smaller node ID acts as the query.
        is_eligible = (
            is_target
            & (components != components[row])
            & ~(is_probe & (nodes < nodes[row]))
        )
        targets = np.flatnonzero(is_eligible)
        candidates = targets[
            hamming_distances(sketches[row], sketches[targets]) <= max_distance
        ]
        if len(candidates):
            yield row, candidates


def _filter_by_sketch(tile: pa.Table, similarity: Similarity) -> pa.Table:
    has_match = np.zeros(len(tile), np.bool_)
    for row, candidates in _iter_candidate_matches(
        tile, tile["component"].to_numpy(), similarity
    ):
        has_match[row] = has_match[candidates] = True
    return tile.filter(has_match)


def _verify_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare full shingle sets, merging components incrementally to skip redundant comparisons."""
    shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    initial_components = tile["component"].to_numpy()
    components, edges = initial_components.copy(), []
    for row, candidates in _iter_candidate_matches(tile, components, similarity):
        query = shingle_sets[row]
        targets = np.concatenate([shingle_sets[i] for i in candidates])
        is_shared = query.take(np.searchsorted(query, targets), mode="clip") == targets
        n_shared = np.add.reduceat(is_shared, offsets(sizes[candidates])[:-1])
        matches = candidates[similarity.holds(n_shared, sizes[candidates] + len(query))]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [
            (initial_components[row], c)
            for c in initial_components[matches[first_indices]]
        ]
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
