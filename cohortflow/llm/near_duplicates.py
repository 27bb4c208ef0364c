"""Near-duplicate detection based on word shingle similarity.

Documents with identical shingle sets collapse into one node, and MinHash LSH bands assign nodes to
buckets. Buckets with the same hub are merged into one group, so duplicates that share many bands
are compared only once. Within a group, candidates are prefiltered with odd sketches and verified
against their full shingle sets, in two passes:

1. Compare every member with the hub. This takes linear time and links most duplicates.
2. If a group still spans several components, compare the members outside the largest one with all
   other members, so that no edge is missed. A shared shingle count first prunes documents that only
   have a passage in common.

Bucket sizes are not capped, and neither a bucket nor a component has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.llm.components import connected_components
from cohortflow.llm.minhash import SIGNATURE_SCHEMA, Similarity
from cohortflow.llm.rows import (
    TEXT_WRITE_OPTIONS,
    content_hash,
    pack_rows,
    materialize_with_ids,
    unpack_rows,
    with_group_aggregates,
)
from cohortflow.llm.tiles import TILE_SHINGLES, link_within_groups
from cohortflow.llm.tokens import map_texts
from cohortflow.operators.skew import broadcast_if_small
from cohortflow.sources.scratch import materialize_to_parquet


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked if they meet the
    ``similarity`` threshold. ``component_id`` is the smallest ``doc_id`` in a document's connected
    component, and ``kept`` is true if it equals the document's own id.

    A text shorter than the shingle width counts as one shingle. A null text or one without words
    has no shingles and is never linked. Duplicate rows get the same result, and rows that share
    only an id are evaluated by their own text. A null id is the minimum only if all ids in the
    component are null. Other input columns are dropped.
    """
    components = with_group_aggregates(
        _assign_components(docs, similarity, tile_shingles),
        "component",
        component_id=F.min("doc_id"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return components.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, unchanged.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    components = with_group_aggregates(
        _assign_components(docs, similarity, tile_shingles),
        "component",
        first=canonical_key,
    )
    duplicate_keys = materialize_to_parquet(
        components.groupBy("row_key")
        .agg(
            F.bool_or(F.col("row_key") == F.col("first")).alias("stays"),
            F.count("*").alias("n"),
        )
        .filter("NOT stays OR n > 1"),
        "duplicates",
    )
    keyed = pack_rows(docs, row_key=_row_key(), content=content_hash(docs))
    unique_rows = keyed.join(
        broadcast_if_small(duplicate_keys.select("row_key")), "row_key", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays").select("row_key")
    if repeated_canonical_keys.isEmpty():
        return unpack_rows(unique_rows)
    deduplicated = (
        keyed.join(broadcast_if_small(repeated_canonical_keys), "row_key", "left_semi")
        .groupBy("row_key")
        .agg(F.min_by("row", "content").alias("row"))
    )
    return unpack_rows(unique_rows.select("row").union(deduplicated.select("row")))


def _row_key() -> Column:
    """Build a join key that is stable across scans. The id avoids skew from duplicate texts."""
    text = F.concat(F.lit(" "), F.col("text").cast("string"))
    return F.unhex(F.md5(F.concat_ws("", F.hex(F.col("doc_id").cast("string")), text)))


def _assign_components(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``row_key``, ``n_shingles`` and ``component``."""
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))
    signature = map_texts(F.col("text"), similarity.signatures, SIGNATURE_SCHEMA).alias(
        "signature"
    )
    signatures = materialize_with_ids(
        texts.select("doc_id", "row_key", signature).select(
            "doc_id", "row_key", "signature.*"
        ),
        "node",
    )
    representatives = materialize_to_parquet(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("node").alias("node")),
        "equal-sets",
    )
    groups = _build_star_groups(
        _shared_buckets(signatures.join(representatives, "node", "left_semi"))
    )
    candidates = materialize_to_parquet(
        signatures.join(groups.select("node").distinct(), "node").select(
            "node", "row_key", "sketch"
        ),
        "candidates",
    )
    nodes = materialize_to_parquet(
        texts.join(broadcast_if_small(candidates), "row_key").select(
            "node", "sketch", "text"
        ),
        "candidate-texts",
        TEXT_WRITE_OPTIONS,
    )
    if nodes.count() > candidates.count():
        nodes = materialize_to_parquet(
            nodes.distinct(), "candidate-texts", TEXT_WRITE_OPTIONS
        )

    def find_components(members: DataFrame) -> DataFrame:
        return connected_components(
            link_within_groups(members, nodes, similarity, tile_shingles)
        )

    hub_components = find_components(groups)
    groups = materialize_to_parquet(
        _relabel_components(groups, hub_components), "groups"
    )
    merged_components = find_components(_unresolved_groups(groups, nodes, similarity))

    assignments = signatures.join(
        representatives.withColumnRenamed("node", "class"), "fingerprint", "left"
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.coalesce("class", "node").alias("component"),
    )
    return materialize_to_parquet(
        _relabel_components(
            _relabel_components(assignments, hub_components), merged_components
        ),
        "components",
    )


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one node.

    ``company`` is the total size of a node's buckets, which is highest for the original text that
    the others were copied from.
    """
    banded = signatures.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    members = banded.join(
        materialize_to_parquet(bucket_sizes.filter("bucket_size > 1"), "buckets"),
        "bucket",
    )
    total_bucket_size = F.sum("bucket_size").over(Window.partitionBy("node"))
    return materialize_to_parquet(
        members.withColumn("company", total_bucket_size), "members"
    )


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Group buckets by hub (the member with the highest ``company``) and make the hub the probe."""
    hub_rank = F.struct("company", "node", "n_shingles")
    pairs = with_group_aggregates(members, "bucket", hub=F.max(hub_rank)).filter(
        "node != hub.node"
    )
    endpoints = explode_records(
        named_struct(
            node=F.col(f"{prefix}node"), n_shingles=F.col(f"{prefix}n_shingles")
        )
        for prefix in ("", "hub.")
    )
    return materialize_to_parquet(
        pairs.select(F.col("hub.node").alias("group"), endpoints)
        .distinct()
        .withColumns(
            {"is_probe": F.col("node") == F.col("group"), "component": F.col("node")}
        ),
        "groups",
    )


def _unresolved_groups(
    groups: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return members that may still link components, with those outside the largest as probes."""
    is_unresolved = (F.min("component") != F.max("component")) & (F.count("*") > 2)
    members = materialize_to_parquet(
        with_group_aggregates(groups, "group", is_open=is_unresolved).filter("is_open"),
        "groups",
    )
    candidates = members.select("node", "component", "n_shingles").distinct()
    texts = nodes.join(broadcast_if_small(candidates), "node")
    members = materialize_to_parquet(
        members.join(_linkable_nodes(texts, similarity), "node", "left_semi"), "groups"
    )
    largest_components = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    unresolved = members.join(
        materialize_to_parquet(largest_components, "largest-components"), "group"
    )
    return materialize_to_parquet(
        unresolved.withColumn("is_probe", F.col("component") != F.col("largest")),
        "groups",
    )


def _linkable_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes whose shingle overlap with all other components combined meets the threshold."""
    shingle = F.explode(
        map_texts(F.col("text"), similarity.shingle_lists, "array<bigint>")
    )
    shingles = texts.select("node", "component", "n_shingles", shingle.alias("shingle"))
    shingles = materialize_to_parquet(shingles, "shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("bridges"))
        .filter("bridges")
    )
    return (
        shingles.join(
            materialize_to_parquet(shared_shingles, "bridging"), "shingle", "left_semi"
        )
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= similarity.percent * F.col("n_shingles"))
    )


def _relabel_components(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each ``component`` with the one it was merged into, if any."""
    joined = df.join(
        component_mapping.toDF("component", "merged_into"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("merged_into", "component")).drop(
        "merged_into"
    )
