"""Detect exact and near-duplicate copies of benchmark items in a corpus.

The benchmark is indexed in blocks of bounded size, and each block is matched map-side against every
window of every document, so the corpus is never shuffled. See ``cgk`` for details of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.cgk import MIN_KEY_WORDS, CgkIndex
from cohortflow.llm.rows import TEXT_WRITE_OPTIONS, pack_rows, unpack_rows
from cohortflow.llm.tokens import map_texts, split_alphanumeric, sanitize_utf8
from cohortflow.sources.scratch import materialize_to_parquet

# Approximate size of benchmark text indexed at once. Each block needs its own pass over the corpus.
BLOCK_BYTES = 8 * 2**20

_WINDOW_FIELDS = ("edits", "start", "end")


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a ``leaks`` array of benchmark matches in each ``text``, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are compared as lower-cased
    alphanumeric words. An item has leaked if any window of the document is within its edit budget,
    counted in word insertions, deletions and substitutions. Each leak holds the ``item_id``, the
    exact ``edits`` of the closest window, and that window's ``start`` and exclusive ``end`` as
    0-based word offsets. The options are:

    - ``max_edit_ratio``: edit budget as a fraction of the item's word count, rounded down; 0.2 by
      default.
    - ``target_recall``: target recall for copies that use the whole budget; 0.99 by default.
      Recall is higher for closer copies, and exact copies are always found.
    - ``min_item_words``: shorter items are skipped, as they match by chance; 5 by default.
    - ``block_bytes``: see ``BLOCK_BYTES``.

    Null or empty texts and an empty benchmark produce no leaks. Benchmark items are deduplicated.
    """
    annotated_df = _with_leaks(docs, benchmark, **options)
    return unpack_rows(
        annotated_df.withColumn("contaminated", F.size("leaks") > 0),
        "leaks",
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no leaks."""
    return unpack_rows(
        _with_leaks(docs, benchmark, **options).filter(F.size("leaks") == 0)
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_ratio: float = 0.2,
    target_recall: float = 0.99,
    min_item_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    if not 0 <= max_edit_ratio < 1 or not 0 < target_recall <= 1:
        raise ValueError("max_edit_ratio and target_recall must be shares")
    if min_item_words <= MIN_KEY_WORDS:
        raise ValueError(f"min_item_words must be above {MIN_KEY_WORDS}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    window_ddl = ", ".join(f"{name}: bigint" for name in _WINDOW_FIELDS)
    leaks_type = f"array<struct<item_id: {id_type}, {window_ddl}>>"

    annotated_df = pack_rows(docs, leaks=F.array().cast(leaks_type))
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, min_item_words, block_bytes)
    ):
        words = split_alphanumeric(items["text"])
        index = CgkIndex(words.hashes(), words.bounds, max_edit_ratio, target_recall)
        block_leaks = _find_leaks(
            F.col("row.text"), index, items["item_id"], leaks_type
        )
        annotated_df = (
            materialize_to_parquet(annotated_df, "leaks", TEXT_WRITE_OPTIONS)
            if block_idx
            else annotated_df
        )
        annotated_df = annotated_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", block_leaks))
        )
    return annotated_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compute the distinct items' total size, then collect them by block in deterministic order."""
    items_df = benchmark.select(
        "item_id", sanitize_utf8(F.col("text")).alias("text")
    ).distinct()
    n_blocks = (
        items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(n_blocks):
        block = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        sorted_block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        for batch in sorted_block.combine_chunks().to_batches():
            has_min_words = split_alphanumeric(batch["text"]).counts() >= min_words
            if has_min_words.any():
                yield batch.filter(has_min_words)


def _find_leaks(
    text: Column, index: CgkIndex, item_ids: pa.Array, leaks_type: str
) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        words = split_alphanumeric(texts)
        rows, items, *window_arrays = index.search(words.hashes(), words.bounds).T
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(items), *window_arrays], ["item_id", *_WINDOW_FIELDS]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), leaks
        )

    return map_texts(text, search_batch, leaks_type)
