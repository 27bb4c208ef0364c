"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and another on the background. A document with
lower loss under the target model is more similar to the target than the corpus as a whole is.

The models count every n-gram of every document, so they are as large as the corpus and are never
collected on one machine. The corpus is split into blocks of documents, and each block fetches the
global counts of its own n-grams through a ``CountExchange``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.count_exchange import (
    COUNT_COLUMNS,
    KEY_BITS,
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    CountExchange,
    compress,
    counts_from_other_senders,
    expand,
)
from cohortflow.llm.tokens import (
    GOLDEN_GAMMA,
    chunk_slices,
    mix64,
    segment_ids,
    concat_ranges,
    split_with_punctuation,
    sanitize_utf8,
)
from cohortflow.sources.scratch import materialize_to_parquet

# Approximate number of tokens per block, and of n-grams aggregated per node. Bounds task memory.
BLOCK_TOKENS = 2**20

_BLOCK_SCHEMA = (
    "lengths array<bigint>, in_target array<boolean>, in_background array<boolean>, "
    "words array<bigint>, tokens binary"
)
_LOSS_SCHEMA = "n_tokens bigint, target_loss double, background_loss double"

# Each block is a multi-megabyte row, so the writer must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def cross_entropy_difference(
    docs: DataFrame,
    target: Column,
    background: Column | None = None,
    order: int = 2,
    word_prior: float = 0.5,
    context_prior: float = 200.0,
    block_tokens: int = BLOCK_TOKENS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The ``target`` and ``background`` predicates select each model's training rows; the background
    defaults to all rows. Tokens are lower-cased runs of letters and digits, and runs of punctuation.
    Losses are in bits per token, and ``score`` is the target loss minus the background loss, so
    lower means more similar to the target.

    To be comparable, the models have the same ``order`` and vocabulary (all words in ``docs``), and
    the larger model's counts are scaled to the size of the smaller. Smoothing adds ``word_prior``
    pseudocounts per word, and ``context_prior`` pseudocounts per context, distributed according to
    the next lower order. Scoring is leave-one-out in both models, so a document's own counts cannot
    bias its score; duplicate rows are separate documents.

    Null text or text without tokens gets null losses and score. A null predicate is treated as
    false. If a model has no training data, all other scores are 0. Other columns are not returned.
    """
    if order < 1 or word_prior <= 0 or context_prior <= 0:
        raise ValueError("the order and both priors must be positive")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    roles = {
        "in_target": target,
        "in_background": True if background is None else background,
    }
    encoded = docs.select(
        "doc_id",
        sanitize_utf8(F.col("text")).alias("text"),
        *(
            F.coalesce(F.lit(role), F.lit(False)).alias(name)
            for name, role in roles.items()
        ),
    ).mapInArrow(
        lambda batches: _encode_blocks(batches, block_tokens),
        f"doc_id array<{id_type}>, {_BLOCK_SCHEMA}",
    )
    blocks = materialize_to_parquet(
        encoded.withColumn("block", F.monotonically_increasing_id()),
        "token-blocks",
        _LARGE_ROW_WRITE_OPTIONS,
    )

    per_doc = blocks.select(F.inline(F.arrays_zip("lengths", *roles)))
    n_tokens, *sizes = per_doc.agg(
        *(
            F.zeroifnull(F.sum(F.when(F.expr(role), F.col("lengths"))))
            for role in ("true", *roles)
        )
    ).first()
    models = _ModelParams(
        order=order,
        word_prior=word_prior,
        context_prior=context_prior,
        n_words=blocks.select(F.explode("words")).distinct().count(),
        sizes=tuple(sizes),
        exchange=CountExchange.with_nodes(
            n_tokens * order // block_tokens + 1, max_fan_out
        ),
    )
    responses = models.exchange.answer(
        blocks.mapInArrow(models.count_blocks, REQUEST_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(
            lambda block, block_responses: models.score_block(block, block_responses),
            f"doc_id {id_type}, {_LOSS_SCHEMA}",
        )
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )


class _Block:
    """The n-gram index of a materialized block.

    ``keys`` holds the sorted, distinct n-gram hashes of all orders. ``grams[n][t]`` is the index
    into ``keys`` of the (n + 1)-gram ending at token t. It is valid only if ``whole[n][t]`` is true,
    meaning that it does not cross a document boundary.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int) -> None:
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy(zero_copy_only=False)

        self.lengths = read_array("lengths")
        self.doc = segment_ids(self.lengths)
        self.roles = read_array("in_target"), read_array("in_background")
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self.whole = [positions >= n for n in range(order)]

        words = read_array("words").view(np.uint64)[expand(row["tokens"][0])]
        hashes = [words]
        for is_valid in self.whole[1:]:
            hashes.append(
                np.where(
                    is_valid,
                    mix64(np.roll(hashes[-1], 1) * GOLDEN_GAMMA + words),
                    words,
                )
            )
        keys = (np.concatenate(hashes) >> np.uint64(64 - KEY_BITS)).view(np.int64)
        self.keys, key_indices = np.unique(keys, return_inverse=True)
        self.grams = key_indices.reshape(order, len(words))

    def counts(self, doc_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in the documents selected by ``doc_mask``."""
        ngram_mask = np.array(self.whole) & doc_mask[self.doc]
        return np.bincount(self.grams[ngram_mask], minlength=len(self.keys))

    def own_counts(self, n: int) -> np.ndarray:
        """Return the within-document count of the (n + 1)-gram ending at each token."""
        pairs = self.doc * len(self.keys) + self.grams[n]
        _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        return counts[inverse]


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, sent to tasks. ``sizes`` holds their token counts, target first."""

    order: int
    word_prior: float
    context_prior: float
    n_words: int
    sizes: tuple[int, ...]
    exchange: CountExchange

    def count_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _Block(row, self.order)
            counts = [block.counts(doc_mask) for doc_mask in block.roles]
            yield self.exchange.ask(row["block"][0].as_py(), block.keys, counts)

    def score_block(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row, self.order)
        own_counts = [block.own_counts(n) for n in range(self.order)]
        train_sizes = [
            size - block.lengths * doc_mask
            for size, doc_mask in zip(self.sizes, block.roles)
        ]
        min_size = np.minimum(*train_sizes)
        result = {"doc_id": row["doc_id"][0].values, "n_tokens": block.lengths}
        for name, doc_mask, size, remote_counts in zip(
            COUNT_COLUMNS,
            block.roles,
            train_sizes,
            counts_from_other_senders(responses),
        ):
            totals = remote_counts + block.counts(doc_mask)
            scale, in_training = (min_size / np.maximum(size, 1))[block.doc], doc_mask[
                block.doc
            ]
            counts = [
                (totals[gram] - n * in_training) * scale
                for gram, n in zip(block.grams, own_counts)
            ]
            bits = -np.log2(
                self._probabilities(counts, min_size[block.doc], block.whole)
            )
            loss = np.bincount(block.doc, bits, len(block.lengths)) / np.maximum(
                block.lengths, 1
            )
            result[f"{name}_loss"] = pa.array(loss, mask=block.lengths == 0)
        return pa.table(result)

    def _probabilities(
        self, counts: list[np.ndarray], size: np.ndarray, is_valid: list[np.ndarray]
    ) -> np.ndarray:
        """Return the smoothed probability of each token given its context.

        The context is the n-gram of the next lower order that ends at the previous token.
        """
        probs = (counts[0] + self.word_prior) / (size + self.word_prior * self.n_words)
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) + self.context_prior
            probs = np.where(
                is_valid[n],
                (counts[n] + self.context_prior * probs) / context_counts,
                probs,
            )
        return probs


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack them into single-row blocks, never splitting a document."""
    docs, hashes, size = [], [], 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], block_tokens):
            words = split_with_punctuation(batch["text"][chunk])
            lengths = pa.array(words.counts())
            docs.append(
                batch[chunk].drop_columns("text").add_column(1, "lengths", lengths)
            )
            hashes.append(words.hashes())
            size += len(hashes[-1]) + len(lengths)
            if size >= block_tokens:
                yield _block_row(docs, hashes)
                docs, hashes, size = [], [], 0
    if docs:
        yield _block_row(docs, hashes)


def _block_row(docs: list[pa.RecordBatch], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Build a block's row, with tokens dictionary-encoded as indices into its distinct words."""
    encoded = pa.array(np.concatenate(hashes).view(np.int64)).dictionary_encode()
    table = pa.Table.from_batches(docs)
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in {**columns, "words": encoded.dictionary}.items()
    }
    return pa.record_batch(
        {**list_columns, "tokens": [compress(encoded.indices.to_numpy())]}
    )
