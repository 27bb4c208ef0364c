"""Compute, for each block of a corpus, how often its keys occur in all other blocks.

Each block sends its distinct keys and pre-aggregated counts to nodes partitioned by key range. A
node sums the counts and responds in request order. Even a hot key costs its node only one entry per
sender. Keys are shuffled as compressed arrays, which is much cheaper than one row per key.

A large corpus needs so many ranges that those arrays would shrink to single keys. Each sender's
fan-out is therefore bounded, and nodes forward their partial sums to a level with narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortflow.llm.tokens import mix64, offsets

KEY_BITS = 56
MAX_FAN_OUT = 2048

# Each key has one count in each of these columns.
COUNT_COLUMNS = ("target", "background")
RESPONSE_SCHEMA = "node bigint, sender bigint, target binary, background binary"
REQUEST_SCHEMA = f"{RESPONSE_SCHEMA}, keys binary"


@dataclass(frozen=True)
class CountExchange:
    """A multi-level count aggregation with ``fan_out ** n_levels`` nodes per level.

    Each node handles one key range for one group of senders. At each level the ranges narrow and
    the groups merge, until all senders are in a single group.
    """

    fan_out: int
    n_levels: int

    @classmethod
    def with_nodes(cls, n_nodes: int, max_fan_out: int = MAX_FAN_OUT) -> CountExchange:
        if max_fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_nodes)
        return cls(math.ceil(n_nodes ** (1 / n_levels)), n_levels)

    def ask(
        self, block_id: int, keys: np.ndarray, counts: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` rows for a block's distinct, ascending ``keys``."""
        routing_key = int(mix64(np.array([block_id], np.uint64))[0])
        return self._questions(1, block_id, routing_key, keys, counts)

    def answer(self, requests_df: DataFrame, level: int = 1) -> DataFrame:
        """Return a ``RESPONSE_SCHEMA`` row for each request.

        Pass the rows for a single ``sender`` to ``counts_from_other_senders`` to decode them.
        """
        by_node = requests_df.groupBy("node")
        if level == self.n_levels:
            return by_node.applyInArrow(
                lambda requests: _build_responses(requests, [0] * len(COUNT_COLUMNS)),
                RESPONSE_SCHEMA,
            )
        forwarded_df = by_node.applyInArrow(
            lambda requests: self._pass_on(level + 1, requests), REQUEST_SCHEMA
        )
        return by_node.cogroup(
            self.answer(forwarded_df, level + 1).groupBy("sender")
        ).applyInArrow(
            lambda requests, responses: _build_responses(
                requests, counts_from_other_senders(responses)
            ),
            RESPONSE_SCHEMA,
        )

    def _pass_on(self, level: int, requests: pa.Table) -> pa.Table:
        node = requests["node"][0].as_py()
        keys, key_indices = np.unique(
            np.concatenate(_decode_keys(requests)), return_inverse=True
        )
        sums = [
            _sum_by_index(key_indices, _expand_all(requests[name]))
            for name in COUNT_COLUMNS
        ]
        return pa.table(self._questions(level, node, node, keys, sums))

    def _questions(
        self,
        level: int,
        sender: int,
        routing_key: int,
        keys: np.ndarray,
        counts: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        n_groups = self.fan_out ** (self.n_levels - level)
        range_width = (2**KEY_BITS // self.fan_out**self.n_levels + 1) * n_groups
        key_ranges, starts = np.unique(keys // range_width, return_index=True)
        partitions = list(map(slice, starts, [*starts[1:], None]))
        arrays = {
            name: [values[part] for part in partitions]
            for name, values in zip(COUNT_COLUMNS, counts)
        }
        arrays["keys"] = [np.diff(keys[part], prepend=0) for part in partitions]
        return pa.record_batch(
            {
                "node": key_ranges * n_groups + routing_key % n_groups,
                "sender": np.full(len(partitions), sender),
                **{
                    name: pa.array(map(compress, arrays[name]), pa.binary())
                    for name in arrays
                },
            }
        )


def counts_from_other_senders(responses: pa.Table) -> list[np.ndarray]:
    """Return all other senders' totals for one sender's keys, for each of ``COUNT_COLUMNS``."""
    sorted_responses = responses.sort_by("node")
    return [_expand_all(sorted_responses[name]) for name in COUNT_COLUMNS]


def compress(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, splitting them into byte planes for a better ratio."""
    byte_width = int(numbers.max(initial=0)).bit_length() // 8 + 1
    planes = (
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    )
    return np.array([len(numbers), byte_width], "<i4").tobytes() + pa.compress(
        planes, "zstd", True
    )


def expand(compressed: pa.Scalar) -> np.ndarray:
    data = compressed.as_buffer()
    length, byte_width = np.frombuffer(data, "<i4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(data[8:], length * byte_width, "zstd"), np.uint8
    )
    numbers = np.zeros((length, 8), np.uint8)
    numbers[:, :byte_width] = planes.reshape(byte_width, length).T
    return numbers.view("<i8").ravel()


def _build_responses(
    requests: pa.Table, next_level_counts: Sequence[np.ndarray | int]
) -> pa.Table:
    keys = _decode_keys(requests)
    split_points = offsets([len(part) for part in keys])[1:-1]
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    responses = requests.select(["node", "sender"])
    for name, external_counts in zip(COUNT_COLUMNS, next_level_counts):
        counts = _expand_all(requests[name])
        other_counts = (_sum_by_index(key_indices, counts) + external_counts)[
            key_indices
        ] - counts
        responses = responses.append_column(
            name, pa.array(map(compress, np.split(other_counts, split_points)))
        )
    return responses


def _decode_keys(requests: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(expand(payload)) for payload in requests["keys"]]


def _sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(indices, counts).astype(np.int64)


def _expand_all(payloads: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(expand, payloads)])
