"""Corpus shuffling and sharding using a Feistel permutation of row numbers.

The shuffle needs no lookup table. A row's shard and slot are computed from its row number, and a
training job resuming at a given slot can compute which row is there.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.expressions import bind
from cohortflow.llm.rows import content_hash, add_row_numbers, pack_rows, unpack_rows

_PASSES = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size - 1``.

    The network's domain size is the smallest perfect square that is at least ``size``. An
    out-of-range result is permuted again until it is in range, a technique known as cycle walking
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, round_key: Column) -> Column:
            left, right = self._halves(value)
            return right * self._side + F.pmod(
                left + self._noise(right, round_key), self._side
            )

        return self._walk(index, F.sequence(F.lit(1), F.lit(_PASSES)), apply_round)

    def inverse(self, position: Column) -> Column:
        def invert_round(value: Column, round_key: Column) -> Column:
            left, right = self._halves(value)
            return (
                F.pmod(right - self._noise(left, round_key), self._side) * self._side
                + left
            )

        return self._walk(position, F.sequence(F.lit(_PASSES), F.lit(1)), invert_round)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _noise(self, half: Column, round_key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), round_key, half), self._side)

    def _walk(
        self, start: Column, round_keys: Column, round_fn: Callable[..., Column]
    ) -> Column:
        """Permute ``start``, cycle walking until the result is in range.

        No out-of-range value is visited twice, so their count bounds the number of iterations.
        """

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(round_keys, value, round_fn)
            )

        def cycle_walk(value: Column) -> Column:
            max_steps = F.when(value < self.size, 0).otherwise(
                self._side**2 - self.size
            )
            return F.aggregate(
                F.array_repeat(F.lit(0), max_steps), value, permute_if_out_of_range
            )

        return bind(F.aggregate(round_keys, start.cast("bigint"), round_fn), cycle_walk)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` by seeded shuffle and round-robin assignment.

    Rows are numbered from 0 by ``doc_id``, nulls first, with ties broken by a hash of the whole
    row. Shard sizes differ by at most one row, and each shard's slots are consecutive from 0. The
    result depends only on the rows and the seed, not on input order or partitioning. Every row gets
    a unique position, including duplicates and rows with null or empty text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = pack_rows(docs, id=F.col("doc_id"), content=content_hash(docs))
    numbered, n_rows = add_row_numbers(keyed, ["id", "content"])
    position = FeistelPermutation(n_rows, seed).forward(F.col("row_number"))
    sharded = numbered.withColumn("position", position).withColumns(
        {
            "shard": (F.col("position") % n_shards).cast("int"),
            "slot": _integer_divide(F.col("position"), n_shards),
        }
    )
    return unpack_rows(sharded, "row_number", "shard", "slot")


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that ``assign_shards`` maps to a shard and slot, reading no data."""
    return FeistelPermutation(n_rows, seed).inverse(
        slot.cast("bigint") * n_shards + shard
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Multiple tasks can write one shard. Reading its files in filename order yields slots in order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))
