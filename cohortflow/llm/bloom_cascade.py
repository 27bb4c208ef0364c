"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the listed keys. The second encodes the first level's false positives among
the unlisted keys, the third encodes the second level's false positives among the listed keys, and
so on until a level has none (Larisch et al., "CRLite", 2017). A key is listed if it passes an odd
number of consecutive levels. The result is exact for every key in the universe, at about two bytes
per listed key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.scratch import materialize_to_parquet

# Gives a false positive rate of about 1% per level, so the levels shrink quickly.
BITS_PER_KEY = 11
_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A salted Bloom filter, with no false negatives and a low false positive rate."""

    bits: bytes
    salt: int

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int, salt: int) -> BloomFilter:
        """Build a filter from the ``key`` column on the executors, collecting only the bitmap."""
        n_bytes = n_keys * BITS_PER_KEY // 8 + 8
        bit = F.explode(_bit_positions(F.col("key"), n_bytes, salt)).alias("bit")
        # Spark's bitmap functions are 1-based and use fixed-size buckets.
        buckets_df = (
            keys_df.select(bit)
            .groupBy(F.bitmap_bucket_number(F.col("bit") + 1))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)))
        )
        bits = bytearray(n_bytes)
        for bucket, bitmap in buckets_df.collect():
            bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = bitmap
        return cls(bytes(bits[:n_bytes]), salt)

    def accepts(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), F.shiftright(bit, 3).cast("int") + 1, 1
            )
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return F.forall(_bit_positions(key, len(self.bits), self.salt), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomCascade:
        """Build a cascade from the full universe: distinct ``key`` rows with a ``listed`` flag."""
        included_df = keys_df.filter("listed").select("key")
        excluded_df = keys_df.filter("NOT listed").select("key")
        levels: list[BloomFilter] = []
        while n_keys := included_df.count():
            levels.append(BloomFilter.of(included_df, n_keys, salt=len(levels)))
            false_positives_df = excluded_df.filter(levels[-1].accepts(F.col("key")))
            included_df, excluded_df = (
                materialize_to_parquet(false_positives_df, "false-positives"),
                included_df,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is listed. Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def estimate_cascade_bytes(n_listed: int, n_unlisted: int) -> int:
    """Estimate a cascade's size conservatively, allowing for twice the expected false positives."""
    return int((1.03 * n_listed + 0.02 * n_unlisted) * BITS_PER_KEY / 8)


def _bit_positions(key: Column, n_bytes: int, salt: int) -> Column:
    hashes = (
        F.xxhash64(F.lit(salt), F.lit(index), key) for index in range(_NUM_HASHES)
    )
    return F.array(*(F.pmod(value, 8 * n_bytes) for value in hashes))
