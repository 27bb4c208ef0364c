"""Shingling, MinHash LSH banding, and odd sketches for filtering candidate pairs.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Shared samples cancel when two sketches are XORed, so the remaining bits estimate how many samples
differ. Precision increases with similarity, and a sketch takes a sixteenth of the samples' space.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortflow.llm.tokens import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    split_on_whitespace,
)

SAMPLES = 512
SKETCH_BITS = 1024
SIGNATURE_SCHEMA = "struct<fingerprint: binary, n_shingles: bigint, bands: array<bigint>, sketch: binary>"

_MAX_BANDS = 48
_SKETCH_DEVIATIONS = 5
_SAMPLE_SEEDS = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64) * GOLDEN_GAMMA)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold: at least ``percent`` Jaccard similarity of ``width``-word shingles.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    This false negative rate falls steeply above the threshold, and the sketch filter adds less than
    one in a million.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 30 <= self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "width must be positive, percent 30 to 100, and miss_rate a share"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, using as many rows as the miss rate allows."""

        def required_bands(rows: int) -> int:
            band_match_prob = min(self.percent / 100, 0.999) ** rows
            return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

        feasible_rows = (
            n
            for n in range(1, 33)
            if required_bands(n) <= min(_MAX_BANDS, SAMPLES // n)
        )
        rows = max(feasible_rows, default=1)
        return required_bands(rows), rows

    @property
    def max_odd_bits(self) -> float:
        """Upper confidence bound on the Hamming distance between sketches of near-duplicates."""
        jaccard_distance = 1 - self.percent / 100
        flips = 2 * SAMPLES * jaccard_distance
        parity_bias = math.exp(-2 * flips / SKETCH_BITS)
        sampling_variance = (
            parity_bias**2 * 4 * SAMPLES * jaccard_distance * (1 - jaccard_distance)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return SKETCH_BITS / 2 * (1 - parity_bias) + _SKETCH_DEVIATIONS * (stddev + 1)

    def holds(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the threshold, given their intersection and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than ``width`` words produces one shingle.
        """
        words = split_on_whitespace(texts)
        counts, padding = words.counts(), self.width - 1
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        text_offsets = offsets(counts + padding)
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[concat_ranges(text_offsets[:-1], counts)] = words.hashes()
        n_shingles = np.maximum(counts - padding, counts > 0)
        starts = concat_ranges(text_offsets[:-1], n_shingles)
        hashes = padded[starts]
        for step in range(1, self.width):
            hashes = hashes * GOLDEN_GAMMA + padded[starts + step]
        return [
            distinct(part)
            for part in np.split(mix64(hashes), offsets(n_shingles)[1:-1])
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.shingle_sets(texts), pa.list_(pa.uint64())).view(
            pa.list_(pa.int64())
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct for each text.

        Fingerprints are equal if and only if the shingle sets are equal.
        """
        sets = self.shingle_sets(texts)
        samples = minhash_samples(sets)
        n_bands, rows = self.banding
        bands = (
            samples[:, : n_bands * rows].reshape(-1, rows).sum(axis=1).view(np.int64)
        )
        fields = {
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "n_shingles": [len(shingles) for shingles in sets],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * n_bands, bands
            ),
            "sketch": [sketch.tobytes() for sketch in odd_sketches(samples)],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def minhash_samples(sets: list[np.ndarray]) -> np.ndarray:
    """Return a row per set: its minimum under each permutation, hashed with the permutation's seed."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = offsets(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd numbers, and the elements are already hashed.
    elements = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    multipliers = _SAMPLE_SEEDS.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(elements)
    minima = np.zeros((len(sets), SAMPLES), np.uint64)
    minima[sizes > 0] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(elements, m, out=permuted), starts)
            for m in multipliers
        ]
    )
    return mix64(minima + _SAMPLE_SEEDS)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build an odd sketch per row: the parity of each bit's sample count, packed into uint64s."""
    rows = segment_ids(np.full(len(samples), SAMPLES))
    bits = (
        rows * SKETCH_BITS + (samples % np.uint64(SKETCH_BITS)).view(np.int64).ravel()
    )
    parity = (
        np.bincount(bits, minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    )
    return np.packbits(parity).view(np.uint64).reshape(len(samples), -1)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each sketch in ``others``."""
    return np.bitwise_count(sketch ^ others).sum(axis=-1)


def estimate_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the output of ``hamming_distances``."""
    parity_bias = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias), 0)
