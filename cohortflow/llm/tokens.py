"""Vectorized tokenization of text batches into flat NumPy arrays.

Tokens and n-grams are compared by 64-bit hashes to avoid creating a Python object for each one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size to bound memory and improve CPU cache locality.
CHUNK_BYTES = 2**20

# Per-row overhead added to the chunk size, to cover the arrays that operators keep per text.
_ROW_BYTES = 256

# Byte class lookup tables. A token is a run of one nonzero class. Bytes >= 128 are non-ASCII.
_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))
_ALPHANUMERIC_OR_OTHER = bytes(map(sum, zip(_NOT_WHITESPACE, _ALPHANUMERIC)))
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts. Token i is the UTF-8 slice ``data[starts[i]:ends[i]]``.

    Text t starts at byte ``text_starts[t]`` and spans tokens ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each token by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (blocks[pos] << excess_bits) + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_ids = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_ids] - 1) // 8
        ids = np.repeat(long_ids, n_extra)
        offset = 8 * concat_ranges(np.ones_like(long_ids), n_extra)
        np.add.at(
            hashes, ids, hash_blocks(self.starts[ids] + offset, lengths[ids] - offset)
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        with_separators = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z. Null texts yield no tokens."""
    return _split(pc.ascii_lower(texts), _NOT_WHITESPACE)


def split_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercased runs of Unicode letters and digits. Null texts yield no tokens."""
    return _split(_normalize_texts(texts), _ALPHANUMERIC)


def split_with_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Like ``split_alphanumeric``, but each run of ASCII punctuation is also a token."""
    return _split(_normalize_texts(texts), _ALPHANUMERIC_OR_OTHER)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " "))


def _split(texts: pa.Array, byte_classes: bytes) -> TokenizedTexts:
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    text_starts = offsets(pc.binary_length(padded).to_numpy()) + 1
    data = b" " + padded.buffers()[2][: text_starts[-1] - 1].to_pybytes()
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    token_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    return TokenizedTexts(
        data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
    )


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most ``max_bytes``, not counting each one's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, producing one value per text."""

    @F.arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return map_chunks(sanitize_utf8(text))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8, which Spark accepts but Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(text.cast("string"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )
