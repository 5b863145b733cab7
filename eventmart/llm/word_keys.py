"""Vectorized computation of a 64-bit hash key for every word in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from eventmart.llm.texts import (
    GOLDEN_RATIO_64,
    byte_lengths,
    mix_hash64,
    lengths_to_offsets,
)

# Words up to this length are hashed in vectorized 8-byte chunks, longer ones individually.
SHORT_WORD_BYTES = 64

# MASKS[n] keeps the low n bytes of a 64-bit value.
MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Each word's row index and hash key, in order. ``pieces`` alternates words and separators."""

    rows: np.ndarray
    keys: np.ndarray
    pieces: pa.Array

    def spelled(self, indices: np.ndarray) -> pa.Array:
        return self.pieces.take(2 * indices)


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word. A null text has no words."""
    data, offsets = _concat_with_padding(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = edges[::2].copy()
    lengths = edges[1::2] - starts
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    bounds = edges if len(edges) else offsets[:1]
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )

    words = HashedWords(
        rows, _hash_word_prefixes(data, starts, lengths).view(np.int64), pieces
    )
    long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
    words.keys[long_indices] = hash_strings(words.spelled(long_indices)).view(np.int64)
    return words


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with eight spaces after each, returning the bytes and text offsets."""
    padding, separator = (pa.scalar(value, texts.type) for value in (" " * 8, ""))
    padded = pc.binary_join_element_wise(
        texts, padding, separator, null_handling="replace"
    )
    offsets = lengths_to_offsets(byte_lengths(padded))
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _hash_word_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word's length and first ``SHORT_WORD_BYTES`` bytes."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def read_chunks(positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & MASKS.take(sizes, mode="clip")

    keys = lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ read_chunks(starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        keys[pending] = mix_hash64(keys[pending]) ^ read_chunks(
            starts[pending] + offset, remaining
        )
        pending = pending[remaining > 8]
    return keys * GOLDEN_RATIO_64
