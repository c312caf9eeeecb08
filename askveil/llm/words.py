"""Vectorized word tokenization and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askveil.llm.ragged import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

_GAP, _WORD, _MARK = range(3)
_WORD_BYTE_CLASSES = bytes(
    _WORD if byte > 0x7F or chr(byte).isalnum() else _GAP for byte in range(256)
)
_WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    _MARK if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(_WORD_BYTE_CLASSES)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return sliding windows of 2, 4 or 8 bytes as integers, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


class Words(NamedTuple):
    """Words in a batch of texts, as byte ranges of ``data``. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = byte_windows(self.data, 8)
        lengths = self.ends - self.starts
        hashes = mix64(
            (windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + GOLDEN_RATIO_64
        )

        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), num_extra_chunks)
        chunks = windows[self.starts[word_indices] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        chunks = mix64(chunks + mix64(chunk_offsets.astype(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumeric or non-ASCII characters, ASCII-lowercased."""
    data, offsets = get_string_buffers(texts)
    return _tokenize_by_byte_class(data.tobytes().lower(), offsets, _WORD_BYTE_CLASSES)


def tokenize_with_punctuation(texts: pa.Array) -> Words:
    """Split texts into words, preserving case. Each run of ASCII punctuation is also a word."""
    data, offsets = get_string_buffers(texts)
    return _tokenize_by_byte_class(
        data.tobytes(), offsets, _WORD_AND_PUNCT_BYTE_CLASSES
    )


def _tokenize_by_byte_class(
    data: bytes, text_offsets: np.ndarray, class_table: bytes
) -> Words:
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _GAP)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return Words(
        np.frombuffer(data, np.uint8),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )
