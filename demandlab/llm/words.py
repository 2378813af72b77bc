"""Vectorized word splitting and n-gram hashing for text columns."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from demandlab.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    flatten_bytes,
    expand_ranges,
)

_WHITE_SPACE = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Lookup tables mapping each byte to a class. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte in _WORD_BYTES for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC, strict=True)))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: RollingHash

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every n-gram within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        return expand_ranges(
            self.bounds[:-1], self.bounds[:-1] + counts
        ), sizes_to_offsets(counts)


def split_words(column: pa.Array, class_table: bytes) -> Words:
    """Split UTF-8 texts into words using one of the byte class tables above."""
    data, byte_offsets = flatten_bytes(column)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[byte_offsets] = True
    in_word = byte_classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = RollingHash(RollingHash(data).spans(starts, ends))
    return Words(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets), hashes
    )
