"""Vectorised steps for tasks. Many short sequences are held as one array and their *bounds*."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some thirty bytes per byte of text, and should stay in the processor's cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about ``limit`` bytes of a text column. No row is split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    firsts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(column)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive sequences of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_segment_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The sequence that each of the given positions lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of all half-open ranges, one range after the other."""
    bounds = sizes_to_offsets(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that non-empty ranges cover, in order. No run crosses a bound."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = run_start_mask(find_segment_ids(bounds, starts))
    opens[1:] |= starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def sorted_unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each sequence in order, and their bounds. Sorts in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    distinct = np.append(run_start_mask(values), True)
    distinct[bounds] = True
    kept = np.flatnonzero(distinct)
    return values[kept[:-1]], np.searchsorted(kept, bounds)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column that has no nulls, and the bounds of its rows."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column and the bounds of its rows. A null list is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The list column that :func:`flat_lists` takes apart."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as a binary column. They may overlap."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw[start:end] for start, end in spans], pa.binary())


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    powers = np.ones(count, np.uint64)
    known = 1
    while known < count:
        more = powers[known : 2 * known]
        np.multiply(powers[: len(more)], np.uint64(pow(base, known, 1 << 64)), out=more)
        known *= 2
    return powers


class RollingHash:
    """Karp-Rabin hashes of any stretch of an unsigned array, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        terms = _powers(_BASE, len(values) + 1)
        terms[1:] *= values
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the given stretches."""
        sums = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        return splitmix64_mix(sums + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` values. Its high bits are the well-mixed ones."""
        sums = self._sums[width:] - self._sums[:-width]
        sums *= self._shifts[:-width]
        return sums
