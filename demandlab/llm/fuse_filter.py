"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

A key maps to one slot in each of three consecutive segments of a byte table, and the table is
solved so that the XOR of those slots is the key's fingerprint. There are no false negatives, and
the false positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from demandlab.llm.arrays import splitmix64_mix

_ARITY = 3


def _filter_dimensions(n_keys: int) -> tuple[int, int]:
    """Return the segment length and table size, using the paper's formulas for arity 3."""
    n_keys = max(n_keys, 2)
    segment_len = 1 << min(18, int(math.log(n_keys, 3.33) + 2.25))
    capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
    return segment_len, segment_len * max(_ARITY, math.ceil(capacity / segment_len))


def _hash_keys(
    keys: np.ndarray, seed: int, segment_len: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to its three slots and its fingerprint."""
    segment_hash = splitmix64_mix(
        splitmix64_mix(keys.view(np.uint64)) + np.uint64(seed)
    )
    slot_hash = splitmix64_mix(segment_hash)
    first_segment = segment_hash % (size // segment_len - _ARITY + 1)
    slots = [
        (first_segment + i) * segment_len + (slot_hash >> 18 * i) % segment_len
        for i in range(_ARITY)
    ]
    return np.stack(slots, axis=1).astype(np.int64), (slot_hash >> 56).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys in rounds, pairing each with a slot no later key uses. Return None on failure."""
    degrees = np.bincount(slots.ravel(), minlength=size)
    key_id_sums = np.zeros(size, np.int64)
    np.add.at(key_id_sums, slots.ravel(), np.repeat(np.arange(len(slots)), _ARITY))
    rounds = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_ids, positions = np.unique(key_id_sums[singletons], return_index=True)
        rounds.append((key_ids, singletons[positions]))
        affected_slots = slots[key_ids].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_id_sums, affected_slots, np.repeat(key_ids, _ARITY))
        singletons = affected_slots[degrees[affected_slots] == 1]
    return None if degrees.any() else rounds


@dataclass(frozen=True)
class FuseFilter:
    """An immutable binary fuse filter. Keys cannot be added after construction."""

    seed: int
    segment: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from 64-bit keys, which may contain duplicates."""
        keys = np.unique(keys)
        segment_len, size = _filter_dimensions(len(keys))
        for seed in count():
            slots, fingerprints = _hash_keys(keys, seed, segment_len, size)
            rounds = _peel(slots, size)
            if rounds is not None:
                break
        table = np.zeros(size, np.uint8)
        for key_ids, assigned_slots in reversed(rounds):
            table[assigned_slots] = fingerprints[key_ids] ^ np.bitwise_xor.reduce(
                table[slots[key_ids]], axis=1
            )
        return cls(seed, segment_len, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        table = np.frombuffer(self.table, np.uint8)
        slots, fingerprints = _hash_keys(keys, self.seed, self.segment, len(table))
        return np.bitwise_xor.reduce(table[slots], axis=1) == fingerprints
