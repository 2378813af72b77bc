"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a short string whose rolling hash is below a threshold. A *phrase* spans from one
trigger to the end of the next, so identical text splits into identical phrases regardless of its
position. The *dictionary* is the set of distinct phrases, and the *parse* is the text encoded as a
sequence of phrases. For repetitive text both are much smaller than the input, and sorting their
suffixes is enough to sort the suffixes of the text.
"""

import numpy as np
import pyarrow as pa

from demandlab.llm.arrays import (
    RollingHash,
    byte_slices,
    flatten_bytes,
    find_segment_ids,
    offsets_to_segment_ids,
    run_start_mask,
)

TRIGGER_BYTES = 8

# Data bytes per sort key. The key's final byte stores how many of them are not padding.
_KEY_BYTES = 7


def find_triggers(hashes: RollingHash, offsets: np.ndarray, spacing: int) -> np.ndarray:
    """Return trigger start positions within the texts, on average one per ``spacing`` bytes."""
    starts = np.flatnonzero(
        hashes.windows(TRIGGER_BYTES) < np.uint64((2**64 - 1) // spacing)
    )
    return starts[
        starts + TRIGGER_BYTES <= offsets[find_segment_ids(offsets, starts) + 1]
    ]


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def _suffix_ranks(keys: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of multiple sequences by prefix doubling.

    ``keys`` orders the suffixes by their first ``depth`` symbols, and ``ends`` holds the end offset
    of each suffix. Equal suffixes get the same rank.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_new_key = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _run_start_indices(is_new_key)
            - _run_start_indices(run_start_mask(prev_ranks))
        )
        tied = tied[~(is_new_key & np.roll(is_new_key, -1))]
        tied = tied[tied + depth <= ends[tied]]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            tied + depth < ends[tied]
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth *= 2
    return ranks


def _dictionary_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ends = np.repeat(offsets[1:], np.diff(offsets))
    valid_bytes = np.minimum(ends - np.arange(len(data)), _KEY_BYTES).astype(np.uint64)
    prefixes = np.ndarray(len(data), ">u8", data.tobytes() + bytes(8), strides=(1,))
    unused_bits = 64 - 8 * valid_bytes
    return _suffix_ranks(
        prefixes >> unused_bits << unused_bits | valid_bytes, ends, _KEY_BYTES
    )


def suffix_order(texts: pa.Array, positions: np.ndarray, spacing: int) -> np.ndarray:
    """Sort byte ``positions`` in the concatenated ``texts`` by the suffix starting at each one.

    Each suffix stops at the end of its own text. No phrase suffix is a proper prefix of another,
    because that would require a trigger inside a phrase. Two suffixes can therefore be compared by
    the remainder of their first phrases, with ties broken by the parse suffixes that follow.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = np.union1d(offsets, find_triggers(RollingHash(data), offsets, spacing))
    starts = boundaries[:-1]
    text_ends = offsets[find_segment_ids(offsets, starts) + 1]
    phrases = byte_slices(
        data, starts, np.minimum(boundaries[1:] + TRIGGER_BYTES, text_ends)
    )
    parse = phrases.dictionary_encode()

    dictionary, entry_offsets = flatten_bytes(parse.dictionary)
    dict_ranks = _dictionary_ranks(dictionary, entry_offsets)
    entry_starts = entry_offsets[parse.indices.to_numpy()]
    parse_ranks = _suffix_ranks(
        dict_ranks[entry_starts], np.searchsorted(boundaries, text_ends), 1
    )
    next_ranks = (np.roll(parse_ranks, -1) + 1) * (boundaries[1:] < text_ends)

    phrase_ids = offsets_to_segment_ids(boundaries)[positions]
    leading_ranks = dict_ranks[(entry_starts - starts)[phrase_ids] + positions]
    return positions[
        np.argsort(leading_ranks * len(boundaries) + next_ranks[phrase_ids])
    ]
