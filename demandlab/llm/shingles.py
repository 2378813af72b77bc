"""Word n-gram shingling, exact Jaccard similarity and MinHash signatures to approximate it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlab.llm import arrays
from demandlab.llm.words import NON_WHITESPACE, split_words

NUM_MINHASHES = 64
SKETCH_BITS = 512

_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, and their offsets.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``n`` words, including
    an empty one, produces a single shingle, so no set is empty.
    """
    words = split_words(pc.utf8_lower(texts), NON_WHITESPACE)
    counts = np.maximum(np.diff(words.bounds) - n + 1, 1)
    starts = arrays.expand_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    ends = np.minimum(starts + n, np.repeat(words.bounds[1:], counts))
    return arrays.sorted_unique_per_segment(
        words.hashes.spans(starts, ends), arrays.sizes_to_offsets(counts)
    )


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :data:`NUM_MINHASHES` MinHash values and a 1-bit sketch, packed as int64, per set.

    Two sets with Jaccard similarity J agree on a MinHash value with probability J, and on a sketch
    bit with probability (1 + J) / 2 (Li and Koenig, 2010).
    """
    values = (shingles >> 32).astype(np.uint32) | 1
    multipliers = arrays.splitmix64_mix(
        np.arange(1, NUM_MINHASHES + SKETCH_BITS + 1, dtype=np.uint64)
    )
    minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(
        multipliers.astype(np.uint32) | 1, minhashes, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=row
        )
    bits = (
        arrays.splitmix64_mix(minhashes[NUM_MINHASHES:].T.astype(np.uint64, order="C"))
        & 1
    ).astype(bool)
    return minhashes[:NUM_MINHASHES].T.astype(np.int32), np.packbits(bits, axis=1).view(
        np.int64
    )


def jaccard_similarities(
    shingles: np.ndarray, offsets: np.ndarray, rows: slice, columns: slice
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the sets in ``rows`` and ``columns``.

    Intersection sizes are computed block by block, by multiplying binary incidence matrices over
    the shingles that occur at least twice.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    is_first = arrays.run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = arrays.offsets_to_segment_ids(offsets)[order[is_shared]]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1
    n_shared = int(is_first[is_shared].sum())

    intersection = np.zeros((len(sizes[rows]), len(sizes[columns])))
    block_width = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, n_shared, block_width):
        block = slice(*np.searchsorted(shingle_ids, [start, start + block_width]))
        incidence = np.zeros(
            (len(sizes), min(block_width, n_shared - start)), np.float32
        )
        incidence[set_ids[block], shingle_ids[block] - start] = 1
        intersection += incidence[rows] @ incidence[columns].T
    return intersection / (sizes[rows, None] + sizes[None, columns] - intersection)
