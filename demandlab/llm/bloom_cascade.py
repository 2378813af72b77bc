"""Exact set membership from a cascade of Bloom filters (Larisch and others, 2017).

The first level holds the listed keys. The second holds the other keys that pass the first by
mistake, the third the listed keys that pass the second by mistake, and so on until there is no
mistake left. A key is listed if it passes an odd number of levels. That is exact for every key
known at build time, and the size follows the list: only its logarithm grows with the other keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, lit, struct, xxhash64

from demandlab.errors import InputError
from demandlab.llm import frames
from demandlab.llm.arrays import splitmix64_mix
from demandlab.runtime import register_pickle_by_value

MAX_BYTES = 1 << 28

_LATER_LEVEL_PROBES = 6


def fingerprint(key: Column) -> Column:
    """The 128 bits that stand for a string key in a cascade."""
    return struct(xxhash64(key).alias("low"), xxhash64(lit(1), key).alias("high"))


def _bit_positions(
    keys: pa.Array, depth: int, probes: int, n_words: int
) -> Iterator[np.ndarray]:
    """For each probe of a level, the bit that it looks at for each key."""
    low, high = (half.to_numpy().view(np.uint64) for half in keys.flatten())
    for salt in splitmix64_mix(
        np.arange(probes, dtype=np.uint64) + np.uint64(depth << 32)
    ):
        yield splitmix64_mix(splitmix64_mix(low + salt) ^ high) % np.uint64(
            64 * n_words
        )


@dataclass(frozen=True)
class BloomFilterLevel:
    """One Bloom filter, as broadcast 64-bit words."""

    depth: int
    probes: int
    words: Broadcast

    def passes(self, keys: pa.Array) -> np.ndarray:
        """True for the level's own keys, and for one in ``2 ** probes`` of all others."""
        words = self.words.value
        passed = np.ones(len(keys), bool)
        for position in _bit_positions(keys, self.depth, self.probes, len(words)):
            passed &= (words[position >> 6] >> (position & 63) & 1).astype(bool)
        return passed


@dataclass(frozen=True)
class BloomFilterCascade:
    """A finished cascade, for use inside tasks."""

    levels: list[BloomFilterLevel]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Whether each fingerprint is listed."""
        alive = np.arange(len(keys))
        listed = np.zeros(len(keys), bool)
        for level in self.levels:
            alive = alive[level.passes(keys.take(alive))]
            listed[alive] ^= True
        return listed


def _build_level(
    keys: DataFrame, depth: int, probes: int, n_words: int
) -> BloomFilterLevel:
    """Tasks find their keys' bits and an aggregate merges them, so only words are collected."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position in _bit_positions(batch["key"], depth, probes, n_words):
                word = position >> 6
                bit = np.uint64(1) << (position & 63)
                yield pa.record_batch(
                    {"word": word.view(np.int64), "bits": bit.view(np.int64)}
                )

    merged = (
        keys.mapInArrow(bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    index, value = (column.to_numpy() for column in merged.toArrow().columns)
    words = np.zeros(n_words, np.uint64)
    words[index] = value.view(np.uint64)
    return BloomFilterLevel(
        depth, probes, keys.sparkSession.sparkContext.broadcast(words)
    )


def _filter_by_level(keys: DataFrame, level: BloomFilterLevel) -> DataFrame:
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(level.passes(batch["key"])) for batch in batches)

    return keys.mapInArrow(screen, keys.schema)


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomFilterCascade:
    """The cascade that tells the ``listed`` keys from all others of the ``universe``.

    Both have a :func:`fingerprint` in the column ``key``, and either may repeat keys or be empty.
    The levels are broadcast, so each is sized first, and more than ``max_bytes`` in all are
    refused.
    """
    register_pickle_by_value()
    levels: list[BloomFilterLevel] = []
    n_bytes = 0
    with frames.workspace(listed.sparkSession, "cascade") as store:
        inside, outside = store(listed.select("key").distinct()), universe.select("key")
        while n_keys := inside.count():
            # The first level lets through no more strangers than it has keys of its own.
            excess = 1 if levels else max(1, outside.count() / n_keys)
            probes = max(_LATER_LEVEL_PROBES, math.ceil(math.log2(excess)))
            n_words = math.ceil(n_keys * probes / math.log(2) / 64)
            n_bytes += 8 * n_words
            if n_bytes > max_bytes:
                raise InputError(
                    f"The list needs a cascade of more than {max_bytes} bytes"
                )
            level = _build_level(inside, len(levels), probes, n_words)
            mistakes = _filter_by_level(outside, level)
            if not levels:
                mistakes = frames.filter_by_keys(mistakes, inside, "anti").distinct()
            levels.append(level)
            inside, outside = store(mistakes), inside
    return BloomFilterCascade(levels)
