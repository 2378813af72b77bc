"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

A *run* starts with all sets in one bucket. Each bucket samples one MinHash token and partitions
its sets by that token's value, so a pair with Jaccard similarity J collides with probability J.
Small buckets are searched by brute force on the sketches and large ones are split again. Runs are
repeated until, given the depths reached, a pair at the threshold is found with the target recall.

Splitting barely shrinks a cluster of near duplicates, so a large bucket that is *dense* is searched
without further splitting. Only connectivity is reported, never all pairs. Sets close to a pivot
are linked directly to it, and only pairs involving one of the remaining sets are compared.

A larger corpus needs more and deeper runs, so a run shuffles only the node and bucket of each set.
Sketches are joined only to sets that share a bucket, and the next level reads only the sets that
are split again.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from demandlab.errors import InputError
from demandlab.llm import frames
from demandlab.llm.components import component_labels
from demandlab.llm.frames import Columns, Store
from demandlab.llm.shingles import SKETCH_BITS, NUM_MINHASHES
from demandlab.llm.tiles import TILE_KEY, assign_tiles

logger = logging.getLogger(__name__)

_ROWS_PER_PARTITION = 2048
# A bucket is dense if at least this fraction of its members is close to a random pivot.
_DENSE_FRACTION = 0.25
# Fraction of the false negative budget allocated to the sketch filter.
_SKETCH_FRACTION = 0.01


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to ``trials`` successes."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - probability, probability])
    return pmf


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the candidate search.

    ``recall`` applies to a pair exactly at the ``threshold`` in the deepest bucket of every run;
    other pairs have higher recall. Buckets of up to ``bucket_limit`` sets are not split, and
    ``runs_at_once`` runs are batched into the same Spark jobs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 4096
    runs_at_once: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise InputError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if min(self.shingle_words, self.bucket_limit, self.runs_at_once) < 1:
            raise InputError("Shingle length, bucket limit and runs must be positive")

    def sketch_distance(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        cdf = np.cumsum(_binomial_pmf(SKETCH_BITS, (1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - _SKETCH_FRACTION * (1 - self.recall)))

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        miss_probs = np.prod(1 - match_rate ** np.array(depths)[:, None], axis=0)
        path_miss_prob = _binomial_pmf(NUM_MINHASHES, self.threshold) @ miss_probs
        return float(1 - path_miss_prob - _SKETCH_FRACTION * (1 - self.recall))


def _child_bucket(bucket: Column) -> Column:
    """Return the child bucket id, which is equal for all sets that share the sampled token."""
    return xxhash64(bucket, col("tokens")[pmod(bucket, lit(NUM_MINHASHES)).cast("int")])


def _hamming_distance(left: Column, right: Column) -> Column:
    return sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)
    )


def _brute_force_links(lane: pa.RecordBatch, distance: int) -> Columns:
    """Return spanning edges for the pairs within ``distance`` in each bucket of a partition.

    Each row is compared with the row ``offset`` positions ahead, unless they are already connected.
    """
    lane = lane.sort_by([("bucket", "ascending"), ("node", "ascending")])
    bucket = lane["bucket"].to_numpy()
    node = lane["node"].to_numpy()
    sketch = lane["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
    rows = label = np.arange(len(node))
    bucket_end = np.searchsorted(bucket, bucket, side="right")
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            break
        unlinked = rows[label[rows] != label[rows + offset]]
        matches = unlinked[
            np.bitwise_count(sketch[unlinked] ^ sketch[unlinked + offset]).sum(axis=1)
            <= distance
        ]
        if len(matches):
            label = component_labels(
                len(node), label[matches], label[matches + offset]
            )[label]
    is_linked = node[label] != node
    return node[is_linked], node[label[is_linked]]


def _assign_pivots(members: DataFrame, distance: int, store: Store) -> DataFrame:
    """Add each large bucket's ``pivot`` to its members and flag those near it as ``in_core``."""
    pivot = min_by(struct("node", "sketch"), xxhash64("bucket", "sketch")).alias(
        "pivot"
    )
    pivots = store(members.groupBy("bucket").agg(F.count("*").alias("size"), pivot))
    in_core = _hamming_distance(col("sketch"), col("pivot.sketch")) <= distance
    return store(
        frames.lookup(members, pivots, ["bucket"], "size", by="node").select(
            *members.columns, col("pivot.node").alias("pivot"), in_core.alias("in_core")
        )
    )


def _search_buckets(members: DataFrame, distance: int) -> DataFrame:
    partition_id = pmod(
        "bucket", lit(math.ceil((members.count() or 1) / _ROWS_PER_PARTITION))
    )
    partitioned = members.select("bucket", "node", "sketch", partition_id.alias("lane"))
    schema = "left long, right long"
    return frames.map_groups(
        partitioned, ["lane"], _brute_force_links, schema, distance=distance
    )


def _non_singleton_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``sketch`` for small-bucket members, excluding singletons."""
    with_size = members.withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))
    )
    return (
        with_size.filter(col("size") > 1)
        .join(sets, "node")
        .select("bucket", "node", "sketch")
    )


def _lookup_member_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``node``, ``tokens`` and ``sketch`` for the nodes in the materialized ``members``."""
    return frames.filter_by_keys(
        sets.select("node", "tokens", "sketch"), members.select("node")
    )


def _search_level(
    members: DataFrame, sets: DataFrame, config: SearchConfig, store: Store
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges found in small and dense buckets, and any members left to split."""
    distance = config.sketch_distance()
    sizes = members.groupBy("bucket").count()
    large_buckets = store(
        sizes.filter(col("count") > config.bucket_limit).select("bucket")
    )
    small_members = store(
        _non_singleton_members(
            frames.filter_by_keys(members, large_buckets, "anti"), sets
        )
    )
    if large_buckets.isEmpty():
        return store(_search_buckets(small_members, distance)), None

    large_members = store(frames.filter_by_keys(members, large_buckets))
    large_members = store(
        large_members.join(
            _lookup_member_sets(large_members, sets).drop("tokens"), "node"
        )
    )
    large_members = _assign_pivots(large_members, distance, store)
    densities = large_members.groupBy("bucket").agg(
        avg(col("in_core").cast("int")).alias("share")
    )
    dense_buckets = store(
        densities.filter(col("share") >= _DENSE_FRACTION).select("bucket")
    )
    dense_members = store(frames.filter_by_keys(large_members, dense_buckets))
    pivot_edges = dense_members.filter("in_core").selectExpr(
        "node AS left", "pivot AS right"
    )
    tiled = assign_tiles(
        dense_members.withColumnRenamed("bucket", "group"),
        lit(2 / config.bucket_limit),
        store,
    )
    edges = _search_buckets(
        small_members.union(tiled.select(xxhash64(*TILE_KEY), "node", "sketch")),
        distance,
    )
    unsearched = frames.filter_by_keys(large_members, dense_buckets, "anti").select(
        *members.columns
    )
    return store(edges.union(pivot_edges)), store(unsearched)


def find_candidate_links(
    sets: DataFrame, config: SearchConfig, store: Store
) -> DataFrame:
    """Return candidate edges (``left``, ``right``) connecting sets that may be similar.

    ``sets`` is a materialized table with a unique ``node`` key and its ``tokens`` and ``sketch``.
    """
    depths: Counter[int] = Counter()
    edges = []
    while config.recall_after(list(depths.values())) < config.recall:
        runs = list(range(len(depths), len(depths) + config.runs_at_once))
        members = sets.withColumn("run", explode(lit(runs)))
        members = members.withColumn("bucket", xxhash64("run"))
        remaining = sets
        while runs:
            depths.update(runs)
            child = _child_bucket(col("bucket")).alias("bucket")
            members = store(members.select("run", "node", child))
            level_edges, unsearched = _search_level(members, remaining, config, store)
            edges.append(level_edges)
            if unsearched is None:
                break
            runs = unsearched.agg(collect_set("run")).first()[0]
            remaining = store(_lookup_member_sets(unsearched, remaining))
            members = unsearched.join(remaining, "node")
        logger.info(
            "Finished %d runs, up to %d splits deep", len(depths), max(depths.values())
        )
    return frames.union(edges).filter(col("left") != col("right")).distinct()
