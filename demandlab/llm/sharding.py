"""Size-balanced sharding that keeps groups together, using longest processing time first (LPT).

Groups are sorted by descending size, and each is assigned to the currently least-loaded shard
(Graham, 1969). A single heap does not scale to a full corpus, so the sorted groups are split into
logical partitions (the ``lane`` column). The first partition contains the largest groups and is
assigned exactly as in sequential LPT. Each remaining partition uses its own heap, initialised with
a proportional share of the first partition's shard loads, so it corrects its share of the
imbalance.

Each partition is balanced to within the size of one of its groups, which is at most the mean group
size of the previous partition. In total, partitioning therefore adds at most
1 / :data:`GROUPS_PER_SHARD_AND_PARTITION` of the mean shard size to the error of sequential LPT.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    isnull,
    lit,
    struct,
    xxhash64,
)

from demandlab.errors import InputError
from demandlab.llm import frames
from demandlab.llm.frames import Columns
from demandlab.operators.ranking import add_global_row_number

GROUPS_PER_SHARD_AND_PARTITION = 256


def assign_least_loaded(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Assign each size, in order, to the least-loaded shard, breaking ties by lowest shard id."""
    heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    assignments = np.empty(len(sizes), np.int32)
    for i, size in enumerate(sizes.tolist()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments[i] = shard
    return assignments


def _assign_partition_shards(
    lane: pa.RecordBatch, head_loads: np.ndarray, tail_size: int
) -> Columns:
    lane = lane.sort_by("rank")
    sizes = lane["size"].to_numpy()
    tail_fraction = sizes.sum() / max(tail_size, 1) if lane["lane"][0].as_py() else 0
    return (
        lane["group"],
        lane["n_rows"],
        assign_least_loaded(sizes, head_loads * tail_fraction),
    )


def _assign_group_shards(
    groups: DataFrame, n_shards: int, groups_per_partition: int
) -> DataFrame:
    """Assign groups to shards, returning ``group``, ``n_rows`` and ``shard``.

    Only the first partition's group sizes are collected to the driver.
    """
    ranked = add_global_row_number(groups, [desc("size"), "group"])
    ranked = ranked.withColumn("lane", floor((col("rank") - 1) / groups_per_partition))
    head_sizes = (
        ranked.filter(col("lane") == 0).select("size").toArrow()["size"].to_numpy()
    )
    head_sizes = np.sort(head_sizes)[::-1]
    loads = np.bincount(
        assign_least_loaded(head_sizes, np.zeros(n_shards)), head_sizes, n_shards
    )
    tail_size = ranked.filter(col("lane") > 0).agg(F.sum("size")).first()[0] or 0
    schema = "group long, n_rows long, shard int"
    return frames.map_groups(
        ranked,
        ["lane"],
        _assign_partition_shards,
        schema,
        head_loads=loads,
        tail_size=tail_size,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    order_by: Sequence[str] = ("doc_id",),
    groups_per_shard_and_lane: int = GROUPS_PER_SHARD_AND_PARTITION,
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (zero-based position within the shard).

    Rows with the same ``group`` value, including null, share a shard and get consecutive slots
    sorted by ``order_by``. A group larger than the mean shard size gets its own shard. A null or
    negative ``size`` counts as 0, and ties in group size are broken by hash. Duplicate rows each
    get a slot, and empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    replaced. All other columns go through two shuffles, so pass only those that are needed.
    """
    if n_shards < 1:
        raise InputError("There must be at least one shard")
    # A hash collision is harmless: it only places both groups in the same shard.
    key = xxhash64(group, isnull(group))
    weight = greatest(size.cast("long"), lit(0))
    with frames.workspace(df.sparkSession, "sharding") as materialise:
        sort_key = struct(*order_by).alias("turn")
        wrapped = materialise(
            frames.wrap_rows(df, key.alias("group"), weight.alias("size"), sort_key)
        )
        groups = wrapped.groupBy("group").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
        groups = materialise(
            _assign_group_shards(
                materialise(groups), n_shards, n_shards * groups_per_shard_and_lane
            )
        )
        assigned = frames.lookup(wrapped, groups, ["group"], "n_rows", by="turn")
        assigned = add_global_row_number(
            assigned.select("row", "shard", "group", "turn"), ["shard", "group", "turn"]
        )
    min_ranks = dict(assigned.groupBy("shard").agg(F.min("rank")).collect())
    min_rank = lit(np.array([min_ranks.get(shard, 0) for shard in range(n_shards)]))[
        col("shard")
    ]
    return frames.unwrap_rows(assigned, shard=col("shard"), slot=col("rank") - min_rank)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``path``, partitioned by shard.

    Rows are already ordered by shard and slot, so the write needs no shuffle.
    """
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
