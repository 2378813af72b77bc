"""Partition each group's pairwise comparisons into tasks (tiles) of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from demandlab.llm import frames
from demandlab.llm.frames import Store

TILE_KEY = ["group", "first", "second"]


def assign_tiles(
    members: DataFrame, block_fraction: Column, materialize: Store
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every block pair containing that block.

    ``members`` is a materialized DataFrame with ``group``, ``node`` and ``in_core``.
    ``block_fraction`` is the fraction of a block that a member occupies. Core members need not be
    compared with each other, so a group's non-core blocks are numbered before its core blocks, and
    a tile's ``first`` block is always non-core.
    """
    in_core = col("in_core")
    n_non_core_blocks = col("outer")
    n_core_blocks = col("inner")
    node_hash = F.hash("node")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least(block_fraction, lit(1))).otherwise(0)))

    block_counts = members.groupBy("group").agg(
        count("*").alias("size"),
        count_blocks(~in_core).alias("outer"),
        count_blocks(in_core).alias("inner"),
    )
    joined_df = frames.lookup(
        members,
        materialize(block_counts.filter(n_non_core_blocks > 0)),
        ["group"],
        "size",
        by="node",
    )
    block = when(in_core, n_non_core_blocks + pmod(node_hash, n_core_blocks)).otherwise(
        pmod(node_hash, n_non_core_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(in_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_core_blocks)
        - 1,
    )
    return joined_df.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    ).select(
        *members.columns,
        "block",
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
    )
