"""Ranking helpers that avoid shuffling a whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from demandlab.runtime import checkpoint_dataframe

Order = Sequence[Column | str]


def top_n(df: DataFrame, order: Order, n: int, rank_col: str = "rank") -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1.

    Each partition emits only its local top ``n``, and the window runs on just the final ``n`` rows.
    """
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group_col: str, order: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def add_global_row_number(
    df: DataFrame, order: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each partition's
    first ID and row count are collected, to compute its offset. Range boundaries are sampled, so a
    checkpoint keeps them stable across actions.
    """
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("_id") + lit(offsets)[col("_range")]
    return partitioned.select(*df.columns, row_number.alias(rank_col))
