"""Join and merge helpers shared across jobs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from demandlab.runtime import get_partition_count

REQUESTS_PER_SALT = 500


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    condition: Column | bool = True,
    rows_per_salt: int = REQUESTS_PER_SALT,
) -> DataFrame:
    """Join each ``left`` row to many ``right`` rows, salting hot keys to spread them across tasks.

    Rows match if they have the same ``key`` and satisfy ``condition``.

    Adaptive query execution detects skew from a join's input, so it misses keys with a huge
    *output*, such as a zone listed in a third of all studies. For these keys, left rows are salted
    and right rows are replicated once per salt. The number of keys exceeding one partition's share
    is at most the partition count, which bounds the broadcast list of hot keys. Both sides are
    repartitioned by key and salt before the join, so salting works even if Spark broadcasts a side.
    """
    n_partitions = get_partition_count(left.sparkSession)
    hot_keys = broadcast(
        left.groupBy(key)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(n_partitions)
        .select(key, ceil(col("count") / rows_per_salt).alias("_salts"))
    )
    n_salts = least(coalesce("_salts", lit(1)), lit(n_partitions))
    salted = left.join(hot_keys, key, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_salts).alias("_salt")
    )
    replicated = right.join(hot_keys, key, "left").select(
        *right.columns, explode(sequence(lit(0), n_salts - 1)).alias("_copy")
    )
    join_condition = (
        (col(key) == col("_key")) & (col("_salt") == col("_copy")) & condition
    )
    replicated = replicated.withColumnRenamed(key, "_key").repartition(
        n_partitions, "_key", "_copy"
    )
    joined = salted.repartition(n_partitions, key, "_salt").join(
        replicated, join_condition, how
    )
    return joined.drop("_key", "_salt", "_copy")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing rows with matching keys."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def add_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two count tables by summing their non-key columns per key."""
    sums = [F.sum(name).alias(name) for name in left.columns if name not in keys]
    return left.unionByName(right).groupBy(*keys).agg(*sums)
