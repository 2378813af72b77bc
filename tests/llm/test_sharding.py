"""Test shard assignment against a sequential greedy scheduler."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from demandlab.llm import queries
from demandlab.llm.sharding import assign_shards, write_shards
from demandlab.runtime import create_small_dataframe
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_pandas


def compute_expected_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def assert_groups_intact_and_slots_contiguous(df, group_col):
    assert (df.groupby(group_col, dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in df.groupby("shard").slot
    )


@pytest.mark.parametrize(
    "groups_per_shard_and_lane, tolerance", [(10_000, 0), (32, 1 / 32)]
)
def test_shard_loads_match_sequential_scheduler(
    spark, groups_per_shard_and_lane, tolerance
):
    sizes = np.random.default_rng(0).lognormal(6, 1.5, 6000).astype(int).tolist()
    # Skew the data so that one group contains a third of the rows.
    rows = [(i, i // 2 if i % 3 else -1, size) for i, size in enumerate(sizes)]
    docs_df = create_small_dataframe(spark, rows, "doc_id long, site long, bytes long")
    sharded_df = assign_shards(
        docs_df,
        7,
        col("site"),
        col("bytes"),
        groups_per_shard_and_lane=groups_per_shard_and_lane,
    )
    sharded_df = to_pandas(sharded_df)
    assert sorted(sharded_df.doc_id) == list(range(6000))
    assert_groups_intact_and_slots_contiguous(sharded_df, "site")
    expected = compute_expected_shard_loads(sharded_df.groupby("site").bytes.sum(), 7)
    assert sorted(sharded_df.groupby("shard").bytes.sum()) == pytest.approx(
        expected, rel=tolerance
    )


def test_all_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs_df = make_documents(spark, make_edge_case_rows(10)).withColumn(
        "shard", lit("replaced")
    )
    sharded_df = assign_shards(docs_df, 40, col("text"), length("text"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.drop("shard", "slot")) == with_conflicting_columns(
        make_edge_case_rows(10)
    )
    assert_groups_intact_and_slots_contiguous(to_pandas(written_df), "text")


def test_documents_are_balanced_across_shards(spark, data_dir):
    sharded_df = to_pandas(queries.balanced_shards(spark, data_dir))
    loads = sharded_df.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(40)) and loads.max() < 1.01 * loads.min()
    assert_groups_intact_and_slots_contiguous(sharded_df, "text_crc32")
