"""Test the shared DataFrame helpers: skewed joins, broadcast limits, cleanup and batch sizes."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from demandlab.llm import frames


def test_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    # Simulate tables that are too large to broadcast or to coalesce into one partition.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    skewed_df = session.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = frames.lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", by="id"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2000


@pytest.mark.parametrize(
    "bound, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_up_to_threshold(spark, monkeypatch, bound, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    unmatched_df = frames.filter_by_keys(session.range(12), session.range(10), "anti")
    assert sorted(unmatched_df.collect()) == [(10,), (11,)]
    assert join in unmatched_df._jdf.queryExecution().executedPlan().toString()


def test_workspace_removes_only_its_own_tables(spark):
    external_df = frames.stored(spark.range(3))
    with frames.workspace(spark, "test") as store:
        temp_file = Path(urlparse(store(external_df).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists() and external_df.count() == 3


@pytest.mark.parametrize("own_bound, longest", [(None, 5), ("64m", 12)])
def test_arrow_batch_size_is_capped_unless_overridden(spark, own_bound, longest):
    session = spark.newSession()
    if own_bound:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_bound)
    frames.prepare_text_tasks(session)
    large_texts_df = session.range(12, numPartitions=1).selectExpr(
        "repeat(id % 10, 1000000) AS text"
    )
    batch_sizes_df = large_texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert batch_sizes_df.agg(F.max("n"), F.sum("n")).first() == (longest, 12)
