"""Tests for shared scratch directories, concurrent jobs and code distribution."""

import subprocess
import sys
import tempfile
from unittest.mock import Mock

import pytest

from demandlab import runtime
from demandlab.errors import InputError


def make_mock_session(master: str, conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_use_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {runtime.make_scratch_path(session, "panel") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/demandlab/panel-") for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_mock_session(master, {}))


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = make_mock_session("local[2]", {})
    shared_dir = runtime.get_shared_dir(session)
    assert shared_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "planning")
    results = runtime.concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(12)
    )
    sc.setLocalProperty("team", None)
    assert results == [(n, "planning") for n in range(12)]
