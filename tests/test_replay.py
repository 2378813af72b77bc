"""Tests for shuffle and partitioning when replaying live forecasting."""

import re

from pyspark.sql.functions import col

from demandlab.functions.clock import epoch_hours
from demandlab.operators import replay
from demandlab.operators.panel import select_demand
from tests.support import hour, make_panel, to_pandas


def test_history_is_not_shuffled_once_per_replayed_hour(spark, monkeypatch, capsys):
    monkeypatch.setattr(replay, "FORECASTS_PER_TASK", 3)
    panel = select_demand(make_panel(spark, {1: range(1, 200), 2: range(1, 100)}))
    arrivals = panel.withColumn("known_from", epoch_hours(col("pickup_hour")) + 1)
    features = replay.live_features(arrivals, hour(160), 30)
    features.explain()
    assert re.search("Generate|Exchange", capsys.readouterr().out)[0] == "Generate"
    assert features.rdd.getNumPartitions() == 20
    actual = to_pandas(features, "pickup_hour")
    assert actual.lag_1.tolist() == list(range(168, 190))
    assert actual.lag_168.tolist() == list(range(1, 23))
