"""Tests for lag features, rolling statistics, gap filling and train/test splits."""

import numpy as np
import pytest

from demandlab.errors import InputError
from demandlab.operators import features, series, splits
from demandlab.operators.features import History
from demandlab.operators.panel import KEYS, merge_panels
from demandlab.sources import schemas
from tests.support import assert_same_rows, hour, make_panel, to_pandas

SHORT_HISTORY = History(lags=(1, 3), means=(2, 4), deviations=(3,))


@pytest.fixture(scope="module")
def ramps(spark):
    """Two zones with linearly increasing demand, offset by 1000 to expose cross-zone leakage."""
    return make_panel(spark, {1: range(1, 201), 2: range(1001, 1201)})


def test_lag_and_rolling_features_on_linear_series(ramps):
    actual = to_pandas(features.with_history(ramps), *KEYS)
    row_number = actual.demand_count % 1000
    expected = {f"lag_{k}": (actual.demand_count - k, k) for k in (1, 2, 24, 168)}
    expected |= {
        f"rolling_mean_{k}": (actual.demand_count - (k + 1) / 2, k) for k in (24, 168)
    }
    expected["rolling_std_24"] = (np.sqrt(50), 24)
    for name, (values, lookback) in expected.items():
        expected_values = np.where(row_number > lookback, values, np.nan)
        np.testing.assert_allclose(actual[name], expected_values, err_msg=name)


def test_feature_rows_drop_warm_up_and_match_table_schema(ramps):
    features_df = features.feature_rows(ramps)
    assert features_df.schema.simpleString() == schemas.FEATURES.simpleString()
    assert features_df.count() == 2 * 32
    assert features.study_feature_rows(ramps).count() == 2 * 8


def test_rolling_std_is_zero_for_large_constant_counts(spark):
    features_df = features.feature_rows(
        make_panel(spark, {1: [5] + [4 * 10**9 + 1] * 5}), SHORT_HISTORY
    )
    assert to_pandas(features_df).rolling_std_3.tolist() == [0.0, 0.0]


def test_cutoff_hour_belongs_to_test_set(ramps):
    train, test = splits.split_at(ramps, "2024-01-05")
    assert (train.count(), test.count()) == (2 * 96, 2 * 104)
    test_window = to_pandas(splits.split_at(ramps, "2024-01-05", test_hours=3).test)
    assert set(test_window.pickup_hour) == {hour(96), hour(97), hour(98)}


def test_fraction_split_is_chronological_per_zone(spark):
    split_df = splits.with_fraction_split(
        make_panel(spark, {n: [1] * n for n in (1, 2, 5, 9)})
    )
    splits_by_zone = to_pandas(split_df, *KEYS).groupby("pickup_zone").split.agg(list)
    for n, n_train in {1: 0, 2: 1, 5: 4, 9: 7}.items():
        assert splits_by_zone[n] == ["train"] * n_train + ["test"] * (n - n_train)
    with pytest.raises(InputError):
        splits.with_fraction_split(split_df, 1.0)


def test_gaps_are_filled_across_chunk_boundaries(spark):
    chunk_size = series.HOURS_PER_CHUNK
    counts = {
        gap: [3] + [0] * gap + [4]
        for gap in (0, chunk_size - 1, chunk_size, chunk_size + 1, 2 * chunk_size)
    }
    filled = to_pandas(series.fill_gaps(make_panel(spark, counts)), *KEYS)
    for zone, rows in filled.groupby("pickup_zone"):
        assert rows.demand_count.tolist() == counts[zone]
        assert rows.pickup_hour.tolist() == [hour(offset) for offset in range(zone + 2)]
    assert filled.is_filled.equals(filled.demand_count == 0)


def test_truncating_long_gaps_preserves_gap_filled_features(spark):
    sparse = make_panel(
        spark, {gap: [2] + [0] * gap + [5, 3] + [0] * gap + [7] for gap in range(10)}
    )
    filled = series.fill_gaps(sparse).drop("is_filled")
    expected = series.drop_warm_up(
        features.with_history(filled, SHORT_HISTORY), SHORT_HISTORY.depth
    )
    assert_same_rows(features.gap_filled_features(sparse, SHORT_HISTORY), expected)


def test_inference_features_match_training_features(ramps):
    inference_features = features.features_for_hour(ramps, hour(180))
    training_features = features.feature_rows(ramps).where("demand_count % 1000 = 181")
    assert_same_rows(
        inference_features, training_features.select(*inference_features.columns)
    )
    assert features.features_for_hour(ramps, hour(167)).isEmpty()


def test_late_data_changes_only_rows_within_lookback_window(spark):
    before = make_panel(spark, {1: [1, 2, 0, 4, 5, 6, 7, 8, 9, 10], 2: range(1, 11)})
    late = make_panel(spark, {1: [0, 0, 3]})
    after = merge_panels(before, late)
    expected = features.feature_rows(after, SHORT_HISTORY).exceptAll(
        features.feature_rows(before, SHORT_HISTORY)
    )
    changed = to_pandas(
        features.changed_feature_rows(after, late, SHORT_HISTORY), *KEYS
    )
    assert changed.demand_count.tolist() == [5, 6, 7]
    assert_same_rows(changed, expected)
