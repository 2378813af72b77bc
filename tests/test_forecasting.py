"""Tests for per-zone forecasting and forecast evaluation."""

from datetime import datetime

import numpy as np
import pytest

from demandlab.operators import evaluation, forecast_log
from demandlab.operators.panel import KEYS
from demandlab.queries import forecasts
from demandlab.queries.preparation import PANEL_SQL
from demandlab.runtime import create_small_dataframe
from tests import brute_force
from tests.support import hour, make_panel, rmse, run_sql, to_pandas


@pytest.fixture(scope="module")
def zones(data_dir):
    """Each zone's demand, indexed by hour."""
    panel = run_sql(data_dir, f"{PANEL_SQL} ORDER BY pickup_hour").set_index(
        "pickup_hour"
    )
    return dict(list(panel.groupby("pickup_zone").demand_count))


def get_validated_holdouts(actual, series_by_zone):
    """Check that each zone's forecast rows match its holdout, then yield them with its training values."""
    assert set(actual.pickup_zone) == {
        zone for zone, values in series_by_zone.items() if len(values) >= 2
    }
    for zone, holdout in actual.groupby("pickup_zone"):
        n_train = len(series_by_zone[zone]) * 4 // 5
        assert (
            holdout.pickup_hour.tolist()
            == series_by_zone[zone].index[n_train:].tolist()
        )
        assert (
            holdout.demand_count.tolist()
            == series_by_zone[zone].iloc[n_train:].tolist()
        )
        yield holdout, series_by_zone[zone].to_numpy(float)[:n_train]


def check_arima(actual, series_by_zone):
    fitted_flags = []
    for holdout, train in get_validated_holdouts(actual, series_by_zone):
        assert holdout.step.tolist() == list(range(1, len(holdout) + 1))
        ar1, ar2, ma1, ma2 = coefficients = holdout[["ar1", "ar2", "ma1", "ma2"]].iloc[
            0
        ]
        if len(train) >= 100 and np.ptp(train):
            fitted_flags.append(coefficients.notna().all())
        if coefficients.isna().all():
            assert set(holdout.forecast) == {train[-1]}
            continue
        assert np.abs([*np.roots([1, -ar1, -ar2]), *np.roots([1, ma1, ma2])]).max() < 1
        residuals = brute_force.arima_errors(
            np.concatenate((train, holdout.forecast)), *coefficients
        )
        assert rmse(residuals[: -len(holdout)]) < rmse(np.diff(train))
        assert residuals[-len(holdout) :] == pytest.approx(0, abs=1e-7)
    assert np.mean(fitted_flags) >= 0.9


def test_arima_on_observed_hours(spark, data_dir, zones):
    check_arima(to_pandas(forecasts.arima_forecast(spark, data_dir), *KEYS), zones)


def test_arima_on_gap_filled_hours(spark, data_dir, zones):
    filled = {
        z: s.iloc[192:].asfreq("h", fill_value=0)
        for z, s in zones.items()
        if len(s) > 192
    }
    check_arima(
        to_pandas(forecasts.arima_gap_filled_forecast(spark, data_dir), *KEYS), filled
    )


def test_seasonal_forecast_has_valid_components_and_beats_mean_baseline(
    spark, data_dir, zones
):
    actual = to_pandas(forecasts.seasonal_forecast(spark, data_dir), *KEYS)
    np.testing.assert_allclose(actual.yhat, actual.trend + actual.daily + actual.weekly)
    errors, baseline_errors = [], []
    for holdout, train in get_validated_holdouts(actual, zones):
        hour_offsets = (
            (holdout.pickup_hour - hour(0)).dt.total_seconds() // 3600
        ).to_numpy()
        assert holdout.groupby(hour_offsets % 24).daily.agg(np.ptp).max() < 1e-9
        assert holdout.groupby(hour_offsets % 168).weekly.agg(np.ptp).max() < 1e-9
        assert np.diff(np.diff(holdout.trend) / np.diff(hour_offsets)) == pytest.approx(
            0, abs=1e-9
        )
        if len(train) >= 100 and np.ptp(train):
            assert set(holdout.status) == {"fitted"}
        if len(train) >= 336 and train.mean() >= 5:
            errors.extend(holdout.yhat - holdout.demand_count)
            baseline_errors.extend(train.mean() - holdout.demand_count)
    assert rmse(errors) < 0.9 * rmse(baseline_errors)


@pytest.fixture(scope="module")
def mixed(spark):
    """A panel with a seasonal series, a constant series, two short series and a single-row zone."""
    seasonal_counts = np.random.default_rng(0).poisson(
        30 + 20 * np.sin(np.arange(400) * np.pi / 12)
    )
    return make_panel(
        spark, {1: seasonal_counts, 2: [7] * 200, 3: [4, 9, 2], 4: [3, 0, 0, 8], 5: [6]}
    )


def test_stored_arima_forecast_is_consistent_with_coefficients(spark, tiny_dir):
    actual = to_pandas(forecasts.arima_outlook(spark, tiny_dir), "step")
    assert actual.floored_forecast.tolist() == actual.forecast.clip(lower=1).tolist()
    assert set(actual.groupby("pickup_zone").size()) == {24}
    assert actual[actual.n_train >= 100].ar1.notna().mean() >= 0.9
    for _, zone_rows in actual.dropna().groupby("pickup_zone"):
        diffs, (ar1, ar2) = (
            np.diff(zone_rows.forecast),
            zone_rows[["ar1", "ar2"]].iloc[0],
        )
        assert diffs[2:] == pytest.approx(
            ar1 * diffs[1:-1] + ar2 * diffs[:-2], abs=1e-9
        )


def test_busiest_zone_is_forecast_by_both_models(spark, data_dir, zones):
    actual = to_pandas(forecasts.busiest_zone_forecasts(spark, data_dir), "pickup_hour")
    observed = zones[132].iloc[192:]
    for model, series in (
        ("arima", observed.asfreq("h", fill_value=0)),
        ("seasonal", observed),
    ):
        for holdout, train in get_validated_holdouts(
            actual[actual.model == model], {132: series}
        ):
            baseline_rmse = rmse(train.mean() - holdout.demand_count)
            assert rmse(holdout.forecast - holdout.demand_count) < 1.2 * baseline_rmse


def test_error_metrics_are_finite_for_edge_case_zones(spark, odd_dir):
    metrics = to_pandas(forecasts.forecast_all_zones(spark, odd_dir))
    assert len(metrics) == 14
    assert (
        np.isfinite(metrics.rmse).all() and metrics.mae.between(0, metrics.rmse).all()
    )


def test_error_metrics(spark):
    rows = [(3, 2, 3), (5, 5, 5), (2, 4, 2), (10, 7, 10)]
    df = create_small_dataframe(spark, rows, "demand_count int, a int, b int")
    assert evaluation.errors_by_model(df, ["a", "b"]).collect() == [
        ("a", 4, 1.5, pytest.approx(1.870829)),
        ("b", 4, 0.0, 0.0),
    ]
    assert evaluation.errors_by_model(df.limit(0), ["a"]).collect() == [
        ("a", 0, None, None)
    ]


def test_latest_revision_supersedes_earlier_ones_even_if_invalid(spark):
    earlier = datetime(2023, 12, 30)
    later = datetime(2023, 12, 31)
    log = create_small_dataframe(
        spark,
        [
            (9, "b", 1, hour(0), earlier, 99.0),
            (1, "b", 1, hour(0), later, 50.0),
            (2, "b", 1, hour(0), later, 6.0),
            (3, "a", 1, hour(0), later, 4.0 - 1e-10),
            (4, "withdrawn", 1, hour(0), earlier, 5.0),
            (5, "withdrawn", 1, hour(0), later, float("nan")),
            (6, "unobserved", 1, hour(1), later, 0.0),
        ],
        "forecast_id bigint, model string, pickup_zone bigint, pickup_hour timestamp_ntz, "
        "issued_at timestamp_ntz, expected_trips double",
    )
    panel = make_panel(spark, {1: [5]})
    assert sorted(to_pandas(forecast_log.scored_forecasts(log, panel)).forecast_id) == [
        2,
        3,
    ]
    ranked = to_pandas(forecast_log.leaderboard(log, panel), "rank")
    assert ranked.model.tolist() == ["b", "a", "lag_1"]
    best = forecast_log.best_model_per_zone(log, panel).first()
    assert (best.model, best.n_models) == ("a", 2)
