"""Test synthetic controls against a brute-force search over all donor subsets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandlab.errors import InputError
from demandlab.operators import study_members, synthetic_control
from demandlab.plans import analysis
from demandlab.queries import causal
from demandlab.queries.preparation import PANEL_SQL
from demandlab.runtime import create_small_dataframe
from tests import odd_data
from tests.brute_force import solve_simplex_weights
from tests.support import assert_same_rows, hour, make_panel, rmse, run_sql, to_pandas


def test_recovers_known_weights_and_treatment_effect(spark, tmp_path):
    leading_zeros = [0] * 20
    panel_df = make_panel(
        spark,
        {
            1: leading_zeros + [8, 16, 24, 32, 40, 48, 0, 4],
            2: leading_zeros + [20, 12, 28, 8, 16, 24],
            3: leading_zeros + [50, 70, 0, 90, 60, 80],
            9: leading_zeros + [17, 13, 27, 14, 27, 35],
        },
    )
    members_df = study_members.build_single_study_members(
        spark, 9, [1, 2, 3], date(2024, 1, 2)
    )
    effects_df = analysis.store_synthetic_controls(panel_df, members_df, str(tmp_path))
    effects_pdf = to_pandas(effects_df, "pickup_hour")
    weights_pdf = to_pandas(spark.read.parquet(f"{tmp_path}/weights"), "control_zone")
    assert weights_pdf.weight.tolist() == pytest.approx([0.25, 0.75, 0])
    assert weights_pdf.converged.all()
    assert effects_pdf.pickup_hour.dt.hour.tolist() == [0, 1, 3]
    assert effects_pdf.synthetic_demand.tolist() == pytest.approx([22, 30, 1])
    assert effects_pdf.effect.tolist() == pytest.approx([5, 5, -1])


def test_large_study_excludes_zero_weight_pairs_from_join_but_preserves_hours(spark):
    treated, controls = range(30), range(100, 160)
    # Only zone 159 has trips in the last hour, and it has zero weight in every fit.
    panel_df = make_panel(
        spark, dict.fromkeys([*treated, *controls], [2] * 9) | {159: [2] * 10}
    )
    member_rows = [
        (1, zone, zone in treated, hour(0)) for zone in (*treated, *controls)
    ]
    schema = "study_id long, pickup_zone long, is_treated boolean, event timestamp_ntz"
    members_df = create_small_dataframe(spark, member_rows, schema)
    weight_rows = [(1, t, c, float(c == 100 + t)) for t in treated for c in controls]
    schema = "study_id long, treated_zone long, control_zone long, weight double"
    weights_df = create_small_dataframe(spark, weight_rows, schema)

    effects_pdf = to_pandas(
        synthetic_control.estimate_effects(panel_df, members_df, weights_df)
    )
    assert len(effects_pdf) == 30 * 10 and (effects_pdf.effect == 0).all()
    assert set(effects_pdf[effects_pdf.pickup_hour == hour(9)].synthetic_demand) == {0}
    assert synthetic_control._build_effect_terms(
        panel_df, members_df, weights_df
    ).count() <= 3 * len(effects_pdf)


@pytest.fixture(params=[2, 7], ids=["days in pieces", "a few days at once"])
def short_runs(spark, request):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, request.param)
    yield
    spark.conf.set(config_key, original_value)


def test_fit_with_small_arrow_batches_matches_unbatched_fit(spark, short_runs):
    n_hours, event_idx = 40 * 24, 30 * 24 + 5
    counts = np.random.default_rng(0).poisson([1, 0.5, 2, 0.2, 0], (n_hours, 5))
    # Control 2's trips start late, control 3's start after the event, and control 4 has none.
    counts[:200, 2] = counts[: event_idx + 50, 3] = 0
    panel_df = make_panel(spark, dict(enumerate(counts.T.tolist())))
    members_df = study_members.build_single_study_members(
        spark, 0, [1, 2, 3, 4], hour(event_idx)
    )

    def fit_reference(target, donors):
        pre, post = (
            period[period.any(axis=1)]
            for period in np.split(1.0 * counts[:, [target, *donors]], [event_idx])
        )
        weights = solve_simplex_weights(pre[:, 1:], pre[:, 0])
        return (
            weights,
            pre[:, 0] - pre[:, 1:] @ weights,
            post[:, 0] - post[:, 1:] @ weights,
        )

    weights, gaps, _ = fit_reference(0, [1, 2, 3, 4])
    actual_pdf = to_pandas(
        synthetic_control.fit_control_weights(panel_df, members_df), "control_zone"
    )
    assert actual_pdf.weight.tolist() == pytest.approx(weights, abs=1e-9)
    assert (actual_pdf.n_pre[0], actual_pdf.pre_rmse[0]) == pytest.approx(
        (len(gaps), rmse(gaps))
    )

    placebos = synthetic_control.run_placebo_tests(panel_df, members_df).collect()
    assert sorted(row.placebo_zone for row in placebos) == [1, 2, 3, 4]
    for row in placebos:
        _, pre_gaps, post_gaps = fit_reference(
            row.placebo_zone, sorted({1, 2, 3, 4} - {row.placebo_zone})
        )
        expected = rmse(pre_gaps), rmse(post_gaps), post_gaps.mean()
        assert (row.pre_rmse, row.post_rmse, row.mean_effect) == pytest.approx(
            expected, abs=1e-9
        )


@pytest.mark.parametrize("controls", [[], [9, 1]])
def test_single_study_rejects_empty_controls_or_treated_zone_as_control(
    spark, controls
):
    with pytest.raises(InputError):
        study_members.build_single_study_members(spark, 9, controls, "2024-01-02")


@pytest.fixture(scope="module")
def fit(odd_dir):
    """Return a function that computes a zone's weights and pre/post-event rows by brute force."""
    panel_pdf = run_sql(odd_dir, PANEL_SQL)
    wide_pdf = panel_pdf.pivot(
        index="pickup_hour", columns="pickup_zone", values="demand_count"
    )

    def fit_reference(target, donors, event):
        demand_pdf = (
            wide_pdf.reindex(columns=[target, *donors]).dropna(how="all").fillna(0)
        )
        is_pre = demand_pdf.index < pd.Timestamp(event)
        if not is_pre.any():
            return None
        weights = solve_simplex_weights(
            demand_pdf[donors][is_pre].to_numpy(), demand_pdf[target][is_pre].to_numpy()
        )
        fitted_pdf = pd.DataFrame(
            {
                "observed": demand_pdf[target].astype(int),
                "blend": demand_pdf[donors] @ weights,
            }
        )
        fitted_pdf["gap"] = fitted_pdf.observed - fitted_pdf.blend
        return weights, fitted_pdf[is_pre], fitted_pdf[~is_pre]

    return fit_reference


def iter_event_studies():
    for study_id, (event, treated, controls) in odd_data.STUDIES.items():
        if event and controls:
            yield study_id, event, set(treated) - set(controls), sorted(set(controls))


@pytest.fixture(params=[5000, 1], ids=["one batch per study", "several"])
def batch_size(request, monkeypatch):
    monkeypatch.setattr(synthetic_control, "WEIGHTS_PER_BATCH", request.param)


def test_weights_match_brute_force(spark, odd_dir, fit, batch_size):
    expected = [
        (study_id, zone, control, weight, len(result[1]), rmse(result[1].gap))
        for study_id, event, treated, controls in iter_event_studies()
        for zone in treated
        if (result := fit(zone, controls, event))
        for control, weight in zip(controls, result[0], strict=True)
    ]
    actual_df = causal.synthetic_control_weights(spark, odd_dir)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns), 1e-7)


def test_effects_match_brute_force(spark, odd_dir, fit):
    expected = [
        (study_id, zone, *row)
        for study_id, event, treated, controls in iter_event_studies()
        for zone in treated
        if (result := fit(zone, controls, event))
        for row in result[2].itertuples()
    ]
    actual_df = causal.synthetic_control_effects(spark, odd_dir)
    expected = pd.DataFrame(expected, columns=actual_df.columns).astype(
        {"pickup_hour": "M8[us]"}
    )
    assert_same_rows(actual_df, expected, 1e-7)


def test_placebos_match_brute_force(spark, odd_dir, fit, batch_size):
    expected = [
        (study_id, zone, rmse(result[1].gap), rmse(result[2].gap), result[2].gap.mean())
        for study_id, event, _, controls in iter_event_studies()
        for zone in controls
        if len(controls) > 1
        and (result := fit(zone, [donor for donor in controls if donor != zone], event))
        and len(result[2])
    ]
    actual_df = causal.synthetic_control_placebos(spark, odd_dir)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns), 1e-7)


def test_p_values_count_placebos_with_equal_or_higher_rmse_ratio(spark, odd_dir, fit):
    def compute_test_statistic(zone, donors, event):
        _, pre, post = fit(zone, [donor for donor in donors if donor != zone], event)
        return np.arctan2(round(rmse(post.gap), 9), round(rmse(pre.gap), 9))

    actual_rows = causal.synthetic_control_significance(spark, odd_dir).collect()
    assert {row.study_id for row in actual_rows} == {1, 2, 3, 9, 10, 12}
    for row in actual_rows:
        event, _, controls = odd_data.STUDIES[row.study_id]
        placebos = sorted(set(controls)) if row.study_id not in (9, 12) else []
        treated_stat = compute_test_statistic(row.treated_zone, set(controls), event)
        n_extreme = sum(
            compute_test_statistic(zone, placebos, event) >= treated_stat - 1e-9
            for zone in placebos
        )
        assert row.n_placebos == len(placebos)
        assert row.p_value == (1 + n_extreme) / (1 + len(placebos))


def test_large_donor_pool_weights_satisfy_kkt_conditions(spark, data_dir):
    pre_event_pdf = run_sql(data_dir, causal.CONTROL_MATRIX_SQL).query("post == 0")
    pre_groups = pre_event_pdf.groupby(["study_id", "treated_zone"])
    weights_pdf = to_pandas(
        causal.synthetic_control_weights(spark, data_dir), "control_zone"
    )
    assert (
        weights_pdf.groupby(["study_id", "treated_zone"]).ngroups == pre_groups.ngroups
    )
    for key, group in weights_pdf.groupby(["study_id", "treated_zone"]):
        donors = np.stack(pre_groups.get_group(key).control_demand)
        weights = group.weight.to_numpy()
        gradient = donors.T @ (
            donors @ weights - pre_groups.get_group(key).demand_count.to_numpy()
        )
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert gradient[weights > 1e-9] == pytest.approx(gradient.min(), abs=1e-6)
