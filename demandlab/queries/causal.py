"""Reports on how events affect demand, using difference-in-differences and synthetic control."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import (
    did,
    did_diagnostics,
    did_studies,
    study_members,
    synthetic_control,
)
from demandlab.operators.features import rows_after_warm_up
from demandlab.operators.panel import select_demand
from demandlab.plans import analysis
from demandlab.queries.inputs import (
    TRIPS_CTES_SQL,
    load_panel,
    materialize_panel,
    table_path,
)
from demandlab.runtime import checkpoint_dataframe, make_scratch_path
from demandlab.sources.raw import read_studies, read_study_zones


def _read_study_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_studies(spark, table_path(data_dir, "studies")),
        read_study_zones(spark, table_path(data_dir, "study_zones")),
    )


def _load_study_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_members.build_study_members(*_read_study_tables(spark, data_dir))


def _load_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(select_demand(load_panel(spark, data_dir)))


DID_DESIGN_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, avg_trip_distance, avg_fare, avg_total_amount,
    (pickup_zone IN (132, 138))::INT AS treated, (pickup_hour >= '2024-01-15')::INT AS post,
    treated * post AS treated_post, hour, day_of_week
FROM history"""


def did_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with treatment and post-event indicators."""
    return did.did_design(load_panel(spark, data_dir))


def intervention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the DiD regression coefficients for the stored panel, with robust standard errors."""
    return analysis.intervention_report(spark, materialize_panel(spark, data_dir))


def _fit_on_busiest_zones(
    spark: SparkSession, data_dir: str
) -> tuple[did.Regression, list[int]]:
    panel = checkpoint_dataframe(
        rows_after_warm_up(select_demand(load_panel(spark, data_dir)))
    )
    treated_zones = did.busiest_zones(panel)
    return did.fit_did(did.did_design(panel, treated_zones)), treated_zones


def did_top_zones_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the DiD effect with the three busiest zones past warm-up as the treated group."""
    regression, treated_zones = _fit_on_busiest_zones(spark, data_dir)
    return regression.headline(spark, treated_zones)


def did_top_zones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report DiD coefficients with the three busiest zones past warm-up as the treated group."""
    regression, _ = _fit_on_busiest_zones(spark, data_dir)
    return regression.report(spark)


def did_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness-of-fit and residual diagnostics for the DiD regression."""
    return did_diagnostics.fit_diagnostics(did_design(spark, data_dir))


def did_overall_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the DiD regression's robust joint F-test, log-likelihood, AIC and BIC."""
    return did.fit_did(did_design(spark, data_dir)).overall_test(spark)


DAILY_TRENDS_SQL = f"""
WITH design AS ({DID_DESIGN_SQL})
SELECT pickup_hour::DATE AS pickup_date, (pickup_date - DATE '2024-01-15')::INT AS days_from_event,
    avg(demand_count) FILTER (treated = 1) AS treated_mean,
    avg(demand_count) FILTER (treated = 0) AS control_mean,
    treated_mean - control_mean AS gap,
    gap - (
        SELECT avg(demand_count) FILTER (treated = 1) - avg(demand_count) FILTER (treated = 0)
        FROM design WHERE post = 0) AS excess_gap
FROM design GROUP BY pickup_date"""


def did_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily treated and control demand to check the parallel trends assumption."""
    return did_diagnostics.daily_trends(load_panel(spark, data_dir))


def did_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference-in-differences effect of every recorded study."""
    return did_studies.effects_by_study(
        _load_demand_counts(spark, data_dir), *_read_study_tables(spark, data_dir)
    )


def did_placebo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate placebo effects, using each pre-event day as the intervention date."""
    return did_studies.placebo_dates(load_panel(spark, data_dir))


CONTROL_MATRIX_SQL = f"""{TRIPS_CTES_SQL}, pools AS (
    SELECT study_id, list(DISTINCT zone_id ORDER BY zone_id) AS control_zones
    FROM study_zones WHERE NOT is_treated GROUP BY study_id
), fits AS (
    SELECT DISTINCT study_id, zone_id AS treated_zone, intervention_date, control_zones
    FROM study_zones JOIN pools USING (study_id) JOIN studies USING (study_id)
    WHERE is_treated AND intervention_date IS NOT NULL AND NOT list_contains(control_zones, zone_id)
), hours AS (
    SELECT study_id, treated_zone, pickup_hour, intervention_date, control_zones,
        map(list(pickup_zone ORDER BY pickup_zone), list(demand_count ORDER BY pickup_zone)) AS seen
    FROM (SELECT *, unnest(list_append(control_zones, treated_zone)) AS pickup_zone FROM fits)
    JOIN panel USING (pickup_zone)
    GROUP BY ALL
)
SELECT study_id, treated_zone, pickup_hour, (pickup_hour >= intervention_date)::INT AS post,
    coalesce(seen[treated_zone], 0) AS demand_count, control_zones,
    [coalesce(seen[control], 0) FOR control IN control_zones] AS control_demand
FROM hours"""


def control_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treated zone's hourly demand, aligned with that of its control zones."""
    return study_members.build_control_matrix(
        load_panel(spark, data_dir), _load_study_members(spark, data_dir)
    )


def synthetic_control_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the control weights that best match each treated zone's pre-event demand."""
    panel = load_panel(spark, data_dir)
    members = _load_study_members(spark, data_dir)
    return synthetic_control.fit_control_weights(panel, members).drop("converged")


def synthetic_control_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treated zone's post-event demand with its synthetic control.

    The effects and weights are also written to a scratch directory.
    """
    panel = _load_demand_counts(spark, data_dir)
    members = _load_study_members(spark, data_dir)
    return analysis.store_synthetic_controls(
        panel, members, make_scratch_path(spark, "synthetic")
    )


def synthetic_control_placebos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each control zone as if it were treated, to estimate the null distribution of effects."""
    panel = load_panel(spark, data_dir)
    members = _load_study_members(spark, data_dir)
    return synthetic_control.run_placebo_tests(panel, members).drop("converged")


def synthetic_control_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each treated zone's mean effect, with a p-value from its study's placebo tests."""
    panel = _load_demand_counts(spark, data_dir)
    members = _load_study_members(spark, data_dir)
    weights = checkpoint_dataframe(
        synthetic_control.fit_control_weights(panel, members)
    )
    effects = synthetic_control.estimate_effects(panel, members, weights)
    placebos = synthetic_control.run_placebo_tests(panel, members)
    return synthetic_control.compute_significance(weights, effects, placebos)
