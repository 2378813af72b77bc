"""Analysis jobs on the stored panel: zone segmentation, forecasting and causal inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from demandlab import defaults
from demandlab.errors import EmptyDatasetError
from demandlab.functions.clock import TimeLike
from demandlab.operators import (
    did,
    features,
    forecasting,
    ranking,
    replay,
    segmentation,
    trees,
)
from demandlab.operators.did_studies import effects_by_study
from demandlab.operators.panel import KEYS, select_demand
from demandlab.operators.splits import is_before
from demandlab.operators.study_members import (
    build_single_study_members,
    build_study_members,
)
from demandlab.operators.synthetic_control import fit_control_weights, estimate_effects
from demandlab.runtime import checkpoint_dataframe
from demandlab.sources.guards import separate_paths
from demandlab.sources.raw import read_feed, read_studies, read_study_zones, read_trips
from demandlab.sources.tables import panel_table, overwrite_table


def segment_zones(
    spark: SparkSession,
    panel_path: str,
    clusters: int = defaults.CLUSTERS,
    hotspots: int = defaults.TOP_ZONES,
) -> DataFrame:
    """Profile and cluster all zones, and rank the hotspots by average demand."""
    profiles = segmentation.zone_profile(panel_table(spark, panel_path).read())
    clustered = segmentation.cluster_zones(profiles, clusters)
    top_zones = ranking.top_n(clustered, [desc("avg_demand"), "pickup_zone"], hotspots)
    ranks = top_zones.select("pickup_zone", col("rank").alias("hotspot_rank"))
    return clustered.join(broadcast(ranks), "pickup_zone", "left")


@separate_paths
def fit_zone_clusters(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    cutoff: TimeLike = defaults.HOLDOUT_CUTOFF,
    clusters: int = defaults.CLUSTERS,
) -> DataFrame:
    """Cluster zones on data before the cutoff, and save the ``centres`` and ``zones`` tables."""
    train = panel_table(spark, panel_path).read().filter(is_before(cutoff))
    profiles = checkpoint_dataframe(segmentation.zone_profile(train))
    if profiles.isEmpty():
        raise EmptyDatasetError(
            f"The training set is empty: no zone has trips before {cutoff}"
        )
    model = segmentation.fit_clusters(profiles, clusters)
    zones = overwrite_table(model.transform(profiles), f"{model_path}/zones")
    model.centred_on(zones).save(spark, f"{model_path}/centres")
    return zones


@separate_paths
def assign_zone_clusters(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    output_path: str,
    cutoff: TimeLike = defaults.HOLDOUT_CUTOFF,
) -> DataFrame:
    """Assign existing and new zones to the saved clusters, using data at or after the cutoff."""
    model = segmentation.Clustering.load(spark, f"{model_path}/centres")
    fitted = spark.read.parquet(f"{model_path}/zones")
    fitted = fitted.select("pickup_zone", col("cluster").alias("fitted_cluster"))
    holdout = panel_table(spark, panel_path).read().filter(~is_before(cutoff))
    assigned = segmentation.zone_profile(holdout).select(
        "pickup_zone",
        model.nearest().alias("assigned_cluster"),
        model.distance().alias("centre_distance"),
    )
    return overwrite_table(fitted.join(assigned, "pickup_zone", "full"), output_path)


@separate_paths
def store_arima_outlook(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    end: TimeLike = defaults.HISTORY_END,
    steps: int = defaults.FORECAST_STEPS,
) -> DataFrame:
    """Compute and write an out-of-sample ARIMA forecast for every zone."""
    panel = panel_table(spark, panel_path).read()
    return overwrite_table(forecasting.arima_outlook(panel, end, steps), output_path)


@separate_paths
def replay_forecasts(
    spark: SparkSession,
    trips_path: str,
    feed_path: str,
    output_path: str,
    cutoff: TimeLike = defaults.HOLDOUT_CUTOFF,
    hours: int = defaults.REPLAY_HOURS,
    ensemble: trees.Ensemble = trees.RANDOM_FOREST,
) -> DataFrame:
    """Write a forecast for each hour after the cutoff, using only trips received by that hour."""
    trips = read_trips(spark, trips_path)
    feed = read_feed(spark, feed_path)
    return overwrite_table(
        replay.replay_forecasts(trips, feed, cutoff, hours, ensemble), output_path
    )


def forecast_zones(
    spark: SparkSession, panel_path: str, train_share: float = defaults.TRAIN_FRACTION
) -> DataFrame:
    """Fit both time-series forecasters to every zone and report their holdout errors."""
    return forecasting.forecast_errors(
        panel_table(spark, panel_path).read(), train_share
    )


def predict_hour(
    panel: DataFrame, target: TimeLike, ensemble: trees.Ensemble = trees.RANDOM_FOREST
) -> DataFrame:
    """Predict the target hour's demand from prior data, for each zone past its warm-up period."""
    history = checkpoint_dataframe(select_demand(panel).filter(is_before(target)))
    train = checkpoint_dataframe(features.feature_rows(history))
    model = trees.fit_tree_model(train, ensemble, trees.ADVANCE_FEATURES)
    return model.transform(features.features_for_hour(history, target)).select(
        *KEYS, "prediction"
    )


def forecast_hour(
    spark: SparkSession,
    panel_path: str,
    target: TimeLike,
    bins: int = trees.RANDOM_FOREST.bins,
) -> DataFrame:
    """Train a random forest on prior data and predict each zone's demand for the target hour."""
    return predict_hour(
        panel_table(spark, panel_path).read(), target, trees.Forest(bins=bins)
    )


def intervention_report(
    spark: SparkSession,
    panel_path: str,
    treated_zones: Sequence[int] = defaults.TREATED_ZONES,
    event: TimeLike = defaults.EVENT_DATE,
) -> DataFrame:
    """Estimate an event's effect by difference-in-differences and report every coefficient."""
    design = did.did_design(panel_table(spark, panel_path).read(), treated_zones, event)
    return did.fit_did(design).report(spark)


def study_effects(
    spark: SparkSession, panel_path: str, studies_path: str, study_zones_path: str
) -> DataFrame:
    """Estimate the difference-in-differences effect of every recorded study."""
    return effects_by_study(
        panel_table(spark, panel_path).read(),
        read_studies(spark, studies_path),
        read_study_zones(spark, study_zones_path),
    )


def store_synthetic_controls(
    panel: DataFrame, members: DataFrame, output_path: str
) -> DataFrame:
    """Write the ``weights`` and ``effects`` tables under ``output_path`` and return the effects."""
    weights = overwrite_table(
        fit_control_weights(panel, members), f"{output_path}/weights"
    )
    return overwrite_table(
        estimate_effects(panel, members, weights), f"{output_path}/effects"
    )


@separate_paths
def synthetic_controls(
    spark: SparkSession,
    panel_path: str,
    studies_path: str,
    study_zones_path: str,
    output_path: str,
) -> DataFrame:
    """Fit synthetic controls for each study's treated zones and write the weights and effects."""
    studies = read_studies(spark, studies_path)
    study_zones = read_study_zones(spark, study_zones_path)
    panel = panel_table(spark, panel_path).read()
    return store_synthetic_controls(
        panel, build_study_members(studies, study_zones), output_path
    )


@separate_paths
def synthetic_control(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    zone: int,
    control_zones: Sequence[int],
    event: TimeLike = defaults.EVENT_DATE,
) -> DataFrame:
    """Fit a synthetic control for one zone and write the weights and effects."""
    members = build_single_study_members(spark, zone, control_zones, event)
    panel = panel_table(spark, panel_path).read()
    study_panel = panel.filter(col("pickup_zone").isin(zone, *control_zones))
    return store_synthetic_controls(study_panel, members, output_path)
