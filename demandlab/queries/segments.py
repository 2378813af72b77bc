"""Queries for zone profiling and clustering."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import segmentation
from demandlab.operators.features import rows_after_warm_up
from demandlab.plans import analysis
from demandlab.queries.inputs import TRIPS_CTES_SQL, load_panel, materialize_panel
from demandlab.runtime import make_scratch_path

ZONE_PROFILE_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, avg(demand_count) AS avg_demand, avg(avg_fare) AS avg_fare,
    avg(avg_trip_distance) AS avg_distance, avg((hour IN (7, 8, 9, 17, 18, 19))::INT) AS peak_share,
    avg(is_weekend) AS weekend_share
FROM history GROUP BY pickup_zone"""


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's average demand, fare and distance, and its peak and weekend shares."""
    return segmentation.zone_profile(load_panel(spark, data_dir))


COMPACT_ZONE_PROFILE_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, avg(demand_count) AS avg_demand, avg(avg_fare) AS avg_fare,
    avg(avg_trip_distance) AS avg_trip_distance, avg(is_weekend) AS weekend_demand
FROM established GROUP BY pickup_zone"""


def zone_profile_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-feature profile for each zone after dropping warm-up rows."""
    return segmentation.compact_zone_profile(
        rows_after_warm_up(load_panel(spark, data_dir))
    )


SCALED_ZONE_PROFILE_SQL = f"""
FROM (
    SELECT pickup_zone, coalesce(
        (COLUMNS('avg|share') - avg(COLUMNS('avg|share')) OVER ())
            / nullif(stddev_pop(COLUMNS('avg|share')) OVER (), 0), 0)
    FROM ({ZONE_PROFILE_SQL})
) AS scaled(pickup_zone, z_demand, z_fare, z_distance, z_peak, z_weekend)"""


def zone_profile_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five zone features on a common scale, as z-scores."""
    return segmentation.scaled_zone_profile(load_panel(spark, data_dir))


def segment_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, cluster and hotspot rank of each zone in the materialized panel."""
    return analysis.segment_zones(spark, materialize_panel(spark, data_dir))


def assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pre-holdout cluster and its later assignment by the saved model."""
    panel_path = materialize_panel(spark, data_dir)
    scratch_dir = make_scratch_path(spark, "clusters")
    analysis.fit_zone_clusters(spark, panel_path, f"{scratch_dir}/model")
    return analysis.assign_zone_clusters(
        spark, panel_path, f"{scratch_dir}/model", f"{scratch_dir}/assigned"
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group compact zone profiles into four clusters and summarize each in the original units."""
    clustered_df = segmentation.cluster_zones(zone_profile_compact(spark, data_dir))
    return segmentation.cluster_summary(clustered_df)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster counts from k=2 to k=8 to evaluate the default of k=4."""
    return segmentation.sweep_cluster_counts(zone_profile(spark, data_dir))
