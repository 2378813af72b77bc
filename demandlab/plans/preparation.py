"""Jobs that build the panel and feature tables from raw trip files. Reruns overwrite the output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import cleaning
from demandlab.operators.features import feature_rows
from demandlab.operators.panel import build_demand_panel
from demandlab.sources.guards import separate_paths
from demandlab.sources.raw import read_trips
from demandlab.sources.tables import feature_table, panel_table, overwrite_table

logger = logging.getLogger(__name__)


@separate_paths
def prepare_panel(spark: SparkSession, trips_path: str, panel_path: str) -> DataFrame:
    """Aggregate raw trips and write the demand panel."""
    logger.info("Aggregating %s into %s", trips_path, panel_path)
    return panel_table(spark, panel_path).replace(
        build_demand_panel(read_trips(spark, trips_path))
    )


@separate_paths
def build_features(
    spark: SparkSession, panel_path: str, features_path: str
) -> DataFrame:
    """Derive features from the stored panel and write the feature table."""
    logger.info("Deriving features from %s into %s", panel_path, features_path)
    panel = panel_table(spark, panel_path).read()
    return feature_table(spark, features_path).replace(feature_rows(panel))


def prepare_stages(spark: SparkSession, trips_path: str, output_path: str) -> str:
    """Write the panel and feature tables under ``output_path``; return the feature table's path."""
    panel_path = f"{output_path}/panel"
    features_path = f"{output_path}/features"
    prepare_panel(spark, trips_path, panel_path)
    build_features(spark, panel_path, features_path)
    return features_path


@separate_paths
def audit_trips(
    spark: SparkSession, trips_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine trips that fail the cleaning rules and report the rejection count per rule.

    The trips are scanned only once, since the total row count comes from the Parquet footers.
    """
    trips = read_trips(spark, trips_path)
    quarantined = overwrite_table(cleaning.rejected_trips(trips), quarantine_path)
    return cleaning.summarise_outcomes(quarantined, trips.count())


@separate_paths
def coerce_trips(
    spark: SparkSession, trips_path: str, quarantine_path: str
) -> DataFrame:
    """Clean loosely typed trips and quarantine those with an unparseable pickup time."""
    trips = read_trips(spark, trips_path)
    overwrite_table(cleaning.unparseable_time_rows(trips), quarantine_path)
    return cleaning.clean_trips(trips)
