"""Path-based entry points for the streaming jobs.

If ``every`` is set to a trigger interval, such as "1 minute", a job keeps polling for new files.
Otherwise it processes all available files and returns the output table; the next run resumes from
the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from demandlab import defaults
from demandlab.functions.clock import TimeLike
from demandlab.operators.splits import is_before
from demandlab.sources import schemas
from demandlab.sources.guards import separate_paths
from demandlab.sources.raw import stream_files
from demandlab.sources.tables import Table, panel_table
from demandlab.streaming import forecasts, intake, trips


@separate_paths
def follow_panel(
    spark: SparkSession,
    trips_path: str,
    panel_path: str,
    state_path: str,
    every: str | None = None,
) -> DataFrame:
    """Update the demand panel as trip files arrive."""
    stream_df = stream_files(spark, trips_path, schemas.TRIPS)
    trips.start_demand_panel(
        stream_df, panel_path, state_path, every
    ).awaitTermination()
    return panel_table(spark, panel_path).rows_so_far()


@separate_paths
def follow_hotspots(
    spark: SparkSession,
    trips_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
    hotspots: int = defaults.TOP_ZONES,
) -> DataFrame:
    """Maintain a table of the top zones by mean hourly demand."""
    stream_df = stream_files(spark, trips_path, schemas.TRIPS)
    trips.start_hotspots(
        stream_df, output_path, state_path, every, hotspots
    ).awaitTermination()
    return Table(spark, output_path, trips.HOTSPOTS_SCHEMA).rows_so_far()


@separate_paths
def follow_zone_features(
    spark: SparkSession,
    trips_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
) -> DataFrame:
    """Update each zone's latest lag and rolling features as trip files arrive."""
    stream_df = stream_files(spark, trips_path, schemas.TRIPS)
    trips.start_zone_features(
        stream_df, output_path, state_path, every
    ).awaitTermination()
    return Table(spark, output_path, trips.ZONE_FEATURES_SCHEMA).rows_so_far()


@separate_paths
def follow_feed(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and count feed messages, routing late and invalid ones to side tables."""
    stream_df = stream_files(spark, feed_path, schemas.FEED)
    intake.start_feed_intake(
        stream_df, output_path, state_path, every
    ).awaitTermination()
    return intake.counts_table(spark, output_path).rows_so_far()


@separate_paths
def follow_forecast_errors(
    spark: SparkSession,
    log_path: str,
    panel_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
) -> DataFrame:
    """Update each model's daily error metrics as forecasts and their revisions arrive."""
    stream_df = stream_files(spark, log_path, schemas.FORECAST_LOG)
    query = forecasts.start_forecast_errors(
        stream_df, panel_path, output_path, state_path, every
    )
    query.awaitTermination()
    return Table(spark, output_path, forecasts.DAILY_ERRORS_SCHEMA).rows_so_far()


@separate_paths
def follow_scores(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
    cutoff: TimeLike = defaults.HOLDOUT_CUTOFF,
) -> DataFrame:
    """Score incoming feature rows at or after the cutoff with a saved model."""
    stream_df = stream_files(spark, features_path, schemas.FEATURES).filter(
        ~is_before(cutoff)
    )
    query = forecasts.start_model_scoring(
        stream_df, model_path, output_path, state_path, every
    )
    query.awaitTermination()
    return Table(spark, output_path, schemas.PREDICTIONS).rows_so_far()
