"""Streaming queries that run until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from demandlab import defaults
from demandlab.operators.count_models import fit_count_model
from demandlab.plans.training import stored_split
from demandlab.queries import inputs
from demandlab.queries.forecasts import ERROR_COLUMNS_SQL, SCORED_CTES_SQL
from demandlab.queries.inputs import TRIPS_CTES_SQL, PIPELINE_CTES_SQL, table_path
from demandlab.runtime import make_scratch_path
from demandlab.streaming import jobs


def _make_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    scratch_dir = make_scratch_path(spark, label)
    return f"{scratch_dir}/output", f"{scratch_dir}/state"


def stream_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip files into the panel table and return it."""
    output_path, state_path = _make_stream_paths(spark, "live-panel")
    return jobs.follow_panel(
        spark, table_path(data_dir, "trips"), output_path, state_path
    )


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return the top 20 zones by average hourly demand."""
    output_path, state_path = _make_stream_paths(spark, "live-hotspots")
    return jobs.follow_hotspots(
        spark, table_path(data_dir, "trips"), output_path, state_path
    )


LATEST_ZONE_FEATURES_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, COLUMNS('^(lag|rolling)_')
FROM history QUALIFY position = count(*) OVER (PARTITION BY pickup_zone)"""


def stream_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's latest lag and rolling features, accounting for late-arriving trips."""
    output_path, state_path = _make_stream_paths(spark, "live-features")
    return jobs.follow_zone_features(
        spark, table_path(data_dir, "trips"), output_path, state_path
    )


FEED_COUNTS_SQL = f"""
WITH source AS (SELECT DISTINCT * FROM trip_feed), {PIPELINE_CTES_SQL}
SELECT pickup_zone, pickup_hour,
    count(*) FILTER (sent_at <= pickup_hour + INTERVAL 3 HOUR) AS on_time_count,
    count(*) FILTER (sent_at > pickup_hour + INTERVAL 3 HOUR) AS late_count
FROM clean GROUP BY ALL"""


def stream_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and count on-time and late messages per zone and hour."""
    output_path, state_path = _make_stream_paths(spark, "live-intake")
    return jobs.follow_feed(
        spark, table_path(data_dir, "trip_feed"), output_path, state_path
    )


DAILY_FORECAST_ERRORS_SQL = f"""{SCORED_CTES_SQL}
SELECT model, pickup_hour::DATE AS pickup_date, {ERROR_COLUMNS_SQL} FROM scored GROUP BY ALL"""


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and revisions and return daily error metrics per model."""
    output_path, state_path = _make_stream_paths(spark, "live-errors")
    log_path = table_path(data_dir, "forecast_log")
    panel_path = inputs.materialize_panel(spark, data_dir)
    return jobs.follow_forecast_errors(
        spark, log_path, panel_path, output_path, state_path
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of holdout feature rows with a saved Poisson model."""
    features_path = inputs.materialize_features(spark, data_dir)
    train_df = stored_split(spark, features_path, defaults.HOLDOUT_CUTOFF).train
    model_path = make_scratch_path(spark, "model")
    fit_count_model(train_df).save(spark, model_path)
    output_path, state_path = _make_stream_paths(spark, "live-scores")
    return jobs.follow_scores(spark, features_path, model_path, output_path, state_path)
