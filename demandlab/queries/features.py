"""Queries for feature engineering, gap filling and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandlab import defaults
from demandlab.functions.clock import TimeLike, is_peak
from demandlab.operators import features, series, splits
from demandlab.operators.features import History
from demandlab.operators.panel import KEYS, select_demand
from demandlab.operators.trees import ADVANCE_FEATURES, TREE_FEATURES
from demandlab.queries.inputs import (
    TRIPS_CTES_SQL,
    HISTORY_COLUMNS_SQL,
    ZONE_WINDOW_SQL,
    load_panel,
)

CALENDAR_FEATURES_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, hour, day, day_of_week, month, weekofyear,
    is_weekend, (hour IN (7, 8, 9, 17, 18, 19))::INT AS is_peak
FROM history"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with calendar features and weekend and peak-hour flags."""
    calendar_df = features.with_calendar(select_demand(load_panel(spark, data_dir)))
    return calendar_df.withColumn("is_peak", is_peak(col("pickup_hour")))


LAG_FEATURES_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, lag_1, lag_2, lag_24, lag_168 FROM history"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with per-zone demand lags of 1, 2, 24 and 168 observations."""
    lags_only = History(means=(), deviations=())
    return features.with_history(select_demand(load_panel(spark, data_dir)), lags_only)


ROLLING_FEATURES_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, rolling_mean_24, rolling_mean_168, rolling_std_24
FROM history"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with the rolling means and standard deviation of each zone's demand."""
    return features.with_history(
        select_demand(load_panel(spark, data_dir)), History(lags=())
    )


STUDY_FEATURES_SQL = f"""{TRIPS_CTES_SQL}
SELECT * EXCLUDE (avg_total_amount, day, weekofyear, lag_2, lag_168) FROM established"""


def feature_table_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory study's features, dropping 24 and then 168 warm-up rows per zone."""
    return features.study_feature_rows(load_panel(spark, data_dir))


MODEL_INPUTS_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, if(pickup_hour < '2024-01-25', 'train', 'test') AS split,
    demand_count, hour, day_of_week, month, is_weekend, lag_1, lag_24, lag_168,
    rolling_mean_24, rolling_mean_168, rolling_std_24, avg_trip_distance, avg_fare
FROM features"""


def model_inputs(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = defaults.HOLDOUT_CUTOFF
) -> DataFrame:
    """Return the label and the 13 model features with a train/test split column."""
    df = splits.with_cutoff_split(
        features.feature_rows(load_panel(spark, data_dir)), cutoff
    )
    return df.select(*dict.fromkeys([*KEYS, "split", "demand_count", *TREE_FEATURES]))


FILLED_SERIES_SQL = f"""{TRIPS_CTES_SQL}, clock AS (
    SELECT pickup_zone,
        unnest(generate_series(min(pickup_hour), max(pickup_hour), INTERVAL 1 HOUR)) AS pickup_hour
    FROM panel GROUP BY pickup_zone
)
SELECT pickup_zone, pickup_hour, coalesce(panel.demand_count, 0) AS demand_count,
    panel.demand_count IS NULL AS is_filled
FROM clock LEFT JOIN panel USING (pickup_zone, pickup_hour)"""


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hours in each zone's series with zero demand."""
    return series.fill_gaps(load_panel(spark, data_dir))


SERIES_HOLDOUT_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour, demand_count, position,
    if(position <= floor(0.8 * count(*) OVER (PARTITION BY pickup_zone)), 'train', 'test') AS split
FROM history"""


def series_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's series chronologically into 80% training and 20% test rows."""
    return splits.with_fraction_split(select_demand(load_panel(spark, data_dir)))


CLOCK_TIME_FEATURES_SQL = f"""
SELECT pickup_zone, pickup_hour, demand_count, {HISTORY_COLUMNS_SQL}
FROM ({FILLED_SERIES_SQL}) {ZONE_WINDOW_SQL}
QUALIFY row_number() OVER zone > 168"""


def clock_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features on gap-filled series, so a lag of 24 means 24 hours."""
    return features.gap_filled_features(load_panel(spark, data_dir))


NEXT_HOUR_FEATURES_SQL = f"""{TRIPS_CTES_SQL}, extended AS (
    SELECT pickup_zone, pickup_hour, demand_count FROM panel
    WHERE pickup_hour < '2024-01-31 18:00:00'
    UNION ALL SELECT DISTINCT pickup_zone, TIMESTAMP '2024-01-31 18:00:00', NULL FROM panel
), known AS (
    SELECT pickup_zone, pickup_hour, 18 AS hour, 2 AS day_of_week, 1 AS month, 0 AS is_weekend,
        {HISTORY_COLUMNS_SQL}
    FROM extended {ZONE_WINDOW_SQL}
    QUALIFY demand_count IS NULL AND row_number() OVER zone > 168
)
SELECT * EXCLUDE (lag_2) FROM known"""


def next_hour_features(
    spark: SparkSession, data_dir: str, target: TimeLike = defaults.TARGET_HOUR
) -> DataFrame:
    """Build each zone's features for the target hour using only data from before that hour."""
    features_df = features.features_for_hour(load_panel(spark, data_dir), target)
    return features_df.select(*dict.fromkeys([*KEYS, *ADVANCE_FEATURES]))
