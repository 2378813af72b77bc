"""Queries for per-zone time-series forecasts, naive baselines and logged external forecasts."""

from pyspark.sql import DataFrame, SparkSession

from demandlab import defaults
from demandlab.functions.clock import TimeLike
from demandlab.operators import evaluation, forecast_log, forecasting
from demandlab.operators.exploration import busiest_zone_rows
from demandlab.operators.features import rows_after_warm_up, feature_rows
from demandlab.operators.forecasting import ARIMA, SEASONAL, forecast_holdout
from demandlab.operators.panel import select_demand
from demandlab.operators.series import fill_gaps
from demandlab.operators.splits import split_at
from demandlab.plans import analysis
from demandlab.queries.inputs import (
    TRIPS_CTES_SQL,
    load_panel,
    materialize_panel,
    table_path,
)
from demandlab.runtime import checkpoint_dataframe, make_scratch_path
from demandlab.sources.raw import read_forecast_log


def forecast_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARIMA and seasonal holdout metrics for each zone in the materialized panel."""
    return analysis.forecast_zones(spark, materialize_panel(spark, data_dir))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 20% of each zone's observed series with a per-zone ARIMA model."""
    return forecast_holdout(load_panel(spark, data_dir), ARIMA).drop("n_train")


def arima_gap_filled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's holdout with ARIMA after dropping warm-up rows and zero-filling gaps."""
    gap_filled_df = fill_gaps(rows_after_warm_up(load_panel(spark, data_dir)))
    return forecast_holdout(gap_filled_df, ARIMA).drop("n_train")


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's seasonal holdout forecast with its trend, daily and weekly components."""
    return forecast_holdout(load_panel(spark, data_dir), SEASONAL).drop("n_train")


def seasonal_outlook(
    spark: SparkSession, data_dir: str, target: TimeLike = defaults.TARGET_HOUR
) -> DataFrame:
    """Return each zone's 24-hour seasonal forecast, starting at the target hour."""
    return forecasting.seasonal_outlook(load_panel(spark, data_dir), target)


def arima_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 24-step ARIMA forecast from the end of each zone's history."""
    panel_path = materialize_panel(spark, data_dir)
    output_path = make_scratch_path(spark, "outlook")
    return analysis.store_arima_outlook(spark, panel_path, output_path)


def busiest_zone_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models' holdout forecasts with actuals for the busiest zone after warm-up."""
    demand_df = rows_after_warm_up(select_demand(load_panel(spark, data_dir)))
    return forecasting.compare_forecasters(
        checkpoint_dataframe(busiest_zone_rows(demand_df))
    )


BASELINE_METRICS_SQL = f"""{TRIPS_CTES_SQL}, errors AS (
    SELECT COLUMNS('^(lag_(1|24|168)|rolling_mean_.*)$') - demand_count
    FROM features WHERE pickup_hour >= '2024-01-25'
)
SELECT 'mae' AS metric, avg(abs(COLUMNS(*))) FROM errors
UNION ALL SELECT 'rmse', sqrt(avg(pow(COLUMNS(*), 2))) FROM errors"""


def baseline_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout MAE and RMSE for the five naive baselines used to benchmark trained models."""
    test_df = split_at(
        feature_rows(load_panel(spark, data_dir)), defaults.HOLDOUT_CUTOFF
    ).test
    return evaluation.metric_matrix(test_df)


def _load_log_and_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_forecast_log(spark, table_path(data_dir, "forecast_log")), load_panel(
        spark, data_dir
    )


SCORED_CTES_SQL = f"""{TRIPS_CTES_SQL}, latest AS (
    FROM forecast_log
    QUALIFY row_number() OVER (
        PARTITION BY model, pickup_zone, pickup_hour ORDER BY issued_at DESC, forecast_id DESC) = 1
), scored AS (
    SELECT model, pickup_zone, pickup_hour, forecast_id, expected_trips, demand_count,
        expected_trips - demand_count AS error
    FROM latest JOIN panel USING (pickup_zone, pickup_hour)
    WHERE NOT isnan(expected_trips)
)"""
SCORED_FORECASTS_SQL = f"{SCORED_CTES_SQL} FROM scored"
ERROR_COLUMNS_SQL = (
    "count(*) AS n_scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
)


def forecasts_beside_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest revision of each logged forecast to actual demand."""
    return forecast_log.scored_forecasts(*_load_log_and_panel(spark, data_dir))


FORECAST_LEADERBOARD_SQL = f"""{SCORED_CTES_SQL}, entries AS (
    SELECT 'log' AS source, model, error FROM scored
    UNION ALL
    SELECT 'baseline', 'lag_1', coalesce(lag_1, 0) - demand_count
    FROM history SEMI JOIN scored USING (pickup_zone, pickup_hour)
)
SELECT source, model, {ERROR_COLUMNS_SQL},
    row_number() OVER (ORDER BY rmse, source, model)::INT AS rank
FROM entries GROUP BY source, model"""


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models and a naive baseline by RMSE."""
    return forecast_log.leaderboard(*_load_log_and_panel(spark, data_dir))


BEST_MODEL_PER_ZONE_SQL = f"""{SCORED_CTES_SQL}, contenders AS (
    SELECT pickup_zone, model, {ERROR_COLUMNS_SQL},
        count(*) OVER (PARTITION BY pickup_zone) AS n_models
    FROM scored GROUP BY pickup_zone, model
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY pickup_zone) + 1e-9
)
FROM contenders QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY model) = 1"""


def best_model_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged model with the lowest RMSE in each zone."""
    return forecast_log.best_model_per_zone(*_load_log_and_panel(spark, data_dir))
