"""Evaluation of externally generated forecasts against observed demand.

Model names are matched exactly, including case, whitespace and accents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, stack, struct

from demandlab.functions.numeric import error_metrics, is_number
from demandlab.operators import ranking
from demandlab.operators.evaluation import error_of, rank_by_rmse
from demandlab.operators.panel import KEYS, select_demand, pickup_date
from demandlab.operators.series import zone_time_window

FORECAST_KEYS = ["model", *KEYS]
# Errors within this absolute tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest revision per model, zone and hour, breaking ties by the highest ID.

    Partial aggregation deduplicates frequently revised forecasts before the shuffle.
    """
    latest = F.max(struct("issued_at", "forecast_id", "expected_trips")).alias("latest")
    # Structs use sort-based aggregation, which is fastest with the highest-cardinality key first.
    return log.groupBy(*KEYS, "model").agg(latest).select(*FORECAST_KEYS, "latest.*")


def join_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner-join forecasts that have a valid numeric value to actuals and add ``error``."""
    valid_forecasts = forecasts.filter(is_number(col("expected_trips"))).drop(
        "issued_at"
    )
    return valid_forecasts.join(actuals, KEYS).withColumn(
        "error", error_of("expected_trips")
    )


def scored_forecasts(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Score each forecast's latest revision, with no fallback to an older one if it is invalid."""
    scored = join_actuals(latest_forecasts(log), select_demand(panel))
    return scored.select(
        *FORECAST_KEYS, "forecast_id", "expected_trips", "demand_count", "error"
    )


def errors_by_group(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_scored``, ``mae`` and ``rmse`` per group."""
    metrics = error_metrics(col("error"))
    return scored.groupBy(*group_cols).agg(count("*").alias("n_scored"), *metrics)


def daily_errors(scored: DataFrame) -> DataFrame:
    """Compute error metrics per model and pickup date."""
    return errors_by_group(scored, "model", pickup_date())


def leaderboard(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Rank the logged models and a naive baseline by RMSE.

    The baseline predicts the zone's previous count (0 if none) once for each scored zone-hour.
    """
    previous_demand = lag("demand_count", 1, 0).over(zone_time_window())
    actuals = select_demand(panel).withColumn("lag_1", previous_demand)
    scored = join_actuals(latest_forecasts(log), actuals)
    stacked_errors = stack(
        lit(2),
        *(lit("log"), col("model"), col("error")),
        *(lit("baseline"), lit("lag_1"), error_of("lag_1").cast("double")),
    )
    errors = scored.select(
        *KEYS, stacked_errors.alias("source", "model", "error")
    ).distinct()
    return rank_by_rmse(errors_by_group(errors, "source", "model"), "source", "model")


def best_model_per_zone(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the model with the lowest RMSE in each zone, breaking ties by ascending name."""
    window = Window.partitionBy("pickup_zone")
    candidates = (
        errors_by_group(scored_forecasts(log, panel), "pickup_zone", "model")
        .withColumns(
            {"lowest": F.min("rmse").over(window), "n_models": count("*").over(window)}
        )
        .filter(col("rmse") <= col("lowest") + TIE_TOLERANCE)
    )
    return ranking.top_n_per_group(candidates, "pickup_zone", ["model"], 1).drop(
        "lowest", "rank"
    )
