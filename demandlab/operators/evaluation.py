"""Holdout error metrics and model comparison tables."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, format_string, inline, lit, struct

from demandlab.functions.numeric import error_metrics, mean_absolute, root_mean_square
from demandlab.operators import ranking

# Features that also serve as naive baseline forecasts for evaluating trained models.
NAIVE_FORECASTS = ("lag_1", "lag_24", "lag_168", "rolling_mean_24", "rolling_mean_168")


class DemandModel(Protocol):
    """A fitted model of ``demand_count``."""

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add each row's prediction as the column ``output_col``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list, overwriting any existing model."""


def error_of(prediction_col: str) -> Column:
    """Return predicted minus observed demand."""
    return col(prediction_col) - col("demand_count")


def with_predictions(df: DataFrame, models: Mapping[str, DemandModel]) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        df = model.transform(df, name)
    return df


def holdout_metrics(prediction_col: str) -> list[Column]:
    """Return the ``n_test``, ``mae`` and ``rmse`` aggregates for a prediction column."""
    return [count("*").alias("n_test"), *error_metrics(error_of(prediction_col))]


def errors_by_model(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Compute one row of metrics per prediction column in a single pass, even for empty input."""
    scores = [
        struct(lit(name).alias("model"), *holdout_metrics(name))
        for name in prediction_cols
    ]
    return df.agg(array(*scores).alias("scores")).select(inline("scores"))


def metric_matrix(
    df: DataFrame, prediction_cols: Sequence[str] = NAIVE_FORECASTS
) -> DataFrame:
    """Compute MAE and RMSE, with one row per metric and one column per prediction."""
    metric_rows = []
    for metric, metric_fn in (("mae", mean_absolute), ("rmse", root_mean_square)):
        errors = [metric_fn(error_of(name)).alias(name) for name in prediction_cols]
        metric_rows.append(struct(lit(metric).alias("metric"), *errors))
    return df.agg(array(*metric_rows).alias("lines")).select(inline("lines"))


def rank_by_rmse(errors: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``rank``, starting at 1 for the lowest ``rmse``.

    Values are compared to 12 significant digits to ignore floating-point noise from summation order.
    """
    rmse = format_string("%.11e", "rmse").try_cast("double")
    ranked = ranking.add_global_row_number(errors, [rmse, *tie_breakers])
    return ranked.withColumn("rank", col("rank").cast("int"))


def first_hours(series: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` earliest rows of one zone's series, with their ``position``."""
    return ranking.top_n(series, ["pickup_hour"], n, "position")
