"""Backtesting and hyperparameter tuning on time windows other than the holdout."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from demandlab import defaults
from demandlab.errors import EmptyDatasetError
from demandlab.functions.clock import TimeLike, to_datetime, timestamp_ntz_literal
from demandlab.functions.numeric import error_metrics, root_mean_square
from demandlab.operators import ranking
from demandlab.operators.count_models import POISSON, fit_count_model
from demandlab.operators.evaluation import error_of, errors_by_model, with_predictions
from demandlab.operators.splits import split_at
from demandlab.operators.trees import RANDOM_FOREST, Forest, fit_tree_models
from demandlab.runtime import concurrently


def backtest_count_model(
    features: DataFrame,
    cutoffs: Sequence[TimeLike] = defaults.BACKTEST_CUTOFFS,
    test_hours: int = defaults.VALIDATION_HOURS,
    dispersion: float = POISSON,
) -> DataFrame:
    """Refit at each cutoff and report test errors, with the RMSE of a naive ``lag_1`` baseline.

    A cutoff with no training or test rows still produces a row, with null metrics.
    """

    def evaluate_cutoff(cutoff: TimeLike) -> DataFrame:
        train, test = split_at(features, cutoff, test_hours)
        try:
            model = fit_count_model(train, dispersion)
            n_train, scored = model.n_train, model.transform(test)
        except EmptyDatasetError:
            n_train, scored = 0, test.withColumn("prediction", lit(None).cast("double"))
        return scored.agg(
            timestamp_ntz_literal(cutoff).cast("date").alias("cutoff"),
            lit(n_train).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            *error_metrics(error_of("prediction")),
            root_mean_square(error_of("lag_1")).alias("naive_rmse"),
        )

    return reduce(
        DataFrame.unionByName,
        concurrently(features.sparkSession, evaluate_cutoff, cutoffs),
    )


def tune_forest_depth(
    features: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    cutoff: TimeLike = defaults.HOLDOUT_CUTOFF,
    validation_hours: int = defaults.VALIDATION_HOURS,
    forest: Forest = RANDOM_FOREST,
) -> DataFrame:
    """Compare depths on a validation window that ends at the cutoff, to avoid holdout leakage.

    ``is_best`` marks the lowest RMSE; ties go to the smaller depth.
    """
    validation_start = to_datetime(cutoff) - timedelta(hours=validation_hours)
    train, validation = split_at(features, validation_start, validation_hours)
    candidates = {str(depth): replace(forest, max_depth=depth) for depth in depths}
    forests = fit_tree_models(train, candidates)
    metrics = errors_by_model(
        with_predictions(validation, forests), list(forests)
    ).select(
        col("model").cast("int").alias("max_depth"),
        lit(train.count()).cast("bigint").alias("n_train"),
        col("n_test").alias("n_validation"),
        "mae",
        "rmse",
    )
    ranked = ranking.top_n(metrics, ["rmse", "max_depth"], len(forests))
    return ranked.select(*metrics.columns, (col("rank") == 1).alias("is_best"))
