"""Queries for training, scoring and comparing count regressions and tree ensembles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demandlab import defaults
from demandlab.functions.clock import TimeLike
from demandlab.operators import count_models, evaluation, trees, validation
from demandlab.operators.exploration import busiest_zone_rows
from demandlab.operators.panel import KEYS
from demandlab.operators.splits import TrainTestSplit, split_at
from demandlab.operators.trees import Ensemble, Forest
from demandlab.plans import analysis, study, training
from demandlab.queries import inputs
from demandlab.runtime import make_scratch_path
from demandlab.sources import schemas
from demandlab.sources.tables import overwrite_table


def _load_holdout_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return split_at(inputs.load_features(spark, data_dir), defaults.HOLDOUT_CUTOFF)


def train_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both count regressions on the materialized feature table and return holdout metrics."""
    return training.train_count_models(
        spark, inputs.materialize_features(spark, data_dir)
    )


def poisson_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression and return its coefficients and deviance."""
    train_df = _load_holdout_split(spark, data_dir).train
    return count_models.fit_count_model(train_df, count_models.POISSON).coefficients(
        spark
    )


def negative_binomial_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a negative binomial regression and return its coefficients and deviance."""
    train_df = _load_holdout_split(spark, data_dir).train
    return count_models.fit_count_model(
        train_df, count_models.NEGATIVE_BINOMIAL
    ).coefficients(spark)


def count_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients, significance tests and dispersion for both count regressions."""
    train_df = _load_holdout_split(spark, data_dir).train
    summaries = [
        count_models.summarise_fit(model, train_df).select(
            lit(name).alias("model"), "*"
        )
        for name, model in count_models.fit_count_models(train_df).items()
    ]
    return reduce(DataFrame.union, summaries)


def count_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout zone-hour with both count regressions."""
    train_df, test_df = _load_holdout_split(spark, data_dir)
    models = count_models.fit_count_models(train_df)
    return evaluation.with_predictions(test_df, models).select(
        *KEYS, "demand_count", *models
    )


def poisson_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Poisson model at four successive cutoffs to check its accuracy over time."""
    return validation.backtest_count_model(inputs.load_features(spark, data_dir))


def _predict_with_trees(
    spark: SparkSession, data_dir: str, ensemble: Ensemble
) -> DataFrame:
    train_df, test_df = _load_holdout_split(spark, data_dir)
    return (
        trees.fit_tree_model(train_df, ensemble)
        .transform(test_df)
        .select(*schemas.PREDICTIONS.names)
    )


def random_forest_predictions(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.RANDOM_FOREST
) -> DataFrame:
    """Score each holdout zone-hour with a random forest."""
    return _predict_with_trees(spark, data_dir, ensemble)


def boosting_subsampled_predictions(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.BOOSTING_SUBSAMPLED
) -> DataFrame:
    """Score each holdout zone-hour with boosted trees using row and feature subsampling."""
    return _predict_with_trees(spark, data_dir, ensemble)


def boosting_full_predictions(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.BOOSTING_FULL
) -> DataFrame:
    """Score each holdout zone-hour with boosted trees trained without subsampling."""
    return _predict_with_trees(spark, data_dir, ensemble)


def feature_importance(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.RANDOM_FOREST
) -> DataFrame:
    """Rank features by importance in the fitted ensemble (a random forest by default)."""
    return trees.fit_tree_model(
        _load_holdout_split(spark, data_dir).train, ensemble
    ).importances(spark)


def busiest_zone_actual_vs_predicted(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.BOOSTING_SUBSAMPLED
) -> DataFrame:
    """Return actual and predicted demand for the busiest zone's first 100 holdout hours."""
    df = inputs.load_features(spark, data_dir)
    model = trees.fit_tree_model(split_at(df, defaults.HOLDOUT_CUTOFF).train, ensemble)
    test_df = evaluation.first_hours(
        split_at(busiest_zone_rows(df), defaults.HOLDOUT_CUTOFF).test
    )
    return model.transform(test_df).select(
        *KEYS, "position", "demand_count", "prediction"
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.RANDOM_FOREST
) -> DataFrame:
    """Score all feature rows with a saved and reloaded model, and compare with the original."""
    features_df = inputs.load_features(spark, data_dir)
    scratch_dir = make_scratch_path(spark, "scoring")
    model = trees.fit_tree_model(
        split_at(features_df, defaults.HOLDOUT_CUTOFF).train, ensemble
    )
    model.save(spark, f"{scratch_dir}/model")
    scored_df = training.score_rows(
        model.transform(features_df, "original"), f"{scratch_dir}/model"
    )
    matches = (F.abs(col("prediction") - col("original")) <= 1e-9).alias(
        "matches_original"
    )
    predictions_df = scored_df.select(
        *KEYS, "demand_count", "split", "prediction", matches
    )
    return overwrite_table(predictions_df, f"{scratch_dir}/predictions")


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    target: TimeLike = defaults.TARGET_HOUR,
    ensemble: Ensemble = trees.RANDOM_FOREST,
) -> DataFrame:
    """Predict each zone's demand for the target hour without that hour's fares or distances."""
    return analysis.predict_hour(inputs.load_panel(spark, data_dir), target, ensemble)


def replay_live_forecasts(
    spark: SparkSession, data_dir: str, ensemble: Ensemble = trees.RANDOM_FOREST
) -> DataFrame:
    """Replay the holdout week and return hourly point-in-time forecasts with their actuals."""
    trips_path, feed_path = (
        inputs.table_path(data_dir, name) for name in ("trips", "trip_feed")
    )
    output_path = make_scratch_path(spark, "replay")
    return analysis.replay_forecasts(
        spark, trips_path, feed_path, output_path, ensemble=ensemble
    )


def tune_forest_depth(
    spark: SparkSession, data_dir: str, forest: Forest = trees.RANDOM_FOREST
) -> DataFrame:
    """Compare three random forest depths on a validation window just before the holdout."""
    return validation.tune_forest_depth(
        inputs.load_features(spark, data_dir), forest=forest
    )


def train_tree_models(
    spark: SparkSession,
    data_dir: str,
    ensembles: Mapping[str, Ensemble] = trees.ENSEMBLES,
) -> DataFrame:
    """Train the tree ensembles on materialized features, save them and return holdout metrics."""
    features_path = inputs.materialize_features(spark, data_dir)
    models_path = make_scratch_path(spark, "models")
    return training.train_tree_models(
        spark, features_path, models_path, ensembles=ensembles
    )


def training_run(
    spark: SparkSession,
    data_dir: str,
    ensembles: Mapping[str, Ensemble] = trees.ENSEMBLES,
) -> DataFrame:
    """Materialize the panel and features, train all five models and return holdout metrics."""
    trips_path = inputs.table_path(data_dir, "trips")
    output_path = make_scratch_path(spark, "training")
    return training.training_run(spark, trips_path, output_path, ensembles=ensembles)


def full_demand_study(
    spark: SparkSession,
    data_dir: str,
    ensembles: Mapping[str, Ensemble] = study.STUDY_ENSEMBLES,
) -> DataFrame:
    """Run the full study and return the leaderboard of its seven models."""
    trips_path = inputs.table_path(data_dir, "trips")
    output_path = make_scratch_path(spark, "study")
    return study.run_study(spark, trips_path, output_path, ensembles=ensembles)
