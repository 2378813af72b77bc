"""Streaming model scoring and forecast error monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from demandlab.operators import forecast_log
from demandlab.operators.joins import upsert
from demandlab.operators.panel import KEYS, select_demand
from demandlab.plans.training import load_model
from demandlab.sources import schemas
from demandlab.sources.journal import StagedChange
from demandlab.sources.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from demandlab.sources.tables import DailyTable, Table, panel_table
from demandlab.streaming.runner import bind_table_to_state, start_merge_stream

DAILY_ERRORS_SCHEMA = build_schema(
    model=STRING, pickup_date=DATE, n_scored=BIGINT, mae=DOUBLE, rmse=DOUBLE
)


def start_model_scoring(
    features_df: DataFrame,
    model_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming feature rows with a saved model and upsert the predictions into a table.

    The table is keyed by zone and hour. A redelivered row, such as one from a rewritten partition,
    replaces the previous prediction. Within a batch, the most recently modified file is used.
    """
    spark = features_df.sparkSession
    model = load_model(spark, model_path)
    scores = DailyTable(spark, output_path, schemas.PREDICTIONS)
    bind_table_to_state(scores, state_path)

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        latest = F.max(struct("written", "demand_count", "prediction")).alias("newest")
        scored_df = (
            model.transform(batch_df)
            .groupBy(*KEYS)
            .agg(latest)
            .select(*KEYS, "newest.*")
        )
        scored_df = change.stage("scored", scored_df.drop("written"))
        change.stage("scores", upsert(scores.same_day_rows(scored_df), scored_df, KEYS))

    stream_df = features_df.withColumn(
        "written", col("_metadata.file_modification_time")
    )
    return start_merge_stream(
        stream_df, merge_batch, {"scores": scores.replace_days}, state_path, every
    )


def start_forecast_errors(
    log_df: DataFrame,
    panel_path: str,
    output_path: str,
    state_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates each model's daily error metrics as forecasts arrive.

    The latest revision of every forecast is retained, even if invalid. Metrics for the dates in a
    batch are recomputed from these revisions, so superseded forecasts do not affect the result.
    """
    spark = log_df.sparkSession
    panel = panel_table(spark, panel_path).checked()
    revisions = DailyTable(spark, f"{state_path}/revisions", schemas.FORECAST_LOG)
    errors = Table(spark, output_path, DAILY_ERRORS_SCHEMA)

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        days = revisions.days_of(batch_df)
        combined_df = batch_df.unionByName(revisions.rows_on(days))
        latest_df = change.stage(
            "revisions", forecast_log.latest_forecasts(combined_df)
        )
        scored_df = forecast_log.join_actuals(
            latest_df, select_demand(panel.rows_on(days))
        )
        unchanged_df = errors.rows_so_far().filter(~col("pickup_date").isin(days))
        change.stage(
            "errors", unchanged_df.unionByName(forecast_log.daily_errors(scored_df))
        )

    publishers = {"revisions": revisions.replace_days, "errors": errors.write}
    return start_merge_stream(log_df, merge_batch, publishers, state_path, every)
