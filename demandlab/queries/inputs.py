"""Input table loaders and SQL fragments shared by the report queries."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators.features import feature_rows
from demandlab.operators.panel import build_demand_panel
from demandlab.plans.preparation import prepare_panel, prepare_stages
from demandlab.runtime import checkpoint_dataframe, make_scratch_path
from demandlab.sources.raw import read_trips


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table."""
    return read_trips(spark, table_path(data_dir, "trips"))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily build the demand panel from raw trips."""
    return build_demand_panel(load_trips(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from raw trips, checkpointed to avoid recomputation on each model pass."""
    return checkpoint_dataframe(feature_rows(load_panel(spark, data_dir)))


def materialize_panel(spark: SparkSession, data_dir: str) -> str:
    """Write the panel to the shared directory and return its path."""
    path = make_scratch_path(spark, "panel")
    prepare_panel(spark, table_path(data_dir, "trips"), path)
    return path


def materialize_features(spark: SparkSession, data_dir: str) -> str:
    """Write the panel and features to the shared directory and return the feature table path."""
    return prepare_stages(
        spark, table_path(data_dir, "trips"), make_scratch_path(spark, "stages")
    )


VALID_MEASURES_SQL = """
    trip_distance >= 0 AND NOT isnan(trip_distance)
    AND fare_amount >= 0 AND NOT isnan(fare_amount)
    AND total_amount >= 0 AND NOT isnan(total_amount)"""

HISTORY_COLUMNS_SQL = """
    lag(demand_count, 1) OVER zone AS lag_1,
    lag(demand_count, 2) OVER zone AS lag_2,
    lag(demand_count, 24) OVER zone AS lag_24,
    lag(demand_count, 168) OVER zone AS lag_168,
    CASE WHEN row_number() OVER zone > 24 THEN avg(demand_count)
        OVER (zone ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_mean_24,
    CASE WHEN row_number() OVER zone > 168 THEN avg(demand_count)
        OVER (zone ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS rolling_mean_168,
    CASE WHEN row_number() OVER zone > 24 THEN stddev_samp(demand_count)
        OVER (zone ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_std_24"""

ZONE_WINDOW_SQL = "WINDOW zone AS (PARTITION BY pickup_zone ORDER BY pickup_hour)"

# CTEs that derive clean trips, the panel and features from a table named `source`.
PIPELINE_CTES_SQL = f"""
clean AS (
    SELECT *, pulocationid AS pickup_zone, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
    FROM source
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND {VALID_MEASURES_SQL}
), panel AS (
    SELECT pickup_zone, pickup_hour, count(*) AS demand_count,
        avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
        avg(total_amount) AS avg_total_amount
    FROM clean GROUP BY ALL
), history AS (
    SELECT *, hour(pickup_hour)::INT AS hour, day(pickup_hour)::INT AS day,
        (isodow(pickup_hour) - 1)::INT AS day_of_week, month(pickup_hour)::INT AS month,
        weekofyear(pickup_hour)::INT AS weekofyear, (isodow(pickup_hour) > 5)::INT AS is_weekend,
        {HISTORY_COLUMNS_SQL},
        row_number() OVER zone AS position
    FROM panel {ZONE_WINDOW_SQL}
), features AS (
    SELECT * EXCLUDE (position) FROM history WHERE position > 168
), established AS (
    SELECT * EXCLUDE (position) FROM history WHERE position > 192
)"""

TRIPS_CTES_SQL = f"WITH source AS (FROM trips), {PIPELINE_CTES_SQL}"
