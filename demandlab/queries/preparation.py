"""Queries that clean trips, then build and incrementally update the panel and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandlab import defaults
from demandlab.functions.clock import TimeLike, timestamp_ntz_literal
from demandlab.operators import cleaning
from demandlab.plans import backfill, deliveries, preparation
from demandlab.queries import inputs
from demandlab.queries.inputs import (
    TRIPS_CTES_SQL,
    PIPELINE_CTES_SQL,
    VALID_MEASURES_SQL,
    table_path,
)
from demandlab.runtime import make_scratch_path
from demandlab.sources.raw import read_feed
from demandlab.sources.tables import feature_table, panel_table

CLEAN_TRIPS_SQL = f"""{TRIPS_CTES_SQL}
SELECT tpep_pickup_datetime, pulocationid, trip_distance, fare_amount, total_amount,
    pickup_zone, pickup_hour
FROM clean"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with their pickup zone and hour."""
    return cleaning.clean_trips(inputs.load_trips(spark, data_dir))


REJECTION_AUDIT_SQL = """
WITH judged AS (
    SELECT CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'missing_time'
        WHEN pulocationid IS NULL THEN 'missing_zone'
        WHEN coalesce(trip_distance < 0 OR isnan(trip_distance), true) THEN 'bad_distance'
        WHEN coalesce(fare_amount < 0 OR isnan(fare_amount), true) THEN 'bad_fare'
        WHEN coalesce(total_amount < 0 OR isnan(total_amount), true) THEN 'bad_total'
        ELSE 'kept' END AS verdict
    FROM trips
)
SELECT outcome, count(verdict) AS n_trips,
    count(verdict) / nullif((SELECT count(*) FROM trips), 0) AS share
FROM unnest(['missing_time', 'missing_zone', 'bad_distance', 'bad_fare', 'bad_total', 'kept'])
    AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome"""


def trip_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each validation rule and quarantine the rejected rows."""
    quarantine_path = make_scratch_path(spark, "rejected-trips")
    return preparation.audit_trips(
        spark, table_path(data_dir, "trips"), quarantine_path
    )


COERCED_TRIPS_SQL = rf"""
WITH typed AS (
    SELECT try_cast(trim(tpep_pickup_datetime, ' ') AS TIMESTAMP) AS tpep_pickup_datetime,
        pulocationid, trip_distance, fare_amount, total_amount,
        try_cast(trunc(pulocationid) AS BIGINT) AS pickup_zone
    FROM loose_trips
    WHERE regexp_full_match(
        tpep_pickup_datetime,
        ' *\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})? *'
    )
)
SELECT *, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
FROM typed
WHERE year(tpep_pickup_datetime) > 0 AND pickup_zone IS NOT NULL AND {VALID_MEASURES_SQL}"""


def coerce_loose_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips from a loosely typed export, quarantining unparseable timestamps."""
    quarantine_path = make_scratch_path(spark, "unreadable-trips")
    return preparation.coerce_trips(
        spark, table_path(data_dir, "loose_trips"), quarantine_path
    )


PANEL_SQL = f"{TRIPS_CTES_SQL} FROM panel"


def prepare_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone-by-hour demand panel."""
    panel_path = make_scratch_path(spark, "panel")
    return preparation.prepare_panel(spark, table_path(data_dir, "trips"), panel_path)


FEATURE_TABLE_SQL = f"{TRIPS_CTES_SQL} FROM features"


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table built from the materialized panel."""
    panel_path = inputs.materialize_panel(spark, data_dir)
    return preparation.build_features(
        spark, panel_path, make_scratch_path(spark, "features")
    )


def _split_feed(
    spark: SparkSession, data_dir: str, cut: TimeLike
) -> tuple[DataFrame, DataFrame]:
    feed_df = read_feed(spark, table_path(data_dir, "trip_feed"))
    is_before_cutoff = col("sent_at") < timestamp_ntz_literal(cut)
    return feed_df.filter(is_before_cutoff), feed_df.filter(~is_before_cutoff)


TRIPS_AND_FEED_CTES_SQL = f"""
WITH source AS (FROM trips UNION ALL BY NAME SELECT DISTINCT * FROM trip_feed), {PIPELINE_CTES_SQL}"""
MERGED_PANEL_SQL = f"{TRIPS_AND_FEED_CTES_SQL} FROM panel"


def merge_feed_into_panel(
    spark: SparkSession,
    data_dir: str,
    second_delivery: TimeLike = defaults.SECOND_BATCH_START,
) -> DataFrame:
    """Merge the feed into the materialized panel in two batches and return the updated panel."""
    panel_path = inputs.materialize_panel(spark, data_dir)
    for batch_df in _split_feed(spark, data_dir, second_delivery):
        deliveries.merge_messages(batch_df, panel_path)
    return panel_table(spark, panel_path).rows_so_far()


REFRESHED_FEATURE_TABLE_SQL = f"{TRIPS_AND_FEED_CTES_SQL} FROM features"


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    second_delivery: TimeLike = defaults.SECOND_BATCH_START,
) -> DataFrame:
    """Build the feature table after the first feed batch, then refresh it with the second."""
    panel_path = inputs.materialize_panel(spark, data_dir)
    features_path = make_scratch_path(spark, "features")
    first_batch_df, second_batch_df = _split_feed(spark, data_dir, second_delivery)
    deliveries.merge_messages(first_batch_df, panel_path)
    preparation.build_features(spark, panel_path, features_path)
    deliveries.merge_messages(second_batch_df, panel_path, features_path)
    return feature_table(spark, features_path).rows_so_far()


PANEL_DAYS_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_hour::DATE AS pickup_date, count(*) AS panel_rows,
    count(DISTINCT pickup_zone) AS n_zones, sum(demand_count)::BIGINT AS demand_count
FROM panel GROUP BY ALL"""


def backfill_panel_by_day(
    spark: SparkSession,
    data_dir: str,
    pause_at: TimeLike = defaults.BACKFILL_SPLIT_DATE,
) -> DataFrame:
    """Backfill the panel up to ``pause_at``, resume in a second run and return a daily summary."""
    trips_path = table_path(data_dir, "trips")
    panel_path = make_scratch_path(spark, "panel")
    backfill.backfill_panel(spark, trips_path, panel_path, until=pause_at)
    return backfill.backfill_panel(spark, trips_path, panel_path)
