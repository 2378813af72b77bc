"""Exploratory queries for demand by time and pickup zone."""

from pyspark.sql import DataFrame, SparkSession

from demandlab import defaults
from demandlab.operators import exploration, series
from demandlab.operators.features import rows_after_warm_up
from demandlab.operators.panel import select_demand, to_unit_demand
from demandlab.operators.splits import with_fraction_split
from demandlab.queries.inputs import (
    TRIPS_CTES_SQL,
    ZONE_WINDOW_SQL,
    load_panel,
    load_trips,
)

HOURLY_DEMAND_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_hour, sum(demand_count)::BIGINT AS demand_count FROM panel GROUP BY ALL"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand per hour across all zones."""
    return exploration.hourly_demand(to_unit_demand(load_trips(spark, data_dir)))


HOUR_OF_DAY_PROFILE_SQL = f"""{TRIPS_CTES_SQL}
SELECT hour, count(*) AS n_zone_hours, avg(demand_count) AS avg_demand FROM history GROUP BY ALL"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average zone demand for each hour of the day."""
    return exploration.hour_of_day_profile(load_panel(spark, data_dir))


ZONE_TOTALS_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, count(*) AS total_demand,
    row_number() OVER (ORDER BY count(*) DESC, pickup_zone) AS rank
FROM clean GROUP BY pickup_zone"""


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zones by total demand."""
    return exploration.zone_totals(to_unit_demand(load_trips(spark, data_dir)))


TOP_ZONES_SQL = f"""
SELECT pickup_zone, pickup_zone::VARCHAR AS zone_label, total_demand, rank::INT AS rank
FROM ({ZONE_TOTALS_SQL}) WHERE rank <= 20"""


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by pickup count, with labels for reporting."""
    return exploration.top_zones(to_unit_demand(load_trips(spark, data_dir)))


HOTSPOTS_WITH_HOURS_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, count(*) AS n_hours, sum(demand_count) / count(*) AS avg_hourly_demand,
    row_number() OVER (ORDER BY avg_hourly_demand DESC, pickup_zone)::INT AS rank
FROM panel GROUP BY pickup_zone QUALIFY rank <= 20"""
HOTSPOTS_SQL = f"SELECT * EXCLUDE (n_hours) FROM ({HOTSPOTS_WITH_HOURS_SQL})"


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by average hourly demand."""
    return exploration.hotspots(load_panel(spark, data_dir))


ESTABLISHED_HOTSPOTS_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, sum(demand_count) / count(*) AS avg_hourly_demand,
    row_number() OVER (ORDER BY avg_hourly_demand DESC, pickup_zone)::INT AS rank
FROM established GROUP BY pickup_zone QUALIFY rank <= 20"""


def established_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots after dropping warm-up rows, to exclude zones that were only briefly active."""
    return exploration.hotspots(rows_after_warm_up(load_panel(spark, data_dir)))


HOTSPOTS_BY_HOUR_SQL = f"""{TRIPS_CTES_SQL}
SELECT hour, pickup_zone, count(*) AS n_days, sum(demand_count) / count(*) AS avg_hourly_demand,
    row_number() OVER (PARTITION BY hour ORDER BY avg_hourly_demand DESC, pickup_zone)::INT AS rank
FROM history GROUP BY hour, pickup_zone QUALIFY rank <= 20"""


def hotspots_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by average demand for each hour of the day."""
    return exploration.hotspots_by_hour_of_day(load_panel(spark, data_dir))


COMPARED_RANKINGS_SQL = f"""{TRIPS_CTES_SQL}, whole AS (
    SELECT pickup_zone,
        row_number() OVER (ORDER BY sum(demand_count) DESC, pickup_zone) AS total_rank,
        row_number() OVER (ORDER BY sum(demand_count) / count(*) DESC, pickup_zone) AS mean_rank
    FROM panel GROUP BY pickup_zone
), trimmed AS (
    SELECT pickup_zone,
        row_number() OVER (ORDER BY sum(demand_count) DESC, pickup_zone) AS trimmed_total_rank,
        row_number() OVER (ORDER BY sum(demand_count) / count(*) DESC, pickup_zone)
            AS trimmed_mean_rank
    FROM established GROUP BY pickup_zone
)
SELECT pickup_zone, CASE WHEN COLUMNS('rank') <= 20 THEN COLUMNS('rank')::INT END
FROM whole LEFT JOIN trimmed USING (pickup_zone)
WHERE least(total_rank, mean_rank, trimmed_total_rank, trimmed_mean_rank) <= 20"""


def zone_rankings_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 20 zones by total and mean demand, with and without warm-up rows."""
    return exploration.compare_rankings(load_panel(spark, data_dir))


ZONE_WEEK_PROFILE_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, day_of_week, hour, count(*) AS n_hours, avg(demand_count) AS avg_demand,
    sum(demand_count) / sum(sum(demand_count)) OVER (PARTITION BY pickup_zone) AS demand_share
FROM history GROUP BY pickup_zone, day_of_week, hour"""


def zone_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's average demand by day of week and hour of day."""
    return exploration.zone_week_profile(load_panel(spark, data_dir))


ZONE_SERIES_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_hour, demand_count, position FROM history WHERE pickup_zone = 132"""


def zone_series(
    spark: SparkSession, data_dir: str, zone: int = defaults.FOCUS_ZONE
) -> DataFrame:
    """Return one zone's hourly demand series with chronological row numbers."""
    return series.get_zone_series(load_panel(spark, data_dir), zone)


BUSIEST_ZONE_FRAME_SQL = f"""{TRIPS_CTES_SQL}
SELECT pickup_zone, pickup_hour AS ds, demand_count AS y,
    if(row_number() OVER zone <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS split
FROM established
WHERE pickup_zone = (
    SELECT pickup_zone FROM established
    GROUP BY pickup_zone ORDER BY sum(demand_count) DESC, pickup_zone LIMIT 1)
{ZONE_WINDOW_SQL}"""


def busiest_zone_forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest zone after warm-up as a ``ds``/``y`` series with a train/test split."""
    demand_df = rows_after_warm_up(select_demand(load_panel(spark, data_dir)))
    busiest_zone_df = exploration.busiest_zone_rows(demand_df)
    return series.to_forecast_frame(with_fraction_split(busiest_zone_df)).drop(
        "position"
    )
