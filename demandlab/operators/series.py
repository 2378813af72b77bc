"""Per-zone time series operations: ordering, warm-up removal and gap filling."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from demandlab.functions.clock import add_hours, epoch_hours
from demandlab.operators.panel import KEYS, select_demand, pickup_date
from demandlab.runtime import get_partition_count

HOURS_PER_CHUNK = 2048


def zone_time_window() -> WindowSpec:
    """Return the per-zone window ordered by hour. Expressions using it share a shuffle and sort."""
    return Window.partitionBy("pickup_zone").orderBy("pickup_hour")


def series_position() -> Column:
    """Return the 1-based row number within each zone's series."""
    return row_number().over(zone_time_window()).cast("bigint")


def drop_warm_up(df: DataFrame, warm_up: int) -> DataFrame:
    """Drop each zone's first ``warm_up`` rows. Zones with no further rows are removed entirely."""
    numbered = df.withColumn("_position", series_position())
    return numbered.filter(col("_position") > warm_up).drop("_position")


def get_zone_series(panel: DataFrame, zone: int) -> DataFrame:
    """Return one zone's observed hours with their demand and position."""
    zone_df = panel.filter(col("pickup_zone") == zone)
    return zone_df.select(
        "pickup_hour", "demand_count", series_position().alias("position")
    )


def to_forecast_frame(series: DataFrame) -> DataFrame:
    """Rename hour and demand to ``ds`` and ``y`` for forecasting tools, dropping nulls in either."""
    non_null = series.dropna(subset=["pickup_hour", "demand_count"])
    return non_null.withColumnsRenamed({"pickup_hour": "ds", "demand_count": "y"})


def collect_daily_counts(panel: DataFrame) -> DataFrame:
    """Return one row per zone and observed day with 24 hourly ``counts``; missing hours are 0.

    This layout greatly reduces the row count in joins that fan out entire series.
    """
    df = panel.withColumn("hour", F.hour("pickup_hour"))
    count_exprs = [f"sum(if(hour = {hour}, demand_count, 0))" for hour in range(24)]
    hourly_counts = array(*map(expr, count_exprs)).alias("counts")
    return (
        df.repartition("pickup_zone")
        .groupBy("pickup_zone", pickup_date())
        .agg(hourly_counts)
    )


def with_gap_length(panel: DataFrame) -> DataFrame:
    """Return demand counts with ``gap``, the number of missing hours before the zone's next row."""
    hour = epoch_hours(col("pickup_hour"))
    gap = coalesce(lead(hour).over(zone_time_window()) - hour - 1, lit(0))
    return select_demand(panel).withColumn("gap", gap)


def explode_hour_offsets(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per hourly ``offset`` from ``start`` to ``end``, inclusive.

    ``pickup_hour`` is shifted by the offset, and rows with a nonzero offset have a demand of 0.
    """
    offset = col("offset")
    return df.withColumn("offset", explode(sequence(start, end))).withColumns(
        {
            "pickup_hour": add_hours(col("pickup_hour"), offset),
            "demand_count": when(offset == 0, col("demand_count")).otherwise(0),
        }
    )


def expand_gaps(df: DataFrame) -> DataFrame:
    """Insert ``gap`` zero-demand hours after each row, each with a positive ``offset``.

    A single bad timestamp from a clock reset can create a gap of many years. To avoid skew, gaps are
    split into bounded chunks and repartitioned before being exploded into rows.
    """
    start = col("_run_start")
    chunk_starts = sequence(lit(0), col("gap"), lit(HOURS_PER_CHUNK))
    chunks = df.withColumn("_run_start", explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_partition_count(df.sparkSession), *KEYS, start
    )
    end = least(start + (HOURS_PER_CHUNK - 1), col("gap"))
    return explode_hour_offsets(repartitioned, start, end).drop("_run_start", "gap")


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Zero-fill missing hours between each zone's first and last row, flagged by ``is_filled``."""
    filled = expand_gaps(with_gap_length(panel))
    return filled.select(*KEYS, "demand_count", (col("offset") > 0).alias("is_filled"))
