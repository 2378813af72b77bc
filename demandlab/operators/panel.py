"""The demand panel: one row per pickup zone and hour with at least one trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lit, when

from demandlab.operators.cleaning import clean_trips

KEYS = ["pickup_zone", "pickup_hour"]

# Maps each mean column in the panel to its source trip column.
MEAN_COLUMNS = {
    "avg_trip_distance": "trip_distance",
    "avg_fare": "fare_amount",
    "avg_total_amount": "total_amount",
}


def pickup_date() -> Column:
    """Return the date of ``pickup_hour``."""
    return col("pickup_hour").cast("date").alias("pickup_date")


def aggregate_trips(cleaned_trips: DataFrame) -> DataFrame:
    """Count cleaned trips per zone and hour, and average their distance, fare and total amount.

    With map-side partial aggregation, only zone-hour aggregates are shuffled, not individual trips.
    """
    means = [avg(source_col).alias(name) for name, source_col in MEAN_COLUMNS.items()]
    return cleaned_trips.groupBy(*KEYS).agg(F.count("*").alias("demand_count"), *means)


def build_demand_panel(trips: DataFrame) -> DataFrame:
    """Clean raw trips and aggregate them into the demand panel."""
    return aggregate_trips(clean_trips(trips))


def to_unit_demand(trips: DataFrame) -> DataFrame:
    """Return valid trips with a demand of 1 each, so sum-only reports avoid the panel shuffle."""
    return clean_trips(trips).select(*KEYS, lit(1).cast("bigint").alias("demand_count"))


def select_demand(panel: DataFrame) -> DataFrame:
    """Select the panel's key columns and ``demand_count``."""
    return panel.select(*KEYS, "demand_count")


def merge_panels(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two panels built from separate sets of trips.

    Means are weighted by trip count. A row present in only one panel keeps its exact values.
    """
    count = col("demand_count")
    means = [
        when(F.count("*") == 1, F.max(name))
        .otherwise(F.sum(count * col(name)) / F.sum(count))
        .alias(name)
        for name in MEAN_COLUMNS
    ]
    return (
        left.unionByName(right)
        .groupBy(*KEYS)
        .agg(F.sum(count).alias("demand_count"), *means)
    )


def summarise_days(panel: DataFrame) -> DataFrame:
    """Compute the row count, distinct zone count and total demand per pickup date."""
    return panel.groupBy(pickup_date()).agg(
        F.count("*").alias("panel_rows"),
        count_distinct("pickup_zone").alias("n_zones"),
        F.sum("demand_count").alias("demand_count"),
    )
