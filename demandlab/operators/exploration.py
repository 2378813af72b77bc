"""Demand profiles and zone rankings. All rankings break ties by the lowest zone ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, hour, when

from demandlab import defaults
from demandlab.operators import ranking, series
from demandlab.operators.features import STUDY_WARM_UP, with_calendar


def _descending_order(metric_col: str) -> ranking.Order:
    return [desc(metric_col), "pickup_zone"]


def hourly_demand(panel: DataFrame) -> DataFrame:
    """Sum demand across all zones for each hour."""
    return panel.groupBy("pickup_hour").agg(F.sum("demand_count").alias("demand_count"))


def hour_of_day_profile(panel: DataFrame) -> DataFrame:
    """Compute mean demand per observed zone-hour for each hour of the day."""
    return panel.groupBy(hour("pickup_hour").alias("hour")).agg(
        count("*").alias("n_zone_hours"), avg("demand_count").alias("avg_demand")
    )


def zone_week_profile(panel: DataFrame) -> DataFrame:
    """Compute each zone's mean demand and share of its total demand by weekday and hour."""
    # Repartition by zone so the aggregation and the window share one shuffle.
    slot_totals = (
        with_calendar(panel.repartition("pickup_zone"))
        .groupBy("pickup_zone", "day_of_week", "hour")
        .agg(count("*").alias("n_hours"), F.sum("demand_count").alias("total"))
    )
    total = col("total")
    share = total / F.sum(total).over(Window.partitionBy("pickup_zone"))
    metrics = {"avg_demand": total / col("n_hours"), "demand_share": share}
    return slot_totals.withColumns(metrics).drop("total")


def zone_activity(panel: DataFrame) -> DataFrame:
    """Compute each zone's number of observed hours and total demand."""
    return panel.groupBy("pickup_zone").agg(
        count("*").alias("n_hours"), F.sum("demand_count").alias("total_demand")
    )


def zone_totals(panel: DataFrame) -> DataFrame:
    """Rank all zones by total demand."""
    return ranking.add_global_row_number(
        zone_activity(panel).drop("n_hours"), _descending_order("total_demand")
    )


def top_zones(panel: DataFrame, n: int = defaults.TOP_ZONES) -> DataFrame:
    """Return the top ``n`` zones by total demand, with a text label for charts."""
    label = col("pickup_zone").cast("string").alias("zone_label")
    totals = zone_activity(panel).select("pickup_zone", label, "total_demand")
    return ranking.top_n(totals, _descending_order("total_demand"), n)


def rank_hotspots(activity: DataFrame, n: int = defaults.TOP_ZONES) -> DataFrame:
    """Return the top ``n`` rows of :func:`zone_activity` by demand per observed hour."""
    mean = (col("total_demand") / col("n_hours")).alias("avg_hourly_demand")
    means = activity.select("pickup_zone", "n_hours", mean)
    return ranking.top_n(means, _descending_order("avg_hourly_demand"), n)


def hotspots(panel: DataFrame, n: int = defaults.TOP_ZONES) -> DataFrame:
    """Return the top ``n`` zones by mean demand. Hours without trips do not count as zeros."""
    return rank_hotspots(zone_activity(panel), n).drop("n_hours")


def hotspots_by_hour_of_day(panel: DataFrame, n: int = defaults.TOP_ZONES) -> DataFrame:
    """Return the top ``n`` zones by mean demand for each hour of the day."""
    means = panel.groupBy(hour("pickup_hour").alias("hour"), "pickup_zone").agg(
        count("*").alias("n_days"), avg("demand_count").alias("avg_hourly_demand")
    )
    return ranking.top_n_per_group(
        means, "hour", _descending_order("avg_hourly_demand"), n
    )


def compare_rankings(
    panel: DataFrame, n: int = defaults.TOP_ZONES, warm_up: int = STUDY_WARM_UP
) -> DataFrame:
    """Compare four top-``n`` rankings: by total and mean demand, with and without warm-up rows.

    A rank is null if the zone is outside that ranking's top ``n``.
    """
    trimmed_demand = when(series.series_position() > warm_up, col("demand_count"))
    metrics = {
        "total_rank": F.sum("demand_count"),
        "mean_rank": avg("demand_count"),
        "trimmed_total_rank": F.sum("trimmed"),
        "trimmed_mean_rank": avg("trimmed"),
    }
    scores = (
        panel.withColumn("trimmed", trimmed_demand)
        .groupBy("pickup_zone")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot("pickup_zone", list(metrics), "list", "score")
        .filter(col("score").isNotNull())
    )
    ranks = ranking.top_n_per_group(scores, "list", _descending_order("score"), n)
    rank_cols = [
        F.max(when(col("list") == name, col("rank"))).alias(name) for name in metrics
    ]
    return ranks.groupBy("pickup_zone").agg(*rank_cols)


def busiest_zone_rows(df: DataFrame) -> DataFrame:
    """Filter to the zone with the highest total demand in ``df``."""
    top_zone = top_zones(df, 1).select("pickup_zone")
    return df.join(broadcast(top_zone), "pickup_zone", "left_semi")
