"""Study membership and the members' demand, aligned by hour.

Series are aligned by hour, never by position. For a treated zone, an hour is *active* if the zone
or any of its controls had a trip in it. Zones without trips in an active hour are filled with 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from demandlab.errors import InputError
from demandlab.functions.clock import TimeLike, add_hours, start_of_day, to_datetime
from demandlab.operators.joins import salted_join
from demandlab.operators.series import collect_daily_counts
from demandlab.runtime import create_small_dataframe, get_partition_count

FIT_KEYS = ["study_id", "treated_zone"]

_MEMBERS_SCHEMA = (
    "study_id bigint, pickup_zone bigint, is_treated boolean, event timestamp_ntz"
)


def build_study_members(studies: DataFrame, study_zones: DataFrame) -> DataFrame:
    """Return one row per study and zone, with ``is_treated`` and the ``event`` timestamp.

    Studies without an intervention date are dropped. A zone listed as both treated and control is
    kept as a control and not fitted, since it would only match itself.
    """
    roles = study_zones.groupBy("study_id", col("zone_id").alias("pickup_zone")).agg(
        bool_and("is_treated").alias("is_treated")
    )
    event = start_of_day(col("intervention_date")).alias("event")
    return roles.join(studies.select("study_id", event).dropna(), "study_id")


def build_single_study_members(
    spark: SparkSession,
    treated_zone: int,
    control_zones: Sequence[int],
    event: TimeLike,
) -> DataFrame:
    """Build the members table for a single ad hoc study, with ``study_id`` 0."""
    if not control_zones or treated_zone in control_zones:
        raise InputError(
            "A synthetic control needs control zones other than the treated one"
        )
    zones = {treated_zone, *control_zones}
    rows = [(0, zone, zone == treated_zone, to_datetime(event)) for zone in zones]
    return create_small_dataframe(spark, rows, _MEMBERS_SCHEMA)


def is_post() -> Column:
    """Return a predicate that is true for hours at or after the study's event."""
    return col("pickup_hour") >= col("event")


def _collect_study_zones(members: DataFrame) -> DataFrame:
    """Collect sorted arrays of treated and control zones for each study that has both."""

    def collect_zones(role_filter: Column) -> Column:
        return sort_array(collect_list(when(role_filter, col("pickup_zone"))))

    study_zones = members.groupBy("study_id", "event").agg(
        collect_zones(col("is_treated")).alias("treated_zones"),
        collect_zones(~col("is_treated")).alias("control_zones"),
    )
    return study_zones.filter((size("treated_zones") > 0) & (size("control_zones") > 0))


def _counts_by_zone(role_filter: Column) -> Column:
    """Aggregate a day's counts into a map keyed by zone, for matching zones that had trips."""
    return map_from_entries(
        collect_list(when(role_filter, struct("pickup_zone", "counts")))
    )


def _align_counts_to_zones(zones_col: str, counts_col: str) -> Column:
    """Map every listed zone, in order, to its counts, or to null if it had no trips."""
    zone_map = map_from_arrays(zones_col, zones_col)
    return map_zip_with(zone_map, counts_col, lambda _key, _zone, counts: counts)


def build_control_matrix(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Return each treated zone's demand per active hour, with its controls' demand in zone order.

    A study's zones are aligned once per day. Rows are repartitioned by study and day before being
    exploded into hours and treated zones, so a large study's output is not skewed to one task.
    """
    study_days = (
        salted_join(members.drop("event"), collect_daily_counts(panel), "pickup_zone")
        .groupBy("study_id", "pickup_date")
        .agg(
            _counts_by_zone(col("is_treated")).alias("treated"),
            _counts_by_zone(~col("is_treated")).alias("controls"),
        )
        .join(_collect_study_zones(members), "study_id")
        .repartition(get_partition_count(panel.sparkSession), "study_id", "pickup_date")
        .withColumn("treated", _align_counts_to_zones("treated_zones", "treated"))
        .withColumn(
            "controls", map_values(_align_counts_to_zones("control_zones", "controls"))
        )
    )

    def get_hourly_count(counts: Column) -> Column:
        return coalesce(counts[col("hour")], lit(0))

    return (
        study_days.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn(
            "pickup_hour", add_hours(start_of_day(col("pickup_date")), col("hour"))
        )
        .withColumn("control_demand", transform("controls", get_hourly_count))
        .select("*", explode("treated").alias("treated_zone", "counts"))
        .withColumns(
            {
                "post": is_post().cast("int"),
                "demand_count": get_hourly_count(col("counts")),
            }
        )
        .filter((col("demand_count") > 0) | (array_max("control_demand") > 0))
        .select(
            *FIT_KEYS,
            "pickup_hour",
            "post",
            "demand_count",
            "control_zones",
            "control_demand"
        )
    )
