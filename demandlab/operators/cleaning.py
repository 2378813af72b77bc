"""Validate trips and derive their pickup zone and hour.

A trip is valid if it has a pickup time and a zone, and its distance, fare and total are all
non-negative. No upper bound or date range is enforced, and rows are not deduplicated.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when
from pyspark.sql.types import DataType, FractionalType, StringType

from demandlab.errors import require_columns
from demandlab.functions.clock import floor_to_hour, parse_timestamp_ntz
from demandlab.functions.numeric import is_non_negative, truncate_to_bigint
from demandlab.sources import schemas

PICKUP_TIME = "tpep_pickup_datetime"
LOCATION = "pulocationid"
MEASURES = ("trip_distance", "fare_amount", "total_amount")

# Rejection reasons, in rule evaluation order.
REJECTION_REASONS = (
    "missing_time",
    "missing_zone",
    "bad_distance",
    "bad_fare",
    "bad_total",
)
KEPT = "kept"


def _column_type(trips: DataFrame, name: str) -> DataType:
    return next(field.dataType for field in trips.schema if field.name.lower() == name)


def _pickup_time(trips: DataFrame) -> Column:
    if isinstance(_column_type(trips, PICKUP_TIME), StringType):
        return parse_timestamp_ntz(col(PICKUP_TIME))
    return col(PICKUP_TIME).cast("timestamp_ntz")


def _pickup_zone(trips: DataFrame) -> Column:
    if isinstance(_column_type(trips, LOCATION), FractionalType):
        return truncate_to_bigint(col(LOCATION))
    return col(LOCATION).try_cast("bigint")


def _validation_rules(trips: DataFrame) -> dict[str, Column]:
    """Map each rejection reason to the predicate a valid trip meets. Predicates are never null."""
    require_columns(trips, schemas.TRIPS.names, "the trips")
    conditions = [
        _pickup_time(trips).isNotNull(),
        _pickup_zone(trips).isNotNull(),
        *(is_non_negative(col(name)) for name in MEASURES),
    ]
    return dict(zip(REJECTION_REASONS, conditions, strict=True))


def clean_trips(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid trips, with ``pickup_zone`` and ``pickup_hour`` added.

    The pickup time may be a string and the zone a floating-point number. Besides the five trip
    columns, only ``passthrough_cols`` are kept.
    """
    valid_df = trips.filter(
        reduce(operator.and_, _validation_rules(trips).values())
    ).select(
        *passthrough_cols,
        _pickup_time(trips).alias(PICKUP_TIME),
        col(LOCATION).alias(LOCATION),
        *(col(name).cast("double").alias(name) for name in MEASURES),
        _pickup_zone(trips).alias("pickup_zone"),
    )
    return valid_df.select("*", floor_to_hour(col(PICKUP_TIME)).alias("pickup_hour"))


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed rule added as ``outcome``."""
    violations = [
        when(~is_valid, lit(reason))
        for reason, is_valid in _validation_rules(trips).items()
    ]
    return trips.withColumn("outcome", coalesce(*violations)).filter(
        col("outcome").isNotNull()
    )


def unparseable_time_rows(trips: DataFrame) -> DataFrame:
    """Return the rows whose pickup time is non-null but cannot be parsed, unchanged."""
    return trips.filter(col(PICKUP_TIME).isNotNull() & _pickup_time(trips).isNull())


def summarise_outcomes(rejected_df: DataFrame, n_trips: int) -> DataFrame:
    """Compute each outcome's count and share from the rejected rows and the total ``n_trips``."""
    counts = {name: count_if(col("outcome") == name) for name in REJECTION_REASONS}
    counts[KEPT] = n_trips - F.count("*")
    return (
        rejected_df.agg(*(count.alias(name) for name, count in counts.items()))
        .unpivot([], list(counts), "outcome", "n_trips")
        .withColumn("share", try_divide("n_trips", lit(n_trips)))
    )
