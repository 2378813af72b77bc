"""Schemas for inputs and stored tables. Inputs may contain additional columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRIPS = build_schema(
    tpep_pickup_datetime=TIME,
    pulocationid=BIGINT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    total_amount=DOUBLE,
)
MESSAGE = build_schema(message_id=BIGINT, sent_at=TIME)
FEED = build_schema(MESSAGE, TRIPS)
STUDIES = build_schema(study_id=BIGINT, intervention_date=DATE)
STUDY_ZONES = build_schema(study_id=BIGINT, zone_id=BIGINT, is_treated=BOOLEAN)

ZONE_HOUR = build_schema(pickup_zone=BIGINT, pickup_hour=TIME)
FORECAST_LOG = build_schema(
    ZONE_HOUR, model=STRING, forecast_id=BIGINT, issued_at=TIME, expected_trips=DOUBLE
)

DEMAND = build_schema(ZONE_HOUR, demand_count=BIGINT)
PANEL = build_schema(
    DEMAND, avg_trip_distance=DOUBLE, avg_fare=DOUBLE, avg_total_amount=DOUBLE
)
CALENDAR = build_schema(
    hour=INT, day=INT, day_of_week=INT, month=INT, weekofyear=INT, is_weekend=INT
)
HISTORY = build_schema(
    lag_1=BIGINT,
    lag_2=BIGINT,
    lag_24=BIGINT,
    lag_168=BIGINT,
    rolling_mean_24=DOUBLE,
    rolling_mean_168=DOUBLE,
    rolling_std_24=DOUBLE,
)
FEATURES = build_schema(PANEL, CALENDAR, HISTORY)
PREDICTIONS = build_schema(DEMAND, prediction=DOUBLE)
