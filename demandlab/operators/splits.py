"""Time-based train/test splits that prevent future data from leaking into training."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, floor, when

from demandlab import defaults
from demandlab.errors import InputError
from demandlab.functions.clock import TimeLike, to_datetime, timestamp_ntz_literal
from demandlab.operators.series import zone_time_window, series_position

TRAIN = "train"
TEST = "test"


class TrainTestSplit(NamedTuple):
    """A training set and the test set that follows it in time."""

    train: DataFrame
    test: DataFrame


def is_before(cutoff: TimeLike) -> Column:
    """Return a predicate that is true when ``pickup_hour`` is before the cutoff."""
    return col("pickup_hour") < timestamp_ntz_literal(cutoff)


def split_at(
    df: DataFrame, cutoff: TimeLike, test_hours: int | None = None
) -> TrainTestSplit:
    """Split by time. The test set starts at the cutoff and is limited to ``test_hours`` if given."""
    test = df.filter(~is_before(cutoff))
    if test_hours is not None:
        test = test.filter(is_before(to_datetime(cutoff) + timedelta(hours=test_hours)))
    return TrainTestSplit(df.filter(is_before(cutoff)), test)


def with_cutoff_split(df: DataFrame, cutoff: TimeLike) -> DataFrame:
    """Add ``split``: 'train' before the cutoff, else 'test'."""
    return df.withColumn("split", when(is_before(cutoff), TRAIN).otherwise(TEST))


def with_fraction_split(
    series: DataFrame, train_fraction: float = defaults.TRAIN_FRACTION
) -> DataFrame:
    """Add ``position`` and ``split``; the first floor(fraction * n) of a zone's n rows are 'train'."""
    if not 0 < train_fraction < 1:
        raise InputError(
            f"The training share must lie between 0 and 1, not {train_fraction}"
        )
    zone_window = zone_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_train = series_position() <= floor(count("*").over(zone_window) * train_fraction)
    split = when(is_train, TRAIN).otherwise(TEST)
    return series.withColumns({"position": series_position(), "split": split})
