"""Tests for cleaning rules, wall-clock arithmetic and demand panel aggregation."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from demandlab.errors import MissingColumnsError
from demandlab.functions import clock
from demandlab.operators import cleaning, exploration, panel, series
from demandlab.plans import preparation
from demandlab.runtime import create_small_dataframe
from tests import odd_data
from tests.support import TRIP_COLUMNS, assert_same_rows, to_pandas

NAN = float("nan")
VALID_TRIPS = [
    (datetime(2024, 1, 1), 1, 1.0, 10.0, 12.0),
    (datetime(2024, 1, 1, 0, 59, 59, 999_999), 1, 3.0, 20.0, 24.0),
    (datetime(2024, 1, 1, 1), 1, 0.0, 0.0, 0.0),
    (datetime(2024, 1, 1, 4, 30), 1, 2.0, 8.0, 9.0),
    (datetime(2024, 1, 1, 4, 30), 1, 2.0, 8.0, 9.0),
    (datetime(2009, 1, 1, 0, 10), 2, 5.0, 30.0, 35.0),
]
INVALID_TRIPS = {
    "missing_time": (None, None, -1.0, 1.0, 1.0),
    "missing_zone": (datetime(2024, 1, 1), None, 1.0, NAN, 1.0),
    "bad_distance": (datetime(2024, 1, 1), 1, None, -1.0, 1.0),
    "bad_fare": (datetime(2024, 1, 1), 1, 1.0, NAN, -1.0),
    "bad_total": (datetime(2024, 1, 1), 1, 1.0, 1.0, -0.01),
}


@pytest.fixture(scope="module")
def trips(spark):
    return create_small_dataframe(
        spark, [*VALID_TRIPS, *INVALID_TRIPS.values()], TRIP_COLUMNS
    )


def test_panel_counts_and_averages_valid_trips(trips):
    assert sorted(panel.build_demand_panel(trips).collect()) == [
        (1, datetime(2024, 1, 1, 0), 2, 2.0, 15.0, 18.0),
        (1, datetime(2024, 1, 1, 1), 1, 0.0, 0.0, 0.0),
        (1, datetime(2024, 1, 1, 4), 2, 2.0, 8.0, 9.0),
        (2, datetime(2009, 1, 1, 0), 1, 5.0, 30.0, 35.0),
    ]


def test_missing_hours_are_included_only_after_gap_filling(trips):
    observed = panel.build_demand_panel(trips)
    assert exploration.hotspots(observed).collect() == [(1, 5 / 3, 1), (2, 1.0, 2)]
    filled = to_pandas(series.fill_gaps(observed), *panel.KEYS)
    assert filled.demand_count.tolist() == [2, 1, 0, 0, 2, 1]


def test_rejected_trips_are_labeled_with_first_failed_rule(spark, trips):
    expected = [(*trip, outcome) for outcome, trip in INVALID_TRIPS.items()]
    assert_same_rows(
        cleaning.rejected_trips(trips),
        create_small_dataframe(spark, expected, f"{TRIP_COLUMNS}, outcome string"),
    )


def test_cleaning_is_idempotent(trips):
    cleaned = cleaning.clean_trips(trips)
    assert_same_rows(cleaning.clean_trips(cleaned), cleaned)


def test_panel_ignores_zone_column_case_and_integer_width(trips):
    int_zone_trips = trips.withColumn("PULocationID", col("pulocationid").cast("int"))
    assert_same_rows(
        panel.build_demand_panel(int_zone_trips), panel.build_demand_panel(trips)
    )


def test_error_lists_missing_columns(spark, trips, tmp_path):
    trips.drop("fare_amount", "pulocationid").write.parquet(f"{tmp_path}/trips")
    with pytest.raises(MissingColumnsError, match="pulocationid, fare_amount"):
        preparation.prepare_panel(spark, f"{tmp_path}/trips", f"{tmp_path}/panel")


def test_merged_partial_panels_match_full_panel(spark, trips):
    first, second = (
        create_small_dataframe(spark, VALID_TRIPS[start::2], TRIP_COLUMNS)
        for start in (0, 1)
    )
    merged = panel.merge_panels(
        panel.build_demand_panel(first), panel.build_demand_panel(second)
    )
    assert_same_rows(merged, panel.build_demand_panel(trips))


def test_quarantine_contains_exactly_the_rejected_rows(spark, odd_dir, tmp_path):
    preparation.audit_trips(
        spark, f"{odd_dir}/trips.parquet", str(tmp_path / "rejected")
    )
    raw = to_pandas(spark.read.parquet(f"{odd_dir}/trips.parquet"))
    has_keys = raw.tpep_pickup_datetime.notna() & raw.pulocationid.notna()
    is_valid = has_keys & (raw[list(cleaning.MEASURES)] >= 0).all(axis=1)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected")).drop("outcome"), raw[~is_valid]
    )


def test_only_unparseable_timestamps_are_quarantined(spark, odd_dir, tmp_path):
    cleaned = preparation.coerce_trips(
        spark, f"{odd_dir}/loose_trips.parquet", f"{tmp_path}/aside"
    )
    quarantined = to_pandas(spark.read.parquet(str(tmp_path / "aside")))
    assert set(quarantined.tpep_pickup_datetime) == set(odd_data.LOOSE_TIMES[4:-1])
    assert set(to_pandas(cleaned).pickup_zone) == {132, 7, 0, -7, -(2**62)}


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1, 1, 2, 0, 10),
    ]
    time_col = col("time")
    df = create_small_dataframe(
        spark, [(value,) for value in timestamps], "time timestamp_ntz"
    ).select(
        time_col,
        clock.floor_to_hour(time_col).alias("floored"),
        clock.from_epoch_hours(clock.epoch_hours(time_col)).alias("renumbered"),
        clock.epoch_seconds(time_col).alias("seconds"),
    )
    for row in df.toArrow().to_pylist():
        hour_start = row["time"].replace(minute=0, second=0, microsecond=0)
        assert row["floored"] == row["renumbered"] == hour_start
        seconds = (row["time"] - clock.EPOCH).total_seconds()
        assert row["seconds"] == pytest.approx(seconds, abs=1e-7)


def test_calendar_features_at_year_boundaries(spark):
    rows = [
        (datetime(2023, 1, 1, 7),),
        (datetime(2024, 2, 29, 10),),
        (datetime(2024, 12, 30, 19),),
    ]
    time_col = col("time")
    df = create_small_dataframe(spark, rows, "time timestamp_ntz")
    assert df.select(
        *clock.calendar_features(time_col).values(), clock.is_peak(time_col)
    ).collect() == [
        (7, 1, 6, 1, 52, 1, 1),
        (10, 29, 3, 2, 9, 0, 0),
        (19, 30, 0, 12, 1, 0, 1),
    ]
