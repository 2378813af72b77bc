"""Test that streaming output matches batch results across micro-batches, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demandlab.errors import InputError
from demandlab.operators.features import feature_rows
from demandlab.plans.deliveries import merge_messages
from demandlab.plans.preparation import build_features
from demandlab.queries import exploration, preparation, streams
from demandlab.queries.inputs import PIPELINE_CTES_SQL, materialize_panel
from demandlab.sources import journal, schemas
from demandlab.sources.raw import stream_files
from demandlab.sources.tables import panel_table
from demandlab.streaming import jobs, trips
from tests.odd_data import LOG_FIELDS, TRIP_FIELDS, make_table
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    fail_once,
    hour,
    make_panel,
    run_sql,
    to_pandas,
    write_parts,
)


@pytest.fixture
def follow(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table through a job in two out-of-order batches.

    The second batch fails after writing all tables but before it is committed, and is retried.
    """

    def run_job(job, table_name, *input_paths):
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        source_dir = tmp_path / "arrivals"
        paths = (
            str(source_dir),
            *input_paths,
            str(tmp_path / "output"),
            str(tmp_path / "state"),
        )
        write_parts(rows, source_dir, 2, only=[1])
        job(spark, *paths)
        write_parts(rows, source_dir, 2, only=[0])
        fail_once(monkeypatch, journal, "concurrently", after=True)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, *paths)
        return job(spark, *paths)

    return run_job


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.follow_panel, preparation.PANEL_SQL),
        (jobs.follow_hotspots, exploration.HOTSPOTS_WITH_HOURS_SQL),
        (jobs.follow_zone_features, streams.LATEST_ZONE_FEATURES_SQL),
    ],
    ids=["panel", "hotspots", "zone features"],
)
def test_trip_streams_match_batch_results(odd_dir, follow, job, sql):
    assert_same_rows(follow(job, "trips"), run_sql(odd_dir, sql))


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path):
    rows = make_table(
        [(hour(n // 2), 1, 1.0, float(n), 9.0) for n in (0, 2, 1)], TRIP_FIELDS
    )
    source_dir = tmp_path / "arrivals"
    paths = (f"{tmp_path}/panel", f"{tmp_path}/state")
    stream_df = stream_files(
        spark, write_parts(rows, source_dir, 3, only=[0, 1]), schemas.TRIPS, 1
    )
    query = trips.start_demand_panel(stream_df, *paths, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_parts(rows, source_dir, 3, only=[2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len({batch.batchId for batch in query.recentProgress if batch.numInputRows})
        == 3
    )
    panel_df = (
        panel_table(spark, paths[0])
        .read()
        .select("pickup_hour", "demand_count", "avg_fare")
    )
    assert sorted(panel_df.collect()) == [(hour(0), 2, 0.5), (hour(1), 1, 2.0)]


def test_feed_writes_late_and_quarantined_messages_exactly_once(
    spark, odd_dir, tmp_path, follow
):
    counts_df = follow(jobs.follow_feed, "trip_feed")
    assert_same_rows(counts_df, run_sql(odd_dir, streams.FEED_COUNTS_SQL))
    select_sql = f"WITH source AS (SELECT DISTINCT * FROM trip_feed), {PIPELINE_CTES_SQL} SELECT message_id"
    for table, from_clause in {
        "late": "FROM clean WHERE sent_at > pickup_hour + INTERVAL 3 HOUR",
        "quarantine": "FROM source ANTI JOIN clean USING (message_id)",
    }.items():
        actual_df = spark.read.parquet(f"{tmp_path}/output/{table}").select(
            "message_id"
        )
        assert_same_rows(actual_df, run_sql(odd_dir, f"{select_sql} {from_clause}"))


def test_forecast_errors_match_batch_results(spark, odd_dir, follow):
    actual_df = follow(
        jobs.follow_forecast_errors, "forecast_log", materialize_panel(spark, odd_dir)
    )
    assert_same_rows(actual_df, run_sql(odd_dir, streams.DAILY_FORECAST_ERRORS_SQL))


def test_retracted_forecast_is_removed_from_error_metrics(spark, tmp_path):
    panel_table(spark, f"{tmp_path}/panel").replace(make_panel(spark, {1: [5] * 48}))
    revisions = [
        (1, "a", 1, hour(0), hour(-9), 7.0),
        (2, "a", 1, hour(24), hour(-9), 8.0),
        (3, "a", 1, hour(0), hour(-1), None),
    ]
    paths = [f"{tmp_path}/{name}" for name in ("log", "panel", "errors", "state")]
    for part, expected_maes in enumerate(([2.0, 3.0], [3.0])):
        write_parts(make_table(revisions, LOG_FIELDS), tmp_path / "log", 2, only=[part])
        assert (
            sorted(to_pandas(jobs.follow_forecast_errors(spark, *paths)).mae)
            == expected_maes
        )


@pytest.mark.parametrize(
    ("job", "table"), [(jobs.follow_panel, "trips"), (jobs.follow_feed, "trip_feed")]
)
def test_rejects_mismatched_output_and_state_paths(
    spark, odd_dir, tmp_path, job, table
):
    source_path = f"{odd_dir}/{table}.parquet"
    initial_pdf = to_pandas(
        job(spark, source_path, f"{tmp_path}/output", f"{tmp_path}/state")
    )
    with pytest.raises(InputError, match="not written by the stream"):
        job(spark, source_path, f"{tmp_path}/output", f"{tmp_path}/new-state")
    with pytest.raises(InputError, match="another table"):
        job(spark, source_path, f"{tmp_path}/new-output", f"{tmp_path}/state")
    assert_same_rows(
        job(spark, source_path, f"{tmp_path}/output", f"{tmp_path}/state"), initial_pdf
    )


def test_single_zone_batch_rewrites_only_its_bucket(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("arrivals", "output", "state")]
    table_dirs = (tmp_path / "output", tmp_path / "state/recent_hours")
    all_zone_trips = [(hour(0), zone, 1.0, 5.0, 6.0) for zone in range(100)]
    rows = make_table(all_zone_trips + [(hour(1), 7, 1.0, 5.0, 6.0)] * 100, TRIP_FIELDS)
    for part in (0, 1):
        mtimes_before = [get_data_file_mtimes(table_dir) for table_dir in table_dirs]
        write_parts(rows, tmp_path / "arrivals", 2, only=[part])
        actual_df = jobs.follow_zone_features(spark, *paths)
    for table_dir, mtimes in zip(table_dirs, mtimes_before, strict=True):
        changed_buckets = {
            path.split("/")[0]
            for path, _ in mtimes.items() ^ get_data_file_mtimes(table_dir).items()
        }
        assert len(changed_buckets) == 1 and len(mtimes) > 20
    expected = [(7, 100, 1) if zone == 7 else (zone, 1, None) for zone in range(100)]
    assert (
        sorted(actual_df.select("pickup_zone", "demand_count", "lag_1").collect())
        == expected
    )
