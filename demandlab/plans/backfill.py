"""Resumable backfill of the panel table by daily partition.

A partition is complete once it contains a marker file whose name matches the total size of its
files. The marker is written last, so partially written or later corrupted partitions are rebuilt.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandlab.errors import InputError
from demandlab.functions.clock import TimeLike, format_date
from demandlab.operators.panel import build_demand_panel, pickup_date, summarise_days
from demandlab.plans.deliveries import get_feed_dir
from demandlab.runtime import checkpoint_dataframe, concurrently
from demandlab.sources import files
from demandlab.sources.guards import separate_paths
from demandlab.sources.raw import read_trips
from demandlab.sources.tables import DailyTable, panel_table

logger = logging.getLogger(__name__)


def _get_marker_path(panel: DailyTable, day: str) -> str:
    partition_dir = panel.folder_of(day)
    return (
        f"{partition_dir}/_FINISHED_{files.get_total_bytes(panel.spark, partition_dir)}"
    )


def list_completed_days(panel: DailyTable) -> list[str]:
    """List the days whose partitions have a valid completion marker."""
    return [
        day
        for day in panel.stored_days()
        if files.exists(panel.spark, _get_marker_path(panel, day))
    ]


def _require_panel_without_feed(spark: SparkSession, path: str) -> DailyTable:
    if files.exists(spark, get_feed_dir(path)):
        raise InputError(f"{path} holds feed messages, which a backfill would drop")
    return panel_table(spark, path)


def _write_days(
    panel: DailyTable,
    trips: DataFrame,
    day_filter: Column,
    required: Collection[str] = (),
) -> DataFrame:
    """Write the matching partitions, mark them complete, and summarise all stored days."""
    spark = panel.spark
    rows = checkpoint_dataframe(build_demand_panel(trips).filter(day_filter))
    days = panel.days_of(rows)
    if missing_days := sorted(set(required).difference(days)):
        raise InputError(f"The input holds no valid trip on {', '.join(missing_days)}")
    panel.replace_days(rows)
    concurrently(
        spark, lambda day: files.touch(spark, _get_marker_path(panel, day)), days
    )
    logger.info("Wrote %d days to %s", len(days), panel.path)
    return summarise_days(panel.rows_so_far())


@separate_paths
def backfill_panel(
    spark: SparkSession, trips_path: str, panel_path: str, until: TimeLike | None = None
) -> DataFrame:
    """Backfill incomplete partitions up to ``until`` (exclusive) and summarise all stored days.

    Other jobs cannot read the panel until a run without ``until`` has completed.
    """
    panel = _require_panel_without_feed(spark, panel_path)
    trips = read_trips(spark, trips_path)
    panel.record_progress(finished=False)
    in_range = lit(True) if until is None else pickup_date() < format_date(until)
    summary = _write_days(
        panel, trips, in_range & ~pickup_date().isin(list_completed_days(panel))
    )
    if until is None:
        panel.record_progress(finished=True)
    return summary


@separate_paths
def rebuild_days(
    spark: SparkSession, trips_path: str, panel_path: str, days: Sequence[TimeLike]
) -> DataFrame:
    """Rebuild the given daily partitions, even if complete, and summarise all stored days.

    Fails before writing if any requested day has no trips, since that suggests the wrong input.
    """
    requested_days = [format_date(day) for day in days]
    panel = _require_panel_without_feed(spark, panel_path)
    trips = read_trips(spark, trips_path)
    return _write_days(
        panel, trips, pickup_date().isin(requested_days), required=requested_days
    )
