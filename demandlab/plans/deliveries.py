"""Incremental merge of live feed deliveries into stored tables, without rereading the raw trips.

The ledger of processed messages, the journal and the row counts per zone and day are stored in the
panel's ``_feed`` directory, which readers ignore. Rebuilding the panel from raw trips also resets
this state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from demandlab.errors import InputError
from demandlab.operators.features import changed_feature_rows, required_zone_days
from demandlab.operators.joins import upsert
from demandlab.operators.panel import (
    KEYS,
    merge_panels,
    build_demand_panel,
    pickup_date,
)
from demandlab.sources.guards import separate_paths
from demandlab.sources.journal import StagedChange, Journal
from demandlab.sources.ledger import MessageLedger
from demandlab.sources.raw import read_feed
from demandlab.sources.schemas import BIGINT, DATE, build_schema
from demandlab.sources.tables import DailyTable, feature_table, panel_table

_DAILY_ROW_COUNTS_SCHEMA = build_schema(pickup_zone=BIGINT, day=DATE, n_rows=BIGINT)


def get_feed_dir(panel_path: str) -> str:
    """Return the directory that contains the panel's ledger and journal."""
    return f"{panel_path}/_feed"


def _count_rows_per_zone_day(panel: DataFrame) -> DataFrame:
    zone_days = panel.groupBy("pickup_zone", pickup_date().alias("day"))
    return zone_days.agg(count("*").alias("n_rows"))


def merge_messages(
    messages: DataFrame, panel_path: str, features_path: str | None = None
) -> None:
    """Merge each new message as an additional trip into the panel and, if given, the feature table.

    Only affected daily partitions are rewritten, and only those their features depend on are read.
    Dependencies are derived from row counts, which the first delivery computes for all partitions.
    The merge is idempotent, even after an interruption: already processed messages are ignored.
    """
    spark = messages.sparkSession
    panel = panel_table(spark, panel_path).checked()
    features = feature_table(spark, features_path).checked() if features_path else None
    ledger = MessageLedger(spark, f"{get_feed_dir(panel_path)}/ledger")
    row_counts = DailyTable(
        spark, f"{get_feed_dir(panel_path)}/day_sizes", _DAILY_ROW_COUNTS_SCHEMA, "day"
    )
    if panel.owner():
        raise InputError(
            f"A stream writes to {panel_path}, so deliveries cannot be merged into it"
        )

    def stage_updates(change: StagedChange) -> None:
        new_messages = change.stage("messages", ledger.unseen(messages))
        panel_delta = change.stage("added", build_demand_panel(new_messages))
        affected_days = panel.days_of(panel_delta)
        merged = change.stage(
            "panel", merge_panels(panel.rows_on(affected_days), panel_delta)
        )
        counted_days = sorted(set(row_counts.stored_days()).difference(affected_days))
        uncounted_rows = panel.rows_on(
            sorted(set(panel.stored_days()).difference(counted_days, affected_days))
        )
        new_row_counts = change.stage(
            "sizes", _count_rows_per_zone_day(uncounted_rows.unionByName(merged))
        )
        if features:
            dependencies = required_zone_days(
                row_counts.rows_on(counted_days).unionByName(new_row_counts),
                panel_delta,
            )
            context_rows = panel.rows_on(
                sorted(set(row_counts.days_of(dependencies)).difference(affected_days))
            )
            feature_updates = changed_feature_rows(
                context_rows.unionByName(merged), panel_delta
            )
            feature_updates = change.stage("changed_features", feature_updates)
            change.stage(
                "features",
                upsert(features.same_day_rows(feature_updates), feature_updates, KEYS),
            )

    publishers = {
        "messages": ledger.record,
        "panel": panel.replace_days,
        "sizes": row_counts.replace_days,
    }
    if features:
        publishers["features"] = features.replace_days
    Journal(spark, f"{get_feed_dir(panel_path)}/journal", publishers).commit_next(
        stage_updates
    )


@separate_paths
def merge_delivery(
    spark: SparkSession,
    feed_path: str,
    panel_path: str,
    features_path: str | None = None,
) -> DataFrame:
    """Merge a delivery of feed files into the stored panel and, if given, the feature table."""
    merge_messages(read_feed(spark, feed_path), panel_path, features_path)
    return panel_table(spark, panel_path).rows_so_far()
