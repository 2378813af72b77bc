"""Tables kept current from arriving trip files: the panel, the hotspots and zone features."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandlab import defaults
from demandlab.operators import features
from demandlab.operators.exploration import rank_hotspots
from demandlab.operators.joins import add_counts, upsert
from demandlab.operators.panel import (
    KEYS,
    merge_panels,
    select_demand,
    build_demand_panel,
)
from demandlab.sources import schemas
from demandlab.sources.journal import StagedChange
from demandlab.sources.schemas import BIGINT, DOUBLE, INT
from demandlab.sources.tables import DailyTable, Table, ZoneTable, panel_table
from demandlab.streaming.runner import bind_table_to_state, start_merge_stream

HOTSPOTS_SCHEMA = schemas.build_schema(
    pickup_zone=BIGINT, n_hours=BIGINT, avg_hourly_demand=DOUBLE, rank=INT
)
ZONE_FEATURES_SCHEMA = schemas.build_schema(schemas.DEMAND, schemas.HISTORY)
_ZONE_ACTIVITY_SCHEMA = schemas.build_schema(
    pickup_zone=BIGINT, n_hours=BIGINT, total_demand=BIGINT
)


def start_demand_panel(
    trips_df: DataFrame, panel_path: str, state_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the demand panel as trip files arrive."""
    panel = panel_table(trips_df.sparkSession, panel_path)
    bind_table_to_state(panel, state_path)

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        delta_df = change.stage("added", build_demand_panel(batch_df))
        change.stage("panel", merge_panels(panel.same_day_rows(delta_df), delta_df))

    return start_merge_stream(
        trips_df, merge_batch, {"panel": panel.replace_days}, state_path, every
    )


def start_hotspots(
    trips_df: DataFrame,
    output_path: str,
    state_path: str,
    every: str | None = None,
    top_n: int = defaults.TOP_ZONES,
) -> StreamingQuery:
    """Start a stream that maintains a table of the top zones by mean hourly demand.

    Running totals are kept per zone. Each batch is anti-joined against the zone-hours already seen
    on its dates, so an hour that spans several batches is counted only once.
    """
    spark = trips_df.sparkSession
    seen_hours = DailyTable(spark, f"{state_path}/zone_hours", schemas.ZONE_HOUR)
    activity = Table(spark, f"{state_path}/activity", _ZONE_ACTIVITY_SCHEMA)

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        delta_df = change.stage("added", select_demand(build_demand_panel(batch_df)))
        unseen_df = change.stage(
            "opened",
            delta_df.join(seen_hours.same_day_rows(delta_df), KEYS, "left_anti"),
        )
        demand_df = delta_df.selectExpr(
            "pickup_zone", "0 AS n_hours", "demand_count AS total_demand"
        )
        hours_df = unseen_df.selectExpr(
            "pickup_zone", "1 AS n_hours", "0 AS total_demand"
        )
        totals_df = add_counts(
            activity.rows_so_far(), demand_df.union(hours_df), ["pickup_zone"]
        )
        change.stage(
            "hotspots", rank_hotspots(change.stage("activity", totals_df), top_n)
        )

    publishers = {
        "opened": seen_hours.append,
        "activity": activity.write,
        "hotspots": Table(spark, output_path, HOTSPOTS_SCHEMA).write,
    }
    return start_merge_stream(trips_df, merge_batch, publishers, state_path, every)


def start_zone_features(
    trips_df: DataFrame, output_path: str, state_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one row per zone with its latest hour's lag and rolling features.

    State retains only the latest 169 observed hours per zone. Hours are never retracted, so a trip
    older than that window can never affect the features. Each batch reads and rewrites only the
    buckets that contain its zones.
    """
    spark = trips_df.sparkSession
    history = ZoneTable(spark, f"{state_path}/recent_hours", schemas.DEMAND)
    output = ZoneTable(spark, output_path, ZONE_FEATURES_SCHEMA)
    bind_table_to_state(output, state_path)

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        delta_df = change.stage("added", select_demand(build_demand_panel(batch_df)))
        buckets = history.buckets_of(delta_df)
        zones_df = delta_df.select("pickup_zone").distinct()
        existing_df = history.rows_in(buckets)
        counts_df = add_counts(
            existing_df.join(zones_df, "pickup_zone", "left_semi"), delta_df, KEYS
        )
        updated_df = change.stage(
            "touched", features.latest_rows(counts_df, features.HISTORY.depth + 1)
        )
        unchanged_df = existing_df.join(zones_df, "pickup_zone", "left_anti")
        change.stage("recent", unchanged_df.unionByName(select_demand(updated_df)))
        features_df = features.latest_features(updated_df)
        change.stage(
            "current", upsert(output.rows_in(buckets), features_df, ["pickup_zone"])
        )

    publishers = {"recent": history.replace_buckets, "current": output.replace_buckets}
    return start_merge_stream(trips_df, merge_batch, publishers, state_path, every)
