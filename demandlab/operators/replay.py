"""Point-in-time backtesting: replay past hours using only the trips received by each hour."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from demandlab.errors import InputError
from demandlab.functions.clock import (
    TimeLike,
    from_epoch_hours,
    epoch_hours,
    timestamp_ntz_literal,
)
from demandlab.operators import trees
from demandlab.operators.cleaning import clean_trips
from demandlab.operators.features import (
    HISTORY,
    feature_rows,
    latest_rows,
    with_calendar,
)
from demandlab.operators.panel import KEYS
from demandlab.runtime import checkpoint_dataframe, get_partition_count

FORECASTS_PER_TASK = 100_000


def arrivals(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Count trips by zone, hour and ``known_from``, the first epoch hour they are available in.

    A trip is available from the hour after pickup, and a feed message no earlier than the hour after
    it was sent. Messages are deduplicated by ``message_id``.
    """
    pickup_hour = epoch_hours(col("pickup_hour"))
    sent_hour = epoch_hours(col("sent_at"))
    recorded_trips = clean_trips(trips).select(
        *KEYS, (pickup_hour + 1).alias("known_from")
    )
    messages = clean_trips(feed.dropDuplicates(["message_id"]), "sent_at")
    all_trips = recorded_trips.union(
        messages.select(*KEYS, greatest(pickup_hour, sent_hour) + 1)
    )
    return all_trips.groupBy(*KEYS, "known_from").agg(count("*").alias("demand_count"))


def _sum_demand(rows: DataFrame, *extra_keys: str) -> DataFrame:
    return rows.groupBy(*KEYS, *extra_keys).agg(
        F.sum("demand_count").alias("demand_count")
    )


def _get_demand_as_of(arrivals_df: DataFrame, as_of: TimeLike) -> DataFrame:
    return _sum_demand(
        arrivals_df.filter(
            col("known_from") <= epoch_hours(timestamp_ntz_literal(as_of))
        )
    )


def _build_revision_history(arrivals_df: DataFrame) -> DataFrame:
    """Collect each zone's hourly count revisions and their validity intervals, latest hour first."""
    arrival_window = Window.partitionBy(*KEYS).orderBy("known_from")
    revision = struct(
        "pickup_hour",
        "known_from",
        lead("known_from").over(arrival_window).alias("revised_at"),
        F.sum("demand_count").over(arrival_window).alias("demand_count"),
    )
    by_zone = arrivals_df.select("pickup_zone", revision.alias("revision")).groupBy(
        "pickup_zone"
    )
    return by_zone.agg(
        sort_array(collect_list("revision"), asc=False).alias("revisions")
    )


def live_features(
    arrivals_df: DataFrame, start_time: TimeLike, hours: int
) -> DataFrame:
    """Compute hourly point-in-time features from ``start_time`` for zones with enough history.

    Rows older than a zone's latest week of rows never re-enter the lookback, so only that week and
    later :func:`arrivals` are needed. They are shuffled once by zone, and each replayed hour selects
    its history within the partition. More zones or hours increase partition count, not size.
    """
    start = epoch_hours(timestamp_ntz_literal(start_time))
    as_of = col("now")
    initial_history = latest_rows(
        _get_demand_as_of(arrivals_df, start_time), HISTORY.depth
    ).drop("recency")
    new_arrivals = arrivals_df.filter(
        col("known_from").between(start + 1, start + hours - 1)
    )
    n_forecasts = arrivals_df.select("pickup_zone").distinct().count() * hours
    n_partitions = max(
        get_partition_count(arrivals_df.sparkSession),
        math.ceil(n_forecasts / FORECASTS_PER_TASK),
    )
    replay_input = new_arrivals.unionByName(
        initial_history.withColumn("known_from", start)
    )
    zone_revisions = _build_revision_history(
        replay_input.repartition(n_partitions, "pickup_zone")
    )

    def is_current(revision: Column) -> Column:
        return (revision.known_from <= as_of) & coalesce(
            revision.revised_at > as_of, lit(True)
        )

    counts = F.slice(F.filter("revisions", is_current), 1, HISTORY.depth).demand_count
    recent_demand = (
        zone_revisions.filter(size("revisions") >= HISTORY.depth)
        .withColumn("now", explode(sequence(start, start + hours - 1)))
        .select("pickup_zone", as_of, posexplode(counts).alias("newer", "demand_count"))
    )
    return with_calendar(
        recent_demand.groupBy("pickup_zone", as_of)
        .agg(count("*").alias("known"), *HISTORY.aggregates(col("newer") + 1))
        .filter(col("known") == HISTORY.depth)
        .select(
            "pickup_zone", from_epoch_hours(as_of).alias("pickup_hour"), *HISTORY.names
        )
    )


def replay_forecasts(
    trips: DataFrame,
    feed: DataFrame,
    start_time: TimeLike,
    hours: int,
    ensemble: trees.Ensemble = trees.RANDOM_FOREST,
) -> DataFrame:
    """Train once on data available at ``start_time``, then join each hour's forecast to actuals."""
    if hours < 1:
        raise InputError("A replay needs at least one hour")
    arrivals_df = checkpoint_dataframe(arrivals(trips, feed))
    train = checkpoint_dataframe(
        feature_rows(_get_demand_as_of(arrivals_df, start_time))
    )
    model = trees.fit_tree_model(train, ensemble, trees.ADVANCE_FEATURES)
    history_cols = [name for name in HISTORY.names if name in trees.ADVANCE_FEATURES]
    forecasts = model.transform(live_features(arrivals_df, start_time, hours))
    joined = forecasts.select(*KEYS, *history_cols, "prediction").join(
        _sum_demand(arrivals_df), KEYS, "left"
    )
    return joined.fillna(0, "demand_count")
