"""Calendar, lag and rolling features of a zone's demand.

Lags and rolling statistics count a zone's *rows*, not clock hours: on the sparse panel ``lag_24``
is the 24th preceding hour that had a trip. :func:`gap_filled_features` counts clock hours instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    stddev_samp,
    when,
)

from demandlab.functions.clock import TimeLike, calendar_features, timestamp_ntz_literal
from demandlab.operators import series
from demandlab.operators.panel import KEYS, select_demand, pickup_date
from demandlab.operators.ranking import top_n_per_group
from demandlab.operators.splits import is_before

# Warm-up rows the exploratory study drops per zone: one day plus one week.
STUDY_WARM_UP = 24 + 168


@dataclass(frozen=True)
class History:
    """Lag offsets and rolling window sizes, in rows. All exclude the current row's demand."""

    lags: tuple[int, ...] = (1, 2, 24, 168)
    means: tuple[int, ...] = (24, 168)
    deviations: tuple[int, ...] = (24,)

    @property
    def depth(self) -> int:
        """The number of preceding rows required to compute all features."""
        return max(self.lags + self.means + self.deviations)

    @property
    def names(self) -> list[str]:
        """The feature column names."""
        return [
            *(f"lag_{k}" for k in self.lags),
            *(f"rolling_mean_{k}" for k in self.means),
            *(f"rolling_std_{k}" for k in self.deviations),
        ]

    def windows(self) -> dict[str, Column]:
        """Build a window expression per feature. Each is null until there is enough history."""
        window = series.zone_time_window()
        n_preceding = series.series_position() - 1

        def running_total(offset: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, offset)
            return coalesce(F.sum("demand_count").over(frame), lit(0))

        # Spark recomputes a sliding frame for each row but updates an expanding frame
        # incrementally, so derive the mean from the difference of two running totals.
        def rolling_mean(k: int) -> Column:
            return (running_total(-1) - running_total(-k - 1)) / k

        def rolling_std(k: int) -> Column:
            return stddev_samp("demand_count").over(window.rowsBetween(-k, -1))

        columns = [
            *(F.lag("demand_count", k).over(window) for k in self.lags),
            *(when(n_preceding >= k, rolling_mean(k)) for k in self.means),
            *(when(n_preceding >= k, rolling_std(k)) for k in self.deviations),
        ]
        return dict(zip(self.names, columns, strict=True))

    def aggregates(self, lag: Column) -> list[Column]:
        """Build feature aggregates for one target row per zone; ``lag`` counts rows back from it."""
        demand = col("demand_count")

        def recent_demand(k: int) -> Column:
            return when(lag.between(1, k), demand)

        columns = [
            *(F.max(when(lag == k, demand)) for k in self.lags),
            *(when(F.max(lag) >= k, avg(recent_demand(k))) for k in self.means),
            *(
                when(F.max(lag) >= k, stddev_samp(recent_demand(k)))
                for k in self.deviations
            ),
        ]
        return [
            column.alias(name) for name, column in zip(self.names, columns, strict=True)
        ]


HISTORY = History()


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the hour, day, weekday, month, ISO week and weekend flag of ``pickup_hour``."""
    return df.withColumns(calendar_features(col("pickup_hour")))


def with_history(panel: DataFrame, history: History = HISTORY) -> DataFrame:
    """Add lags and rolling statistics to every row, including warm-up rows."""
    return panel.withColumns(history.windows())


def feature_rows(
    panel: DataFrame, history: History = HISTORY, warm_up: int = 0
) -> DataFrame:
    """Add features to the panel and drop rows with insufficient history.

    A ``warm_up`` greater than ``history.depth`` drops additional rows, which still serve as history.
    """
    features = with_history(with_calendar(panel), history)
    return series.drop_warm_up(features, max(warm_up, history.depth))


def rows_after_warm_up(panel: DataFrame) -> DataFrame:
    """Return the panel rows after the exploratory study's longer warm-up period."""
    return series.drop_warm_up(panel, STUDY_WARM_UP)


def study_feature_rows(panel: DataFrame) -> DataFrame:
    """Build the exploratory study's feature table, with fewer columns and a longer warm-up."""
    features = feature_rows(panel, History(lags=(1, 24)), STUDY_WARM_UP)
    return features.drop("avg_total_amount", "day", "weekofyear")


def required_zone_days(
    daily_row_counts: DataFrame, changed: DataFrame, history: History = HISTORY
) -> DataFrame:
    """Return the zone-days :func:`changed_feature_rows` needs for the zone-hours in ``changed``.

    ``daily_row_counts`` has the panel's ``n_rows`` per zone and ``day``. A day is required if fewer
    than ``depth`` of the zone's rows lie between it and a changed day, regardless of elapsed time.
    """
    flags = changed.select(
        "pickup_zone", pickup_date().alias("day"), lit(True).alias("changed")
    )
    affected = daily_row_counts.join(
        flags.select("pickup_zone").distinct(), "pickup_zone", "left_semi"
    )
    days = affected.join(flags.distinct(), ["pickup_zone", "day"], "left")
    for name, order in (("after", asc("day")), ("before", desc("day"))):
        window = Window.partitionBy("pickup_zone").orderBy(order)
        days = days.withColumn("passed", F.sum("n_rows").over(window))
        count_at_change = F.max(when(col("changed"), col("passed"))).over(window)
        days = days.withColumn(name, col("passed") - col("n_rows") - count_at_change)
    return days.filter(least("after", "before") < history.depth).select(
        *daily_row_counts.columns
    )


def changed_feature_rows(
    panel: DataFrame, changed: DataFrame, history: History = HISTORY
) -> DataFrame:
    """Recompute the feature rows added or affected by new trips in the ``changed`` zone-hours.

    A row depends only on itself and the preceding ``depth`` rows, which also determine whether it
    is past the warm-up. Unchanged zones are not recomputed.
    """
    flags = changed.select(*KEYS, lit(True).alias("_changed"))
    affected = panel.join(
        flags.select("pickup_zone").distinct(), "pickup_zone", "left_semi"
    )
    flagged = affected.join(flags, KEYS, "left").withColumn(
        "_row", series.series_position()
    )
    last_change = F.max(when(col("_changed"), col("_row"))).over(
        series.zone_time_window()
    )
    features = feature_rows(
        flagged.withColumn("_distance", col("_row") - last_change), history
    )
    return features.filter(col("_distance") <= history.depth).drop(
        "_changed", "_row", "_distance"
    )


def latest_rows(panel: DataFrame, n: int) -> DataFrame:
    """Return each zone's latest ``n`` demand counts, with ``recency`` 1 for the most recent."""
    return top_n_per_group(
        select_demand(panel), "pickup_zone", [desc("pickup_hour")], n, "recency"
    )


def latest_features(panel: DataFrame, history: History = HISTORY) -> DataFrame:
    """Return each zone's latest row with its features. Features lacking enough history are null."""
    return (
        latest_rows(panel, history.depth + 1)
        .groupBy("pickup_zone")
        .agg(
            F.max("pickup_hour").alias("pickup_hour"),
            max_by("demand_count", "pickup_hour").alias("demand_count"),
            *history.aggregates(col("recency") - 1),
        )
    )


def features_for_hour(
    panel: DataFrame, target: TimeLike, history: History = HISTORY
) -> DataFrame:
    """Compute features for the target hour from earlier rows only, for zones with enough history."""
    return with_calendar(
        latest_rows(panel.filter(is_before(target)), history.depth)
        .groupBy("pickup_zone")
        .agg(count("*").alias("known"), *history.aggregates(col("recency")))
        .filter(col("known") == history.depth)
        .select(
            "pickup_zone",
            timestamp_ntz_literal(target).alias("pickup_hour"),
            *history.names,
        )
    )


def gap_filled_features(panel: DataFrame, history: History = HISTORY) -> DataFrame:
    """Compute features on the gap-filled series, where lag 24 is the same hour on the previous day.

    Once a gap exceeds the lookback, every feature is 0 until the gap ends. The window is therefore
    evaluated only over the start of a gap, and the last row is copied to the remaining hours. An
    outlier timestamp years in the past adds a week of rows to the zone's window instead of years.
    """
    gap, max_offset = col("gap"), history.depth + 1
    truncated = series.explode_hour_offsets(
        series.with_gap_length(panel), lit(0), least(gap, lit(max_offset))
    )
    remaining_gap = when(col("offset") == max_offset, gap - max_offset).otherwise(0)
    features = with_history(
        truncated.withColumn("gap", remaining_gap).drop("offset"), history
    )
    return series.expand_gaps(series.drop_warm_up(features, history.depth)).drop(
        "offset"
    )
