"""Residual and pre-trend diagnostics for difference-in-differences estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lag,
    max_by,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from demandlab import defaults
from demandlab.functions.clock import TimeLike, timestamp_ntz_literal
from demandlab.operators import ranking
from demandlab.operators.did import CELL, EFFECT, Regression, did_design, fit_did
from demandlab.operators.panel import KEYS, pickup_date
from demandlab.operators.series import zone_time_window
from demandlab.runtime import checkpoint_dataframe, create_small_dataframe


def _residual_sums(
    design: DataFrame, regression: Regression
) -> tuple[float, float, float]:
    """Sum the residuals' cubes, fourth powers and squared first differences in (zone, hour) order.

    Differences within a zone use a per-zone window. Differences across zone boundaries need only
    each zone's first and last residual, so no single task processes the whole panel.
    """
    residual = col("residual")
    zone_stats_df = (
        design.withColumn("residual", col("demand_count") - regression.fitted())
        .withColumn("step", residual - lag(residual).over(zone_time_window()))
        .groupBy("pickup_zone")
        .agg(
            F.sum(residual**3).alias("cubes"),
            F.sum(residual**4).alias("fourths"),
            F.sum(col("step") ** 2).alias("steps"),
            min_by(residual, "pickup_hour").alias("first"),
            max_by(residual, "pickup_hour").alias("last"),
        )
    )
    ranked_df = ranking.add_global_row_number(zone_stats_df, ["pickup_zone"], "place")
    previous_zone_df = ranked_df.select(
        (col("place") + 1).alias("place"), col("last").alias("previous")
    )
    boundary_diff_sq = (col("first") - col("previous")) ** 2
    totals_df = ranked_df.join(previous_zone_df, "place", "left").agg(
        F.sum("cubes"),
        F.sum("fourths"),
        F.sum(zeroifnull("steps") + zeroifnull(boundary_diff_sq)),
    )
    return tuple(totals_df.first())


def fit_diagnostics(design: DataFrame) -> DataFrame:
    """Return one row of fit and residual statistics, which are null if all residuals are zero."""
    checkpointed_df = checkpoint_dataframe(
        design.select(*KEYS, "demand_count", EFFECT, *CELL)
    )
    regression = fit_did(checkpointed_df)
    fit, statistics = regression.fit, [None] * 6
    n, residual_dof = fit.n_obs, fit.n_obs - fit.rank
    if not fit.is_perfect:
        sum_cubes, sum_fourth_powers, sum_squared_diffs = _residual_sums(
            checkpointed_df, regression
        )
        variance = fit.residual_squares / n
        skew = sum_cubes / n / variance**1.5
        kurtosis = sum_fourth_powers / n / variance**2
        statistics = [
            fit.r_squared,
            1 - (1 - fit.r_squared) * (n - 1) / residual_dof,
            skew,
            kurtosis,
            n * (skew**2 + (kurtosis - 3) ** 2 / 4) / 6,
            sum_squared_diffs / fit.residual_squares,
        ]
    return create_small_dataframe(
        design.sparkSession,
        [(n, residual_dof, *statistics)],
        "n_obs bigint, df_resid bigint, r_squared double, adj_r_squared double, skew double, "
        "kurtosis double, jarque_bera double, durbin_watson double",
    )


def daily_trends(
    panel: DataFrame,
    treated_zones: Sequence[int] = defaults.TREATED_ZONES,
    event: TimeLike = defaults.EVENT_DATE,
) -> DataFrame:
    """Compare daily treated and control demand. ``excess_gap`` near 0 indicates parallel trends.

    ``excess_gap`` is the daily difference in group means minus the pooled pre-event difference.
    """
    group_filters = {"treated": col("treated") == 1, "control": col("treated") == 0}
    group_filters |= {
        f"pre_{name}": in_group & (col("post") == 0)
        for name, in_group in group_filters.items()
    }
    agg_exprs = []
    for name, in_group in group_filters.items():
        agg_exprs.append(
            F.sum(when(in_group, col("demand_count"))).alias(f"{name}_total")
        )
        agg_exprs.append(count_if(in_group).alias(f"{name}_rows"))
    daily_df = (
        did_design(panel, treated_zones, event).groupBy(pickup_date()).agg(*agg_exprs)
    )

    def daily_mean(name: str) -> Column:
        return try_divide(f"{name}_total", f"{name}_rows")

    # The unpartitioned window is safe: it holds one row per day, regardless of panel size.
    def pooled_mean(name: str) -> Column:
        global_window = Window.partitionBy()
        total = F.sum(f"{name}_total").over(global_window)
        n_rows = F.sum(f"{name}_rows").over(global_window)
        return try_divide(total, n_rows)

    gap = daily_mean("treated") - daily_mean("control")
    return daily_df.select(
        "pickup_date",
        datediff("pickup_date", timestamp_ntz_literal(event).cast("date")).alias(
            "days_from_event"
        ),
        daily_mean("treated").alias("treated_mean"),
        daily_mean("control").alias("control_mean"),
        gap.alias("gap"),
        (gap - (pooled_mean("pre_treated") - pooled_mean("pre_control"))).alias(
            "excess_gap"
        ),
    )
