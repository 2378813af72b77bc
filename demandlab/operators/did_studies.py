"""Batch difference-in-differences estimation for multiple studies.

Every study regresses over the full panel without replicating it. A study's control cells are the
full-panel cells minus those of its few treated zones, and the full-panel cells depend only on the
event date. The cost therefore scales with panel size plus study count, not with their product.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_date,
    zeroifnull,
)

from demandlab import defaults
from demandlab.functions.clock import TimeLike
from demandlab.operators.did import (
    CELL,
    CELL_SUMS,
    WEEK_SLOT,
    Regression,
    cell_sums,
    week_slot,
)
from demandlab.operators.joins import salted_join
from demandlab.operators.panel import select_demand, pickup_date
from demandlab.operators.splits import is_before
from demandlab.runtime import (
    checkpoint_dataframe,
    register_pickle_by_value,
    get_partition_count,
)

# Minimum count and share of each group's rows required both before and after a placebo date.
MIN_PLACEBO_ROWS = 24
MIN_PLACEBO_SHARE = 0.1

# Maps each row count column to the ``(treated, post)`` values of the panel rows it counts.
_ROW_COUNTS = {
    "n_treated_pre": (1, 0),
    "n_treated_post": (1, 1),
    "n_control_pre": (0, 0),
    "n_control_post": (0, 1),
}


def _panel_cells_by_date(panel: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute full-panel pre- and post-period sums per week slot for each ``intervention_date``.

    Each slot's window partition has one row of sums per week. The dates are unioned into every
    partition as marker rows with null sums, so the running total at a marker is its pre-period sum.
    """
    weekly_sums = (
        panel.groupBy("pickup_hour")
        .agg(*cell_sums())
        .withColumns({**week_slot(), "day": pickup_date()})
        .drop("pickup_hour")
    )
    date_markers = (
        dates.withColumn("day", col("intervention_date"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("day_of_week", explode(sequence(lit(0), lit(6))))
    )
    window = Window.partitionBy(*WEEK_SLOT).orderBy(
        "day", asc_nulls_last("intervention_date")
    )

    def sum_up_to(name: str, end: int) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, end))
        )

    pre_sums = {name: sum_up_to(name, Window.currentRow) for name in CELL_SUMS}
    post_sums = {
        name: sum_up_to(name, Window.unboundedFollowing) - pre_sums[name]
        for name in CELL_SUMS
    }
    periods = [
        struct(
            lit(post).alias("post"),
            *(column.alias(name) for name, column in sums.items()),
        )
        for post, sums in enumerate((pre_sums, post_sums))
    ]
    return (
        weekly_sums.unionByName(date_markers, allowMissingColumns=True)
        .withColumn("periods", array(*periods))
        .filter(col("intervention_date").isNotNull())
        .select("intervention_date", *WEEK_SLOT, inline("periods"))
        .filter(col("size") > 0)
    )


def _treated_cells(
    panel: DataFrame, studies: DataFrame, study_zones: DataFrame
) -> DataFrame:
    """Aggregate treated zones by study, period and week slot. ``post`` is null without a date."""
    treated_zones = study_zones.filter("is_treated").selectExpr(
        "study_id", "zone_id AS pickup_zone"
    )
    joined = salted_join(
        treated_zones.distinct().join(studies, "study_id"), panel, "pickup_zone"
    )
    post = (pickup_date() >= col("intervention_date")).cast("int")
    labeled = joined.withColumns({"post": post, **week_slot()})
    return labeled.groupBy("study_id", "post", *WEEK_SLOT).agg(*cell_sums())


def _fit_study(cells: pa.Table) -> pa.Table:
    estimate = (
        (None, None)
        if cells["post"].null_count
        else Regression.from_cells(cells).estimate()
    )
    treated, post, size = (
        cells[name].to_numpy() for name in ("treated", "post", "size")
    )
    counts = {
        name: [size @ ((treated == t) & (post == p))]
        for name, (t, p) in _ROW_COUNTS.items()
    }
    return pa.table(
        {
            "study_id": cells["study_id"][:1],
            "n_treated_rows": [treated @ size],
            **counts,
            "effect": pa.array(estimate[:1], pa.float64()),
            "std_error": pa.array(estimate[1:2], pa.float64()),
        }
    )


def _fit_studies(
    panel: DataFrame, studies: DataFrame, study_zones: DataFrame
) -> DataFrame:
    demand = select_demand(panel)
    events = studies.select("study_id", "intervention_date")
    dated_events = events.filter(col("intervention_date").isNotNull())
    date_cells = _panel_cells_by_date(
        demand, dated_events.select("intervention_date").distinct()
    )
    all_cells = salted_join(dated_events, date_cells, "intervention_date").drop(
        "intervention_date"
    )

    # Count all rows as controls, then subtract the treated sums and add them to the treated group.
    adjustments = stack(lit(2), lit(0), lit(-1), lit(1), lit(1)).alias(
        "treated", "sign"
    )
    signed_cells = all_cells.withColumns(
        {"treated": lit(0), "sign": lit(1)}
    ).unionByName(_treated_cells(demand, events, study_zones).select("*", adjustments))
    cells = (
        signed_cells.repartition(get_partition_count(panel.sparkSession), "study_id")
        .groupBy("study_id", *CELL)
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in CELL_SUMS))
        .filter(col("size") > 0)
    )
    register_pickle_by_value()
    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("study_id", "n_treated_rows", *_ROW_COUNTS)
    )
    schema = f"{bigint_fields}, effect double, std_error double"
    return cells.groupBy("study_id").applyInArrow(_fit_study, schema)


def effects_by_study(
    panel: DataFrame, studies: DataFrame, study_zones: DataFrame
) -> DataFrame:
    """Estimate each study's effect and HC3 standard error, using all untreated zones as controls.

    Both are null if the study has no date or its coefficients are not identifiable. The panel is
    scanned twice, so it should be read from storage or checkpointed.
    """
    fits = _fit_studies(panel, studies, study_zones).drop(*_ROW_COUNTS)
    return (
        studies.select("study_id")
        .join(fits, "study_id", "left")
        .fillna(0, "n_treated_rows")
    )


def placebo_dates(
    panel: DataFrame,
    treated_zones: Sequence[int] = defaults.TREATED_ZONES,
    event: TimeLike = defaults.EVENT_DATE,
) -> DataFrame:
    """Estimate a placebo effect for each day before the event, using only pre-event rows.

    No intervention took place on those days, so their effects show how large an estimate can be by
    chance. This holds only where ``is_supported`` is true: a day preceded by just a few outlier rows
    compares them with normal demand, giving a large effect that does not reflect random variation.
    """
    pre_event = checkpoint_dataframe(select_demand(panel).filter(is_before(event)))
    days = pre_event.select(pickup_date().alias("intervention_date")).distinct()
    study_id = unix_date("intervention_date").cast("bigint")
    studies = checkpoint_dataframe(days.withColumn("study_id", study_id))
    zones = explode(lit(list(treated_zones)).cast("array<bigint>")).alias("zone_id")
    study_zones = studies.select("study_id", zones, lit(True).alias("is_treated"))
    placebo_date = date_from_unix_date(col("study_id").cast("int")).alias(
        "placebo_date"
    )

    def has_enough_rows(group: str) -> Column:
        pre = col(f"n_{group}_pre")
        post = col(f"n_{group}_post")
        min_rows = greatest(lit(MIN_PLACEBO_ROWS), (pre + post) * MIN_PLACEBO_SHARE)
        return least(pre, post) >= min_rows

    is_supported = (has_enough_rows("treated") & has_enough_rows("control")).alias(
        "is_supported"
    )
    fits = _fit_studies(pre_event, studies, study_zones)
    return fits.select(placebo_date, "effect", "std_error", *_ROW_COUNTS, is_supported)
