"""Synthetic control (Abadie, Diamond and Hainmueller, 2010) for many studies at once.

A treated zone is compared with the weighted combination of its study's controls that best fits its
pre-event demand. Studies are passed as a members table; see
:mod:`demandlab.operators.study_members`.

A fit needs only the cross-products of its zones' hourly counts. Each task reads a study's days in
order and QR-compresses them into a matrix with no more rows than zones, so memory use does not grow
with the length of the history. Studies with many zones to fit are split across tasks, and the join
is salted to handle skew from zones that appear in many studies.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    atan2,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StructType

from demandlab.functions.clock import start_of_day
from demandlab.functions.numeric import root_mean_square
from demandlab.operators.joins import salted_join
from demandlab.operators.panel import select_demand
from demandlab.operators.series import collect_daily_counts
from demandlab.operators.study_members import FIT_KEYS, is_post
from demandlab.runtime import (
    to_arrow_table,
    register_pickle_by_value,
    get_partition_count,
)
from demandlab.solvers.simplex import fit_simplex_weights, qr_compress
from demandlab.sources.schemas import BIGINT, DOUBLE, build_schema

# Target number of weights to fit per batch; determines how many batches a study is split into.
WEIGHTS_PER_BATCH = 5000

_BATCH_KEYS = ["study_id", "batch"]
_TREATED_FITS_SCHEMA = build_schema(
    study_id=BIGINT,
    treated_zone=BIGINT,
    control_zone=ArrayType(BIGINT),
    weight=ArrayType(DOUBLE),
    n_pre=BIGINT,
    pre_rmse=DOUBLE,
    converged=BooleanType(),
)
_PLACEBO_FITS_SCHEMA = build_schema(
    study_id=BIGINT,
    placebo_zone=BIGINT,
    pre_rmse=DOUBLE,
    post_rmse=DOUBLE,
    mean_effect=DOUBLE,
    converged=BooleanType(),
)


def _assign_batches(members: DataFrame, is_target: Column) -> DataFrame:
    """Hash each study's target zones into batches and replicate its controls to every batch."""
    is_control = ~col("is_treated")
    n_batches = col("n_batches")
    desired_batches = ceil(
        count_if(is_target) * count_if(is_control) / WEIGHTS_PER_BATCH
    )
    # Every batch needs a copy of the controls, so more than a few per task is not worth the cost.
    max_batches = least(
        count_if(is_target), lit(4 * get_partition_count(members.sparkSession))
    )
    batch_counts = members.groupBy("study_id").agg(
        least(desired_batches, max_batches).alias("n_batches")
    )
    assigned_batch = pmod(xxhash64("pickup_zone"), n_batches)
    all_batches = sequence(lit(0), n_batches - 1)
    batch_ids = when(is_control, all_batches).otherwise(array(assigned_batch))
    return (
        members.join(batch_counts.where(n_batches > 0), "study_id")
        .withColumn("batch", explode(batch_ids))
        .withColumn("is_target", is_target & (col("batch") == assigned_batch))
        .drop("n_batches")
    )


class _Period:
    """Accumulator for a pre- or post-event period: compressed ``rows`` and per-zone ``totals``."""

    def __init__(self) -> None:
        self.rows = np.zeros((0, 0))
        self.totals = np.zeros(0)
        self._with_controls, self._alone = 0, np.zeros(0)

    def add(self, counts: np.ndarray, controls: list[int]) -> None:
        """Accumulate an hour-by-zone count matrix. Columns for new zones must come last."""
        padding = np.zeros(counts.shape[1] - len(self.totals))
        has_control = counts[:, controls].any(axis=1)
        self._with_controls += has_control.sum()
        self._alone = np.append(self._alone, padding) + (counts[~has_control] > 0).sum(
            axis=0
        )
        self.totals = np.append(self.totals, padding) + counts.sum(axis=0)
        padded_rows = np.hstack([self.rows, np.zeros((len(self.rows), len(padding)))])
        self.rows = qr_compress(np.vstack([padded_rows, counts]))

    def n_used(self, column: int) -> int:
        """Return the number of hours in which the given zone or any control had trips."""
        return int(self._with_controls + self._alone[column])


class _Batch:
    """The ``pre`` and ``post`` periods of a batch, with one column per entry in ``zones``.

    Built from chunks of complete days, with one row per zone and day. A zone without trips has a
    single row with a null date.
    """

    def __init__(self, study_id: int, chunks: Iterable[pa.RecordBatch]) -> None:
        self.study_id = study_id
        self.pre = _Period()
        self.post = _Period()
        self.controls: list[int] = []
        self.targets: list[int] = []
        self._columns: dict[int, int] = {}
        for rows in chunks:
            self._add_days(rows, self._enrol(rows))
        self.zones = np.array(list(self._columns))

    def _enrol(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return each row's matrix column index, assigning the next free index to each new zone."""
        zones, first_indices, inverse_indices = np.unique(
            rows["pickup_zone"].to_numpy(), return_index=True, return_inverse=True
        )
        for zone, first_index in zip(
            zones.tolist(), first_indices.tolist(), strict=True
        ):
            if zone not in self._columns:
                column = self._columns[zone] = len(self._columns)
                if not rows["is_treated"][first_index].as_py():
                    self.controls.append(column)
                if rows["is_target"][first_index].as_py():
                    self.targets.append(column)
        return np.array([self._columns[zone] for zone in zones.tolist()])[
            inverse_indices
        ]

    def _add_days(self, rows: pa.RecordBatch, column_indices: np.ndarray) -> None:
        dates = rows["pickup_date"].to_numpy(zero_copy_only=False)
        has_date = ~np.isnat(dates)
        days, day_indices = np.unique(dates[has_date], return_inverse=True)
        counts = np.zeros((len(days), 24, len(self._columns)))
        counts[day_indices, :, column_indices[has_date]] = (
            rows["counts"].flatten().to_numpy().reshape(-1, 24)
        )
        hours = days[:, None] + np.arange(24).astype("timedelta64[h]")
        is_active = counts.any(axis=2)
        is_pre = hours < rows["event"].to_numpy()[0]
        self.pre.add(counts[is_active & is_pre], self.controls)
        self.post.add(counts[is_active & ~is_pre], self.controls)


def _get_batch_key(rows: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(rows[name][0].as_py() for name in _BATCH_KEYS)


def _split_by_batch_key(
    record_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, record_batches):
        keys = np.column_stack([rows[name].to_numpy() for name in _BATCH_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        yield from (
            rows[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(rows)])
        )


def _rechunk_by_day(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rechunk date-sorted rows so that no day spans two chunks."""
    buffer = next(chunks)
    for rows in chunks:
        n_same_day = pc.equal(rows["pickup_date"], buffer["pickup_date"][-1]).true_count
        buffer = pa.concat_batches([buffer, rows[:n_same_day]])
        if n_same_day < len(rows):
            yield buffer
            buffer = rows[n_same_day:]
    yield buffer


def _fit_batches(
    batches: DataFrame, fit_fn: Callable[[_Batch], Iterator[tuple]], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (study_id, _), chunks in groupby(
            _split_by_batch_key(record_batches), _get_batch_key
        ):
            fits = fit_fn(_Batch(study_id, _rechunk_by_day(chunks)))
            yield from to_arrow_table(fits, arrow_schema).to_batches()

    register_pickle_by_value()
    repartitioned = batches.repartition(
        get_partition_count(batches.sparkSession), *_BATCH_KEYS
    )
    sorted_batches = repartitioned.sortWithinPartitions(
        *_BATCH_KEYS, "pickup_date", "pickup_zone"
    )
    return sorted_batches.mapInArrow(fit_partition, schema)


def _rmse(residuals: np.ndarray, n_hours: int) -> float:
    return float(np.sqrt(residuals @ residuals / n_hours))


def _fit_treated(batch: _Batch) -> Iterator[tuple]:
    donors = batch.pre.rows[:, batch.controls]
    donor_zones = batch.zones[batch.controls]
    for target in batch.targets:
        if n_pre := batch.pre.n_used(target):
            observed = batch.pre.rows[:, target]
            weights, converged = fit_simplex_weights(donors, observed)
            fit = (
                donor_zones,
                weights,
                n_pre,
                _rmse(observed - donors @ weights, n_pre),
                converged,
            )
            yield batch.study_id, batch.zones[target], *fit


def _fit_placebos(batch: _Batch) -> Iterator[tuple]:
    # Every zone in a placebo batch is a control, so they all share the same active hours.
    pre = batch.pre.rows
    n_pre = batch.pre.n_used(0)
    n_post = batch.post.n_used(0)
    if len(batch.zones) < 2 or n_pre == 0 or n_post == 0:
        return
    for target in batch.targets:
        # Temporarily swap the target into column 0 so the donors are a view rather than a copy.
        pre[:, [0, target]] = pre[:, [target, 0]]
        weights, converged = fit_simplex_weights(pre[:, 1:], pre[:, 0])
        pre[:, [0, target]] = pre[:, [target, 0]]
        contrast = np.append(1, -weights)
        contrast[[0, target]] = contrast[[target, 0]]
        errors = _rmse(pre @ contrast, n_pre), _rmse(batch.post.rows @ contrast, n_post)
        mean_effect = batch.post.totals @ contrast / n_post
        yield batch.study_id, batch.zones[target], *errors, mean_effect, converged


def fit_control_weights(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Fit each treated zone's control weights and report the pre-event RMSE.

    Weights are non-negative and sum to 1. Zones with no controls or no active pre-event hours are
    skipped. ``converged`` is false if a tie between equally good solutions was not resolved.
    """
    batched_members = _assign_batches(members, col("is_treated"))
    before_event = start_of_day(col("pickup_date")) < col("event")
    batches = salted_join(
        batched_members,
        collect_daily_counts(panel),
        "pickup_zone",
        "left",
        before_event,
    )
    fits = _fit_batches(batches, _fit_treated, _TREATED_FITS_SCHEMA)
    weights = inline(arrays_zip("control_zone", "weight"))
    return fits.select(*FIT_KEYS, weights, "n_pre", "pre_rmse", "converged")


def _build_effect_terms(
    counts: DataFrame, members: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build each fit's hourly post-event rows for its treated zone and weighted controls.

    Placeholder rows preserve the hours in which only zero-weight controls had trips.
    """
    fits = weights.select(*FIT_KEYS).distinct()
    controls = members.where(~col("is_treated")).join(fits, "study_id", "left_semi")
    control_demand = salted_join(controls, counts, "pickup_zone", condition=is_post())
    placeholders = salted_join(
        fits, control_demand.select("study_id", "pickup_hour").distinct(), "study_id"
    )

    control_terms = weights.where(col("weight") > 0).withColumnRenamed(
        "control_zone", "pickup_zone"
    )
    treated_terms = fits.select(*FIT_KEYS, "treated_zone", lit(0.0))
    terms = control_terms.select(*FIT_KEYS, "pickup_zone", "weight").union(
        treated_terms
    )
    terms = terms.join(members.select("study_id", "event").distinct(), "study_id")
    rows = salted_join(terms, counts, "pickup_zone", condition=is_post())
    return rows.unionByName(placeholders, allowMissingColumns=True)


def estimate_effects(
    panel: DataFrame, members: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return observed demand, synthetic demand and the effect per fitted zone and post-event hour.

    Weights are sparse, so only non-zero weights are joined to hourly demand. The hours in which any
    control had trips are computed once per study. ``weights`` is read more than once, so write it
    to storage or checkpoint it first.
    """
    demand = col("demand_count")
    treated_demand = when(col("pickup_zone") == col("treated_zone"), demand).otherwise(
        0
    )
    return (
        _build_effect_terms(select_demand(panel), members, weights)
        .groupBy(*FIT_KEYS, "pickup_hour")
        .agg(
            F.sum(treated_demand).alias("demand_count"),
            F.sum(zeroifnull(col("weight") * demand)).alias("synthetic_demand"),
        )
        .withColumn("effect", demand - col("synthetic_demand"))
    )


def run_placebo_tests(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Fit each control against the other controls to estimate the null distribution of effects.

    Studies are skipped if they have fewer than two controls, or if either the pre- or post-event
    period has no active hours.
    """
    batched_members = _assign_batches(members.where(~col("is_treated")), lit(True))
    batches = salted_join(
        batched_members, collect_daily_counts(panel), "pickup_zone", "left"
    )
    return _fit_batches(batches, _fit_placebos, _PLACEBO_FITS_SCHEMA)


def compute_significance(
    weights: DataFrame, effects: DataFrame, placebo_fits: DataFrame
) -> DataFrame:
    """Compute each treated zone's mean effect and a permutation test against its study's placebos.

    The test statistic is the ratio of post-event to pre-event RMSE. ``p_value`` is the fraction of
    zones (the placebos plus the treated zone) whose ratio is at least that of the treated zone.
    """
    post_metrics = effects.groupBy(*FIT_KEYS).agg(
        root_mean_square(col("effect")).alias("post_rmse"),
        avg("effect").alias("mean_effect"),
    )
    treated = (
        weights.select(*FIT_KEYS, "pre_rmse").distinct().join(post_metrics, FIT_KEYS)
    )
    # atan2 increases with the RMSE ratio and is still defined when the pre-event RMSE is zero.
    test_statistic = F.round(atan2(F.round("post_rmse", 9), F.round("pre_rmse", 9)), 9)
    study_window = Window.partitionBy("study_id")
    n_as_extreme = count("placebo_zone").over(
        study_window.orderBy(test_statistic.desc())
    )
    n_placebos = count("placebo_zone").over(study_window)
    return (
        treated.unionByName(placebo_fits.drop("converged"), allowMissingColumns=True)
        .withColumns(
            {"n_placebos": n_placebos, "p_value": (1 + n_as_extreme) / (1 + n_placebos)}
        )
        .where(col("placebo_zone").isNull())
        .drop("placebo_zone")
    )
