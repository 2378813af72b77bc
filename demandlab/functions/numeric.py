"""Predicates and aggregates for numeric columns.

Spark orders NaN above every number, so ``NaN >= 0`` is true. This module treats NaN as missing,
like null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    isnan,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    sqrt,
    when,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BIGINT_LIMIT = 2.0**63


def is_number(value: Column) -> Column:
    """Return true unless the value is null or NaN."""
    return value.isNotNull() & ~isnan(value)


def is_non_negative(value: Column) -> Column:
    """Return true for numbers >= 0 and false otherwise, including for null and NaN."""
    return is_number(value) & (value >= 0)


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a float toward zero, returning null if it is not finite or overflows 64 bits."""
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )


def quantile_sketch(value: Column, rank_error: float) -> Column:
    """Aggregate doubles into a quantile sketch with rank error below ``rank_error * n``.

    The KLL sketch (Karnin, Lang and Liberty, 2016) is sized so that this bound is about seven
    standard errors. It tracks the count, minimum and maximum exactly, and ingests values about
    three times as fast as ``percentile_approx``.
    """
    return kll_sketch_agg_double(value, round(8 / rank_error))


def sketch_quantiles(sketch: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one column per named quantile. Values are null if the sketch is empty."""
    has_values = kll_sketch_get_n_double(sketch) > 0
    values = kll_sketch_get_quantile_double(sketch, lit(list(quantiles.values())))
    return [
        when(has_values, values)[index].alias(name)
        for index, name in enumerate(quantiles)
    ]


def mean_absolute(error: Column) -> Column:
    """Aggregate errors into the mean absolute error (MAE)."""
    return avg(F.abs(error))


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the RMSE, clamped so that rounding cannot put it below the MAE."""
    return greatest(sqrt(avg(F.pow(error, 2))), mean_absolute(error))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregates. Both are null for empty input."""
    return [mean_absolute(error).alias("mae"), root_mean_square(error).alias("rmse")]
