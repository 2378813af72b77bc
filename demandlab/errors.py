"""Actionable input validation errors, raised before any expensive work starts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """A job's input data or configuration is invalid."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class EmptyDatasetError(InputError):
    """A training or test set is empty."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise if ``df`` is missing any of ``columns``. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {table_name}: {', '.join(missing)}"
        )


def require_training_rows(n_rows: int) -> None:
    """Raise if the training set is empty."""
    if n_rows == 0:
        raise EmptyDatasetError(
            "The training set is empty: no zone has finished its warm-up before the cutoff"
        )
