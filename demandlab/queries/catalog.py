"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandlab.queries import (
    causal,
    exploration,
    features,
    forecasts,
    models,
    preparation,
    profiling,
    segments,
    streams,
)

TOPICS = (
    preparation,
    profiling,
    exploration,
    features,
    models,
    forecasts,
    segments,
    causal,
    streams,
)


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the topic modules' public functions by name, in definition order."""
    return {
        name: value
        for module in TOPICS
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
