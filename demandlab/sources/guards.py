"""Path validation that prevents a job's output from overwriting an input or another output."""

import functools
import inspect
from collections.abc import Callable, Mapping
from itertools import permutations
from typing import ParamSpec, TypeVar

from pyspark.sql import SparkSession

from demandlab.errors import InputError
from demandlab.sources import files

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def require_disjoint_paths(spark: SparkSession, options: Mapping[str, object]) -> None:
    """Raise if any two ``*_path`` or ``*_dir`` options resolve to identical or nested paths."""
    resolved_paths = [
        (path, files.canonicalize_path(spark, str(path)).rstrip("/") + "/")
        for name, path in options.items()
        if name.endswith(("_path", "_dir")) and path
    ]
    for (parent, parent_uri), (child, child_uri) in permutations(resolved_paths, 2):
        if child_uri.startswith(parent_uri):
            raise InputError(
                f"A job's paths may not overlap: {parent} is or holds {child}, "
                "so it is not a table of its own"
            )


def separate_paths(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to validate its paths with :func:`require_disjoint_paths` before it runs."""
    signature = inspect.signature(job)

    @functools.wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        options = signature.bind(*args, **kwargs).arguments
        require_disjoint_paths(options["spark"], options)
        return job(*args, **kwargs)

    return wrapper
