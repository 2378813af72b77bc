"""Exact URL allowlist and blocklist filtering, using Bloom filter cascades instead of a join.

A rule consists of a host and a path prefix, and applies to that host and its subdomains. A URL's
lookup *keys* therefore combine a suffix of its host with a prefix of its path. Only keys with the
*shape* of some rule (its host label count and path length) need to be checked. One cascade
separates rule keys from all other keys in the corpus, and a second separates block rules from
allow rules. The cascades are exact only for that corpus, so they are rebuilt on every call.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from demandlab.errors import InputError, require_columns
from demandlab.llm import arrays, frames
from demandlab.llm.bloom_cascade import MAX_BYTES, build_cascade, fingerprint

MAX_SHAPES = 100_000

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_UNLISTED, _ALLOWED, _BLOCKED = range(3)


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Validate the rules and return their ``key`` and ``blocks`` columns and distinct shapes."""
    require_columns(rules, ["verdict", "host", "path"], "the rules")
    host = frames.ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin("allow", "block")
        & host.rlike("^[^/?#]+$")
        & path.rlike("^(/|$)")
    )
    shape = when(is_valid, struct(size(split(host, r"\.")), F.length(path)))
    shapes = [
        row[0] for row in rules.select(shape).distinct().limit(MAX_SHAPES + 1).collect()
    ]
    if None in shapes:
        raise InputError(
            "A rule needs allow or block, a host, and no path or one starting with /"
        )
    if len(shapes) > MAX_SHAPES:
        raise InputError(f"The rules have more than {MAX_SHAPES} shapes")
    is_block_rule = (col("verdict") == "block").alias("blocks")
    return rules.select(
        fingerprint(concat(host, path)).alias("key"), is_block_rule
    ), sorted(shapes)


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup key for each shape, in ascending order of label count."""
    label_counts, path_lengths = (
        lit(values) for values in np.array(shapes, np.int32).reshape(-1, 2).T
    )
    return zip_with(
        label_counts,
        path_lengths,
        lambda n_labels, length: concat(
            call_function("substring_index", col("host"), lit("."), -n_labels),
            left("path", length),
        ),
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: Verdict, max_bytes: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the wrapped page rows and expressions for their host, path, rule and verdict."""
    require_columns(pages, ["url"], "the pages")
    rule_keys_df, shapes = _validate_rules(rules)
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    wrapped_df = frames.wrap_rows(
        pages, frames.ascii_lower(host).alias("host"), path.alias("path")
    )
    wrapped_df = wrapped_df.withColumn("keys", _lookup_keys(shapes))
    fingerprints = transform("keys", lambda key: fingerprint(key))
    rule_cascade = build_cascade(
        rule_keys_df, wrapped_df.select(explode(fingerprints).alias("key")), max_bytes
    )
    block_cascade = build_cascade(
        rule_keys_df.filter("blocks"), rule_keys_df, max_bytes
    )

    @arrow_udf("array<int>")
    def classify_keys(keys: pa.Array) -> pa.Array:
        flat_keys = keys.flatten()
        statuses = np.full(len(flat_keys), _UNLISTED, np.int32)
        match_indices = np.flatnonzero(rule_cascade.holds(flat_keys))
        statuses[match_indices] = np.where(
            block_cascade.holds(flat_keys.take(match_indices)), _BLOCKED, _ALLOWED
        )
        return arrays.to_list_array(
            statuses, arrays.sizes_to_offsets(keys.value_lengths().to_numpy())
        )

    def build_candidate(status: Column, shape_index: Column) -> Column:
        key = col("keys")[shape_index]
        verdict = when(status == _BLOCKED, "block").otherwise("allow")
        candidate = struct(
            F.length(key), shape_index, key.alias("rule"), verdict.alias("verdict")
        )
        return when(status != _UNLISTED, candidate)

    wrapped_df = wrapped_df.withColumn(
        "best", array_max(transform(classify_keys(fingerprints), build_candidate))
    )
    verdict = coalesce("best.verdict", lit(default))
    url_columns = {"host": col("host"), "path": col("path"), "rule": col("best.rule")}
    return wrapped_df, url_columns | {"verdict": verdict}


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: Verdict = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` of each ``url`` to ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest matching rule takes precedence,
    with ties going to the longer host. A rule listed as both allow and block is treated as block.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path matches
    every path; malformed rules raise ``InputError``.

    The host follows the first ``://`` and is lowercased; the path ends at ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Every row is classified, including duplicates, and
    empty input gives empty output. Existing columns with these four names are overwritten, and all
    others are unchanged.
    """
    wrapped_df, columns = _apply_rules(pages, rules, default, max_bytes)
    return frames.unwrap_rows(wrapped_df, **columns)


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: Verdict = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with all columns unchanged."""
    wrapped_df, columns = _apply_rules(pages, rules, default, max_bytes)
    return frames.unwrap_rows(wrapped_df.filter(columns["verdict"] == "allow"))
