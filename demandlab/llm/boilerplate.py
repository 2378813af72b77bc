"""Remove boilerplate lines shared across many sites, using only built-in Spark functions.

A line's *site count* is the number of distinct sites it occurs on, so repetition within one site
does not make it boilerplate. The count is estimated with one HyperLogLog sketch per line. Sketches
are merged before and after the shuffle, so they stay small however common the line is. Estimates
too close to the threshold fall back to an exact distinct count.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from demandlab.errors import InputError, require_columns
from demandlab.llm import frames
from demandlab.llm.frames import ROW_KEY, Store

MIN_SITES = 5
SKETCH_LOG_SIZE = 10

# An estimate is trusted when it is more than this many standard errors from the threshold.
_STANDARD_ERRORS = 7


def _split_lines() -> Column:
    return split(frames.text_or_empty(), "\n")


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the row key, ``position``, ``line`` digest and ``site`` hash per non-blank line."""
    require_columns(docs, [site_col], "the documents")
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")
    df = frames.texts(docs, *frames.row_key(), site_hash)
    lines = df.select(
        *ROW_KEY, "site", posexplode(_split_lines()).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    return lines.filter(col("line") != "").withColumn("line", unhex(md5("line")))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, log_size: int, store: Store
) -> DataFrame:
    """Return the digests of lines that occur on at least ``min_sites`` sites."""
    line_sites = lines.filter(col("site").isNotNull()).select("line", "site")
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**log_size))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", log_size)).alias("estimate")
    estimates = line_sites.groupBy("line").agg(estimate)
    estimates = store(estimates.filter(col("estimate") >= min_sites - margin))

    above_margin = col("estimate") > min_sites + margin
    borderline = frames.filter_by_keys(
        line_sites, estimates.filter(~above_margin).select("line")
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    confirmed = exact_counts.filter(col("sites") >= min_sites).select("line")
    return store(estimates.filter(above_margin).select("line").union(confirmed))


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_log_size: int = SKETCH_LOG_SIZE,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each document's ``text``.

    Adds or overwrites the ``n_lines`` and ``n_removed`` columns; all others are unchanged. Lines
    are split on line feeds and trimmed of whitespace for comparison. Blank lines are always kept.
    Rows where ``site_col`` is null are cleaned but do not contribute to site counts, and duplicate
    rows do not inflate them. Null text stays null and, like empty text, has zero lines. Ids may be
    null, and empty input produces empty output.
    """
    if min_sites < 1:
        raise InputError("A line must occur on at least one site to be boilerplate")
    with frames.workspace(docs.sparkSession, "boilerplate") as store:
        lines = store(_explode_lines(docs, site_col))
        matches = frames.filter_by_keys(
            lines, _find_boilerplate_lines(lines, min_sites, sketch_log_size, store)
        )
        removals = frames.stored(
            matches.groupBy(*ROW_KEY).agg(collect_set("position").alias("cut"))
        )

    df = frames.wrap_rows(docs, *frames.row_key()).join(removals, ROW_KEY, "left")
    text, lines = col("row.text"), col("lines")
    df = df.withColumn("lines", split(text, "\n"))
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), "cut")
    cleaned = array_join(
        transform(keep_positions, lambda position: lines[position]), "\n"
    )
    return frames.unwrap_rows(
        df,
        text=when(col("cut").isNull(), text).otherwise(cleaned),
        n_lines=when(text != "", size(lines)).otherwise(0).cast("long"),
        n_removed=coalesce(array_size("cut"), lit(0)).cast("long"),
    )
