"""Detect benchmark contamination in training documents using a broadcast index of hashed n-grams.

A word is a run of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased. A
*window* is ``n`` consecutive words of a benchmark item, or all words of a shorter item. Every
n-gram in a document is hashed and looked up, and each hit is verified against the window's text.
The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from demandlab.errors import InputError, require_columns
from demandlab.llm import arrays, frames
from demandlab.llm.words import ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 1 << 27

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCHES_SCHEMA = (
    "struct<n_words: long, hits: array<long>, items: array<long>, cuts: array<long>>"
)
_PREFILTER_SLOTS_PER_WINDOW = 16
_BYTES_PER_WINDOW = 64


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Return each distinct ``window`` (space-joined words) and the ``items`` that contain it."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    words = regexp_extract_all(
        frames.ascii_lower(frames.text_or_empty()), lit(_WORD_PATTERN), 0
    )
    items = benchmark.select(
        col("item_id").cast("long").alias("item"), words.alias("words")
    )
    starts = sequence(lit(1), greatest(F.size("words") - n + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, n), " ")
    )
    rows = items.select("item", explode(windows).alias("window")).filter(
        col("window") != ""
    )
    return rows.groupBy("window").agg(collect_set("item").alias("items"))


def _build_window_index(windows: DataFrame) -> dict:
    """Build a hash-sorted index of the windows, with a prefilter that rejects most non-matches."""
    table = windows.toArrow()
    texts = table["window"].combine_chunks()
    hashes = np.zeros(len(texts), np.uint64)
    lengths = set()
    for chunk in arrays.chunks(texts):
        words = split_words(texts[chunk], ALPHANUMERIC)
        hashes[chunk] = words.hashes.spans(words.bounds[:-1], words.bounds[1:])
        lengths.update(np.diff(words.bounds).tolist())
    prefilter = np.zeros(
        1 << (_PREFILTER_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool
    )
    prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
    order = np.argsort(hashes)
    return {
        "lengths": sorted(lengths),
        "sieve": prefilter,
        "hashes": hashes[order],
        "texts": texts.take(order).cast(pa.binary()),
        "items": table["items"].combine_chunks().take(order),
    }


def _find_window_matches(
    words: Words, n: int, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word and window id of each verified match of an ``n``-word window."""
    starts, _ = words.ngrams(n)
    hashes = words.hashes.spans(starts, starts + n)
    is_candidate = index["sieve"][hashes.view(np.int64) & (len(index["sieve"]) - 1)]
    low, high = (
        index["hashes"].searchsorted(hashes[is_candidate], side)
        for side in ("left", "right")
    )
    starts = np.repeat(starts[is_candidate], high - low)
    window_ids = arrays.expand_ranges(low, high)

    word_ids, inverse = np.unique(
        arrays.expand_ranges(starts, starts + n), return_inverse=True
    )
    word_bytes = arrays.byte_slices(
        words.data, words.starts[word_ids], words.ends[word_ids]
    ).take(inverse)
    candidates = pc.binary_join(
        arrays.to_list_array(word_bytes, np.arange(len(starts) + 1) * n), b" "
    )
    verified = pc.equal(candidates, index["texts"].take(window_ids)).to_numpy(
        zero_copy_only=False
    )
    return starts[verified], window_ids[verified]


def _scan(texts: pa.Array, prev_matches: pa.Array, index: dict) -> pa.Array:
    """Scan ``texts`` for the windows in ``index`` and merge the results with ``prev_matches``.

    ``hits`` holds the positions of a text's matched words, and ``cuts`` holds the alternating
    start and end byte offsets of each run of matched words.
    """
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    prev_values, offsets = arrays.flatten_lists(pc.struct_field(prev_matches, "hits"))
    is_hit = np.zeros(len(words.starts), bool)
    is_hit[prev_values + words.bounds[arrays.offsets_to_segment_ids(offsets)]] = True
    prev_values, offsets = arrays.flatten_lists(pc.struct_field(prev_matches, "items"))
    pairs = [np.column_stack([arrays.offsets_to_segment_ids(offsets), prev_values])]
    for n in index["lengths"]:
        starts, window_ids = _find_window_matches(words, n, index)
        is_hit[arrays.expand_ranges(starts, starts + n)] = True
        text_ids, window_ids = np.unique(
            [arrays.find_segment_ids(words.bounds, starts), window_ids], axis=1
        )
        items, offsets = arrays.flatten_lists(index["items"].take(window_ids))
        pairs.append(
            np.column_stack([text_ids[arrays.offsets_to_segment_ids(offsets)], items])
        )

    item_text_ids, items = np.unique(np.concatenate(pairs), axis=0).T
    hits = np.flatnonzero(is_hit)
    span_starts, span_ends = arrays.merge_ranges(hits, hits + 1, words.bounds)
    text_starts = words.byte_bounds[arrays.find_segment_ids(words.bounds, span_starts)]
    cuts = np.column_stack(
        [
            words.starts[span_starts] - text_starts,
            words.ends[span_ends - 1] - text_starts,
        ]
    )
    relative_hits = hits - words.bounds[arrays.find_segment_ids(words.bounds, hits)]
    matches = {
        "n_words": np.diff(words.bounds),
        "hits": arrays.to_list_array(relative_hits, hits.searchsorted(words.bounds)),
        "items": arrays.to_list_array(
            items, item_text_ids.searchsorted(np.arange(len(texts) + 1))
        ),
        "cuts": arrays.to_list_array(
            cuts.ravel(), 2 * span_starts.searchsorted(words.bounds)
        ),
    }
    return pa.record_batch(matches).to_struct_array()


def _partition_windows(windows: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the windows into the fewest partitions that each fit in ``max_bytes``."""
    size = octet_length("window") + 8 * F.size("items") + _BYTES_PER_WINDOW
    total, largest = windows.agg(F.sum(size), F.max(size)).first()
    if (largest or 0) > max_bytes:
        raise InputError(
            f"A single window takes more than the {max_bytes} bytes of a broadcast"
        )
    for n_partitions in count(math.ceil((total or 1) / max_bytes)):
        partition_id = pmod(xxhash64("window"), lit(n_partitions))
        sizes = windows.groupBy(partition_id).agg(F.sum(size).alias("size"))
        if n_partitions == 1 or sizes.filter(col("size") > max_bytes).isEmpty():
            return (windows.filter(partition_id == i) for i in range(n_partitions))


def _scan_for_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    frames.prepare_text_tasks(rows.sparkSession)
    index = rows.sparkSession.sparkContext.broadcast(_build_window_index(windows))

    @arrow_udf(_MATCHES_SCHEMA)
    def scan_windows(texts: pa.Array, prev_matches: pa.Array) -> pa.Array:
        results = [
            _scan(texts[chunk], prev_matches[chunk], index.value)
            for chunk in arrays.chunks(texts)
        ]
        return pa.concat_arrays(results) if results else prev_matches

    return rows.withColumn(
        "found", scan_windows(coalesce("row.text", lit("")), "found")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, n: int, max_bytes: int
) -> DataFrame:
    """Return wrapped documents with matches in ``found``, using one pass per window partition."""
    require_columns(docs, ["text"], "the documents")
    if n < 1:
        raise InputError("A window must have at least one word")
    rows = frames.wrap_rows(docs, lit(None).cast(_MATCHES_SCHEMA).alias("found"))
    with frames.workspace(docs.sparkSession, "benchmark") as store:
        for i, partition in enumerate(
            _partition_windows(store(benchmark_windows(benchmark, n)), max_bytes)
        ):
            rows = _scan_for_windows(frames.stored(rows) if i else rows, partition)
    return rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit`` and sorted matching ``item_ids``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A word is a hit if it is part of any
    window match. Null and empty texts have no words, in either input. An item with a null id
    produces hits but is not listed, and a duplicate id is listed once. Rows with null or duplicate
    ids are all reported, extra columns are ignored, and empty input gives empty output. If the
    windows exceed ``max_broadcast_bytes``, the scan takes multiple passes with the same result.
    """
    rows = _find_benchmark_matches(
        frames.texts(docs), benchmark, n, max_broadcast_bytes
    )
    n_hit = F.size("found.hits").cast("long").alias("n_hit")
    return rows.select(
        "row.doc_id", "found.n_words", n_hit, col("found.items").alias("item_ids")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that have no benchmark match, with all columns unchanged."""
    rows = _find_benchmark_matches(docs, benchmark, n, max_broadcast_bytes)
    return frames.unwrap_rows(rows.filter(F.size("found.hits") == 0))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with the matched spans removed from ``text``. A null text stays null."""
    rows = _find_benchmark_matches(docs, benchmark, n, max_broadcast_bytes)
    rows = rows.withColumn("bytes", col("row.text").cast("binary"))
    cuts = col("found.cuts")

    def get_clean_segment(index: Column) -> Column:
        start = coalesce(get(cuts, index - 1), lit(0)).cast("int")
        end = coalesce(get(cuts, index), length("bytes")).cast("int")
        return substring("bytes", start + 1, end - start).cast("string")

    clean_text = array_join(
        transform(sequence(lit(0), F.size(cuts), lit(2)), get_clean_segment), ""
    )
    return frames.unwrap_rows(
        rows, text=when(F.size(cuts) > 0, clean_text).otherwise(col("row.text"))
    )
