"""Exact substring deduplication using prefix-free parsing.

A *window* is a ``min_length``-byte substring of one text. The job identifies unique windows and
treats all others as duplicates. A unique value has a single location, which a simple aggregation
can preserve, so even a passage found in a third of all documents reduces to a count and never
becomes a hot key.

1. Parse all texts and count the phrases. A window containing a phrase that occurs once is unique.
2. The remaining windows are highly repetitive. Partition them into blocks by *anchor*, the minimum
   rolling hash in the window (its minimizer), so identical windows land in the same block. Adjacent
   windows with the same anchor are merged into one *piece*, and identical pieces are deduplicated
   with a count.
3. Sort each block's suffixes by combining the suffix arrays of the dictionary and the parse. A
   window is unique if its bytes differ from both adjacent windows in that order.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    substring,
    unhex,
    xxhash64,
)

from demandlab.errors import InputError
from demandlab.llm import arrays, frames
from demandlab.llm.arrays import RollingHash
from demandlab.llm.frames import ROW_KEY, Columns
from demandlab.llm.prefix_free import TRIGGER_BYTES, suffix_order, find_triggers

MIN_LENGTH = 400
BLOCK_BYTES = 1 << 17

_PHRASES_PER_WINDOW = 10
_MAX_WINDOWS_PER_PIECE = 4096
_COMPARISON_CHUNK_BYTES = 1 << 20

_ROW_KEY_SCHEMA = "id_key long, text_key long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _trigger_spacing(length: int) -> int:
    return max(2, length // _PHRASES_PER_WINDOW)


def _take_row_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> list[np.ndarray]:
    return [batch[name].to_numpy()[row_indices] for name in ROW_KEY]


def _pack_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each range of window starts within a text as one integer to reduce shuffle size."""
    return starts << 32 | ends


def _extract_phrases(batch: pa.RecordBatch, length: int) -> Columns:
    """Return each phrase's hash and the range of windows that contain it.

    Very short phrases are skipped because they do not justify the per-row overhead.
    """
    data, offsets = arrays.flatten_bytes(batch["text"])
    hashes = RollingHash(data)
    triggers = find_triggers(hashes, offsets, _trigger_spacing(length))
    text_ids = arrays.find_segment_ids(offsets, triggers)
    gaps = np.diff(triggers)
    fits_window = (np.diff(text_ids) == 0) & (gaps + TRIGGER_BYTES <= length)
    mask = fits_window & (2 * gaps >= _trigger_spacing(length))
    starts = triggers[:-1][mask]
    ends = triggers[1:][mask] + TRIGGER_BYTES
    text_ids = text_ids[1:][mask]
    windows = _pack_ranges(
        np.maximum(ends - length - offsets[text_ids], 0), starts + 1 - offsets[text_ids]
    )
    return (
        *_take_row_keys(batch, text_ids),
        hashes.spans(starts, ends).view(np.int64),
        windows,
    )


def _candidate_ranges(
    offsets: np.ndarray, unique_ranges: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges whose windows all start outside ``unique_ranges``."""
    packed, list_offsets = arrays.flatten_lists(unique_ranges)
    text_starts = offsets[arrays.offsets_to_segment_ids(list_offsets)]
    tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    starts = np.concatenate([text_starts + (packed >> 32), tail_starts])
    ends = np.concatenate([text_starts + (packed & 0xFFFFFFFF), offsets[1:]])
    order = np.argsort(starts)
    gap_starts = np.append(0, np.maximum.accumulate(ends[order])[:-1])
    gap_ends = starts[order]
    return (
        gap_starts[gap_starts < gap_ends],
        gap_ends[gap_starts < gap_ends] + length - 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_candidate_pieces(batch: pa.RecordBatch, length: int) -> Columns:
    """Group windows not yet known to be unique into consecutive runs with the same anchor."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    starts, ends = _candidate_ranges(offsets, batch["unique"], length)
    candidates, candidate_offsets = arrays.flatten_bytes(
        arrays.byte_slices(data, starts, ends)
    )
    anchor_bytes = length // 8
    min_hashes = _sliding_minimum(
        RollingHash(candidates).windows(anchor_bytes), length - anchor_bytes + 1
    )
    anchors = min_hashes[
        arrays.expand_ranges(candidate_offsets[:-1], candidate_offsets[1:] - length + 1)
    ]
    windows = arrays.expand_ranges(starts, ends - length + 1)

    index = np.arange(len(windows))
    is_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(windows - index)
    is_start |= (
        index - np.maximum.accumulate(index * is_start)
    ) % _MAX_WINDOWS_PER_PIECE == 0
    first = windows[is_start]
    last = windows[np.roll(is_start, -1)]
    text_ids = arrays.find_segment_ids(offsets, first)
    pieces = arrays.byte_slices(data, first, last + length)
    return (
        *_take_row_keys(batch, text_ids),
        first - offsets[text_ids],
        anchors[is_start].view(np.int64),
        pieces,
    )


def _unique_in_block(block: pa.RecordBatch, length: int) -> Columns:
    """Return the ranges of windows that occur exactly once across a block's pieces."""
    data, offsets = arrays.flatten_bytes(block["piece"])
    windows = arrays.expand_ranges(offsets[:-1], offsets[1:] - length + 1)
    order = suffix_order(block["piece"], windows, _trigger_spacing(length))
    is_unique = np.zeros(len(data), bool)
    is_unique[windows] = np.repeat(
        block["copies"].to_numpy() == 1, np.diff(offsets) - length + 1
    )

    window_data = sliding_window_view(data, length)
    candidates = np.flatnonzero(is_unique[order[:-1]] | is_unique[order[1:]])
    for chunk in np.array_split(
        candidates, len(candidates) * length // _COMPARISON_CHUNK_BYTES + 1
    ):
        matches = chunk[
            (window_data[order[chunk]] == window_data[order[chunk + 1]]).all(axis=1)
        ]
        is_unique[order[matches]] = is_unique[order[matches + 1]] = False

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    piece_ids = arrays.find_segment_ids(offsets, starts)
    shift = block["start"].to_numpy()[piece_ids] - offsets[piece_ids]
    return *_take_row_keys(block, piece_ids), _pack_ranges(starts + shift, ends + shift)


def _remove_repeated_spans(batch: pa.RecordBatch, length: int) -> Columns:
    """Return each text's repeated spans and remaining bytes, given all of its unique windows."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    starts, ends = arrays.merge_ranges(
        *_candidate_ranges(offsets, batch["unique"], length), offsets
    )
    text_starts = offsets[arrays.find_segment_ids(offsets, starts)]
    span_offsets = np.searchsorted(starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    deduped_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    deduped_data = np.delete(data, arrays.expand_ranges(starts, ends))
    deduped = arrays.byte_slices(
        deduped_data, deduped_offsets[:-1], deduped_offsets[1:]
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        arrays.to_list_array(spans, span_offsets),
        deduped,
    )


def _count_occurrences(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by ``key_cols`` and return each key's occurrence count (``copies``) and location.

    The location is only meaningful when the count is 1. An existing ``copies`` column is summed.
    """
    copies = F.sum("copies") if "copies" in df.columns else count("*")
    location_aggs = [
        F.min(name).alias(name)
        for name in df.columns
        if name not in (*key_cols, "copies")
    ]
    return df.groupBy(*key_cols).agg(copies.alias("copies"), *location_aggs)


def _filter_unique_windows(df: DataFrame, key_col: str) -> DataFrame:
    return (
        _count_occurrences(df, key_col)
        .filter(col("copies") == 1)
        .select(*ROW_KEY, "windows")
    )


def _unique_by_digest(pieces: DataFrame, length: int) -> DataFrame:
    """Find unique windows by counting SHA-256 digests, for anchors too large for one block."""
    offset = explode(sequence(lit(0), F.length("piece") - length)).alias("offset")
    start = col("start") + col("offset")
    digest = unhex(sha2(substring("piece", col("offset") + 1, length), 256))
    packed = shiftleft(start, 32) + start + 1
    windows = pieces.select("*", offset).select(
        *ROW_KEY, "copies", digest.alias("digest"), packed.alias("windows")
    )
    return _filter_unique_windows(windows, "digest")


def _collect_windows_by_text(windows: DataFrame) -> DataFrame:
    # Each task has few ranges per text, so partial aggregation before the shuffle would not help.
    grouped = windows.repartition(*ROW_KEY).groupBy(*ROW_KEY)
    return grouped.agg(collect_list("windows").alias("unique"))


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as half-open UTF-8 byte
    offsets) and ``kept`` (the remaining bytes; a span boundary may split a multi-byte character).

    All occurrences are removed, including overlapping ones within a text. Matches never cross
    document boundaries. Duplicate rows count as repeats, so their text is removed from every copy.
    Nothing is removed from null, empty or short texts. Null ids are preserved and extra columns are
    ignored. Empty input returns no rows.
    """
    if min_length < 2 * TRIGGER_BYTES:
        raise InputError(f"A repeat must be at least {2 * TRIGGER_BYTES} bytes long")
    keyed_docs = frames.texts(docs, *frames.row_key())
    with frames.workspace(docs.sparkSession, "repeats") as materialise:
        schema = f"{_ROW_KEY_SCHEMA}, phrase long, windows long"
        phrases = frames.map_texts(
            keyed_docs, _extract_phrases, schema, length=min_length
        )
        by_phrase = materialise(
            _collect_windows_by_text(_filter_unique_windows(phrases, "phrase"))
        )

        schema = f"{_ROW_KEY_SCHEMA}, start long, anchor long, piece binary"
        candidates = keyed_docs.join(by_phrase, ROW_KEY, "left")
        pieces = frames.map_texts(
            candidates, _extract_candidate_pieces, schema, length=min_length
        )
        pieces = materialise(
            _count_occurrences(pieces, "anchor", "piece").withColumn(
                "size", F.length("piece")
            )
        )
        anchor_sizes = pieces.groupBy("anchor").agg(F.sum("size").alias("load"))
        hot_anchors = materialise(
            anchor_sizes.filter(col("load") > block_bytes).select("anchor")
        )

        n_blocks = math.ceil((pieces.agg(F.sum("size")).first()[0] or 1) / block_bytes)
        blocks = frames.filter_by_keys(pieces, hot_anchors, "anti").withColumn(
            "block", pmod(xxhash64("anchor"), lit(n_blocks))
        )
        schema = f"{_ROW_KEY_SCHEMA}, windows long"
        by_suffix = frames.map_groups(
            blocks, ["block"], _unique_in_block, schema, length=min_length
        )
        by_digest = _unique_by_digest(
            frames.filter_by_keys(pieces, hot_anchors), min_length
        )

        new_ranges = by_suffix.unionByName(by_digest).select(
            *ROW_KEY, array("windows").alias("unique")
        )
        grouped = (
            new_ranges.unionByName(by_phrase).repartition(*ROW_KEY).groupBy(*ROW_KEY)
        )
        unique_ranges = frames.stored(
            grouped.agg(flatten(collect_list("unique")).alias("unique"))
        )
    return frames.map_texts(
        keyed_docs.join(unique_ranges, ROW_KEY, "left"),
        _remove_repeated_spans,
        _RESULT_SCHEMA,
        length=min_length,
    )
