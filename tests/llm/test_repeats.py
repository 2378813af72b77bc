"""Test repeat removal against brute-force window counts and suffix order against a naive sort."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlab.errors import InputError
from demandlab.llm.prefix_free import suffix_order
from demandlab.llm.repeats import BLOCK_BYTES, MIN_LENGTH, remove_repeats
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 9, b"the quick brown fox", b"jumps over"]
)


@given(
    st.lists(st.lists(FRAGMENTS, max_size=25).map(b"".join), max_size=6),
    st.integers(1, 12),
)
@settings(max_examples=300, deadline=None)
def test_prefix_free_suffix_order_matches_naive_sort(texts, spacing):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = suffix_order(
        pa.array(texts, pa.binary()), np.arange(len(suffixes)), spacing
    )
    assert [suffixes[position] for position in suffix_array] == sorted(suffixes)


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        spans = [
            list(span)
            for is_repeat, span in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [
            (span[0], span[-1] + 1) for span in spans
        ], remaining_bytes


def make_repetitive_rows():
    passage = generate_text(1, 120)
    base_text = generate_text(2, 700)
    at_threshold, below_threshold = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in (3, 4)
    )
    texts = [
        f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 40 - i)}"
        for i in range(40)
    ]
    texts += [apply_random_edits(base_text, seed, seed) for seed in range(8)]
    texts += [f"<{at_threshold[:400]}>", f"[{at_threshold[:400]}]"]
    texts += [f"<{below_threshold[:399]}>", f"[{below_threshold[:399]}]"]
    texts += [
        "a" * 400,
        "b" * 401,
        "\0" * 900,
        "spam " * 3000,
        f"{generate_text(5, 80)}|{generate_text(5, 80)}",
    ]
    # The first two texts concatenate to the third; matches must not cross document boundaries.
    full_text = generate_text(6, 100)
    texts += [full_text[:290], full_text[290:], full_text]
    return [*enumerate(texts), *make_edge_case_rows(1000)]


@pytest.mark.parametrize(
    "length, block_bytes", [(400, 1 << 17), (400, 3000), (24, 20_000)]
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, block_bytes):
    rows = make_repetitive_rows()
    actual = remove_repeats(make_documents(spark, rows), length, block_bytes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, length))


def make_duplicate_heavy_rows():
    # A synthetic header and footer, each appearing in enough contexts to overflow a block.
    # Both are shorter than a window, so only duplicates share a text's outermost window.
    header = generate_text(7, 100)[:350]
    footer = generate_text(8, 100)[:350]
    texts = [f"{header} {generate_text(1000 + i, 30)}" for i in range(450)]
    texts += [f"{generate_text(2000 + i, 30)} {footer}" for i in range(450)]
    rows = list(enumerate(texts))
    duplicates_with_new_ids = enumerate(texts[::3], len(texts))
    return [*rows, *duplicates_with_new_ids, *rows[1::3] * 2]


@pytest.mark.parametrize("block_bytes", [1, BLOCK_BYTES, 1 << 30])
def test_removes_all_bytes_of_duplicates_regardless_of_anchor_skew(spark, block_bytes):
    rows = make_duplicate_heavy_rows()
    actual = remove_repeats(
        make_documents(spark, rows), block_bytes=block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, MIN_LENGTH))


def test_empty_input_produces_no_rows_and_too_short_length_is_rejected(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
    with pytest.raises(InputError):
        remove_repeats(make_documents(spark, []), 3)
