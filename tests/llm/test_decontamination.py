"""Test decontamination against brute-force n-gram matching. Benchmark items are synthetic."""

import re
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from demandlab.llm import decontamination
from demandlab.llm.words import ALPHANUMERIC, split_words
from demandlab.runtime import create_small_dataframe
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION = (
    "Which of the two quick brown foxes jumped over the lazy dog in 1999, and why?"
)
ITEMS = [
    *(
        (9, QUESTION),
        (10, f"{QUESTION} Explain."),
        (11, "Green ideas"),
        (11, "sleep furiously"),
    ),
    *(
        (12, None),
        (13, " ?! "),
        (None, "nameless item"),
        (14, "École"),
        (15, generate_text(1, 300)),
    ),
]
TEXTS = [
    f"Before. {QUESTION.upper().replace(' ', ' --_ ')} After.",
    "of the two quick brown foxes jumped over the lazy cat",
    "of the two quick brown foxes jumped over the cat",
    *("colourless green", "ideas, sleep; furiously! é green ideas", "a nameless item"),
    *("école", "ÉCOLE"),
    f"{generate_text(2, 30_000)} {generate_text(1, 300)}",
]
ROWS = [
    *enumerate(TEXTS),
    *make_edge_case_rows(100),
    (None, "green ideas"),
    (None, "green ideas"),
]


def find_words(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text):
    """Return the text's words, the contaminated word positions and the matching item ids."""
    window_index = defaultdict(set)
    for item_id, item_text in ITEMS:
        item_tokens = [word[0] for word in find_words(item_text)]
        for i in range(max(len(item_tokens) - 9, min(len(item_tokens), 1))):
            window_index[tuple(item_tokens[i : i + 10])].add(item_id)
    words = find_words(text)
    matched_positions = set()
    matched_item_ids = set()
    tokens = [word[0] for word in words]
    for n in {len(window) for window in window_index}:
        for i in range(len(words) - n + 1):
            if item_ids := window_index.get(tuple(tokens[i : i + n])):
                matched_positions.update(range(i, i + n))
                matched_item_ids |= item_ids - {None}
    return words, matched_positions, sorted(matched_item_ids)


@pytest.fixture(scope="module")
def items(spark):
    return create_small_dataframe(spark, ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_bytes", [1 << 20, 16_000])
def test_finds_contamination_in_single_or_multiple_passes(spark, items, max_bytes):
    actual_df = decontamination.find_contamination(
        make_documents(spark, ROWS), items, 10, max_bytes
    )
    expected = [(doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS]
    assert sort_rows(actual_df) == sort_rows(
        (i, len(words), len(positions), ids) for i, words, positions, ids in expected
    )


def test_removes_contaminated_documents_or_spans(spark, items):
    docs_df = make_documents(spark, ROWS)
    clean_rows = [row for row in ROWS if not brute_force_contamination(row[1])[1]]
    assert sort_rows(
        decontamination.drop_contaminated(docs_df, items)
    ) == with_conflicting_columns(clean_rows)

    def remove_matched_spans(text):
        words, matched_positions, _ = brute_force_contamination(text)
        for is_match, span in groupby(
            reversed(range(len(words))), matched_positions.__contains__
        ):
            if is_match:
                encoded, span = text.encode(), list(span)
                text = (
                    encoded[: words[span[-1]].start()] + encoded[words[span[0]].end() :]
                ).decode()
        return text

    expected = with_conflicting_columns(
        (doc_id, remove_matched_spans(text)) for doc_id, text in ROWS
    )
    assert (
        sort_rows(decontamination.remove_contaminated_spans(docs_df, items)) == expected
    )


def test_empty_benchmark_keeps_all_documents(spark, items):
    clean_df = decontamination.drop_contaminated(
        make_documents(spark, ROWS), items.limit(0)
    )
    assert sort_rows(clean_df) == with_conflicting_columns(ROWS)


def test_hash_collision_is_not_a_match(items):
    window_index = decontamination._build_window_index(
        decontamination.benchmark_windows(items.filter("item_id = 11"))
    )
    words = split_words(pa.array(["green ideas"]), ALPHANUMERIC)
    assert len(decontamination._find_window_matches(words, 2, window_index)[0]) == 1
    colliding_index = window_index | {"texts": pa.array([b"other words"] * 2)}
    assert len(decontamination._find_window_matches(words, 2, colliding_index)[0]) == 0
