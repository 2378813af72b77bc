"""Test fuse filters, snapshots and exact deduplication, with in-memory grouping as reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from demandlab.errors import InputError
from demandlab.llm import exact_dedup, frames
from demandlab.llm.exact_dedup import Snapshot, ingest, get_new_documents
from demandlab.llm.fuse_filter import FuseFilter
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b ",
    "A b",
    "a\xa0b",
]
ROWS = [
    *enumerate(
        [
            *WHITESPACE_VARIANTS,
            *(generate_text(i % 70, 9) if i % 3 else "crowd" for i in range(900)),
        ]
    ),
    *make_edge_case_rows(1000),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 50_000)
    members = keys[:n_keys]
    non_members = keys[n_keys:]
    fuse_filter = FuseFilter.of(np.tile(members, 2))
    assert fuse_filter.may_hold(members).all()
    assert fuse_filter.may_hold(non_members).mean() < 1.5 / 256
    assert len(fuse_filter.table) < 1.35 * n_keys + 200


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_report_matches_reference_grouping(spark, batches):
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_duplicates(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert sort_rows(
        exact_dedup.find_exact_duplicates(make_documents(spark, ROWS), batches)
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_text(spark):
    deduplicated_df = exact_dedup.drop_exact_duplicates(make_documents(spark, ROWS))
    assert sort_rows(deduplicated_df) == with_conflicting_columns(
        group[0] for group in group_duplicates(ROWS).values()
    )


def test_digest_collisions_are_resolved_by_comparing_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_digest", lambda sha256: xxhash64(sha256) % 16)
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 8)
    existing_rows = [(i, generate_text(i, 9)) for i in range(30)]
    incoming_rows = [(-i, generate_text(i // 2, 9)) for i in range(20, 240)]
    first_snapshot = ingest(
        make_documents(spark, existing_rows), [], str(tmp_path / "first")
    )
    batch_df = make_documents(spark, incoming_rows)
    second_snapshot = ingest(
        batch_df, [Snapshot(spark, first_snapshot.path)], str(tmp_path / "second")
    )
    new_rows = [
        (doc_id, text) for doc_id, text in incoming_rows if doc_id < -60 and doc_id % 2
    ]
    assert sort_rows(
        get_new_documents(batch_df, second_snapshot)
    ) == with_conflicting_columns(new_rows)

    with pytest.raises(InputError, match="never changed"):
        ingest(batch_df, [], first_snapshot.path)
    with pytest.raises(InputError, match="no finished snapshot"):
        Snapshot(spark, str(tmp_path))


def test_snapshot_filter_passes_only_probable_matches(spark, tmp_path):
    docs_df = make_documents(spark, [(i, generate_text(i, 9)) for i in range(500)])
    snapshot = ingest(docs_df, [], str(tmp_path / "snapshot"))
    assert snapshot.positives(snapshot.entries()).count() == 500
    assert snapshot.positives(spark.range(5000).toDF("digest")).count() < 50


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame stored during a test."""
    plans, original_stored = [], frames.stored

    def record_plan_and_store(df, path=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df, path)

    monkeypatch.setattr(frames, "stored", record_plan_and_store)
    return plans


def test_each_batch_is_normalised_once_and_stored_without_a_shuffle(
    spark, stored_plans
):
    exact_dedup.find_exact_duplicates(
        frames.stored(make_documents(spark, ROWS)), batches=2
    )
    normalisation_plans = [plan for plan in stored_plans if "regexp_replace" in plan]
    assert [plan.count("regexp_replace") for plan in normalisation_plans] == [1, 1]
    assert not any("Exchange" in plan for plan in normalisation_plans)


@pytest.mark.parametrize("broadcast_keys", [0, frames.MAX_BROADCAST_KEYS])
def test_edge_cases_produce_one_entry_and_verdict_per_text(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    existing_rows = [(None, "crowd")] * 2 + [
        (7001, "a b"),
        (7000, "a\tb"),
        (7002, None),
        (5, "old"),
    ]
    first_snapshot = ingest(
        make_documents(spark, existing_rows), [], str(tmp_path / "first")
    )
    second_snapshot = ingest(
        make_documents(spark, ROWS), [first_snapshot], str(tmp_path / "second")
    )
    expected_entries = []
    expected_verdicts = []
    existing_groups = group_duplicates(existing_rows)
    for text, group in group_duplicates(ROWS).items():
        sha256 = hashlib.sha256(text.encode()).hexdigest()
        expected_entries.append((sha256, group[0][0], len(group), text))
        expected_verdicts.append(
            (
                sha256,
                len(group),
                text not in existing_groups,
                existing_groups.get(text, group)[0][0],
            )
        )
    assert sort_rows(second_snapshot.entries().drop("digest")) == sort_rows(
        expected_entries
    )
    assert sort_rows(second_snapshot.verdicts()) == sort_rows(expected_verdicts)


def test_report_looks_up_only_duplicated_texts(spark, monkeypatch):
    lookup_sizes, original_lookup = [], frames.lookup

    def lookup_spy(df, lookup_df, *args, **kwargs):
        lookup_sizes.append(lookup_df.count())
        return original_lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(frames, "lookup", lookup_spy)
    rows = [
        *make_edge_case_rows(10),
        (None, "alone"),
        (50, "a b"),
        (50, "a  b"),
        (None, "a b"),
    ]
    report_df = exact_dedup.find_exact_duplicates(make_documents(spark, rows)).drop(
        "text_sha256"
    )
    groups = group_duplicates(rows).values()
    assert lookup_sizes == [sum(len(group) > 1 for group in groups)]
    assert sort_rows(report_df) == sort_rows(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in groups
        for rank, (doc_id, _) in enumerate(group)
    )


def test_reingested_row_with_same_id_is_not_new(spark, tmp_path):
    existing_rows = [(1, "a b"), (None, "c"), (2, None)]
    new_rows = [(3, "d"), (None, "e")]
    first_snapshot = ingest(
        make_documents(spark, existing_rows), [], str(tmp_path / "first")
    )
    batch_df = make_documents(spark, existing_rows + new_rows * 2)
    second_snapshot = ingest(batch_df, [first_snapshot], str(tmp_path / "second"))
    assert sort_rows(
        get_new_documents(batch_df, second_snapshot)
    ) == with_conflicting_columns(new_rows)
