"""Test the similarity join against a brute-force all-pairs comparison."""

import logging
import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from demandlab.llm import frames
from demandlab.llm.chosen_path import SearchConfig, find_candidate_links
from demandlab.llm.components import connected_components
from demandlab.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from demandlab.llm.shingles import SKETCH_BITS, shingle_sets, minhash_signatures
from demandlab.runtime import create_small_dataframe
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    apply_random_edits,
    min_doc_id,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force_clusters(rows):
    """Return each row's cluster (a set of row indices) and its number of near-duplicate links."""
    row_shingles = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(row_shingles[i] & row_shingles[j])
        if 5 * n_shared >= 4 * (len(row_shingles[i]) + len(row_shingles[j]) - n_shared):
            n_links[i] += 1
            n_links[j] += 1
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return clusters, n_links


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 300)
    words = generate_text(2, 600).split()
    texts = [
        apply_random_edits(base_text, seed, 1 + seed % 8) for seed in range(120)
    ] + [base_text, base_text.upper()] * 5
    texts += [" ".join(words[start : start + 200]) for start in range(0, 400, 15)]
    texts += [
        f"{generate_text(3, 100)} {generate_text(300 + i, 40)}" for i in range(60)
    ]
    # Jaccard threshold cases: the two slices share 80 and 79 of the full text's 100 shingles.
    boundary_words = generate_text(4, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        "two words",
        "Two  words",
    ]
    texts += [generate_text(500 + i, 50) for i in range(40)]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(1000)]


@pytest.mark.parametrize(
    "search, block_sets",
    [(SearchConfig(), 256), (SearchConfig(bucket_limit=48, runs_at_once=3), 16)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, rows, search, block_sets, caplog
):
    clusters, n_links = brute_force_clusters(rows)
    expected = [
        (doc_id, min_doc_id(rows[i][0] for i in members), len(members), degree)
        for (doc_id, _), members, degree in zip(rows, clusters, n_links, strict=True)
    ]
    with caplog.at_level(logging.INFO, "demandlab.llm.chosen_path"):
        actual_df = find_near_duplicates(
            make_documents(spark, rows), search, block_sets
        )
    assert sort_rows(actual_df) == sort_rows(expected)
    assert (len(caplog.records) > 1) == (
        search != SearchConfig()
    ), "only deep runs need repeating"


def test_keeps_one_row_per_cluster(spark, rows):
    clusters = {frozenset(members) for members in brute_force_clusters(rows)[0]}
    canonical_rows = [
        min((rows[i] for i in c), key=lambda row: (row[0] is None, row[0]))
        for c in clusters
    ]
    assert sort_rows(
        drop_near_duplicates(make_documents(spark, rows))
    ) == with_conflicting_columns(canonical_rows)


def test_oversized_bucket_does_not_explode_corpus_again(spark, capsys):
    texts = [
        apply_random_edits(generate_text(1, 300), seed, 1) for seed in range(30)
    ] + [generate_text(2, 50), generate_text(3, 50)]
    tokens, sketches = minhash_signatures(*shingle_sets(pa.array(texts), 5))
    signatures = zip(range(len(texts)), tokens.tolist(), sketches.tolist(), strict=True)
    with frames.workspace(spark, "test") as store:

        def explain_and_store(df):
            df.explain()
            return store(df)

        signatures = store(
            create_small_dataframe(
                spark, signatures, "node long, tokens array<int>, sketch array<long>"
            )
        )
        links = find_candidate_links(
            signatures, SearchConfig(bucket_limit=8), explain_and_store
        ).collect()
    assert {node for link in links for node in link} == set(range(30))
    assert capsys.readouterr().out.count("Generate explode([0,1,2,3,4,5,6,7])") == 1


def store_shingle_sets(spark, texts, store):
    tokens, sketches = minhash_signatures(*shingle_sets(pa.array(texts), 5))
    signatures = zip(range(len(texts)), tokens.tolist(), sketches.tolist(), strict=True)
    return store(
        create_small_dataframe(
            spark, signatures, "node long, tokens array<int>, sketch array<long>"
        )
    )


@pytest.mark.parametrize("bucket_limit", [8, 4096])
def test_sketches_are_shuffled_only_for_sets_sharing_a_bucket(spark, bucket_limit):
    texts = [apply_random_edits(generate_text(1, 300), seed, 1) for seed in range(30)]
    texts += [generate_text(100 + i, 50) for i in range(200)]
    nodes_with_sketch = set()
    with frames.workspace(spark, "test") as store:

        def store_and_record_nodes(df):
            df = store(df)
            if "sketch" in df.columns:
                nodes_with_sketch.update(
                    row.node for row in df.select("node").collect()
                )
            return df

        signatures_df = store_shingle_sets(spark, texts, store)
        links = find_candidate_links(
            signatures_df,
            SearchConfig(bucket_limit=bucket_limit),
            store_and_record_nodes,
        ).collect()
    assert (
        nodes_with_sketch == {node for link in links for node in link} == set(range(30))
    )


def test_edge_case_rows_are_clustered_without_candidate_links(spark):
    rows = make_edge_case_rows(10)
    expected = [
        (doc_id, min_doc_id(rows[i][0] for i in members), len(members), degree)
        for (doc_id, _), members, degree in zip(
            rows, *brute_force_clusters(rows), strict=True
        )
    ]
    assert sort_rows(find_near_duplicates(make_documents(spark, rows))) == sort_rows(
        expected
    )


def test_signature_agreement_matches_recall_estimate_assumptions():
    full_texts = [generate_text(seed, 104) for seed in range(2000)]
    truncated_texts = [" ".join(text.split()[:84]) for text in full_texts]
    (tokens, sketch), (other_tokens, other_sketch) = (
        minhash_signatures(*shingle_sets(pa.array(texts), 5))
        for texts in (full_texts, truncated_texts)
    )
    agreement = (tokens == other_tokens).mean(axis=1)
    hamming_distance = np.bitwise_count((sketch ^ other_sketch).view(np.uint64)).sum(
        axis=1
    )
    assert (agreement.mean(), agreement.std()) == pytest.approx((0.8, 0.05), abs=0.005)
    assert hamming_distance.mean() / SKETCH_BITS == pytest.approx(0.1, abs=0.002)
    assert hamming_distance.max() <= SearchConfig().sketch_distance()


def test_deeper_runs_need_more_repetitions_to_reach_target_recall():
    config = SearchConfig()
    assert config.recall_after([6] * 8) < config.recall < config.recall_after([1] * 8)
    assert config.recall < config.recall_after([6] * 64)


def test_connected_components_of_long_sorted_path_and_star_graph(spark):
    links = [*pairwise(range(150)), *((5000, leaf) for leaf in range(1000, 1400))]
    with frames.workspace(spark, "test") as store:
        labels = dict(
            connected_components(
                create_small_dataframe(spark, links, "left long, right long"), store
            ).collect()
        )
    assert set(labels) == {node for link in links for node in link}
    assert len(set(labels.values())) == 2
    assert all(labels[a] == labels[b] == labels[labels[a]] for a, b in links)
