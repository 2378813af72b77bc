"""Test that sequence packing round-trips the tokenizer's token ids exactly."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from demandlab.errors import InputError
from demandlab.llm import packing
from demandlab.llm.packing import PackingConfig, assemble_sequences, pack_documents
from demandlab.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    token_pieces,
    tokenizer_path,
)
from tests.llm.corpus import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_pandas

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́'.ΣİA1😀",
    *"ßÉÿ×-/#",
    *("'s", "'ll", "ΟΔΟΣ", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def word_file():
    return tokenizer_path("word_bpe_49k.json")


def encode_rows(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @given(st.lists(TEXTS, min_size=1, max_size=5))
    @settings(max_examples=300, deadline=None)
    def assert_ids_match(texts):
        ((_, ids, offsets),) = encoder.ids(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


@pytest.fixture(scope="module")
def rows():
    lengths = np.random.default_rng(0).lognormal(4.5, 1.2, 700).astype(int)
    return [
        *((i, generate_text(i, n)) for i, n in enumerate(lengths)),
        (900, None),
        (901, generate_text(0, 20_000)),
    ]


@pytest.fixture(scope="module")
def pieces(spark, rows, word_file):
    packed_df = pack_documents(
        make_documents(spark, rows), word_file, 1, PackingConfig(lane_bytes=800_000)
    )
    return to_pandas(packed_df, "sequence_id", "offset")


def test_pieces_reconstruct_every_document(pieces, rows, word_file):
    pieces_by_doc = pieces.sort_values("start").groupby("doc_id")
    for (doc_id, _), expected in zip(rows, encode_rows(word_file, rows), strict=True):
        doc_pieces = pieces_by_doc.get_group(doc_id)
        assert (
            np.frombuffer(b"".join(doc_pieces.ids), TOKEN_ID_DTYPE).tolist() == expected
        )
        assert list(doc_pieces.start) == list(
            doc_pieces.length.cumsum() - doc_pieces.length
        )
        assert (
            set(doc_pieces.doc_tokens) == {doc_pieces.length.sum()} == {len(expected)}
        )


def test_at_most_one_sequence_per_partition_is_padded(pieces):
    sequences = pieces.groupby("sequence_id").agg(
        used=("length", "sum"), tier=("tier", "first")
    )
    assert (
        pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length
    ).all()
    assert (
        set(sequences.tier) == {512, 1024, 2048}
        and (sequences.used <= sequences.tier).all()
    )
    padded = sequences[sequences.used < sequences.tier]
    assert len(padded) <= 2 and (padded.tier == 2048).all()
    assert (
        pieces[pieces.tier == 2048].length <= 512
    ).any(), "short pieces fill long windows"


def test_steps_use_one_tier_and_balance_device_load(pieces):
    steps = pieces.assign(cost=pieces.length**2).groupby("step_id")
    assert (steps.tier.nunique() == 1).all()
    full_steps = [step for _, step in steps if step.length.sum() == 8 * 2048]
    assert len(full_steps) >= len(steps) - 2 * 4
    costs = np.array([step.groupby("device").cost.sum() for step in full_steps])
    assert costs.max(axis=1).sum() < 1.15 * costs.mean(axis=1).sum()


def test_all_edge_case_rows_are_packed_into_padded_sequences(spark, word_file):
    rows = make_edge_case_rows(10) + [(None, None)] * 25_000
    packed_df = pack_documents(
        make_documents(spark, rows), word_file, 1, PackingConfig((64, 256), 2, 1 << 30)
    )
    sequences = assemble_sequences(packed_df, pad_id=70_000).collect()
    token_counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        assert ids[sum(row.lengths) :] == [70_000] * (row.tier - sum(row.lengths))
        token_counts.update(ids[: sum(row.lengths)])
    assert token_counts == Counter(
        token for ids in encode_rows(word_file, rows) for token in ids
    )


def last_shuffle_bytes(df):
    """Return the uncompressed size of the last shuffle. ``df`` must already have been collected."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("dataSize").value()


def test_small_vocabulary_shuffles_about_two_bytes_per_token(spark, rows, word_file):
    packed_df = pack_documents(make_documents(spark, rows), word_file, 1)
    n_tokens = sum(row.length for row in packed_df.collect())
    assert 2 * n_tokens < last_shuffle_bytes(packed_df) < 2.5 * n_tokens


@pytest.mark.parametrize("end_id", [65_535, 65_536])
def test_edge_case_rows_pack_identically_with_short_and_full_ids(
    spark, word_file, monkeypatch, end_id
):
    def tokenize_without_short_ids(*args):
        return token_pieces(*args).withColumn(
            "short_ids", lit(None).cast("array<smallint>")
        )

    rows = [
        *make_edge_case_rows(10),
        *((doc_id, word) for doc_id in (None, 99) for word in "abcdefgh"),
    ]
    pack_args = (
        make_documents(spark, rows),
        word_file,
        end_id,
        PackingConfig((64, 256), 2, 100_000),
    )
    baseline_rows = sort_rows(pack_documents(*pack_args))
    monkeypatch.setattr(packing, "token_pieces", tokenize_without_short_ids)
    assert baseline_rows == sort_rows(pack_documents(*pack_args))


@pytest.mark.parametrize("tiers", [(), (0,), (512, 512), (512, 768)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(InputError):
        PackingConfig(tiers)
