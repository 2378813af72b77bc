"""Tokenize documents and split the token ids into pieces that fit a context window."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from demandlab.errors import InputError
from demandlab.llm import arrays, frames

# Ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

Encoded = tuple[slice, np.ndarray, np.ndarray]

# Target batch size in bytes. Each distinct word is encoded once per batch.
_VOCABULARY_BYTES = 20_000_000
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
# Whitespace and word-ending edge cases, used to check if a tokenizer encodes words independently.
_PROBE_TEXT = " It's 42,  The\tEND.\r\nÉté \u0301a\x0b\x0c(x) why?! so;- thus:) unheardofword,\n\n"


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], column: pa.Array
) -> pa.Array:
    dict_array = column.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class Encoder:
    """Tokenizer wrapper that encodes each distinct word only once when that yields the same ids.

    This applies to tokenizers that are case-insensitive, drop whitespace, split letters from
    punctuation and use an end-of-word suffix. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Plain lowercase words can skip the expensive normalization and pre-tokenization steps.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(False, use_regex=False),
            ]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items()
        self._word_ends = np.array(
            [i for token, i in vocabulary if suffix and suffix in token]
        )
        probe = pa.array([_PROBE_TEXT])
        ((_, per_word_ids, _),) = self._word_by_word(probe)
        self._by_word = per_word_ids.tobytes() == self._whole(probe)[0].as_py()

    def _whole(self, texts: pa.Array) -> pa.Array:
        def encode_text(text: str) -> bytes:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

        return pa.array(map(encode_text, texts.to_pylist()), pa.binary())

    def _letters(self, words: pa.Array) -> pa.Array:
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        lines = pc.binary_join(
            arrays.to_list_array(words, line_offsets), " "
        ).to_pylist()
        encodings = (self._bare.encode_batch_fast([line])[0] for line in lines)
        ids = np.concatenate(
            [
                np.zeros(0, TOKEN_ID_DTYPE),
                *(np.array(enc.ids, TOKEN_ID_DTYPE) for enc in encodings),
            ]
        )
        byte_offsets = (
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(byte_offsets) != len(words) + 1:
            return self._whole(words)
        return arrays.byte_slices(ids, byte_offsets[:-1], byte_offsets[1:])

    def _words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letter_ids = _encode_distinct(self._letters, pc.utf8_lower(letters)).fill_null(
            b""
        )
        remainder_ids = _encode_distinct(self._whole, pc.coalesce(punctuation, words))
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _word_by_word(self, texts: pa.Array) -> Iterator[Encoded]:
        chunks = list(arrays.chunks(texts))
        words = [
            pc.ascii_split_whitespace(texts[chunk].cast(pa.string()))
            for chunk in chunks
        ]
        chunk_offsets = [
            arrays.sizes_to_offsets(arr.value_lengths().to_numpy()) for arr in words
        ]
        words = (
            pa.chunked_array(arr.flatten() for arr in words).dictionary_encode().chunks
        )
        pa.default_memory_pool().release_unused()
        encoded = self._words(words[-1].dictionary)
        pa.default_memory_pool().release_unused()
        for chunk, text_offsets, chunk_words in zip(
            chunks, chunk_offsets, words, strict=True
        ):
            data, byte_offsets = arrays.flatten_bytes(encoded.take(chunk_words.indices))
            yield chunk, data.view(TOKEN_ID_DTYPE), byte_offsets[
                text_offsets
            ] // TOKEN_ID_DTYPE.itemsize

    def ids(self, texts: pa.Array) -> Iterator[Encoded]:
        """Yield the slice, flattened token ids and per-text offsets for each chunk of texts."""
        if self._by_word:
            yield from self._word_by_word(texts)
            return
        for chunk in arrays.chunks(texts):
            data, byte_offsets = arrays.flatten_bytes(self._whole(texts[chunk]))
            yield chunk, data.view(
                TOKEN_ID_DTYPE
            ), byte_offsets // TOKEN_ID_DTYPE.itemsize


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches large enough to amortize encoding their distinct words."""
    buffer: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        for chunk in arrays.chunks(batch["text"], frames.BYTES_PER_BATCH):
            buffer.append(batch[chunk])
            if sum(buffered.nbytes for buffered in buffer) >= _VOCABULARY_BYTES:
                yield flush()
    if buffer:
        yield flush()


def _to_short_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Downcast each piece's ids to 16-bit integers, or return all nulls if any id is too large."""
    if ids.max() > np.iinfo(np.uint16).max:
        return pa.nulls(len(offsets) - 1, pa.list_(pa.int16()))
    # Spark has no unsigned types, so ids above 32,767 wrap around to negative values.
    return arrays.to_list_array(ids.astype(np.int16), offsets)


def piece_ids(pieces: pa.RecordBatch) -> Iterator[bytes]:
    """Yield each piece's ``ids``, restoring null values from ``short_ids``."""
    short_ids, offsets = arrays.flatten_lists(pieces["short_ids"])
    for ids, (start, end) in zip(
        pieces["ids"].to_pylist(), pairwise(offsets), strict=True
    ):
        yield (
            short_ids[start:end].astype(np.uint16).astype(TOKEN_ID_DTYPE).tobytes()
            if ids is None
            else ids
        )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, context_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into full windows plus any remainder.

    Returns ``doc_id``, ``doc_tokens``, the piece's ``start`` token offset and its ``ids``.
    ``short_ids`` stores the same ids in half the bytes, and may be null if ids exceed 65,535. The
    tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    frames.prepare_text_tasks(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in _rebatch_by_size(batches):
            for chunk, ids, offsets in encoder.ids(batch["text"]):
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                piece_offsets = arrays.sizes_to_offsets(
                    -(-np.diff(offsets) // context_length)
                )
                doc_indices = arrays.offsets_to_segment_ids(piece_offsets)
                starts = (
                    np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ) * context_length
                token_offsets = np.append(offsets[doc_indices] + starts, len(ids))
                byte_offsets = token_offsets * TOKEN_ID_DTYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "doc_tokens": np.diff(offsets)[doc_indices],
                        "start": starts,
                        "ids": arrays.byte_slices(
                            ids, byte_offsets[:-1], byte_offsets[1:]
                        ),
                        "short_ids": _to_short_ids(ids, token_offsets),
                    }
                )

    schema = "doc_id long, doc_tokens long, start long, ids binary, short_ids array<smallint>"
    return frames.texts(docs).mapInArrow(tokenize, schema)
