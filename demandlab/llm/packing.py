"""Hierarchical packing into training sequences of multiple lengths (Yao et al., 2025).

Each document piece is assigned to the smallest *tier* (context length) that fits it, so short
documents avoid the attention cost of a long context. Tiers are packed from longest to shortest. A
sequence starts with the longest piece in its tier, and its remaining capacity is filled greedily
with the longest pieces that fit, taken from the shorter tiers. When no piece fits, the shortest one
is split to fill the sequence.

Sequences with the same tier and similar attention cost are then grouped into training *steps* with
equal token counts, and distributed across devices to avoid stragglers.

Pieces are hashed into bounded-size logical partitions (the ``lane`` column) that are packed
independently, so token ids are shuffled only once, as 16-bit integers where possible. Within a
partition, only the last sequence needs padding and only the last step of each tier is incomplete.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandlab.errors import InputError
from demandlab.llm import frames
from demandlab.llm.tokenizing import TOKEN_ID_DTYPE, piece_ids, token_pieces
from demandlab.runtime import to_arrow_table

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
    }
)

_BYTES_PER_ROW = 512
# Duplicate rows hash to the same partition and can skew it, so limit the pieces packed at once.
_MAX_PIECES_PER_BATCH = 20_000


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context lengths, devices per step, text bytes per partition."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8
    lane_bytes: int = 1 << 23

    def __post_init__(self) -> None:
        if not self.tiers or min(*self.tiers, self.devices, self.lane_bytes) < 1:
            raise InputError("Tiers, devices and lane size must be positive")
        if any(
            longer <= shorter or longer % shorter
            for shorter, longer in pairwise(self.tiers)
        ):
            raise InputError("Each tier must be a larger multiple of the one before")

    def tier_of(self, length: int) -> int:
        """Return the smallest tier that fits ``length`` tokens."""
        return self.tiers[bisect_left(self.tiers, length)]


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, begin: int, end: int) -> "_Piece":
        ids = self.ids[begin * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(start=self.start + begin, length=end - begin, ids=ids)


def _pack_tiers(
    pieces: list[_Piece], config: PackingConfig
) -> dict[int, list[list[_Piece]]]:
    """Pack pieces into sequences by tier. An incomplete sequence is padded to the longest tier."""
    pending = sorted(
        pieces, key=lambda p: (p.length, p.doc_id is None, p.doc_id or 0, *p[1:])
    )
    packed: dict[int, list[list[_Piece]]] = {tier: [] for tier in config.tiers}
    while pending:
        tier = capacity = config.tier_of(pending[-1].length)
        sequence = []
        while capacity and pending:
            if n_fitting := bisect_right(pending, capacity, key=attrgetter("length")):
                sequence.append(pending.pop(n_fitting - 1))
            else:
                sequence.append(pending[0].part(0, capacity))
                pending[0] = pending[0].part(capacity, pending[0].length)
            capacity -= sequence[-1].length
        packed[config.tiers[-1] if capacity else tier].append(sequence)
    return packed


def _schedule_steps(
    sequences: list[list[_Piece]], tier: int, config: PackingConfig
) -> Iterator[list[tuple[int, list[_Piece]]]]:
    """Yield a tier's training steps as lists of (device, sequence) pairs.

    Sequences are sorted by descending attention cost and assigned to devices in snake order.
    """
    sequences = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    device_order = [*range(config.devices), *reversed(range(config.devices))]
    sequences_per_step = config.devices * config.tiers[-1] // tier
    for start in range(0, len(sequences), sequences_per_step):
        step = sequences[start : start + sequences_per_step]
        yield [
            (device_order[i % len(device_order)], sequence)
            for i, sequence in enumerate(step)
        ]


def _pack_partition(
    lane: int, batches: Iterator[pa.RecordBatch], config: PackingConfig
) -> Iterator[list[tuple]]:
    """Pack one partition and yield its :data:`PIECE_SCHEMA` rows, one training step at a time."""
    pieces = (
        _Piece(**{**row, "ids": ids})
        for batch in batches
        for row, ids in zip(
            batch.select(_Piece._fields).to_pylist(), piece_ids(batch), strict=True
        )
    )
    sequence_ids = count(lane << 32)
    step_ids = count(lane << 32)
    while piece_batch := list(islice(pieces, _MAX_PIECES_PER_BATCH)):
        for tier, sequences in _pack_tiers(piece_batch, config).items():
            for step, step_id in zip(
                _schedule_steps(sequences, tier, config), step_ids
            ):
                rows = []
                for (device, sequence), sequence_id in zip(step, sequence_ids):
                    offset = 0
                    for piece in sequence:
                        rows.append(
                            (*piece, sequence_id, offset, tier, step_id, device)
                        )
                        offset += piece.length
                yield rows


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise and pack ``docs``, returning one :data:`PIECE_SCHEMA` row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, and every token belongs to
    exactly one piece. ``start`` is the piece's token offset in the document, and ``offset`` is its
    token offset in the sequence. ``tier`` is the padded sequence length. Sequence and step ids are
    unique but not consecutive.

    Null or empty text produces only the EOS token. Text longer than the longest tier is split into
    full-length pieces and a remainder. Rows with null or duplicate ids are all packed, and ties in
    piece length are broken by ``doc_id``. Extra columns are ignored. Empty input returns no rows.
    """
    total_bytes = (
        frames.texts(docs).agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0]
    )
    n_partitions = math.ceil((total_bytes or 1) / config.lane_bytes)
    pieces = token_pieces(docs, tokenizer_file, eos_id, config.tiers[-1]).withColumns(
        {
            "length": (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
            "lane": pmod(xxhash64("doc_id", "start", "ids"), lit(n_partitions)),
        }
    )
    pieces = pieces.withColumn("ids", when(isnull("short_ids"), col("ids")))

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in _pack_partition(key[0].as_py(), batches, config):
            yield from to_arrow_table(rows, PIECE_SCHEMA).to_batches()

    return pieces.groupBy("lane").applyInArrow(
        pack_group, from_arrow_schema(PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per training sequence, with padded token ``ids`` and piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "device").agg(parts)
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded = rpad(token_ids, col("tier") * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences.withColumns({"ids": padded, "lengths": col("parts.length")}).drop(
        "parts"
    )
