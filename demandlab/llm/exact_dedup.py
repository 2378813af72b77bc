"""Incremental exact deduplication of a corpus against immutable snapshots.

Each batch of documents is committed as a snapshot: its texts keyed by 64-bit digests, and binary
fuse filters of those digests. A later batch probes the filters with its distinct digests. Only the
positives are compared, byte by byte, with the snapshot's texts that have the same digest, so
neither a false positive nor a hash collision can drop a document.

Texts are stored as they arrive, duplicates included. Duplicates within a batch are then grouped by
SHA-256 alone, so text is only shuffled for the byte comparison.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    min_by,
    percentile_approx,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    when,
    xxhash64,
)

from demandlab.errors import InputError
from demandlab.llm import frames
from demandlab.llm.frames import ROW_KEY, Columns, Store
from demandlab.llm.fuse_filter import FuseFilter
from demandlab.runtime import register_pickle_by_value
from demandlab.sources import files

DIGESTS_PER_FILTER = 1 << 16
REPORT = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]

# Any whitespace run except a single space, which is by far the most common and needs no change.
_WHITE_SPACE_TO_REPLACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def _normalised_text() -> Column:
    return regexp_replace("text", _WHITE_SPACE_TO_REPLACE, " ")


def _digest(sha256: Column) -> Column:
    return xxhash64(sha256)


def _build_filter(shard: pa.RecordBatch) -> Columns:
    fuse_filter = FuseFilter.of(shard["digest"].to_numpy())
    return (
        shard["shard"][:1],
        shard["shards"][:1],
        [fuse_filter.seed],
        [fuse_filter.segment],
        [fuse_filter.table],
    )


def _prefilter_digests(digests: pa.Table, filters: pa.Table) -> pa.Table:
    digests = digests.select(["digest"])
    if not len(filters) or not len(digests):
        return digests[:0]
    fuse_filter = FuseFilter(
        **filters.select(["seed", "segment", "table"]).to_pylist()[0]
    )
    return digests.filter(fuse_filter.may_hold(digests["digest"].to_numpy()))


@dataclass(frozen=True)
class Snapshot:
    """An immutable, committed batch, written to ``path`` by :func:`ingest`."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not files.exists(self.spark, f"{self.path}/_SEALED"):
            raise InputError(f"There is no finished snapshot at {self.path}")

    def entries(self, distinct: bool = True) -> DataFrame:
        """Read the distinct texts: ``digest``, ``text_sha256``, ``first_id``, ``n_rows``, ``text``.

        ``distinct=False`` returns them as stored, which avoids a shuffle but may include duplicates.
        """
        entries = self.spark.read.parquet(f"{self.path}/entries")
        if not distinct:
            return entries
        return entries.groupBy("text_sha256").agg(
            F.min("first_id").alias("first_id"),
            F.sum("n_rows").alias("n_rows"),
            *(first(name).alias(name) for name in ("text", "digest")),
        )

    def verdicts(self) -> DataFrame:
        """Read ``text_sha256``, ``n_rows``, ``is_new`` and ``keep_id`` for each distinct text."""
        return self.spark.read.parquet(f"{self.path}/verdicts")

    def positives(self, digests: DataFrame) -> DataFrame:
        """Filter a materialised table to the digests possibly first seen in this snapshot."""
        register_pickle_by_value()
        filters = self.spark.read.parquet(f"{self.path}/filters")
        (n_shards,) = filters.select("shards").first() or (1,)
        # If the batch is much larger than the snapshot, replicate each filter over several buckets.
        n_replicas = math.ceil((digests.count() or 1) / (n_shards * DIGESTS_PER_FILTER))
        probes = digests.select(
            "digest", pmod("digest", lit(n_shards * n_replicas)).alias("lane")
        )
        buckets = sequence("shard", lit(n_shards * n_replicas - 1), lit(n_shards))
        replicated = filters.withColumn("lane", explode(buckets))
        cogrouped = probes.groupBy("lane").cogroup(replicated.groupBy("lane"))
        return cogrouped.applyInArrow(_prefilter_digests, "digest long")

    def matches(self, entries: DataFrame, store: Store) -> DataFrame:
        """Return ``text_sha256`` and this snapshot's ``first_id`` for each byte-identical text."""
        positives = store(self.positives(store(entries.select("digest").distinct())))
        incoming = entries.withColumn("held", lit(False))
        existing = self.entries(distinct=False).withColumn("held", lit(True))
        candidates = frames.filter_by_keys(
            incoming.unionByName(existing, allowMissingColumns=True), positives
        )
        compared = candidates.groupBy("text_sha256", "text").agg(
            F.min(when(col("held"), col("first_id"))).alias("first_id"),
            (bool_or("held") & bool_or(~col("held"))).alias("on_both_sides"),
        )
        return compared.filter("on_both_sides").select("text_sha256", "first_id")


def _resolve_duplicates(
    entries: DataFrame, snapshots: Sequence[Snapshot], store: Store
) -> DataFrame:
    """Choose the row to keep for each text, from the earliest batch that contains it."""
    current = entries.select("text_sha256", "first_id", "n_rows")
    matches = [
        snapshot.matches(entries, store).withColumn("n_rows", lit(0))
        for snapshot in snapshots
    ]
    occurrences = (
        rows.withColumn("batch", lit(i)) for i, rows in enumerate([*matches, current])
    )
    is_new = F.min("batch") == len(snapshots)
    keep_id = when(is_new, F.min("first_id")).otherwise(min_by("first_id", "batch"))
    return (
        frames.union(occurrences)
        .groupBy("text_sha256")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            is_new.alias("is_new"),
            keep_id.alias("keep_id"),
        )
    )


def _to_entries(docs: DataFrame) -> DataFrame:
    """Convert each document to a snapshot entry that includes its row key."""
    rows = frames.texts(docs, *frames.row_key()).withColumn("text", _normalised_text())
    return (
        rows.withColumnRenamed("doc_id", "first_id")
        .withColumn("n_rows", lit(1).cast("long"))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("digest", _digest(col("text_sha256")))
    )


def ingest(batch: DataFrame, snapshots: Sequence[Snapshot], path: str) -> Snapshot:
    """Check a batch for duplicates against earlier ``snapshots`` and commit it to a new ``path``.

    Snapshots are immutable, so an existing path is rejected. An interrupted job leaves a folder
    with no ``_SEALED`` marker, which readers reject. An empty batch produces an empty snapshot.
    """
    spark = batch.sparkSession
    if files.exists(spark, path):
        raise InputError(f"{path} exists already, and a snapshot is never changed")
    entries = frames.stored(_to_entries(batch), f"{path}/entries")
    with frames.workspace(spark, "screening") as store:
        verdicts = frames.stored(
            _resolve_duplicates(entries, snapshots, store), f"{path}/verdicts"
        )

    new_digests = verdicts.filter("is_new").select(
        _digest(col("text_sha256")).alias("digest")
    )
    n_shards = lit(math.ceil((new_digests.count() or 1) / DIGESTS_PER_FILTER)).cast(
        "long"
    )
    sharded = new_digests.withColumns(
        {"shard": pmod("digest", n_shards), "shards": n_shards}
    )
    schema = "shard long, shards long, seed int, segment int, table binary"
    frames.stored(
        frames.map_groups(sharded, ["shard"], _build_filter, schema), f"{path}/filters"
    )
    files.touch(spark, f"{path}/_SEALED")
    return Snapshot(spark, path)


def _duplicate_groups(verdicts: DataFrame) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each text that occurs more than once.

    ``known_from`` is the first ``batch`` in which the text was not new, or null if there is none.
    """
    n_duplicates = col("n_rows") - col("is_new").cast("long")
    return (
        verdicts.filter(n_duplicates > 0)
        .groupBy("text_sha256")
        .agg(
            F.min("keep_id").alias("keep_id"),
            (F.sum(n_duplicates) + 1).alias("group_size"),
            F.min(when(~col("is_new"), col("batch"))).alias("known_from"),
        )
    )


def _build_dedup_report(
    entries: Sequence[DataFrame], snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Build the per-row report, with row keys, from each batch's entries and snapshot verdicts."""
    verdicts = frames.union(
        snapshot.verdicts().withColumn("batch", lit(i))
        for i, snapshot in enumerate(snapshots)
    )
    rows = frames.union(df.withColumn("batch", lit(i)) for i, df in enumerate(entries))
    rows = rows.select(
        col("first_id").alias("doc_id"), *ROW_KEY, "batch", "text_sha256"
    )
    is_unique = isnull("group_size")
    is_new = isnull("known_from") | (col("batch") < col("known_from"))
    report_cols = {
        "keep_id": when(is_unique, col("doc_id")).otherwise(col("keep_id")),
        "group_size": coalesce("group_size", lit(1)),
        "kept": is_unique | (is_new & col("doc_id").eqNullSafe(col("keep_id"))),
    }
    with frames.workspace(rows.sparkSession, "verdicts") as store:
        groups = store(_duplicate_groups(verdicts))
        joined = frames.lookup(
            rows, groups, ["text_sha256"], "group_size", by="id_key", how="left"
        )
        report = frames.stored(
            joined.withColumns(report_cols).select(*ROW_KEY, *REPORT)
        )
    # Several duplicates may share the kept id, so break ties by keeping only the first.
    may_tie = col("kept") & (col("group_size") > 1)
    row_num = row_number().over(Window.partitionBy("text_sha256").orderBy(*ROW_KEY))
    return report.filter(~may_tie).union(
        report.filter(may_tie).withColumn("kept", row_num == 1)
    )


def _ingest_in_id_order(docs: DataFrame, batches: int) -> DataFrame:
    """Build a corpus's report from ascending id ranges, so the earliest row has the smallest id."""
    if batches < 1:
        raise InputError("There must be at least one batch")
    ids = frames.texts(docs).select("doc_id")
    quantiles = [(i + 1) / batches for i in range(batches)]
    bounds = (ids.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])[:-1]
    above_bounds = (
        coalesce(col("doc_id") > bound, lit(True)).cast("int") for bound in bounds
    )
    batch_id = sum(above_bounds, lit(0))
    with files.scratch_folder(docs.sparkSession, "snapshots") as folder:
        snapshots: list[Snapshot] = []
        for i in range(len(bounds) + 1):
            batch_docs = frames.texts(docs).filter(batch_id == i)
            snapshots.append(ingest(batch_docs, snapshots, f"{folder}/{i}"))
        return _build_dedup_report(
            [snapshot.entries(distinct=False) for snapshot in snapshots], snapshots
        )


def _filter_kept_rows(docs: DataFrame, report: DataFrame) -> DataFrame:
    duplicates = report.filter((col("group_size") > 1) | ~col("kept"))
    return frames.drop_duplicate_rows(
        docs, duplicates.withColumnRenamed("kept", "stays")
    )


def get_new_documents(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return one row for each text first seen in ``batch``, which was ingested as ``snapshot``."""
    return _filter_kept_rows(
        batch, _build_dedup_report([_to_entries(batch)], [snapshot])
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The hash is of the normalised text. The corpus is ingested in ``batches`` id ranges, whose
    number does not affect the result. Exactly one row per distinct text is kept, one with the
    smallest id, even if entire rows are duplicated. Null ids sort last and null texts are treated
    as empty. Extra columns are ignored, and empty input gives empty output.
    """
    return _ingest_in_id_order(docs, batches).select(*REPORT)


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return _filter_kept_rows(docs, _ingest_in_id_order(docs, batches))
