"""Shared DataFrame helpers for corpus operators: row keys, materialisation and skew-safe joins."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandlab.errors import require_columns
from demandlab.llm.arrays import chunks
from demandlab.runtime import (
    make_scratch_path,
    register_pickle_by_value,
    get_partition_count,
)
from demandlab.sources.files import scratch_folder

# Identifies a document even if ids are null or duplicated. Rows with equal id and text share a key.
ROW_KEY = ["id_key", "text_key"]

MAX_BROADCAST_KEYS = 500_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
BYTES_PER_BATCH = 1 << 22

Store = Callable[[DataFrame], DataFrame]
Columns = Sequence[Sequence]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> list[Column]:
    """Return the column expressions for :data:`ROW_KEY`."""
    id_key = coalesce(col("doc_id").cast("long"), crc32(text_or_empty()))
    return [id_key.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns given in ``more``."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *more)


def wrap_rows(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct so that its columns cannot collide with temporary ones."""
    return rows.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the struct created by :func:`wrap_rows`, adding or replacing the named columns."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet, by default in the shared scratch folder, and read them back.

    The table survives executor loss, so Spark is told to clean up the shuffle files behind it
    immediately. A long job then needs disk for its largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = path or make_scratch_path(spark, "corpus")
    prev_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, prev_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a version of :func:`stored` whose tables are deleted when the context exits."""
    with scratch_folder(spark, label) as folder:
        yield lambda rows: stored(rows, f"{folder}/{uuid.uuid4().hex}")


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the code to workers and use small Arrow batches unless the session already sets a size.

    Each batch has several off-heap copies: in Arrow vectors, in the socket buffer and in the Python
    worker. Spark reads the limit at execution time, so it is left set on the session.
    """
    register_pickle_by_value()
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BYTES_PER_BATCH)


def map_texts(
    rows: DataFrame, func: Callable[..., Columns], schema: str, **kwargs
) -> DataFrame:
    """Apply ``func`` to chunks of rows, each holding a cache-sized amount of ``text``.

    ``func`` receives a record batch and ``kwargs``, and returns the columns of ``schema``.
    """
    prepare_text_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[chunk], **kwargs)), schema=arrow_schema
                )

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    **kwargs,
) -> DataFrame:
    """Apply ``func`` to each group as one record batch. The caller must limit the group size."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.table(list(func(batch, **kwargs)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: Literal["semi", "anti"] = "semi"
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join against a materialised table of short keys.

    The keys are counted and, up to :data:`MAX_BROADCAST_KEYS`, broadcast to avoid shuffling the
    rows. Larger tables use a regular join, where adaptive query execution handles skew.
    """
    right = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return rows.join(right, keys.columns, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    demand: str,
    by: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialised ``table`` that has one row per key, salting the hot keys.

    ``demand`` names the ``table`` column that counts the matching rows per key, and ``by`` names
    the ``rows`` column that is hashed for the salt. Only the :data:`MAX_HOT_KEYS` hottest keys are
    broadcast, so any other key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_key_salts = least(
        ceil(col(demand) / ROWS_PER_SALT),
        lit(4 * get_partition_count(rows.sparkSession)),
    )
    hot_keys = table.where(col(demand) > ROWS_PER_SALT).orderBy(desc(demand), *keys)
    hot_keys = broadcast(
        hot_keys.select(*keys, hot_key_salts.alias("_salts")).limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, pmod(xxhash64(by), n_salts).alias("_salt")
    )
    replicated = table.join(hot_keys, keys, "left").select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def drop_duplicate_rows(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row from each duplicate group.

    ``duplicates`` has the :data:`ROW_KEY` of every row in a group of two or more, and a ``stays``
    flag that is true for one key per group. If several rows share that key, the one whose JSON
    representation sorts first is kept.
    """
    keys = duplicates.groupBy(*ROW_KEY).agg(
        F.max("stays").alias("stays"), count("*").alias("n_rows")
    )
    keys = stored(keys.where(~col("stays") | (col("n_rows") > 1)))
    rows = wrap_rows(docs, *row_key())
    deduped = filter_by_keys(rows, keys.select(*ROW_KEY), "anti").select("row")
    tied_keys = keys.where("stays").select(*ROW_KEY)
    if not tied_keys.isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        deduped = deduped.union(
            filter_by_keys(rows, tied_keys)
            .groupBy(*ROW_KEY)
            .agg(first_row)
            .select("row")
        )
    return unwrap_rows(deduped)
