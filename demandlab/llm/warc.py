"""Read WARC files and derive linked metadata and plain-text records from response records."""

import gzip
import io
import json
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring
from pyspark.sql.pandas.types import from_arrow_schema

from demandlab.errors import InputError, require_columns
from demandlab.llm import warc_format
from demandlab.llm.arrays import chunks
from demandlab.llm.html_text import parse_page
from demandlab.llm.warc_format import RECORD_END, Message
from demandlab.runtime import register_pickle_by_value

DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


def _extract_response(source: Message) -> tuple[dict, str | None, str | None]:
    """Parse a response record into its metadata, text (if any) and error message (if any)."""
    metadata: dict = {"warc_version": source.first_line, "warc_headers": source.fields}
    try:
        response = warc_format.parse_message(source.body, "HTTP")
        metadata |= {
            "http_status": response.first_line,
            "http_headers": response.fields,
        }
        media_type = (
            (response.get("Content-Type") or "text/html")
            .partition(";")[0]
            .strip()
            .lower()
        )
        if media_type not in (*_HTML_TYPES, "text/plain"):
            return metadata, None, None
        text = warc_format.decode_body(response)
    except ValueError as error:
        return metadata, None, str(error)
    if media_type not in _HTML_TYPES:
        return metadata, text, None
    page = vars(parse_page(text)).copy()
    text = page.pop("text")
    return metadata | page, text, None


def _derive_from_record(raw: bytes | None) -> Iterator[dict]:
    try:
        source = warc_format.parse_record(raw or b"")
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    source_id, uri, date, block_digest, payload_digest = (
        source.get(f"WARC-{name}")
        for name in (
            "Record-ID",
            "Target-URI",
            "Date",
            "Block-Digest",
            "Payload-Digest",
        )
    )
    provenance = {
        "refers_to": source_id,
        "target_uri": uri,
        "date": date,
        "source_block_digest": block_digest,
        "source_payload_digest": payload_digest,
        "source_intact": warc_format.digest_matches(block_digest, source.body),
    }
    if not source_id:
        yield provenance | {"problem": "no WARC-Record-ID to refer to"}
        return
    metadata, text, error_message = _extract_response(source)
    contents = {
        "metadata": json.dumps(metadata, ensure_ascii=False),
        "conversion": text,
    }
    blocks = {
        record_type: v.encode(errors="replace")
        for record_type, v in contents.items()
        if v is not None
    }
    # Ids are derived deterministically from the source id, so task retries are idempotent.
    record_ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"
        for record_type in blocks
    }
    for record_type, block in blocks.items():
        digest = warc_format.digest(block)
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Source-Block-Digest": block_digest,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": _CONTENT_TYPES[record_type],
        }
        yield provenance | {
            "record_type": record_type,
            "record_id": record_ids[record_type],
            "block_digest": digest,
            "content_length": len(block),
            "problem": error_message,
            "record": warc_format.format_record(headers, block),
        }


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["record"]):
            sources = enumerate(batch["record"][chunk].to_pylist(), chunk.start)
            derived = [
                (index, row)
                for index, raw in sources
                for row in _derive_from_record(raw)
            ]
            passthrough_batch = batch.drop_columns("record").take(
                pa.array([i for i, _ in derived], "int64")
            )
            derived_batch = pa.RecordBatch.from_pylist(
                [row for _, row in derived], DERIVED_SCHEMA
            )
            names = passthrough_batch.column_names + derived_batch.column_names
            yield pa.record_batch(
                passthrough_batch.columns + derived_batch.columns, names
            )


def derive_records(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive a metadata and a conversion record from each response in the binary ``record`` column.

    Returns ``passthrough_cols`` and the :data:`DERIVED_SCHEMA` columns, with the serialized new
    record in ``record``; other columns are dropped. Both records reference the response's id and
    copy its URI, date and digests. The metadata block is JSON with all of the response's WARC and
    HTTP headers, in order, and the page's title, language, meta tags and links. The conversion
    block is the page's text. ``source_intact`` is true if the response matches its block digest.

    Other record types are skipped. Non-text and undecodable responses produce only metadata. A
    null or malformed record produces one row with a null ``record``. Decoding and parsing errors
    are reported in ``problem``. An empty page produces an empty conversion, duplicate responses
    produce duplicate records, and empty input gives empty output. No shuffle is required.
    """
    require_columns(records, ["record", *passthrough_cols], "the archive records")
    if collisions := {name.lower() for name in passthrough_cols}.intersection(
        DERIVED_SCHEMA.names
    ):
        raise InputError(
            f"Rename these columns to carry them along: {', '.join(sorted(collisions))}"
        )
    register_pickle_by_value()
    schema = records.select(*passthrough_cols).schema[:]
    for field in from_arrow_schema(DERIVED_SCHEMA):
        schema.add(field)
    input_df = records.select(
        *passthrough_cols, col("record").cast("binary").alias("record")
    )
    return input_df.mapInArrow(_derive_batches, schema)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
            records = warc_format.split_records(
                gzip.open(stream) if is_gzip else stream
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"path": [path] * len(chunk), "record": chunk})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with ``path`` and ``record``.

    Each task holds one raw file in memory and decompresses it a batch of records at a time.
    """
    register_pickle_by_value()
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(_split_files, "path string, record binary")


def write_derived_records(derived_df: DataFrame, path: str) -> None:
    """Write derived records to a new ``path`` as gzipped WARC files, partitioned by record type."""
    # Strip the record terminator, since the writer adds it back as the line separator.
    content = substring("record", 1, length("record") - len(RECORD_END)).cast("string")
    output_df = derived_df.where(col("record").isNotNull()).select(
        "record_type", content
    )
    output_df.write.partitionBy("record_type").text(
        path, "gzip", lineSep=RECORD_END.decode()
    )
