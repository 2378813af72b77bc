"""Tests for derived WARC records and archive file round trips. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from demandlab.errors import InputError
from demandlab.llm import warc
from demandlab.llm.html_text import parse_page
from demandlab.runtime import create_small_dataframe
from tests.llm.corpus import sort_rows

PAGE = (
    "<!DOCTYPE html><html lang=fr><head><title>Caf&eacute; crème</title>"
    '<meta name="robots" content="a > b"><style>p{}</style><script>var t="</p>";</script></head>'
    "<body><!-- <a href='/hidden'> --><P>One <b>bo</b>ld\n word<br>1 < 2 &amp; "
    '<A HREF="/next?a=1&amp;b=2">more</A></body></html>'
)
TEXT = "Café crème\nOne bold word\n1 < 2 & more"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name, body, http_headers="Content-Type: text/html", kind="response"
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.test/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_record(record):
    header, _, rest = record.partition(b"\r\n\r\n")
    assert rest.endswith(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]),
        rest[:-4],
    )


def encode_chunked(data):
    return b"".join(
        b"%x;x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:9], data[9:], b"")
    )


SOURCES = {
    "page": make_response_record(
        "page", PAGE.encode(), "X-Twice: 1\r\nX-Twice: 2\r\n folded"
    ),
    "latin": make_response_record(
        "latin", PAGE.encode("latin-1"), "Content-Type: text/html; charset=latin-1"
    ),
    "packed": make_response_record(
        "packed",
        encode_chunked(gzip.compress(PAGE.encode())),
        "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
    ),
    "plain": make_response_record(
        "plain", b"a <b>\r\n\r\nWARC/1.0\r\n", "Content-Type: text/plain;charset=x"
    ),
    "empty": make_response_record("empty", b""),
    "long": make_response_record("long", b"<p>word" * 200_000),
    "image": make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
    "request": make_response_record("request", b"", kind="request"),
    # The remaining records are deliberately corrupted.
    "altered": make_response_record("altered", b"before").replace(b"before", b"after!"),
    "bad gzip": make_response_record("bad gzip", b"nonsense", "Content-Encoding: gzip"),
    "cut short": make_response_record("cut short", PAGE.encode())[:-30],
    "nameless": make_response_record("nameless", b"").replace(
        b"warc-record-id", b"other"
    ),
    "garbage": b"\xff\x00",
    "null": None,
}


@pytest.fixture(scope="module")
def records(spark):
    df = create_small_dataframe(
        spark, [*SOURCES.items(), (None, SOURCES["page"])], "name string, record binary"
    )
    return df.withColumn("problem", lit("a clashing column"))


@pytest.fixture(scope="module")
def derived(records):
    rows = warc.derive_records(records, ["name"]).collect()
    return {(row.name, row.record_type): row for row in rows}


def test_derived_records_reference_source_and_preserve_headers_and_digests(derived):
    source_fields, _ = parse_record(SOURCES["page"])
    for record_type in ("metadata", "conversion"):
        row = derived["page", record_type]
        fields, block = parse_record(row.record)
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            record_type,
            row.record_id,
        )
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:page>"
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert fields["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1(block)
        assert int(fields["Content-Length"]) == row.content_length == len(block)
        assert row.source_intact and derived[None, record_type].record == row.record
    fields, block = parse_record(derived["page", "metadata"].record)
    assert fields["WARC-Concurrent-To"] == derived["page", "conversion"].record_id
    assert json.loads(block) == {
        "warc_version": "WARC/1.0",
        "warc_headers": [list(field) for field in source_fields.items()],
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [["X-Twice", "1"], ["X-Twice", "2 folded"]],
        "title": "Café crème",
        "language": "fr",
        "metas": [{"name": "robots", "content": "a > b"}],
        "links": [["/next?a=1&b=2", "more"]],
    }


def test_extracts_visible_text_for_every_encoding(derived):
    converted = {
        name: row
        for (name, record_type), row in derived.items()
        if record_type == "conversion"
    }
    assert {
        name: parse_record(row.record)[1].decode() for name, row in converted.items()
    } == {
        **dict.fromkeys([None, "page", "latin", "packed"], TEXT),
        "plain": "a <b>\r\n\r\nWARC/1.0\r\n",
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
        "altered": "after!",
    }


def test_reports_corrupt_records_and_skips_request_records(derived):
    assert {key for key, row in derived.items() if row.problem} == {
        ("bad gzip", "metadata"),
        *((name, None) for name in ("cut short", "nameless", "garbage", "null")),
    }
    assert derived["altered", "metadata"].source_intact is False
    assert ("image", "metadata") in derived and all(
        name != "request" for name, _ in derived
    )


def test_records_round_trip_through_archive_files(spark, tmp_path):
    valid_records = [SOURCES[name] for name in ("page", "packed", "plain", "empty")]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(b"stray bytes\r\n\r\n".join(valid_records))
    (tmp_path / "crawl/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_records))
    )
    records = warc.read_archives(spark, str(tmp_path / "crawl"))
    expected = [*valid_records, *valid_records, *[b"stray bytes\r\n\r\n"] * 3]
    assert sort_rows(records.select("record")) == sort_rows(
        (record,) for record in expected
    )

    derived = warc.derive_records(records)
    warc.write_derived_records(derived, str(tmp_path / "derived"))
    reloaded = warc.read_archives(spark, str(tmp_path / "derived")).select("record")
    assert (
        sort_rows(reloaded) == sort_rows(derived.select("record").dropna())
        and reloaded.count() == 16
    )


def test_handles_empty_input_and_rejects_conflicting_passthrough_column(records):
    assert warc.derive_records(records.limit(0)).collect() == []
    with pytest.raises(InputError, match="problem"):
        warc.derive_records(records, ["problem"])


@given(
    st.sampled_from(["page", "packed", "latin"]),
    st.integers(0, 600),
    st.binary(max_size=4),
)
@settings(max_examples=500, deadline=None)
def test_corrupt_record_does_not_raise(name, offset, noise):
    raw = SOURCES[name]
    assert (
        len(
            list(
                warc._derive_from_record(
                    raw[:offset] + noise + raw[offset + len(noise) :]
                )
            )
        )
        <= 2
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a x="', "<!--", "<script ", "= ", "&#1", "1"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page("<p &#" + piece * 100_000)
    assert time.process_time() - start_time < 2
