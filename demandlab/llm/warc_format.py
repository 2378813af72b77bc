"""Parse and serialize WARC (ISO 28500) records, and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
MAX_INFLATED_BYTES = 1 << 28

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE)
# A page must declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


def parse_message(raw: bytes, protocol: str) -> Message:
    """Split a message at its first blank line. Raises ``ValueError`` on a ``protocol`` mismatch."""
    separator = _BLANK_LINE.search(raw)
    if separator is None or not raw.startswith(f"{protocol}/".encode()):
        raise ValueError(f"no {protocol} header")
    first_line, *lines = (
        raw[: separator.start()].decode(errors="replace").replace("\r", "").split("\n")
    )
    headers: list[tuple[str, str]] = []
    for line in lines:
        if headers and line.startswith((" ", "\t")):
            name, value = headers.pop()
            line = f"{name}: {value} {line.strip()}"
        name, _, value = line.partition(":")
        headers.append((name.strip(), value.strip()))
    return Message(first_line, headers, raw[separator.end() :])


def _declared_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not length.isdecimal():
        raise ValueError("no valid Content-Length")
    return int(length)


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, with its block as the body. Raises ``ValueError`` if it is malformed."""
    record = parse_message(raw, "WARC")
    length = _declared_length(record)
    if len(record.body) < length:
        raise ValueError("block shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + RECORD_END + block + RECORD_END


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw records in a stream. Unparseable data is yielded as malformed records."""
    header_lines: list[bytes] = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            raw = b"".join([*header_lines, line])
            header_lines = []
            try:
                raw += stream.read(_declared_length(parse_message(raw, "WARC")))
            except ValueError:
                yield raw
            else:
                yield raw + stream.readline(2) + stream.readline(2)
    if header_lines:
        yield b"".join(header_lines)


def digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex digest. Returns None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return expected.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def dechunk_body(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while (size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)) > 0:
        chunks.append(stream.read(min(size, len(response.body))))
        stream.readline()
    return b"".join(chunks)


def decode_body(response: Message) -> str:
    """Decode the body using its declared charset, or UTF-8. Invalid bytes become U+FFFD."""
    content = dechunk_body(response)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            content = decompressor.decompress(content, MAX_INFLATED_BYTES)
        except zlib.error as error:
            raise ValueError(f"damaged {content_encoding} content") from error
        if decompressor.unconsumed_tail:
            raise ValueError(f"content inflates beyond {MAX_INFLATED_BYTES} bytes")
    elif content_encoding != "identity":
        raise ValueError(f"unsupported content encoding {content_encoding}")
    content_type = (response.get("Content-Type") or "").encode()
    charset_match = _CHARSET.search(content_type + b" " + content[:_DECLARATION_BYTES])
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\ufeff")
