"""Read and write WARC 1.1 (ISO 28500) records and the HTTP responses they contain."""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

# Terminates a header, and also terminates a record after its content block.
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since every response record requires a target URI.
NO_TARGET = "about:blank"
PAGE_ID_FIELD = "Furlong-Page-ID"

_CHUNK_BYTES = 2**20
_GZIP_WBITS = 31
_ESCAPED_IN_URIS = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}


class MalformedWarcError(ValueError):
    """Raised when the input is not a complete, well-formed WARC record."""


@dataclass(frozen=True)
class Header:
    """The raw start line and header fields of a WARC record or HTTP message."""

    raw: bytes

    @cached_property
    def _fields(self) -> dict[str, str]:
        unfolded = self.raw.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
        _, *lines = unfolded.decode(errors="replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        return {name.lower(): value.strip(" \t") for name, _, value in fields}

    def get(self, name: str) -> str | None:
        """Look up a field value by case-insensitive name."""
        return self._fields.get(name.lower())

    def number(self, name: str) -> int | None:
        """Return a field as an integer, or None if it is missing or not an integer."""
        value = self.get(name) or ""
        return int(value) if value.removeprefix("-").isdecimal() else None


def record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic record ID from the page, so any task can reference any record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'sha256:{digest}#{page_id}').urn}>"


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` is set."""
    is_revisit = page["original"] is not None
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(page["original"], digest)
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http) + (
        b"" if is_revisit else page["payload"]
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE


def _format_target_uri(url: str | None) -> str:
    return url.translate(_ESCAPED_IN_URIS) if url else NO_TARGET


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def create_gzip_compressor(level: int):
    """Create a compressor for one gzip member. Output has no timestamp, so it is deterministic."""
    return zlib.compressobj(level, wbits=_GZIP_WBITS)


def compress_records(stream: BinaryIO, level: int) -> Iterator[tuple[Header, bytes]]:
    """Yield a header and a separate gzip member for each record in a decompressed stream.

    Record bytes are preserved exactly. The stream is read in a single sequential pass, with at
    most one compressed record in memory at a time.
    """
    while header := _read_header(stream):
        remaining = header.number("Content-Length")
        if remaining is None or remaining < 0:
            raise MalformedWarcError("A record has no valid Content-Length.")
        compressor = create_gzip_compressor(level)
        member_chunks = [compressor.compress(header.raw)]
        while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            member_chunks.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise MalformedWarcError(
                "A record doesn't end where its Content-Length says."
            )
        yield header, b"".join(
            [*member_chunks, compressor.compress(BLANK_LINE), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> Header | None:
    while (raw := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not raw:
        return None
    if not raw.startswith(b"WARC/"):
        raise MalformedWarcError("A record doesn't begin with a WARC version.")
    while not raw.endswith(BLANK_LINE):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(raw))):
            raise MalformedWarcError("A record's header doesn't end.")
        raw += line
    return Header(raw)


def parse_member(member: bytes) -> tuple[Header, Header, bytes]:
    """Parse a gzip member into its WARC header, HTTP header (empty if absent) and payload."""
    raw, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(BLANK_LINE)
    header = Header(raw)
    block = rest[: -len(BLANK_LINE)]
    if not (header.get("Content-Type") or "").startswith("application/http"):
        return header, Header(b""), block
    http, _, payload = block.partition(BLANK_LINE)
    return header, Header(http), payload
