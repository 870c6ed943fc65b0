"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from staywatch.llm.zip_directory import ArchiveError

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URI = "urn:unknown"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 31
GZIP_LEVEL = 1


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response record without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def target_uri(url: str | None) -> str:
    """Return a header-safe URI with whitespace and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URI)


def serialize_record(page: Mapping, captured_at: str) -> bytes:
    """Serialize a page's record as a standalone gzip member. Revisit records have HTTP headers but no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_header.encode()
        + BLANK_LINE
        + (b"" if page["is_revisit"] else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["digest"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["is_revisit"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(page["first_id"], page["digest"]),
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_WINDOW
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its header fields, keyed by lowercase name, and its payload."""
    try:
        decompressed = (
            zlib.decompress(record, GZIP_WINDOW)
            if record.startswith(GZIP_MAGIC)
            else record
        )
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be inflated: {error}") from error
    warc_header, _, body = decompressed.partition(BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", warc_header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("a record is cut off or is not a WARC record")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def get_declared_sha256(fields: Mapping[str, str]) -> str | None:
    """Return the record's declared payload digest if it is a hex SHA-256, otherwise None."""
    match = re.fullmatch(
        r"sha-?256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
    )
    return match and match[1]


def format_index_line(
    page: Mapping, captured_at: str, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line: URL key, timestamp and record location. The host is reversed so lines sort by site."""
    url = target_uri(page["url"])
    host, _, path = url.lower().partition("://")[2].partition("/")
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["is_revisit"] else "text/html",
        "status": 200,
        "digest": f"sha256:{page['digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(reversed(host.split('.')))})/{path} {re.sub('[^0-9]', '', captured_at)} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int, str | None]:
    """Parse a CDXJ line into the archive filename, offset, length and URL."""
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        return (
            entry["filename"],
            int(entry["offset"]),
            int(entry["length"]),
            entry.get("url"),
        )
    except (LookupError, TypeError, ValueError) as error:
        raise ArchiveError(f"an index line is malformed: {line[:200]!r}") from error
