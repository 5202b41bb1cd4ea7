"""Parse web archives in the WARC format (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    split,
    try_to_timestamp,
)

from tillhouse.llm.tasks import map_rows

GZIP_MAGIC = b"\x1f\x8b"

# Read blocks in chunks of this size so an invalid Content-Length can't cause a huge allocation.
READ_BYTES = 1 << 24

HEADER_LINE_PATTERN = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")

# Output columns that map directly to a WARC header field.
WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
}
RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in WARC_HEADER_FIELDS)},"
    " truncated boolean, status int, headers string, payload binary"
)


def _fields(header_bytes: bytes, encoding: str) -> list[tuple[str, str]]:
    lines = HEADER_LINE_PATTERN.findall(
        FOLDED_LINE_PATTERN.sub(" ", header_bytes.decode(encoding, errors="replace"))
    )
    return [(name.lower(), value.rstrip(" \t")) for name, value in lines]


def _parse_http_response(block: bytes) -> tuple[int | None, str, bytes]:
    """Split an HTTP response into status, headers and body. Treat a non-HTTP block as the body."""
    status_match = STATUS_LINE_PATTERN.match(block)
    if not status_match:
        return None, "", block
    separator = BLANK_LINE_PATTERN.search(block, status_match.end())
    header_end, body_start = separator.span() if separator else (len(block), len(block))
    headers = _fields(block[status_match.end() : header_end], "latin-1")
    return int(status_match[1]), "\n".join(map(": ".join, headers)), block[body_start:]


def _read_record(stream: BinaryIO) -> tuple:
    """Read one record from a stream positioned just after the WARC version line."""
    header_lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        header_lines.append(line)
    fields = dict(_fields(b"".join(header_lines), "utf-8"))
    length = fields.get("content-length", "")
    has_length = length.isdecimal() and len(length) < 19
    chunks = []
    remaining = int(length) if has_length else 0
    while remaining and (chunk := stream.read(min(remaining, READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    truncated = "warc-truncated" in fields or remaining > 0 or not has_length
    return (
        *map(fields.get, WARC_HEADER_FIELDS.values()),
        truncated,
        *_parse_http_response(b"".join(chunks)),
    )


def _iter_records(archives: Iterator[tuple]) -> Iterator[tuple]:
    for (content,) in archives:
        stream = io.BytesIO(content)
        if content.startswith(GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            yield from (
                _read_record(stream) for line in stream if line.startswith(b"WARC/")
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None, "unreadable", None, None, None, True, None, "", b""


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the plain or gzipped WARC archives in the binary column ``content``.

    Returns one row per record: ``record_id``, ``record_type``, ``url``, ``fetched_at``,
    ``profile``, ``truncated``, and the HTTP response's ``status``, ``headers`` and undecoded
    ``payload``. Headers are ``name: value`` strings with lowercase names, preserving order and
    duplicates.

    Missing or unparseable fields are null. Records that are incomplete or have no valid length are
    marked truncated, and bytes between records are skipped. If the gzip stream is corrupt, a single
    ``unreadable`` record replaces the rest of that archive. Null and empty archives yield no rows.
    """
    contents = archives.select(coalesce("content", lit(b"")).alias("content"))
    return map_rows(contents, _iter_records, RECORD_SCHEMA).withColumns(
        {
            "url": btrim("url", lit("<>")),
            "fetched_at": try_to_timestamp("fetched_at"),
            "headers": array_remove(split("headers", "\n"), ""),
        }
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files under ``path``.

    Each task loads one whole file at a time, so a file's size on disk must be under 2 GB.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return parse_warc(files)
