"""Streaming I/O for ARC (versions 1 and 2) and WARC (ISO 28500) records."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from candor.llm import files

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types.
_ARC_FIELDS = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*?) "
)
ARC_HEADERS = {
    1: re.compile(_ARC_FIELDS + rb"(?P<length>\d+)\r?\n"),
    # Extra fields between content type and length: result code, checksum, redirect location, offset and file name.
    2: re.compile(
        _ARC_FIELDS + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 20
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` is in uncompressed bytes; ``skipped`` counts unparseable bytes before the record."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    is_truncated: bool
    skipped: int

    @property
    def warc_type(self) -> str:
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"


def read_arc(path: str) -> Iterator[ArcRecord]:
    """The records of an ARC file, version blocks included. Each is as long as its header line declares.

    A version block says how the header lines after it are laid out. After a damaged header line, reading
    goes on at the next sound one. A file that breaks off, compressed or not, ends with a truncated record.
    """
    with io.BufferedReader(files.open_tolerant_stream(path), 1 << 16) as stream:
        version, offset, skipped_bytes = None, 0, 0
        while line := stream.readline(_MAX_LINE_BYTES):
            is_version_block = line.startswith(b"filedesc:")
            if version is None and not is_version_block:
                raise ValueError(
                    f"{path} does not start with the version block of ARC 1 or 2"
                )
            # The version 1 pattern also captures the length from a version 2 header.
            header = ARC_HEADERS[1 if is_version_block else version].fullmatch(line)
            date = header and _to_iso_date(header["date"].decode())
            if date:
                block = _read_up_to(stream, int(header["length"]))
                if is_version_block:
                    version = {b"1": 1, b"2": 2}.get(block.partition(b" ")[0])
                url, ip, _, content_type, length = (
                    field.decode(errors="replace") for field in header.groups()
                )
                yield ArcRecord(
                    offset,
                    url,
                    ip,
                    date,
                    content_type,
                    block,
                    len(block) < int(length),
                    skipped_bytes,
                )
                offset, skipped_bytes = offset + len(block), 0
            elif line.strip():
                skipped_bytes += len(line)
            offset += len(line)


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase keys) and block. Raise ``ValueError`` on a corrupt record."""
    with io.BufferedReader(files.open_stream(path), 1 << 16) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {line[:40]!r} where a WARC record should start"
                )
            fields = {}
            while line := stream.readline().rstrip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            block = _read_up_to(stream, int(fields["content-length"]))
            expected_digest = fields.get("warc-block-digest", "")
            digest_mismatch = re.fullmatch(
                "sha256:[0-9a-f]{64}", expected_digest
            ) and expected_digest != digest(block)
            if digest_mismatch or len(block) < int(fields["content-length"]):
                raise ValueError(
                    f"{path}: record {fields.get('warc-record-id')} is damaged"
                )
            yield fields, block


def encode_warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so readers can seek to any record. Empty fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in all_fields.items() if value)
        + "\r\n"
    )
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (with the trailing blank line) and payload. A non-response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so memory use is bounded by file size even if the length is invalid."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_iso_date(arc_date: str) -> str | None:
    """Convert an ARC date (UTC, seconds optional) to WARC's ISO 8601 format, or return None if it is invalid."""
    try:
        return (
            datetime(
                int(arc_date[:4]), *map(int, re.findall("..", arc_date[4:]))
            ).isoformat()
            + "Z"
        )
    except ValueError:
        return None
