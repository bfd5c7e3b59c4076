"""Web archive formats: read ARC versions 1 and 2, and read and write WARC 1.1.

Files are streamed, so only one record is in memory at a time. They are opened with pyarrow and can
be on any filesystem it can access from the executors: a shared disk, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*)"
_ARC_HEADERS = {
    b"1": re.compile(_COMMON_FIELDS + rb" (?P<length>\d+)"),
    b"2": re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+)"
        + rb" (?P<filename>\S+) (?P<length>\d+)"
    ),
}
_FILE_DESCRIPTION = "filedesc://"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_CHUNK_BYTES = 2**24
_GZIP_MAGIC = b"\x1f\x8b"


class CorruptArchiveError(ValueError):
    """Raised for a malformed header, corrupt compressed data or a truncated record."""


@dataclass(frozen=True)
class ArcRecord:
    """A single capture or the file's version block. ``date`` is an ISO 8601 UTC timestamp."""

    url: str
    ip: str
    date: str
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is the version block at the start of a file."""
        return self.url.startswith(_FILE_DESCRIPTION)


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive as a byte stream, decompressing gzip regardless of the file extension.

    Decompression errors raise ``CorruptArchiveError``. Storage errors may be transient, so they
    propagate unchanged.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), 2**20
    ) as stream:
        is_compressed = stream.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield gzip.GzipFile(fileobj=stream, mode="rb") if is_compressed else stream
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            raise CorruptArchiveError(f"broken compression: {error}") from error


def write_archive(
    output_dir: str, name: str, records: Iterable[bytes], level: int = 1
) -> str:
    """Write each record as a separate gzip member and return the file path.

    Writes to a temporary file and then renames it, so a failed task never leaves a partial file
    at the final path.
    """
    filesystem, fs_path = _resolve_filesystem(output_dir)
    filesystem.create_dir(fs_path)
    temp_path = posixpath.join(fs_path, f"_{uuid.uuid4().hex}.open")
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for record in records:
            stream.write(gzip.compress(record, level, mtime=0))
    filesystem.move(temp_path, posixpath.join(fs_path, name))
    return posixpath.join(output_dir, name)


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files, which may mix versions.

    Content is read by its declared length, so it may contain any bytes, including header lines.
    """
    header_pattern = None
    line = _next_nonblank_line(stream)
    while line:
        length = line.rpartition(b" ")[2]
        content = _read_in_chunks(stream, length)
        if line.startswith(_FILE_DESCRIPTION.encode()):
            header_pattern = _ARC_HEADERS.get(content.partition(b" ")[0])
        if header_pattern is None:
            raise CorruptArchiveError("no version block of ARC 1 or 2")
        if not (header := header_pattern.fullmatch(line)):
            raise CorruptArchiveError(f"unreadable ARC header {line[:200]!r}")
        ip, date, mime_type = (
            header[name].decode("latin-1") for name in ("ip", "date", "content_type")
        )
        # Read past the end of the gzip member so its checksum is verified before yielding.
        line = _next_nonblank_line(stream)
        yield ArcRecord(
            quote(header["url"], _URL_SAFE_CHARS),
            ip,
            _iso_date(date),
            mime_type,
            content,
        )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and its content block."""
    while version := _next_nonblank_line(stream):
        if not version.startswith(b"WARC/1."):
            raise CorruptArchiveError(f"no WARC record begins with {version[:200]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, _read_in_chunks(stream, fields.get("content-length", "").encode())


def build_warc_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, appending the block's digest and length to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split a response into headers (with the blank line) and body; headers are empty if not HTTP."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = match.end() if (match := _END_OF_HTTP_HEAD.search(content)) else len(content)
    return content[:end], content[end:]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. Spark lists S3 files with Hadoop's s3a/s3n schemes."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


def _next_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line, or empty bytes at EOF."""
    return next(filter(None, (line.strip() for line in stream)), b"")


def _read_in_chunks(stream: BinaryIO, length: bytes) -> bytes:
    """Read ``length`` bytes in chunks so a corrupt length can't trigger an oversized allocation."""
    if not length.isdigit():
        raise CorruptArchiveError(f"unreadable record length {length[:200]!r}")
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record ends {remaining} bytes before its declared length"
        )
    return b"".join(chunks)


def _iso_date(digits: str) -> str:
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
