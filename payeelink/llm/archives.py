"""Convert legacy ARC crawls to WARC, deduplicating large payloads, and read WARC files.

Files are distributed across Spark tasks and streamed. Only digests and record identifiers are
shuffled, never payloads. The input is a DataFrame with a ``path`` column; null and duplicate paths
are dropped. A corrupt file fails the job with its path in the error, unless ``salvage`` is set.
"""

import base64
import hashlib
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from payeelink.cluster import checkpoint, checkpoint_with_count, task_count
from payeelink.llm import archive_formats as formats
from payeelink.llm.batches import CHUNK_BYTES
from payeelink.operators.lookup import Lookup

MIN_REVISIT_BYTES = 1_000

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_CAPTURE_SCHEMA = (
    "path string, number long, record_id string, url string, date string, http_head string, "
    "payload_digest string, payload_bytes long"
)
_CONVERSION_SCHEMA = (
    "path string, source string, records long, revisits long, damage string"
)
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, refers_to string, url string, date string, "
    "http_head string, payload_digest string, payload_bytes long, payload binary"
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in a directory or matching a glob pattern."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("_metadata.file_path").alias("path"))


def convert_arc(
    archives: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
    salvage: bool = False,
) -> DataFrame:
    """Convert each ARC file to a ``.warc.gz`` file in ``folder`` and return a summary per file.

    The version block becomes a warcinfo record, HTTP captures become responses, and other captures
    become resources. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: one keeps the payload, and the rest become revisit records that store their HTTP
    headers and refer to it. The original is the earliest capture, or the one with the highest
    ``precedence``, an expression over ``url``, ``date`` and ``http_head`` (nulls rank lowest). Ties
    are broken by record ID, which is derived from the file path and record index, so reruns are
    byte-identical. Empty payloads are kept. The result has the columns ``path``, ``source``,
    ``records``, ``revisits`` and ``damage``.

    With ``salvage``, a corrupt file is converted up to the first error, which is reported in
    ``damage`` (null for intact files). Revisits never refer to a lost record.
    """
    files_df, num_tasks = _distinct_files(archives)
    captures_df = _flat_map_files(
        files_df, num_tasks, partial(_describe_captures, salvage), _CAPTURE_SCHEMA
    )
    if precedence is None:
        precedence = -regexp_replace("date", r"\D", "").cast("long")
    candidate = struct(
        precedence.alias("precedence"), "record_id", "url", "date"
    ).alias("claim")
    large_captures_df = checkpoint(
        captures_df.where(col("payload_bytes") >= min_revisit_bytes).select(
            "path", "number", "payload_digest", candidate
        )
    )
    best_candidate = F.max("claim").dropFields("precedence")
    originals_df = (
        large_captures_df.groupBy("payload_digest")
        .agg(best_candidate.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    # Each collected list is bounded by its file's record count, however skewed the payloads are.
    revisits_df = (
        Lookup.of(originals_df, "payload_digest")
        .attach(large_captures_df, "inner")
        .where(col("claim.record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("number", "original")).alias("revisits"))
    )
    plan_df = files_df.join(revisits_df, "path", "left")
    convert = partial(_convert_file, folder, salvage)
    return checkpoint(_flat_map_files(plan_df, num_tasks, convert, _CONVERSION_SCHEMA))


def read_warc(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read WARC files into a DataFrame with one row per record.

    The columns are ``path``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``,
    ``http_head``, ``payload_digest`` (hex SHA-1), ``payload_bytes`` and ``payload``. The digest and
    size are computed from the bytes read. Revisits have their declared digest and a null size and
    payload.
    """
    files_df, num_tasks = _distinct_files(archives)
    records_df = _flat_map_files(
        files_df, num_tasks, partial(_read_records, with_payloads), _RECORD_SCHEMA
    )
    return records_df if with_payloads else records_df.drop("payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the referenced record, or null if none.

    ``records`` is scanned more than once, so it should be materialized or checkpointed.
    """
    referenced_ids_df = records.select(col("refers_to").alias("record_id")).distinct()
    originals_df = (
        records.join(referenced_ids_df, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    return Lookup.of(originals_df, "refers_to").attach(records.drop("original"))


def _distinct_files(archives: DataFrame) -> tuple[DataFrame, int]:
    files_df, num_files = checkpoint_with_count(
        archives.select("path").dropna().distinct()
    )
    return files_df, max(task_count(archives.sparkSession), num_files // 2)


def _flat_map_files(
    files_df: DataFrame,
    num_tasks: int,
    process_file: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``process_file`` with each file's columns and emit its rows in size-bounded batches."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def stream_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in process_file(**file):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, (str, bytes))
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.repartition(num_tasks, xxhash64("path")).mapInArrow(
        stream_files, schema
    )


def _parse_file[Record](
    path: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    errors: list[str] | None = None,
) -> Iterator[Record]:
    """Yield a file's records. On corruption, append to ``errors`` and stop, or raise if None."""
    try:
        with formats.open_archive(path) as stream:
            yield from parse(stream)
    except (formats.CorruptArchiveError, OSError) as error:
        if errors is None or isinstance(error, OSError):
            error.add_note(f"in {path}")
            raise
        errors.append(str(error))


def _record_id(path: str, record_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record_index}').urn}>"


def _describe_captures(salvage: bool, path: str) -> Iterator[tuple]:
    for record_index, record in enumerate(
        _parse_file(path, formats.parse_arc, [] if salvage else None)
    ):
        http_head, payload = formats.split_http(record.content)
        if http_head:
            metadata = (
                path,
                record_index,
                _record_id(path, record_index),
                record.url,
                record.date,
            )
            yield *metadata, http_head.decode("latin-1"), hashlib.sha1(
                payload
            ).hexdigest(), len(payload)


def _convert_file(
    folder: str, salvage: bool, path: str, revisits: list[dict] | None
) -> Iterator[tuple]:
    originals = {revisit["number"]: revisit["original"] for revisit in revisits or ()}
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    stem = re.sub(r"[^\w.-]", "-", stem)
    filename = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
    type_counts = Counter()
    errors = [] if salvage else None

    def convert_records() -> Iterator[bytes]:
        file_fields = {}
        for record_index, record in enumerate(
            _parse_file(path, formats.parse_arc, errors)
        ):
            record_id = _record_id(path, record_index)
            if record.describes_file:
                record_type, block = "warcinfo", record.content
                file_fields = {"WARC-Warcinfo-ID": record_id}
                fields = {"WARC-Filename": filename, "Content-Type": "text/plain"}
            else:
                record_type, fields, block = _capture_to_warc(
                    record, originals.get(record_index)
                )
                fields |= file_fields
            type_counts[record_type] += 1
            required_fields = {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                "WARC-Date": record.date,
            }
            yield formats.build_warc_record(required_fields | fields, block)

    output_path = formats.write_archive(folder, filename, convert_records())
    yield output_path, path, type_counts.total(), type_counts["revisit"], (
        errors[0] if errors else None
    )


def _capture_to_warc(
    record: formats.ArcRecord, original: dict | None
) -> tuple[str, dict, bytes]:
    """Return the WARC record type, additional header fields and content block for a capture."""
    http_head, payload = formats.split_http(record.content)
    fields = {
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": formats.warc_digest(payload),
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
    }
    if record.ip not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip
    if original is None:
        return "response" if http_head else "resource", fields, record.content
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return "revisit", fields, http_head


def _read_records(with_payloads: bool, path: str) -> Iterator[tuple]:
    for fields, block in _parse_file(path, formats.parse_warc):
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = formats.split_http(block) if is_http else (b"", block)
        field_names = "type", "record-id", "refers-to", "target-uri", "date"
        metadata = (
            path,
            *(fields.get(f"warc-{name}") for name in field_names),
            http_head.decode("latin-1"),
        )
        if fields.get("warc-type") == "revisit":
            yield *metadata, _digest_to_hex(
                fields.get("warc-payload-digest", "")
            ), None, None
        else:
            digest = hashlib.sha1(payload).hexdigest()
            yield *metadata, digest, len(payload), payload if with_payloads else None


def _digest_to_hex(warc_digest: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to hex. Return None for other algorithms."""
    algorithm, _, digest = warc_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )
