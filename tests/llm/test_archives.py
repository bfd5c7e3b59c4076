"""Tests for ARC to WARC conversion. All captures are synthetic, some deliberately corrupted."""

import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from payeelink.cluster import checkpoint
from payeelink.llm.archive_formats import (
    CorruptArchiveError,
    warc_digest,
    parse_arc,
    parse_warc,
)
from payeelink.llm.archives import (
    convert_arc,
    resolve_revisits,
    list_archives,
    read_warc,
)
from tests.support import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x.test/ 1.2.3.4 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 20
)
ARC_V1_HEADER = b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain 9\n1 0 Test\n\n"
ARC_V2_HEADER = (
    b"filedesc://two.arc 0 19970101000000 text/plain 200 - - 0 two.arc 9\n2 0 Test\n\n"
)


def build_arc_record(fields, content):
    return b"%s %d\n%s\n" % (fields, len(content), content)


ONE = ARC_V1_HEADER + b"".join(
    [
        build_arc_record(
            b"http://a.test/my page 192.0.2.1 19961104142103 text/html; a=b",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        ),
        build_arc_record(
            b"dns:a.test 0.0.0.0 199611041421 text/dns", b"a.test. A 192.0.2.1"
        ),
        build_arc_record(
            b"http://a.test/small 192.0.2.1 19961104142105 text/html",
            HTTP_HEADER + b"hi",
        ),
    ]
)
TWO = ARC_V2_HEADER + b"".join(
    [
        build_arc_record(
            b"http://b.test/ - 19970202000000 text/html 200 - - 77 two.arc",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        ),
        build_arc_record(
            b"http://b.test/small - 19970202000001 text/html 200 ab - 9 two.arc",
            HTTP_HEADER + b"hi",
        ),
        build_arc_record(
            b"http://b.test/none - 19970202000002 no-type 204 - - 9 two.arc", b""
        ),
    ]
)


def test_parses_concatenated_v1_and_v2_files_by_declared_length():
    records = list(parse_arc(io.BytesIO(ONE + TWO)))
    assert [record.describes_file for record in records] == [
        True,
        False,
        False,
        False,
    ] * 2
    page, dns_record = records[1:3]
    assert (page.url, page.ip) == ("http://a.test/my%20page", "192.0.2.1")
    assert (page.content_type, page.content) == (
        "text/html; a=b",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    )
    assert (page.date, dns_record.date) == (
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:21:00Z",
    )
    assert (records[5].content_type, records[7].content) == ("text/html", b"")


@pytest.mark.parametrize(
    "content, complaint",
    [
        (ONE[:-5], "before its declared length"),
        (
            ARC_V1_HEADER
            + b"http://a.test/ - 19990101000000 text/html 99999999999999\n",
            "before its",
        ),
        (ONE[len(ARC_V1_HEADER) :], "no version block"),
        (ARC_V1_HEADER.replace(b"1 0", b"3 0"), "no version block"),
        (ARC_V2_HEADER + ONE[len(ARC_V1_HEADER) :], "unreadable ARC header"),
        (ARC_V1_HEADER + b"some words\n", "unreadable record length"),
    ],
    ids=[
        "cut_off",
        "huge_length",
        "no_block",
        "unknown_version",
        "wrong_version",
        "no_header",
    ],
)
def test_corrupt_archive_raises_descriptive_error(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(parse_arc(io.BytesIO(content)))


@pytest.fixture
def crawl(spark, tmp_path):
    (crawl_dir := tmp_path / "old crawl").mkdir()
    (crawl_dir / "one.arc").write_bytes(ONE)
    (crawl_dir / "two.arc.gz").write_bytes(
        gzip.compress(TWO[:200]) + gzip.compress(TWO[200:])
    )
    return list_archives(spark, str(crawl_dir))


def test_conversion_deduplicates_large_payloads_and_round_trips(spark, crawl, output):
    input_paths = crawl.union(crawl).union(
        spark.createDataFrame([(None,)], "path string")
    )
    warc_files = convert_arc(
        input_paths.withColumn("revisits", input_paths.path), f"{output} new"
    )
    assert collect_sorted_rows(warc_files, "records", "revisits") == [(4, 0), (4, 1)]

    records = resolve_revisits(checkpoint(read_warc(warc_files)), "url", "payload")
    records_by_url = {row.url: row for row in records.collect()}
    assert {url: row.record_type for url, row in records_by_url.items()} == {
        None: "warcinfo",
        "http://a.test/my%20page": "response",
        "dns:a.test": "resource",
        "http://a.test/small": "response",
        "http://b.test/": "revisit",
        "http://b.test/small": "response",
        "http://b.test/none": "resource",
    }
    response = records_by_url["http://a.test/my%20page"]
    revisit = records_by_url["http://b.test/"]
    assert (response.payload, response.http_head, response.original) == (
        HEADER_LIKE_PAYLOAD,
        HTTP_HEADER.decode(),
        None,
    )
    assert (revisit.payload, revisit.original) == (
        None,
        (response.url, HEADER_LIKE_PAYLOAD),
    )
    assert (
        response.payload_digest
        == revisit.payload_digest
        == hashlib.sha1(HEADER_LIKE_PAYLOAD).hexdigest()
    )


def test_conversion_is_idempotent_and_writes_valid_warc(spark, crawl, output):
    def convert_and_read_files():
        convert_arc(crawl, output)
        return {path.name: path.read_bytes() for path in sorted(Path(output).iterdir())}

    first_run = convert_and_read_files()
    assert convert_and_read_files() == first_run and len(first_run) == 2
    remaining = b"".join(first_run.values())
    records = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        ((fields, block),) = parse_warc(io.BytesIO(record))
        assert fields["warc-block-digest"] == warc_digest(block)
        records.append(fields)
    assert len({fields["warc-record-id"] for fields in records}) == 8
    assert records[1]["warc-warcinfo-id"] == records[0]["warc-record-id"]
    assert (
        records[5]["warc-refers-to-date"]
        == records[1]["warc-date"]
        == "1996-11-04T14:21:03Z"
    )


def test_corrupt_file_fails_job_before_writing_output(spark, tmp_path, output):
    (tmp_path / "cut.arc").write_bytes(ONE[:-5])
    with pytest.raises(PythonException, match="cut.arc"):
        convert_arc(list_archives(spark, f"{tmp_path}/*.arc"), output)
    assert not Path(output).exists()


def test_salvage_recovers_records_before_corruption(spark, tmp_path, output):
    def build_page_record(year):
        return build_arc_record(
            b"http://c.test/%d - %d0101 text/html" % (year, year),
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        )

    def build_gzip_archive(*years):
        return b"".join(
            map(gzip.compress, [ARC_V1_HEADER, *map(build_page_record, years)])
        )

    files = {
        "cut.arc": ARC_V1_HEADER
        + build_page_record(2001)
        + build_page_record(1991)[:-5],
        "cut.arc.gz": build_gzip_archive(2002, 1992)[:-12],
        "garbled.arc.gz": build_gzip_archive(2003, 1993)[:-8] + bytes(8),
        "misnamed.arc": build_gzip_archive(2004, 2000),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    warc_files = convert_arc(
        list_archives(spark, f"{tmp_path}/*.arc*"), output, salvage=True
    )
    reports = collect_sorted_rows(warc_files, "source", "records", "damage")
    assert [(count, bool(error)) for _, count, error in reports] == [
        *[(2, True)] * 3,
        (3, False),
    ]

    records = resolve_revisits(checkpoint(read_warc(warc_files)), "url").filter(
        "refers_to IS NOT NULL"
    )
    assert collect_sorted_rows(records, "url", "original.url") == [
        (f"http://c.test/{year}", "http://c.test/2000") for year in range(2001, 2005)
    ]


def test_missing_file_raises_even_with_salvage(spark, tmp_path, output):
    missing_paths = spark.createDataFrame([(f"{tmp_path}/gone.arc",)], "path string")
    with pytest.raises(PythonException, match="gone.arc"):
        convert_arc(missing_paths, output, salvage=True)
