"""Test that third-party WARC files are indexed in place and that corruption is reported with its byte offset."""

import gzip
import random

import pytest

from riskloom.errors import InvalidInputError
from riskloom.llm import warc_files
from riskloom.llm.shared_files import RangeReader
from riskloom.llm.warc import Archive
from riskloom.llm.warc_files import index_warc_files, iter_record_headers
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_rows

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nServer: none\r\n\r\n"
RANDOM_BYTES = random.Random(0).randbytes(100_000)


def record(
    record_type: str, url: str | None, content: bytes, digest: str | None = None
) -> bytes:
    """Build a synthetic WARC record with unusual but valid header casing, whitespace and line folding."""
    fields = {
        "warc-type": record_type,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "X-Note": "two\r\n\tlines",
    }
    lines = [f"{name}:{value}" for name, value in fields.items() if value]
    header_block = "\r\n".join(
        [
            "WARC/1.0",
            *lines,
            "WARC-Date: 2020-01-02T03:04:05Z",
            f"CONTENT-LENGTH:  {len(content)} ",
        ]
    )
    return header_block.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def gzip_records(*records: bytes) -> bytes:
    return b"".join(map(gzip.compress, records))


def test_fetches_captures_from_third_party_warc_files(spark, tmp_path):
    crawl_dir = tmp_path / "a crawl"
    (crawl_dir / "day 2").mkdir(parents=True)
    (crawl_dir / "empty.warc.gz").touch()
    (crawl_dir / "first.warc.gz").write_bytes(
        gzip_records(
            record("warcinfo", None, b"software: none"),
            record("request", "http://example.org/a", b"GET /a HTTP/1.1\r\n\r\n"),
            record(
                "response",
                "<http://example.org/a>",
                HTTP_HEADER + RANDOM_BYTES,
                "sha1:A",
            ),
            *[record("resource", "ftp://files.example.org/b", b"one\r\n\r\ntwo")] * 2,
        )
    )
    (crawl_dir / "day 2" / "second.warc.gz").write_bytes(
        gzip_records(
            record("revisit", "http://example.org/c", HTTP_HEADER, "sha1:A"),
            record("revisit", "http://example.org/d", HTTP_HEADER, "sha1:ELSEWHERE"),
            record("response", "http://example.net/", HTTP_HEADER),
        )
    )
    index_warc_files(spark, str(crawl_dir), str(tmp_path / "out"), block_lines=2)
    archive = Archive.open(spark, str(tmp_path / "out"), str(crawl_dir))
    result_df = archive.fetch(
        make_documents_df(spark, [("example.org",)], "url string"), "domain"
    )
    assert collect_sorted_rows(result_df, "url", "record_type", "payload") == sort_rows(
        [
            ("http://example.org/a", "response", RANDOM_BYTES),
            *[("ftp://files.example.org/b", "resource", b"one\r\n\r\ntwo")] * 2,
            ("http://example.org/c", "revisit", RANDOM_BYTES),
            ("http://example.org/d", "revisit", None),
        ]
    )


def test_empty_directory_produces_empty_index(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    assert (
        index_warc_files(
            spark, str(tmp_path / "crawl"), str(tmp_path / "out")
        ).index.names
        == []
    )


def read_record_ranges(tmp_path, data: bytes) -> list[tuple[int, int]]:
    (tmp_path / "file").write_bytes(data)
    with RangeReader() as reader:
        return [
            entry[:2]
            for entry in iter_record_headers(
                reader, (tmp_path / "file").as_uri(), len(data)
            )
        ]


@pytest.mark.parametrize("read_bytes", [1, 7, 10**6])
def test_finds_records_across_read_boundaries(tmp_path, monkeypatch, read_bytes):
    monkeypatch.setattr(warc_files, "READ_BYTES", read_bytes)
    records = [
        record("resource", "x", content)
        for content in (b"", RANDOM_BYTES[:20_000], gzip_records(b"WARC/1.0"), b"x")
    ]
    data = gzip_records(*records)
    assert [
        gzip.decompress(data[start : start + size])
        for start, size in read_record_ranges(tmp_path, data)
    ] == records


# All of these corrupt inputs are synthetic.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (gzip_records(record("resource", "x", RANDOM_BYTES))[:-3], "cut off"),
        (gzip_records(record("resource", "x", b"a") * 2), "exactly one record"),
        (
            gzip_records(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n"),
            "exactly one record",
        ),
        (gzip_records(b"<html>"), "no WARC record"),
        (b"not compressed", "header check"),
    ],
    ids=["cut", "joined", "no length", "foreign", "plain"],
)
def test_reports_corruption_with_byte_offset(tmp_path, damaged, problem):
    valid_record = gzip_records(record("resource", "x", b"a"))
    with pytest.raises(
        InvalidInputError, match=f"byte {len(valid_record)}: .*{problem}"
    ):
        read_record_ranges(tmp_path, valid_record + damaged)
