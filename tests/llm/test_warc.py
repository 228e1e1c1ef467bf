"""Test that pages round-trip through a WARC archive and that lookups read only the required index blocks."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskloom.llm.capture_index import url_key
from riskloom.llm.warc import Archive, write_archive
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED, SMALL = "é" * 50, "x" * 99

# Synthetic pages. Page 14 mimics a record boundary in its body and a WARC header in its URL.
ROWS = [
    (5, "https://www.example.org/a?y=2&x=1", SHARED),
    (3, "http://m.example.org/a", SHARED),
    (3, "http://m.example.org/a", SHARED),
    (9, "http://example.org:8080/b", SHARED),
    (None, "http://example.net/anonymous", SHARED),
    (10, "http://example.org/ab", SMALL),
    (11, "http://example-shop.org/", SMALL),
    (12, None, None),
    (13, "", ""),
    (14, "http://example.net/ü b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (15, "http://example.net/long", generate_text(1, 500_000)),
    *(
        (100 + visit, "http://hot.example.com/", generate_text(visit, 30))
        for visit in range(30)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("web archive") / "out"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = make_documents_df(spark, ROWS, PAGE_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("digest", "key", "first")}
    )
    write_archive(pages_df, str(path), block_lines=3)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_archive_round_trip_preserves_all_pages(spark, folder):
    records_df = Archive.open(spark, str(folder)).fetch(
        make_documents_df(spark, ROWS, PAGE_SCHEMA)
    )
    expected = [
        (
            page_id,
            *(("revisit", 3) if page_id in (5, 9) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in ROWS
    ]
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload"
    ) == sort_rows(expected)


def test_output_files_are_valid_warc(folder):
    records = []
    for file in (folder / "records").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            size = int(headers["Content-Length"])
            assert (
                header_block.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            records.append((headers, remaining[:size].partition(b"\r\n\r\n")[2]))
            remaining = remaining[size + 4 :]
    bodies_by_id = {headers["WARC-Record-ID"]: body for headers, body in records}
    assert len(records) == len(ROWS)
    for headers, body in records:
        payload = (
            bodies_by_id[headers["WARC-Refers-To"]]
            if headers["WARC-Type"] == "revisit"
            else body
        )
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )


@pytest.mark.parametrize(
    ("url", "match", "pages"),
    [
        ("HTTP://user@Example.org:80/a?x=1&y=2#top", "exact", [5]),
        ("example.org/nowhere", "exact", []),
        ("hot.example.com", "exact", list(range(100, 130))),
        ("example.org/a", "prefix", [5, 10]),
        ("example.org", "domain", [3, 3, 5, 9, 10]),
    ],
)
def test_lookup_returns_matching_pages(spark, folder, url, match, pages):
    result_df = Archive.open(spark, str(folder)).fetch(
        make_documents_df(spark, [(url,), (url,)], "url string"), match
    )
    assert sorted(row.page_id for row in result_df.collect()) == pages


def test_index_is_sorted_and_hot_key_spans_partitions(spark, folder):
    index = Archive.open(spark, str(folder)).index
    partitions = [
        gzip.decompress((folder / "index" / name).read_bytes()).splitlines()
        for name in index.names
    ]
    keys = [line.split()[0] for partition in partitions for line in partition]
    assert keys == sorted(keys) and len(keys) == len(ROWS)
    assert index.first_keys.count(b"com,example,hot)/") > 1
    assert (
        spark.range(1).select(url_key(F.lit(ROWS[0][1]))).first()[0]
        == "org,example)/a?x=1&y=2"
    )


def test_lookup_reads_only_required_blocks_and_detects_corruption(spark, tmp_path):
    rows = [(page_id, f"http://example.org/{page_id}", "") for page_id in range(10, 40)]
    archive = write_archive(
        make_documents_df(spark, rows, PAGE_SCHEMA), str(tmp_path), block_lines=2
    )
    # Deliberately corrupt the first index block.
    with (tmp_path / "index" / archive.index.names[0]).open("r+b") as index_file:
        index_file.write(b"made-up damage")
    assert archive.fetch(make_documents_df(spark, rows[3:], PAGE_SCHEMA)).count() == 27
    with pytest.raises(PythonException, match="gzip"):
        archive.fetch(make_documents_df(spark, rows[:1], PAGE_SCHEMA)).collect()


def test_empty_archive_has_no_captures(spark, tmp_path):
    archive = write_archive(make_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        archive.fetch(make_documents_df(spark, ROWS[:1], PAGE_SCHEMA)).collect() == []
    )
