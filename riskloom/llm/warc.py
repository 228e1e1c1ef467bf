"""Write pages as WARC 1.1 records and fetch them through a capture index.

Each record is a separate gzip member, so it can be fetched with one range read and the files work
with any WARC tool. Duplicate payloads are written as revisit records that refer to the original.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.capture_index import BLOCK_LINES, NO_URL, CaptureIndex, url_key
from riskloom.llm.shared_files import (
    RangeReader,
    create,
    qualify_path,
    get_read_parallelism,
    unique_file_name,
)
from riskloom.llm.texts import BATCH_BYTES, arrow_schema, limit_arrow_batch_size
from riskloom.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1024**3
GZIP_LEVEL = 1
GZIP_FORMAT = 16 + zlib.MAX_WBITS

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
WRITE_RESULT_SCHEMA = (
    f"key string, digest string, is_revisit boolean, place {LOCATION_TYPE}"
)
INDEX_ENTRY_SCHEMA = f"place {LOCATION_TYPE}, original {LOCATION_TYPE}"
RECORDS_SCHEMA = "page_id long, url string, captured_at string, record_type string, refers_to long, payload binary"

_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class Archive:
    """A folder with the WARC files under ``records`` and their index under ``index``."""

    records_uri: str
    index: CaptureIndex

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, records: str | None = None
    ) -> "Archive":
        """Open an archive. Pass ``records`` if the WARC files are stored in a different folder."""
        return cls(
            qualify_path(spark, records or f"{folder}/records"),
            CaptureIndex.open(spark, f"{folder}/index"),
        )

    def fetch(self, urls: DataFrame, match: str = "exact") -> DataFrame:
        """Read every capture that :meth:`CaptureIndex.lookup` matches to the ``url`` column.

        Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` and the full
        ``payload``, which for a revisit is read from the original response. Duplicate URLs are fetched
        once and unknown URLs return no rows. A corrupt record fails the read.
        """
        # Partition by file and byte range so that each task reads a few ranges sequentially.
        offset_bucket = F.expr(f"place.offset div {BATCH_BYTES}")
        entries = self.index.lookup(urls, INDEX_ENTRY_SCHEMA, match)
        num_partitions = get_read_parallelism(urls.sparkSession)
        entries = entries.repartition(
            num_partitions, "place.file", offset_bucket
        ).sortWithinPartitions("place")
        return entries.mapInArrow(
            partial(_read_records, self.records_uri, arrow_schema(RECORDS_SCHEMA)),
            RECORDS_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Write one record per ``(page_id, url, html)`` row to a new folder and build the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as
    the response and the rest as revisits. Null html becomes an empty payload, a null or empty URL
    becomes ``about:blank``, and characters not allowed in a header are percent-encoded. Duplicate rows
    each get a record of the same type. A row with a null id is always a response. Other columns are ignored.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    # This join and the one in index_captures use a materialized table of only the duplicated payloads.
    # Spark broadcasts it if it is small, and otherwise splits the skewed partitions of common payloads.
    eligible = rows.filter(
        (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    )
    originals = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("pages")
    )
    rows = rows.join(
        materialize(originals.filter("pages > 1").drop("pages")), "digest", "left"
    )

    uri = qualify_path(spark, f"{folder}/records")
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    write = partial(
        _write_records,
        uri,
        f"{date:%Y-%m-%dT%H:%M:%SZ}",
        arrow_schema(WRITE_RESULT_SCHEMA),
    )
    write_results = materialize(
        rows.withColumn("key", url_key(F.col("url"))).mapInArrow(
            write, WRITE_RESULT_SCHEMA
        )
    )
    return Archive(uri, index_captures(write_results, folder, block_lines))


def index_captures(records: DataFrame, folder: str, block_lines: int) -> CaptureIndex:
    """Index materialized ``(key, digest, is_revisit, place)`` rows, adding each revisit's payload location."""
    responses = records.filter("not is_revisit")
    revisits = records.filter("is_revisit")
    originals = materialize(
        responses.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("place").alias("original"))
    )
    captures = responses.unionByName(
        revisits.join(originals, "digest", "left"), allowMissingColumns=True
    )
    return CaptureIndex.build(
        captures.select("key", "place", "original"), f"{folder}/index", block_lines
    )


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers, keyed by lowercase name. The target URI is always set, without WARC 1.0's angle brackets."""
    lines = _HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    target_uri = headers.setdefault("warc-target-uri", NO_URL)
    if (
        raw_headers.startswith(b"WARC/1.0")
        and target_uri.startswith("<")
        and target_uri.endswith(">")
    ):
        headers["warc-target-uri"] = target_uri[1:-1]
    return headers


def _write_records(
    uri: str, date: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        file_name = unique_file_name(".warc.gz")
        with create(uri, file_name) as file:
            for batch in chain([first_batch], batches):
                write_results = [
                    _append_record(file, file_name, date, page)
                    for page in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(write_results, schema)
                if file.tell() >= FILE_BYTES:
                    break


def _append_record(file: pa.NativeFile, file_name: str, date: str, page: dict) -> dict:
    """Append one page's record to the file and return its location and index metadata."""
    original, page_id = page["first"], page["page_id"]
    is_revisit = (
        original is not None and page_id is not None and page_id > original["page_id"]
    )
    content = HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{field}: {value}"
                for field, value in headers.items()
                if value is not None
            ),
        ]
    )
    gzip_member = gzip.compress(
        header_text.encode() + BLANK_LINE + content + BLANK_LINE, GZIP_LEVEL, mtime=0
    )
    location = {"file": file_name, "offset": file.tell(), "length": len(gzip_member)}
    file.write(gzip_member)
    return {
        "key": page["key"],
        "digest": original and page["digest"],
        "is_revisit": is_revisit,
        "place": location,
    }


def _target_uri(url: str | None) -> str:
    return quote(url or NO_URL, safe=punctuation)


def _record_id(page: dict, digest: str) -> str:
    identity = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"


def _read_records(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    with RangeReader() as reader, RangeReader() as original_reader:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            headers, payload = _read_record(reader, uri, **entry["place"])
            if entry["original"]:
                _, payload = _read_record(original_reader, uri, **entry["original"])
            page_id, refers_to = (
                headers.get(field)
                for field in ("warc-page-id", "warc-refers-to-page-id")
            )
            records.append(
                {
                    "page_id": page_id and int(page_id),
                    "url": headers["warc-target-uri"],
                    "captured_at": headers.get("warc-date"),
                    "record_type": headers["warc-type"],
                    "refers_to": refers_to and int(refers_to),
                    "payload": payload,
                }
            )
            buffered_bytes += len(payload or b"") + entry["place"]["length"]
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _read_record(
    reader: RangeReader, uri: str, file: str, offset: int, length: int
) -> tuple[dict, bytes | None]:
    """Read a record's WARC headers and payload (None for a revisit). The gzip checksum covers both."""
    raw_headers, _, body = zlib.decompress(
        reader.read(f"{uri}/{file}", offset, length), GZIP_FORMAT
    ).partition(BLANK_LINE)
    headers = parse_headers(raw_headers)
    record_type = headers["warc-type"]
    content = body[: int(headers["content-length"])]
    if record_type == "response" and content.startswith(b"HTTP/"):
        return headers, content.partition(BLANK_LINE)[2]
    return headers, None if record_type == "revisit" else content
