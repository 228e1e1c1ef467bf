"""Index WARC files written by a crawler or another tool, so that captures can be fetched by URL.

Compressed files do not store record offsets, so a task scans each file once, one gzip member at a
time, and keeps only the headers. Payloads are never fully buffered or shuffled.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm.capture_index import BLOCK_LINES, url_key
from riskloom.llm.shared_files import (
    RangeReader,
    as_uri,
    qualify_path,
    get_read_parallelism,
)
from riskloom.llm.texts import arrow_schema
from riskloom.llm.warc import (
    BLANK_LINE,
    GZIP_FORMAT,
    LOCATION_TYPE,
    Archive,
    index_captures,
    parse_headers,
)
from riskloom.storage.filesystem import require_path_exists
from riskloom.storage.scratch import materialize

# Record types that represent captured content. Others, such as request and metadata, only describe the crawl.
CAPTURE_TYPES = ("response", "revisit", "resource")

CAPTURES_SCHEMA = (
    f"url string, digest string, is_revisit boolean, place {LOCATION_TYPE}"
)

READ_BYTES = 4 * 1024**2

# Deflate expands by at most about 1000x, which bounds the decompressed size of each chunk.
_READ_CHUNK_BYTES = 8 * 1024
_RECORDS_PER_BATCH = 10_000


def index_warc_files(
    spark: SparkSession, records: str, folder: str, block_lines: int = BLOCK_LINES
) -> Archive:
    """Index the captures in every ``*.warc.gz`` under ``records``, writing the index to a new ``folder``.

    The files are not moved; reopen the archive with ``Archive.open(spark, folder, records)``. A revisit
    resolves to the first record with the same payload digest across all files, and has a null payload
    if there is none. Duplicate captures are kept, and empty files and folders yield no captures. A file
    that is corrupt or not compressed per record raises an error with the file name and byte offset.
    """
    require_path_exists(spark, records)
    uri = qualify_path(spark, records)
    files = spark.read.load(
        records,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    files = files.select("path", "length").repartition(get_read_parallelism(spark))
    raw_captures = files.mapInArrow(
        partial(_list_captures, uri, arrow_schema(CAPTURES_SCHEMA)), CAPTURES_SCHEMA
    )
    captures = materialize(
        raw_captures.withColumn("key", url_key(F.col("url"))).drop("url")
    )
    return Archive(uri, index_captures(captures, folder, block_lines))


def iter_record_headers(
    reader: RangeReader, uri: str, size: int
) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the offset, compressed length and headers of each record in a file."""
    start = position = inflated_size = 0
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    prefix = b""
    try:
        for chunk in _steps(reader, uri, size):
            position += len(chunk)
            while chunk:
                data = decompressor.decompress(chunk)
                prefix, inflated_size = (
                    prefix if BLANK_LINE in prefix else prefix + data
                ), inflated_size + len(data)
                if not b"WARC/".startswith(prefix[:5]):
                    raise ValueError("this is no WARC record")
                chunk = decompressor.unused_data
                if decompressor.eof:
                    end = position - len(chunk)
                    yield start, end - start, _parse_and_validate_headers(
                        prefix, inflated_size
                    )
                    start, decompressor, prefix, inflated_size = (
                        end,
                        zlib.decompressobj(GZIP_FORMAT),
                        b"",
                        0,
                    )
        if start < size:
            raise ValueError("the last record is cut off")
    except (zlib.error, ValueError) as error:
        raise InvalidInputError(f"{uri}, byte {start}: {error}") from error


def _steps(reader: RangeReader, uri: str, size: int) -> Iterator[bytes]:
    for offset in range(0, size, READ_BYTES):
        data = reader.read(uri, offset, min(READ_BYTES, size - offset))
        yield from (
            data[start : start + _READ_CHUNK_BYTES]
            for start in range(0, len(data), _READ_CHUNK_BYTES)
        )


def _parse_and_validate_headers(
    record_prefix: bytes, record_size: int
) -> dict[str, str]:
    raw_headers = record_prefix.partition(BLANK_LINE)[0]
    headers = parse_headers(raw_headers)
    trailer_size = (
        record_size
        - len(raw_headers)
        - len(BLANK_LINE)
        - int(headers.get("content-length", record_size))
    )
    if not 0 <= trailer_size <= len(BLANK_LINE):
        raise ValueError("a gzip member must hold exactly one record")
    return headers


def _list_captures(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_captures(path: str, length: int) -> Iterator[dict]:
        uri = as_uri(path)
        for offset, size, headers in iter_record_headers(reader, uri, length):
            if headers.get("warc-type") in CAPTURE_TYPES:
                yield {
                    "url": headers["warc-target-uri"],
                    "digest": headers.get("warc-payload-digest"),
                    "is_revisit": headers["warc-type"] == "revisit",
                    "place": {
                        "file": uri.removeprefix(f"{folder}/"),
                        "offset": offset,
                        "length": size,
                    },
                }

    with RangeReader() as reader:
        captures = (
            capture
            for batch in batches
            for file in batch.to_pylist()
            for capture in iter_captures(**file)
        )
        while capture_batch := list(islice(captures, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(capture_batch, schema)
