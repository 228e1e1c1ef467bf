"""A two-level index that maps URLs to their capture locations.

Each line holds a reversed-host key and a JSON entry. Lines are range-partitioned and sorted by key
into part files. A part consists of independently compressed blocks, with a sparse directory of each
block's first key. A lookup binary-searches the directory and reads only the candidate blocks.

Each task writes one part, and only the key bounds of each part are sent to all executors. A URL with
very many captures spans several parts, and each of them is searched by its own task.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared_files import (
    RangeReader,
    create,
    qualify_path,
    get_read_parallelism,
    unique_file_name,
)
from riskloom.storage.filesystem import require_path_exists

BLOCK_LINES = 1000
NO_URL = "about:blank"

_LINES_PER_BATCH = 10_000

# Capture groups: host, non-default port, path and query string.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``org,example,m)/path?a=1&b=2``.

    The key ignores case, scheme, credentials, ``www.``, ports 80 and 443, the fragment and the order
    of query parameters. A null or empty URL is treated as ``about:blank``.
    """
    url_or_default = F.when(url != "", F.make_valid_utf8(url)).otherwise(NO_URL)
    normalized = F.regexp_replace(F.lower(url_or_default), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    return F.concat_ws(
        "", reversed_host, F.lit(")"), port, F.lit("/"), path, sorted_query
    )


@dataclass(frozen=True)
class CaptureIndex:
    """Metadata for the part files of a stored index, in key order."""

    uri: str
    names: list[str]
    first_keys: list[bytes]
    last_keys: list[bytes]

    @classmethod
    def build(
        cls, captures: DataFrame, path: str, block_lines: int = BLOCK_LINES
    ) -> "CaptureIndex":
        """Index rows by their ``key``. All other columns form the entry that a lookup returns."""
        spark = captures.sparkSession
        lines = captures.select(
            "key", F.to_json(F.struct(*captures.drop("key").columns)).alias("entry")
        )
        lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        write_part = partial(_write_part, qualify_path(spark, path), block_lines)
        encoded = lines.select(F.concat_ws(" ", "key", "entry").cast("binary"))
        encoded.mapInArrow(
            write_part, "first_key binary, last_key binary, name string"
        ).write.parquet(f"{path}/parts")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CaptureIndex":
        require_path_exists(spark, f"{path}/parts")
        parts = spark.read.parquet(f"{path}/parts").toArrow()
        parts = parts.sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        ).to_pydict()
        return cls(
            qualify_path(spark, path),
            parts["name"],
            parts["first_key"],
            parts["last_key"],
        )

    def lookup(
        self, urls: DataFrame, entry_schema: str, match: str = "exact"
    ) -> DataFrame:
        """Return the index entries matching each distinct key of the ``url`` column.

        ``match`` is ``exact``, ``prefix`` for all URLs starting with the key, or ``domain`` for a host
        and its subdomains. An entry that matches several distinct prefixes is returned once for each.
        """
        first_keys = self.first_keys
        last_keys = self.last_keys

        def find_parts(lows: pa.Array, highs: pa.Array) -> pa.Array:
            bounds = zip(lows.to_pylist(), highs.to_pylist(), strict=True)
            parts = [
                range(bisect_left(last_keys, low), bisect_left(first_keys, high))
                for low, high in bounds
            ]
            return pa.array(parts, pa.list_(pa.int32()))

        low, high = _key_range(F.col("key"), match)
        ranges = (
            urls.select(url_key(F.col("url")).alias("key"))
            .select(low.alias("low"), high.alias("high"))
            .distinct()
        )
        requests = ranges.withColumn(
            "part", F.explode(F.arrow_udf(find_parts, "array<int>")("low", "high"))
        )
        requests = requests.repartitionByRange(
            get_read_parallelism(urls.sparkSession), "part", "low"
        )
        requests = requests.sortWithinPartitions("part", "low")
        entries = requests.mapInArrow(
            partial(_search_index, [f"{self.uri}/{name}" for name in self.names]),
            "entry string",
        )
        return entries.select(F.inline(F.array(F.from_json("entry", entry_schema))))


def _search_index(
    part_uris: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with RangeReader() as reader:
        # Requests arrive in key order, so nearly every directory and block is read only once.
        read_directory = lru_cache(1)(partial(_read_directory, reader))
        read_block = lru_cache(4)(partial(_read_block, reader))

        def scan_range(part: int, low: bytes, high: bytes) -> Iterator[bytes]:
            first_keys, byte_ranges = read_directory(part_uris[part])
            for byte_range in byte_ranges[
                max(bisect_left(first_keys, low) - 1, 0) : bisect_left(first_keys, high)
            ]:
                keys, entries = read_block(part_uris[part], *byte_range)
                yield from entries[bisect_left(keys, low) : bisect_left(keys, high)]

        matches = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in scan_range(**row)
        )
        while chunk := list(islice(matches, _LINES_PER_BATCH)):
            yield pa.record_batch({"entry": pa.array(chunk, pa.string())})


def _key_range(key: Column, match: str) -> tuple[Column, Column]:
    """Return the inclusive lower bound and exclusive upper bound of the matching keys."""
    host = F.substring_index(key, ")", 1)
    ranges = {
        "exact": (key, b"", b" "),
        "prefix": (key, b"", b"\xff"),
        "domain": (host, b")", b"-"),
    }
    if match not in ranges:
        raise ValueError(f"match must be one of {', '.join(ranges)}")
    prefix, low_suffix, high_suffix = ranges[match]
    return F.concat(prefix.cast("binary"), F.lit(low_suffix)), F.concat(
        prefix.cast("binary"), F.lit(high_suffix)
    )


def _write_part(
    uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch.column(0).to_pylist())
    blocks = iter(lambda: list(islice(lines, block_lines)), [])
    if (first_block := next(blocks, None)) is None:
        return
    name, directory = unique_file_name(".cdxj.gz"), []
    with create(uri, name) as file:
        for block in chain([first_block], blocks):
            compressed = gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
            directory.append(
                (_parse_line_key(block[0]).decode(), file.tell(), len(compressed))
            )
            file.write(compressed)
    with create(uri, f"{name}.directory") as file:
        file.write(json.dumps(directory).encode())
    yield pa.record_batch(
        {
            "first_key": [_parse_line_key(first_block[0])],
            "last_key": [_parse_line_key(block[-1])],
            "name": [name],
        }
    )


def _parse_line_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]


def _read_directory(
    reader: RangeReader, uri: str
) -> tuple[list[bytes], list[tuple[int, int]]]:
    blocks = json.loads(reader.read(f"{uri}.directory"))
    return [key.encode() for key, *_ in blocks], [
        tuple(byte_range) for _, *byte_range in blocks
    ]


def _read_block(
    reader: RangeReader, uri: str, offset: int, length: int
) -> tuple[tuple[bytes, ...], ...]:
    lines = gzip.decompress(reader.read(uri, offset, length)).splitlines()
    return tuple(zip(*(line.split(b" ", 1) for line in lines), strict=True))
