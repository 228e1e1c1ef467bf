"""Flat byte-array representations of text, and two helpers for processing them with NumPy in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

# Intermediate arrays are several times larger than the text. This block size keeps them in the CPU cache.
BLOCK_BYTES = 512 * 1024
BLOCK_ROWS = 8192

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Lookup tables marking which bytes are part of a word.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NON_PUNCTUATION_TABLE = bytes(
    byte >= 0x80 or chr(byte).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBlock:
    """Texts concatenated into one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of a string or binary column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "TextBlock":
        """Return a copy with the given byte spans removed. Spans must be sorted and disjoint."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBlock(
            self.data[~spans_to_mask(starts, ends, len(self.data))],
            self.offsets - removed_before,
        )

    def split(self, max_bytes: int) -> Iterator[tuple[slice, "TextBlock"]]:
        """Split at text boundaries into blocks of up to ``max_bytes``. A longer text gets its own block."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            end = int(np.clip(max_end, start + 1, start + BLOCK_ROWS))
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), TextBlock(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end


@dataclass(frozen=True)
class Words:
    """The byte spans of a block's words. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, word_byte_table: bytes) -> "Words":
        """Split each text into words: maximal runs of the bytes marked in ``word_byte_table``."""
        is_word_byte = np.frombuffer(
            block.data.tobytes().translate(word_byte_table), bool
        )
        is_mid_word = np.zeros(len(is_word_byte) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_mid_word[block.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        return cls(block.data, starts, ends, np.searchsorted(starts, block.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return (
            TextBlock(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each entire word, reading eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(
                chunks + remaining.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless the session already sets it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that a task must return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_block_columns(
    df: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column | str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed without a shuffle. Other columns stay in the JVM.

    ``function`` receives a :class:`TextBlock` of the first input and the corresponding rows of the
    other inputs, and returns one array per new column.
    """
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def process_batch(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                function(block, *(column[row_slice] for column in other_columns)), names
            )
            for row_slice, block in TextBlock.of(texts).split(block_bytes)
        ]
        return pa.concat_arrays(results)

    # The generator blocks predicate pushdown, so filtering on a new column cannot evaluate the UDF twice.
    new_columns = F.inline(F.array(F.arrow_udf(process_batch, return_type)(*inputs)))
    return df.select(*columns_except(df, names), new_columns)


def map_blocks(
    df: DataFrame,
    function: Callable[[TextBlock, pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each block of the ``text`` column and its rows, producing any number of output rows."""
    limit_arrow_batch_size(df.sparkSession)
    names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in TextBlock.of(batch["text"]).split(block_bytes):
                yield pa.record_batch(
                    list(function(block, batch[row_slice])), names=names
                )

    return df.mapInArrow(process_partition, schema)
