"""Flat token files in which documents are delimited only by an end-of-document token id.

To count tokens, files of any size are split into blocks. Tasks search their blocks for the
separator, and a prefix scan over per-block summaries resolves documents that cross block boundaries.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm.arrays import list_offsets, to_list_array
from riskloom.llm.bpe import Tokenizer
from riskloom.llm.shared_files import (
    RangeReader,
    as_uri,
    create,
    qualify_path,
    get_read_parallelism,
    unique_file_name,
)
from riskloom.llm.texts import BATCH_BYTES, TextBlock, limit_arrow_batch_size
from riskloom.storage.filesystem import exists
from riskloom.storage.scratch import materialize

BLOCK_TOKENS = 4 * 1024**2

# The prefix scan runs within groups of this many blocks, then over the group totals.
BLOCKS_PER_GROUP = 1024

SEPARATORS_SCHEMA = "path string, block long, file_tokens long, ends array<long>"


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    separator: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Write each ``text`` as its token ids followed by ``separator``, into one file per task.

    Special token strings are encoded as ordinary text, so no text can end a document early. Null and
    empty texts produce only a separator. Returns an index mapping each ``doc_id`` to its ``path`` and
    ``document`` number. The index is also written to ``_documents``, which must not already exist.
    """
    if len(tokenizer.labels) - 1 > np.iinfo(dtype).max:
        raise InvalidInputError(
            f"{len(tokenizer.labels)} token ids do not fit the type {dtype}"
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name, n_written = unique_file_name(".bin"), 0
        with create(uri, file_name) as file:
            for batch in chain([first_batch], batches):
                for _, block in TextBlock.of(batch["text"]).split(BATCH_BYTES):
                    ids = tokenizer.encode_block(block, match_special=False)
                    file.write(
                        np.insert(
                            ids.flatten().to_numpy().astype(dtype),
                            list_offsets(ids)[1:],
                            separator,
                        )
                    )
                doc_numbers, n_written = np.arange(
                    n_written, n_written + len(batch)
                ), n_written + len(batch)
                paths = pa.repeat(f"{uri}/{file_name}", len(batch))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "path": paths, "document": doc_numbers}
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(
        write_partition, "doc_id long, path string, document long"
    ).write.parquet(f"{folder}/_documents")
    return read_document_index(spark, folder)


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document index that :func:`write_token_files` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/_documents/*.parquet")


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` (as a URI) and ``length`` (in bytes) of the matching files in ``folder``.

    If the folder was written by :func:`write_token_files`, orphan files from failed attempts are skipped.
    """
    listing = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )

    def to_uris(paths: pa.Array) -> pa.Array:
        return pa.array(map(as_uri, paths.to_pylist()))

    files = listing.select(
        F.arrow_udf(to_uris, "string")("path").alias("path"), "length"
    )
    if exists(spark, f"{folder}/_documents"):
        return files.join(
            read_document_index(spark, folder).select("path").distinct(), "path", "semi"
        )
    return files


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files ``(path, length)``, without using an index.

    Returns one row per document with ``path``, the ``document`` number in the file, its ``start`` offset
    in tokens, ``n_tokens`` excluding the separator, and ``terminated``, which is false for tokens after
    a file's last separator. Consecutive separators produce an empty document. Empty files have no
    documents, and trailing bytes that do not form a complete token are ignored. A file listed twice is
    read once; rows with a null path or length, and any extra columns, are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with RangeReader() as reader:
            for batch in batches:
                for i, row in enumerate(batch.to_pylist()):
                    start = row["block"] * block_tokens
                    count = min(block_tokens, row["file_tokens"] - start)
                    ids = np.frombuffer(
                        reader.read(
                            row["path"], start * token_bytes, count * token_bytes
                        ),
                        dtype,
                    )
                    ends = start + np.flatnonzero(ids == separator)
                    if start + count == row["file_tokens"] and ids[-1] != separator:
                        ends = np.append(ends, start + count)
                    yield batch[i : i + 1].append_column(
                        "ends", to_list_array(np.array([0, len(ends)]), ends)
                    )

    file_sizes = (
        files.select("path", F.expr(f"length div {token_bytes}").alias("file_tokens"))
        .dropna()
        .distinct()
    )
    block_idx = F.explode(
        F.sequence(F.lit(0), F.expr(f"(file_tokens - 1) div {block_tokens}"))
    )
    blocks = file_sizes.filter("file_tokens > 0").select(
        "path", block_idx.alias("block"), "file_tokens"
    )
    blocks = blocks.repartition(
        get_read_parallelism(files.sparkSession), "path", "block"
    )
    document_ends = materialize(
        blocks.mapInArrow(find_document_ends, SEPARATORS_SCHEMA)
    )

    ends_with_offsets = document_ends.join(
        _with_block_prefix_scan(document_ends), ["path", "block"]
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    documents = ends_with_offsets.withColumn("previous", previous_ends).select(
        "path",
        "file_tokens",
        "documents_before",
        F.posexplode(F.arrays_zip("previous", "ends")).alias("nth", "edges"),
    )
    start = F.col("edges.previous") + 1
    end = F.col("edges.ends")
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("nth")).alias("document"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )


def _with_block_prefix_scan(document_ends: DataFrame) -> DataFrame:
    """Compute the count and last offset of the document ends before each block (an exclusive prefix scan)."""
    group = F.expr(f"block div {BLOCKS_PER_GROUP}").alias("group")
    blocks = document_ends.select(
        "path",
        "block",
        group,
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last"),
    )
    groups = blocks.groupBy("path", "group").agg(
        F.sum("count").alias("count"), F.max("last").alias("last")
    )

    def prefix_scan(df: DataFrame, *keys: str) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*keys[:-1])
            .orderBy(keys[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        count = F.coalesce(F.sum("count").over(preceding_rows), F.lit(0))
        last_end = F.max("last").over(preceding_rows)
        return df.select(
            *keys, count.alias(f"{keys[-1]}_count"), last_end.alias(f"{keys[-1]}_last")
        )

    return (
        prefix_scan(blocks, "path", "group", "block")
        .join(prefix_scan(groups, "path", "group"), ["path", "group"])
        .select(
            "path",
            "block",
            (F.col("group_count") + F.col("block_count")).alias("documents_before"),
            F.coalesce("block_last", "group_last", F.lit(-1)).alias("end_before"),
        )
    )
