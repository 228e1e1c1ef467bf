"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Results contain digests instead of full texts, so they are cheap to compare across runs or tools.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ConfigurationError
from riskloom.llm.bpe import Tokenizer, with_token_round_trip, load_tokenizer
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.embedding_dedup import find_embedding_duplicates
from riskloom.llm.language_id import fit_language_model, identify_languages
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.minhash_dedup import cluster_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.warc import write_archive
from riskloom.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_dir = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir).absolute()}"
    )
    return load_tokenizer(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label edges at cosine similarity >= 0.98 and its connected component."""
    return find_embedding_duplicates(table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at similarity >= 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a deduplicated web archive and read them back through the capture index."""
    pages = table(spark, data_dir, "pages")
    records = write_archive(pages, new_scratch_path(spark, "archive")).fetch(pages)
    return records.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return with_token_round_trip(
        _read_texts(spark, data_dir), load_default_tokenizer(spark)
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the token ids and the decoded text."""
    return [
        _array_size("token_ids").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        _array_size("licenses").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.array_max("licenses.coverage").alias("best_coverage"),
        F.col("licenses").alias("matches"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")
