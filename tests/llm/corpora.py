"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import create_local_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tré",
    "vo",
    "zü",
    "qua",
    "ri",
    "Do",
    "pa",
    "en",
    "ost",
)


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    """Generate deterministic synthetic text, varied enough to avoid accidental duplicate word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_words(text: str, *indices: int, mark: str = "x") -> str:
    """Replace the words at the given indices with ``mark`` followed by the index."""
    return " ".join(
        f"{mark}{index}" if index in indices else word
        for index, word in enumerate(text.split())
    )


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
