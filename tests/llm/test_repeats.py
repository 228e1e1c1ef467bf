"""Test word-level and byte-level substring deduplication against brute-force sliding-window references."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.substring_dedup import remove_repeated_passages, window_lengths
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plainly
from tests.llm.corpora import make_documents_df, replace_words, sort_rows, generate_text

PASSAGE = generate_text(1, 120)


def make_edge_case_corpus() -> list[tuple]:
    words = PASSAGE.split()
    return [
        (5, f"{generate_text(2, 30)} {PASSAGE}"),
        (-3, f"{' '.join(words[:50])} {generate_text(3, 10)}"),
        (7, f"{generate_text(4, 9)} {' '.join(words[60:109])} {generate_text(5, 9)}"),
        (8, "\t\r\n ".join(words)),
        (9, replace_words(PASSAGE, 55)),
        (10, None),
        (11, ""),
        (12, "  \n"),
        (13, generate_text(6, 70)),
        (13, generate_text(6, 70)),
        (None, generate_text(7, 80)),
        (14, generate_text(7, 80)),
        (15, f"{generate_text(8, 60)} {generate_text(9, 5)} {generate_text(8, 60)}"),
        (16, "la " * 3000),
        (17, "la " * 50),
        (18, "z" * 200),
        (19, "y" * 201),
        (20, "é" * 150),
        (21, f"{generate_text(10, 60_000)} {PASSAGE}"),
        (22, PASSAGE[300:420]),
        (23, PASSAGE[420:540]),
        *(
            (
                100 + i,
                f"{generate_text(100 + i, 20)} {generate_text(11, 55)} {generate_text(200 + i, 20)}",
            )
            for i in range(12)
        ),
    ]


def make_small_alphabet_corpus(seed: int, separator: str) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, separator.join(rng.choices("aab", k=rng.randint(0, 70))))
        for doc_id in range(60)
    ]


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {
            name: F.lit(7)
            for name in ("n_removed", "address", "carried", "finding", "anchor")
        }
    )


def test_window_lengths_double():
    assert window_lengths(50, 8) == [13, 25, 50]
    assert window_lengths(1, 1) == [1]


@pytest.mark.parametrize(
    ("rows", "window", "seed"),
    [(make_edge_case_corpus(), 50, 8), (make_small_alphabet_corpus(0, " "), 13, 3)],
    ids=["prose", "dense"],
)
def test_removes_word_windows_seen_in_lower_id_documents(
    spark, spread_out, rows, window, seed
):
    results = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)), window, seed
    ).collect()
    expected = [
        (doc_id, len(plainly.split_words(text)) - len(kept_words), kept_words)
        for (doc_id, text), kept_words in zip(
            rows, plainly.remove_duplicate_spans(rows, window), strict=True
        )
    ]
    assert sort_rows(
        (r.doc_id, r.n_removed, plainly.split_words(r.kept_text)) for r in results
    ) == sort_rows(expected)
    assert all(r.kept_text == r.text for r in results if not r.n_removed)
    assert all(
        r.n_removed == sum(end - start for start, end in r.removed_spans)
        for r in results
    )
    assert {(r.address, r.carried, r.finding) for r in results} == {(7, 7, 7)}


@pytest.mark.parametrize(
    ("rows", "length", "crowd"),
    [
        (make_edge_case_corpus(), 200, 1024),
        (make_edge_case_corpus(), 200, 3),
        (make_small_alphabet_corpus(1, ""), 14, 10**6),
    ],
    ids=["prose", "crowded anchors", "dense"],
)
def test_removes_byte_windows_that_occur_more_than_once(
    spark, spread_out, rows, length, crowd
):
    results = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, rows)), length, crowd
    ).collect()
    expected = [
        (row[0], *reference)
        for row, reference in zip(rows, plainly.kept_bytes(rows, length), strict=True)
    ]
    assert sort_rows(
        (r.doc_id, r.kept_bytes, len(r.removed_spans)) for r in results
    ) == sort_rows(expected)
    assert all(
        r.n_bytes == len((r.text or "").encode()) == r.n_removed + len(r.kept_bytes)
        for r in results
    )
    assert {r.anchor for r in results} == {7}


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_input_shuffle_is_reused_across_window_lengths(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(spark, make_edge_case_corpus()).withColumns(
        {"lang": F.lit("en"), "source": F.lit("made up")}
    )
    remove_repeated_passages(docs_df.mapInArrow(count_rows, docs_df.schema)).select(
        "n_removed", "lang"
    ).collect()
    assert rows_read.value == len(make_edge_case_corpus())
