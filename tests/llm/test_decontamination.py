"""Test that the FM-index search finds exactly the same n-gram matches as a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.decontamination import remove_contaminated_spans, find_contamination
from tests.llm import plainly
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK = [
    (10, BENCHMARK_TEXT),
    (9, f"{generate_text(2, 5)} {BENCHMARK_TEXT}"),
    (9, f"{generate_text(2, 5)} {BENCHMARK_TEXT}"),
    (3, "Short, Item"),
    (4, ""),
    (5, None),
    (6, "?!"),
    (7, "a b a b a b a b a b a b a b"),
    (8, "b b b"),
    (None, "nameless item"),
]
BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "block_bytes", [10**6, 600], ids=["one block", "several blocks"]
)
def test_hit_counts_and_item_ids_match_reference(spark, block_bytes):
    rng = random.Random(0)
    words = BENCHMARK_TEXT.split()
    texts = [
        None,
        "",
        "...",
        BENCHMARK_TEXT,
        BENCHMARK_TEXT,
        f"{generate_text(3, 40)}\n{', '.join(words[5:20]).replace('ka', 'KA')}. {generate_text(4, 40)}",
        BENCHMARK_TEXT.replace("é", "É"),
        " ".join(words[:12]),
        " ".join(words[12:24]),
        "SHORT-item and a nameless item",
        f"{generate_text(5, 300_000)} {BENCHMARK_TEXT}",
        *(
            " ".join(rng.choices("ab", k=rng.randint(1, 40)))
            + " a b" * rng.randint(0, 9)
            for _ in range(30)
        ),
    ]
    rows = [(None if index == 4 else index, text) for index, text in enumerate(texts)]
    docs = make_documents_df(spark, rows).withColumns(
        {"N_HIT": F.lit("old"), "item_ids": F.lit(1), "a.b": F.lit(2)}
    )
    result = find_contamination(
        docs,
        make_documents_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    reference_stats = plainly.compute_contamination(texts, BENCHMARK)
    expected = [
        (row[0], *stats, 2) for row, stats in zip(rows, reference_stats, strict=True)
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "`a.b`"
    ) == sort_rows(expected)


def test_flags_five_percent_overlap_and_removes_matched_spans(spark):
    rows = [
        (1, f"é short item{' w' * 37}"),
        (2, f"é short item{' w' * 38}"),
        (3, "Short item; short item!"),
        (4, None),
    ]
    result = remove_contaminated_spans(
        find_contamination(
            make_documents_df(spark, rows),
            make_documents_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        )
    )
    assert collect_sorted_rows(
        result, "doc_id", "contaminated", "hit_spans", "text"
    ) == [
        (1, True, [(3, 13)], f"é {' w' * 37}"),
        (2, False, [(3, 13)], f"é {' w' * 38}"),
        (3, True, [(0, 22)], "!"),
        (4, False, [], ""),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    result = find_contamination(
        make_documents_df(spark, [(1, BENCHMARK_TEXT), (2, None)]),
        make_documents_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "contaminated"
    ) == [(1, 30, 0, False), (2, 0, 0, False)]
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_documents_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
