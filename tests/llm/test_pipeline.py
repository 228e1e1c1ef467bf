"""Test that each corpus pipeline stage removes the expected content and leaves clean documents unchanged."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.storage.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "row",
    "n_words",
    "n_removed",
    "kept_text",
    "contaminated",
    "token_ids",
    "id",
)
ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)
OTHER = ("ж", "да", "ро", "мир")

TEXTS = {
    1: f"{generate_text(3, 200)}\n\n{PASSAGE}\n",
    2: f"{generate_text(3, 200)}\n\n{PASSAGE}\n",
    3: replace_words(f"{generate_text(3, 200)} {PASSAGE}", 100),
    4: f"{generate_text(4, 80)}\n{PASSAGE}\n{generate_text(5, 80)}",
    5: PASSAGE,
    6: f"{generate_text(6, 100)} {ITEM}",
    7: f"{generate_text(7, 100_000)} {ITEM}",
    8: None,
    9: "",
    10: "12 34 --",
    11: generate_text(8, 80, OTHER),
    None: generate_text(9, 80, OTHER),
}


@pytest.fixture
def tables(spark, tmp_path) -> str:
    make_documents_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, tables, library_tokenizer):
    labels = {11: "bb", 4: None, None: None}
    rows = [
        (doc_id, text, labels.get(doc_id, "aa"), None, -1)
        for doc_id, text in TEXTS.items()
    ]
    docs_df = make_documents_df(spark, rows + rows[:1], SCHEMA).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )
    expected_ids = {
        "language_id": [1, 1, 2, 3, 4, 5, 6, 7, 11, None],
        "minhash_dedup": [1, 4, 5, 6, 7, 11, None],
        "substring_dedup": [1, 4, 6, 7, 11, None],
        "decontamination": [1, 4, 7, 11, None],
    }
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, *["own"] * len(CONFLICTING_COLUMNS))
            for doc_id in expected_ids[name]
        ]
        assert collect_sorted_rows(
            docs_df, "doc_id", *CONFLICTING_COLUMNS
        ) == sort_rows(expected)

    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in expected_ids[name]} | {
        4: f"{generate_text(4, 80)}\n{generate_text(5, 80)}"
    }
    expected = [
        (doc_id, text, len(text) if doc_id == 4 else -1)
        for doc_id, text in expected_texts.items()
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        tokenize(spark, docs_df, tables), "doc_id", "token_ids", "decoded_sha256"
    ) == sort_rows(
        (
            doc_id,
            library_tokenizer.encode(text).ids,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in expected_texts.items()
    )


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(
    spark, tables
):
    docs_df = make_documents_df(
        spark,
        [(doc_id, TEXTS[doc_id], None, None, None) for doc_id in (1, 8, 9, 10)],
        SCHEMA,
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, tables), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_empty_texts(spark, tables, stage):
    docs_df = make_documents_df(
        spark,
        [(1, None, None, None, None), (2, "", None, None, 0), (None,) * 5],
        SCHEMA,
    )
    assert collect_sorted_rows(stage(spark, docs_df, tables), "doc_id") == [
        (1,),
        (2,),
        (None,),
    ]


def test_empty_corpus_returns_no_rows(spark, tables):
    make_documents_df(spark, [], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
