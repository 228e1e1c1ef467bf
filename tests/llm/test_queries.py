"""Test the built-in corpus queries on sample tables against SQL, Python references or held-out labels."""

import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from tests.llm import plainly
from tests.llm.corpora import sort_rows, collect_sorted_rows


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["contamination", "archive", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


def test_repeated_bytes(spark, sample_dir):
    rows = read(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes),
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(
            rows, plainly.kept_bytes(rows), strict=True
        )
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample_dir)) == sort_rows(
        expected
    )


def test_near_duplicates(spark, medium_dir):
    cluster_ids = plainly.near_duplicate_classes(
        read(medium_dir, "documents", "doc_id", "text")
    )
    assert len(set(cluster_ids.values())) < len(cluster_ids)
    assert collect_sorted_rows(
        queries.near_duplicates(spark, medium_dir), "doc_id", "class_id"
    ) == sort_rows(cluster_ids.items())


def test_embedding_components(spark, sample_dir):
    ids, vectors, labels = map(
        np.array, zip(*read(sample_dir, "embeddings", "vec_id", "embedding", "label"))
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = ((normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    result_df = queries.embedding_components(spark, sample_dir)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == sort_rows(
        zip(ids.tolist(), degrees.tolist(), strict=True)
    )


def test_token_round_trip(spark, sample_dir, library_tokenizer):
    expected = []
    for doc_id, text in read(sample_dir, "documents", "doc_id", "text"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4").tobytes()),
                sha256(decoded.encode()),
            )
        )
    assert collect_sorted_rows(
        queries.token_round_trip(spark, sample_dir)
    ) == sort_rows(expected)


def test_document_licenses(spark, medium_dir):
    license_notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for license_id, notice in license_notices.items()
                if notice in text
            ),
        )
        for doc_id, text in read(medium_dir, "documents", "doc_id", "text")
    ]
    assert any(license_ids for _, license_ids in expected)
    assert collect_sorted_rows(
        queries.document_licenses(spark, medium_dir), "doc_id", "license_ids"
    ) == sort_rows(expected)


def test_document_languages_on_held_out_documents(spark, medium_dir):
    labels = dict(read(medium_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_dir).collect()
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows])
    assert len(predictions) == len(labels) and len(eval_rows) > len(predictions) / 4
    assert accuracy > 0.95
    assert np.mean([row.score for row in eval_rows]) == pytest.approx(
        accuracy, abs=0.05
    )
