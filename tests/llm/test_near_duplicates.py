"""Test text and embedding near-duplicate detection and its building blocks against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import components as components_module
from riskloom.llm.components import connected_components
from riskloom.llm.embedding_dedup import find_embedding_duplicates
from riskloom.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from riskloom.llm.prob_minhash import Shingles, probability_jaccard
from riskloom.llm.texts import TextBlock
from tests.llm import plainly
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_shingles(*texts: str) -> Shingles:
    return Shingles.of(TextBlock.of(pa.array(texts)), 5)


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(1, 100), replace_words(generate_text(1, 100), 10, 50)),
        (
            "a b c d e " * 20 + generate_text(2, 30),
            "a b c d e " * 3 + generate_text(2, 40),
        ),
        ("Few words", "few  words"),
        (generate_text(3, 20), generate_text(4, 20)),
    ],
    ids=["edited", "weighted", "short", "unrelated"],
)
def test_signatures_approximate_probability_jaccard(texts):
    shingles = make_shingles(*texts)
    expected = plainly.probability_jaccard(*map(plainly.shingles, texts))
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)
    signature_a, signature_b = shingles.signatures(4000)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", generate_text(1, 40), "", generate_text(2, 50_000), "x y " * 99]
    signatures = make_shingles(*texts).signatures(125)
    assert all(
        (make_shingles(text).signatures(125)[0] == row).all()
        for text, row in zip(texts, signatures, strict=True)
    )


def test_connected_components_of_path_and_star_graphs(spark, spread_out, monkeypatch):
    monkeypatch.setattr(components_module, "LINKS_PER_MERGE", 1)
    path = random.Random(0).sample(range(-20, 60), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (7000, 7001),
        (7001, 7000),
    ]
    roots = plainly.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_documents_df(spark, edges, "a long, b long"))
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_clusters_match_all_pairs_comparison(spark, spread_out):
    base_text = generate_text(1, 104)
    rng = random.Random(0)
    long_text = generate_text(2, 80_000)
    texts = [
        *[base_text] * 30,
        *(
            replace_words(base_text, *rng.sample(range(104), rng.randint(1, 4)))
            for _ in range(60)
        ),
        *(
            replace_words(generate_text(3, 104), *range(6, 6 + 7 * n_edits, 7))
            for n_edits in rng.sample(range(0, 14, 2), 7)
        ),
        *(f"{generate_text(4, 60)} {generate_text(50 + i, 12)}" for i in range(20)),
        *(
            generate_text(5, 94),
            replace_words(generate_text(5, 94), 20, 60),
            replace_words(generate_text(5, 94), 0, 30, 70, mark="y"),
        ),
        *(
            long_text,
            replace_words(long_text, 79_000),
            f"{generate_text(2, 20_000)} {generate_text(6, 20_000)}",
        ),
        *(None, None, "", " ", "Two words", "two  words", "two other words"),
    ]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True),
        (None, base_text),
    ]
    rows += [
        (600, generate_text(7, 30)),
        (600, generate_text(7, 30)),
        (601, generate_text(8, 30)),
        (601, base_text),
        (601, None),
    ]
    rows += [
        (-99, generate_text(9, 104)),
        (-99, ""),
        (602, replace_words(generate_text(9, 104), 50)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(0) for name in ("id", "class_id", "signature", "bucket")}
    )
    expected = plainly.near_duplicate_classes(rows)
    result_df = cluster_near_duplicates(docs_df, MinHash(block_members=4))
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, 5)),
        (4, generate_text(2, 50)),
        (5, None),
        (None, text),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows).withColumn("component", F.lit("own"))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "component") == [
        (doc_id, "own") for doc_id in (2, 4, 5, None, None)
    ]


def test_embedding_duplicates_match_all_pairs_comparison(spark, spread_out):
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((30, 32))[
        np.append(rng.integers(0, 30, 150), np.zeros(75, int))
    ]
    vectors = centers + 0.14 * rng.standard_normal(centers.shape) * (
        rng.random((len(centers), 1)) < 0.8
    )
    labels = rng.integers(0, 2, len(vectors))
    ids = rng.permutation(len(vectors))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = plainly.find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )

    rows = zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True)
    result_df = find_embedding_duplicates(
        make_documents_df(spark, rows, VECTOR_SCHEMA), block_members=8
    )
    expected = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    assert adjacency.sum() > 1000
    assert collect_sorted_rows(result_df) == sort_rows(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in expected
    )


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    duplicate_rows = [
        (5, [1.0, 2.0], 0),
        (5, [1.0, 2.0], 0),
        (6, [1e300, 2e300], 0),
        (7, [1e-300, 2e-300], 0),
    ]
    vectors_df = make_documents_df(
        spark, rows + duplicate_rows, VECTOR_SCHEMA
    ).withColumns({"id": F.lit(0), "n_links": F.lit(9)})
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 5, row[0] == 5) for row in duplicate_rows
    ]
    assert collect_sorted_rows(find_embedding_duplicates(vectors_df)) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert (
        find_embedding_duplicates(make_documents_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
