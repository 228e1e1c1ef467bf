"""Tests for license detection, including edited text, comment markers and similar licenses."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm import licenses
from riskloom.llm.license_templates import MIT, TEMPLATES
from riskloom.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    load_templates,
    scan_licenses,
)
from tests.llm.corpora import make_documents_df, replace_words, generate_text


def render_template(template: str) -> str:
    return template.replace("{", "").replace("}", "").strip()


def scan(spark, texts, **options) -> list[list]:
    docs_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "licenses", F.lit("old")
    )
    return [row.licenses for row in sorted(scan_licenses(docs_df, **options).collect())]


def test_detects_every_template_with_correct_license_and_span(spark):
    prefix = f"{generate_text(1, 30)}\n"
    results = scan(
        spark,
        [
            f"{prefix}{render_template(text)}\n{generate_text(2, 30)}"
            for _, text in TEMPLATES
        ],
    )
    start = len(prefix.encode())
    assert results == [
        [(name, 1.0, start, start + len(render_template(text).rstrip("./")))]
        for name, text in TEMPLATES
    ]


def test_edits_reduce_coverage_and_low_coverage_does_not_match(spark):
    words = render_template(MIT).split()
    commented, edited, padded, truncated = scan(
        spark,
        [
            "\n# ".join(words).upper(),
            replace_words(render_template(MIT), *range(40, 150, 10)),
            " ".join([*words[:80], generate_text(1, 12), *words[80:]]),
            " ".join(words[:80]),
        ],
    )
    assert [match[:2] for match in commented + padded] == [("MIT", 1.0)] * 2
    assert edited[0].license == "MIT" and 0.9 < edited[0].coverage < 0.95
    assert truncated == []


def test_handles_edge_cases_without_false_positives(spark):
    notice = "Released under the MIT License."
    cases = {
        None: [],
        "": [],
        "All rights": [],
        "We compared it with the GNU Lesser General Public License, Version 2.1.": [],
        "reserved. Released under the Imaginary License. Licensed under CC BY-XY 4.0.": [],
        f"{notice} {notice}\nAll rights reserved.": [
            "MIT",
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{generate_text(1, 200_000)} {notice}": ["MIT"],
        "of the software " * 3000: [],
    }
    results = scan(spark, [*cases, *cases])
    assert [[match.license for match in matches] for matches in results] == [
        *cases.values()
    ] * 2
    assert scan(spark, []) == []


def test_custom_template_tie_breaking_and_minimum_length(spark):
    templates = [("B", "free for all to use"), ("A", "free for all to use")]
    assert scan(spark, ["It is free for all to keep."], templates=templates) == [
        [("A", 0.8, 6, 21)]
    ]
    with pytest.raises(ValueError, match="fewer than"):
        scan(spark, [], templates=[("A", "too short")])


def test_distinguishes_similar_licenses_loaded_from_directory(
    spark, tmp_path, monkeypatch
):
    # Two synthetic licenses; the second is a revision of the first.
    v1_text = generate_text(1, 2000)
    v2_text = f"{replace_words(v1_text, *range(5, 2000, 20))} {generate_text(2, 100)}"
    (tmp_path / "Made-Up-1.0.txt").write_text(v1_text, encoding="utf-8")
    (tmp_path / "Made-Up-2.0").write_text(f"{{{v2_text}}}", encoding="utf-8")
    texts = [
        f"{generate_text(3, 50)} {v1_text} {v2_text}",
        replace_words(v2_text, *range(10, 2100, 100)),
        generate_text(1, 1000),
    ]
    results = scan(spark, texts, templates=load_templates(spark, str(tmp_path)))
    expected = [
        [("Made-Up-1.0", 1.0), ("Made-Up-2.0", 1.0)],
        [("Made-Up-2.0", 0.99)],
        [],
    ]
    assert [[match[:2] for match in matches] for matches in results] == expected
    monkeypatch.setattr(licenses, "TEMPLATE_BYTES", 100)
    with pytest.raises(InvalidInputError, match="too much"):
        load_templates(spark, str(tmp_path))


def test_long_alignment_uses_two_bytes_per_cell():
    template = np.arange(1, 3001)
    tracemalloc.start()
    score, _ = align(template, np.pad(template, 1000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert score == MATCH * len(template) and peak_bytes < 2.1 * len(template) * 2001


@pytest.mark.parametrize("seed", range(30))
def test_wide_band_alignment_matches_full_smith_waterman(seed):
    rng = np.random.default_rng(seed)
    template = rng.integers(1, 4, 12)
    words = rng.integers(1, 4, 20)
    score_matrix = np.zeros((13, 21), int)
    for i, j in np.ndindex(12, 20):
        diagonal = score_matrix[i, j] + (MATCH if template[i] == words[j] else MISMATCH)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal, score_matrix[i, j + 1] + GAP, score_matrix[i + 1, j] + GAP
        )
    padded = np.pad(words, 12)
    score, positions = align(template, padded)
    matched = positions >= 0
    assert score == score_matrix.max()
    assert (padded[positions[matched]] == template[matched]).all() and (
        np.diff(positions[matched]) > 0
    ).all()
