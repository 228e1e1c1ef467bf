"""Test the language classifier's accuracy, sparsity and probability calibration on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_id
from riskloom.llm.ftrl import Ftrl, fit_temperature, softmax
from riskloom.llm.language_id import (
    NUM_FEATURES,
    fit_language_model,
    identify_languages,
    ngram_counts,
    tf_idf,
)
from riskloom.llm.texts import TextBlock
from tests.llm.corpora import make_documents_df, generate_text, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ta", "ke", "ri", "no"),
    "bb": ("at", "ek", "ri", "on"),
    "cc": ("ж", "да", "ta", "ро"),
}


def generate_samples(first_seed: int, samples_per_language: int) -> list[tuple]:
    languages = list(SYLLABLES_BY_LANGUAGE) * samples_per_language
    return [
        (seed, generate_text(seed, 15, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for seed, lang in enumerate(languages, first_seed)
    ]


def count_ngrams(*texts: str):
    return ngram_counts(TextBlock.of(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "dd"),
        (None, "123", "dd"),
        (None, "words without a label", None),
    ]
    return fit_language_model(
        make_documents_df(
            spark, generate_samples(0, 60) + invalid_rows, LABELLED_SCHEMA
        ),
        sample_rows=90,
    )


def test_classifies_unseen_documents_from_text_only(spark, model):
    rows = generate_samples(1000, 40)
    docs = make_documents_df(spark, rows, LABELLED_SCHEMA).withColumns(
        {"lang": F.lit("aa"), "score": F.lit("old")}
    )
    predictions = sorted(identify_languages(docs, model).collect())
    assert model.languages == list(SYLLABLES_BY_LANGUAGE)
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in rows]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_handles_edge_case_texts(spark, model):
    mostly_bb_text = f"{generate_text(1, 20_000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 200_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (3, "12 + 3 €"),
        (4, "ЖДА"),
        (5, mostly_bb_text),
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:4] == [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 3)]
    assert [row[1] for row in predictions[4:]] == ["cc", "bb"]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_model_is_independent_of_row_order(spark, model):
    refitted_model = fit_language_model(
        make_documents_df(
            spark, generate_samples(0, 60)[::-1], LABELLED_SCHEMA
        ).repartition(5),
        sample_rows=90,
    )
    assert (
        np.array_equal(refitted_model.weights, model.weights)
        and refitted_model.temperature == model.temperature
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "one text", "aa")], ("aa", 1.0))]
)
def test_fits_with_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "any")]), fitted_model),
        "lang_pred",
        "score",
    ) == [expected]


def test_merges_independently_fitted_shards(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SHARD_ROWS", 20)
    fitted_model = fit_language_model(
        make_documents_df(spark, generate_samples(0, 50), LABELLED_SCHEMA)
    )
    predictions = identify_languages(
        make_documents_df(spark, generate_samples(1000, 40), LABELLED_SCHEMA),
        fitted_model,
    )
    assert predictions.filter("lang_pred != lang").isEmpty()


def test_sample_covers_all_languages_despite_duplicates(spark):
    fitted_model = fit_language_model(
        make_documents_df(spark, generate_samples(0, 1) * 500, LABELLED_SCHEMA),
        sample_rows=3,
    )
    assert fitted_model.languages == list(SYLLABLES_BY_LANGUAGE)


def test_ngrams_do_not_cross_document_boundaries():
    batch_counts = count_ngrams("aÉa", "", "b")
    assert (
        np.diff(batch_counts.offsets).tolist() == [5, 0, 1]
        and batch_counts.values.sum() == 7
    )
    assert batch_counts.features[:5].tolist() == count_ngrams("AéA").features.tolist()


def test_l1_penalty_increases_sparsity():
    rows = generate_samples(0, 20)
    features = tf_idf(count_ngrams(*(row[1] for row in rows)), np.ones(NUM_FEATURES))
    labels = np.arange(len(rows)) % 3
    optimizers = [Ftrl(l1=l1) for l1 in (0, 1, 30)]
    nnz_no_l1, nnz_weak_l1, nnz_strong_l1 = (
        optimizer.weights(*optimizer.run(features, labels, 3)[1:]).any(axis=0).sum()
        for optimizer in optimizers
    )
    assert 0 < nnz_strong_l1 < nnz_no_l1 / 2 and nnz_strong_l1 < nnz_weak_l1 < nnz_no_l1


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.standard_normal((20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((len(logits), 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
