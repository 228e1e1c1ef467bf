"""Test splits, model fitting, grid search and metrics against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError, OneClassError
from riskloom.functions.columns import create_local_df
from riskloom.operators import blocks, logistic, metrics
from riskloom.operators.moments import Scaling
from riskloom.operators.scoring import RiskModel, FeatureTerm
from riskloom.operators.splits import holdout_split
from riskloom.operators.tuning import C_VALUES, grid_search
from riskloom.plans import encoding, encoding_sql, labeling_sql, training, training_sql
from riskloom.schema import FEATURES, TARGET
from tests import brute_force
from tests.comparing import assert_rows_equal, query_to_pandas


def ids(spark, count: int):
    return spark.range(count).select(
        F.format_string("c%06d", "id").alias("customer_id")
    )


def make_customers_df(spark, features: np.ndarray, targets):
    rows = [
        (f"c{index:04}", *row, int(target))
        for index, (row, target) in enumerate(zip(features, targets))
    ]
    return create_local_df(
        spark,
        rows,
        f"customer_id string, {' double, '.join(FEATURES)} double, {TARGET} int",
    )


@pytest.mark.parametrize(
    ("count", "tested"), [(0, 0), (1, 1), (11, 3), (15, 3), (20_001, 4001)]
)
def test_holdout_has_exact_size(spark, count, tested):
    assert holdout_split(ids(spark, count)).where("in_test").count() == tested


def test_holdout_is_deterministic_and_independent_of_id_order(spark):
    def get_holdout_ids(customers_df, **options) -> list[int]:
        holdout_df = holdout_split(customers_df, **options).where("in_test")
        return sorted(int(row.customer_id[1:]) for row in holdout_df.collect())

    baseline_ids = get_holdout_ids(ids(spark, 5000))
    assert baseline_ids == get_holdout_ids(ids(spark, 5000).repartition(7))
    assert baseline_ids != get_holdout_ids(ids(spark, 5000), seed=1)
    assert all(60 < count < 140 for count in np.bincount(np.array(baseline_ids) // 500))


def test_holdout_rejects_duplicate_customers(spark):
    with pytest.raises(InvalidInputError, match="one row per customer"):
        holdout_split(create_local_df(spark, [["a"]] * 4, "customer_id string"))


def test_training_table_split_preserves_rows_and_holds_out_one_fifth(spark, sample_dir):
    customers_pdf = query_to_pandas(labeling_sql.TRAINING_TABLE_SQL, sample_dir)
    split_df = training.holdout_split(spark, sample_dir)
    assert_rows_equal(
        split_df.drop("in_test"), zip(customers_pdf.customer_id, customers_pdf[TARGET])
    )
    assert split_df.where("in_test").count() == -(-len(customers_pdf) // 5)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_logistic_fit_finds_optimum_with_regularized_intercept(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers_pdf = query_to_pandas(labeling_sql.TRAINING_TABLE_SQL, data_dir)
    features = customers_pdf[list(FEATURES)].to_numpy(float)
    design_matrix = brute_force.with_intercept(brute_force.standardize(features))
    intercept, *weights = brute_force.fit_logistic_weights(
        design_matrix, customers_pdf[TARGET].to_numpy(), 1.0
    )
    assert_rows_equal(
        training.logistic_fit(spark, data_dir),
        [
            *zip(FEATURES, features.mean(axis=0), features.std(axis=0), weights),
            ("intercept", None, None, intercept),
        ],
    )


def test_logistic_fit_handles_separable_classes_constant_feature_and_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    features = np.random.default_rng(4).normal(size=(400, 5))
    features[:, 3], features[0, :2] = 0.1, 1e9
    targets = features[:, 4] > 0.5
    model = logistic.fit_logistic(
        make_customers_df(spark, features, targets).repartition(3), c_value=10.0
    )
    design_matrix = brute_force.with_intercept(brute_force.standardize(features))
    expected = brute_force.fit_logistic_weights(design_matrix, targets, 10.0)
    assert [model.intercept, *(term.weight for term in model.terms)] == pytest.approx(
        expected, abs=1e-7
    )
    assert model.terms[3].scaling == Scaling(0.1, 1.0)


@pytest.mark.parametrize("count", [0, 6])
def test_logistic_fit_requires_both_classes(spark, count):
    customers_df = make_customers_df(spark, np.eye(count, 5), [1] * count)
    with pytest.raises(OneClassError):
        logistic.fit_logistic(customers_df)
    search = grid_search(customers_df)
    assert (search.best_c, search.mean_auc(1.0), search.fold_sizes) == (
        0.1,
        None,
        [count // 3] * 3,
    )
    with pytest.raises(OneClassError):
        search.best_model()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_grid_search_scores(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers_pdf = query_to_pandas(labeling_sql.TRAINING_TABLE_SQL, data_dir)
    scores_pdf = (
        training.grid_search_scores(spark, data_dir).toPandas().sort_values("fold")
    )
    for c_value in C_VALUES:
        actual = scores_pdf[scores_pdf.c_value == f"{c_value:g}"]
        expected = brute_force.fold_aucs(customers_pdf, c_value)
        assert list(actual.roc_auc) == pytest.approx(
            expected
        ) and actual.held_out.sum() == len(customers_pdf)
        assert list(actual.mean_auc) == pytest.approx([np.mean(expected)] * 3)
    best_scores_pdf = scores_pdf[scores_pdf.mean_auc == scores_pdf.mean_auc.max()]
    assert (
        list(scores_pdf.c_value[scores_pdf.is_best])
        == [min(best_scores_pdf.c_value, key=float)] * 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_class_fold_has_no_auc_and_ties_select_smallest_c(spark):
    targets = np.arange(30) < 2
    search = grid_search(
        make_customers_df(spark, np.outer(targets, np.ones(5)), targets)
    )
    assert search.fold_aucs == dict.fromkeys(C_VALUES, [1.0, 1.0, None])
    assert (search.best_c, search.fold_sizes) == (0.1, [11, 10, 9])


@pytest.mark.parametrize(
    ("tables", "widest_dense"),
    [("medium_dir", 1024), ("awkward_dir", 1024), ("awkward_dir", 4)],
)
def test_encoded_matrix_fit_matches_reference(
    spark, request, monkeypatch, tables, widest_dense
):
    monkeypatch.setattr(logistic, "MAX_DENSE_WIDTH", widest_dense)
    data_dir = request.getfixturevalue(tables)
    rows = query_to_pandas(
        f"FROM ({encoding_sql.LABELED_MATRIX_SQL}) WHERE is_high_risk IN (0, 1)",
        data_dir,
    )
    matrix = np.hstack(
        [
            rows.filter(like="_z"),
            np.stack(rows.category_flags),
            np.stack(rows.channel_flags),
        ]
    )
    layout_pdf = query_to_pandas(encoding_sql.LABELED_LAYOUT_SQL, data_dir).sort_values(
        "slot"
    )
    actual = encoding.encoded_matrix_fit(spark, data_dir).toPandas().sort_values("slot")
    assert list(actual.source_column) == ["intercept", *layout_pdf.source_column]
    assert list(actual.category.fillna("-")) == ["-", *layout_pdf.category.fillna("-")]
    expected = brute_force.fit_logistic_weights(
        brute_force.with_intercept(matrix), rows[TARGET].to_numpy(), 1.0
    )
    np.testing.assert_allclose(actual.weight, expected, atol=1e-6)


def test_encoded_matrix_fit_requires_both_classes(spark, empty_dir):
    with pytest.raises(OneClassError):
        encoding.encoded_matrix_fit(spark, empty_dir)


def test_metrics_handle_ties_no_positive_predictions_and_single_class(spark):
    rows = [
        ("ties", margin, label)
        for margin, label in zip([-1, 0.5, 0.5, 2], [0, 0, 1, 1])
    ]
    rows += [("silent", 0, 1), ("silent", -1, 0), ("one class", 1, 1)]
    assert_rows_equal(
        metrics.evaluate(
            create_local_df(spark, rows, f"name string, margin double, {TARGET} int"),
            "name",
        ),
        [
            ("ties", 2, 1, 0, 1, 0.875, 2 / 3, 1.0, 0.8, 0.75),
            ("silent", 0, 0, 1, 1, 1.0, 0.0, 0.0, 0.0, 0.5),
            ("one class", 1, 0, 0, 0, None, 1.0, 1.0, 1.0, 1.0),
        ],
    )


def test_threshold_sweep_treats_score_equal_to_threshold_as_negative(spark):
    scores = [
        np.nextafter(percent / 100, toward)
        for percent in range(101)
        for toward in (0, percent / 100, 1)
    ]
    sweep_df = metrics.sweep_thresholds(
        create_local_df(
            spark, [(s, 1) for s in scores], f"risk_score double, {TARGET} int"
        )
    )
    expected = [
        (percent, sum(bool(score > percent / 100) for score in scores))
        for percent in range(1, 100)
    ]
    assert_rows_equal(sweep_df.select("threshold_pct", "tp"), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_auc_is_close_to_exact_for_stored_models(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_to_pandas(training_sql.MODEL_METRICS_SQL, data_dir).sort_values(
        "model_version"
    )
    approx = (
        training.approx_roc_auc(spark, data_dir).toPandas().sort_values("model_version")
    )
    assert list(approx.positives) == list(exact.tp + exact.fn) and list(
        approx.negatives
    ) == list(exact.fp + exact.tn)
    np.testing.assert_allclose(pd.to_numeric(approx.roc_auc), exact.roc_auc, atol=0.002)


def test_auc_falls_back_to_exact_ranking_when_margins_are_too_close_to_bin(spark):
    customers_df = create_local_df(
        spark, [(n, int(n % 5 > 2)) for n in range(10)], f"x double, {TARGET} int"
    )
    small_weight_model = RiskModel(
        1.0, (FeatureTerm("x", Scaling(0.0, 1.0), 1e-9),), version=1
    )
    expected = brute_force.auc(range(10), [int(n % 5 > 2) for n in range(10)])
    assert_rows_equal(
        metrics.estimate_aucs(customers_df, [small_weight_model]), [(1, 4, 6, expected)]
    )


def test_score_at_decision_threshold_is_low_risk(spark):
    model = RiskModel(-1.0, (FeatureTerm("x", Scaling(2.0, 4.0), 0.5),), version=3)
    predictions_df = model.predict(create_local_df(spark, [[10], [None]], "x bigint"))
    assert_rows_equal(
        predictions_df,
        [(10, 0.0, 0.5, 3, 0, "LOW RISK"), (None, None, None, 3, None, None)],
    )
