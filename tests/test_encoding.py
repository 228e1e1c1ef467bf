"""Tests for preprocessing and feature importance ranking."""

import math

import pytest

from riskloom.functions.columns import create_local_df
from riskloom.operators.importance import compute_feature_importance
from riskloom.operators.preprocessing import Preprocessor, impute
from riskloom.plans import encoding, encoding_sql
from tests.comparing import assert_rows_equal, query_to_pandas

SCHEMA = "x double, constant double, blank double, kind string"
ROWS = [
    (1, 0.1, None, "b"),
    (2, 0.1, None, "a"),
    (3, None, math.nan, None),
    (10, 0.1, None, "a"),
    (None, 0.1, None, "b"),
]


def test_imputes_missing_values(spark):
    imputed_df = impute(
        create_local_df(spark, ROWS, SCHEMA), ["x", "blank"], ["kind"]
    ).drop("constant")
    assert_rows_equal(
        imputed_df.where("filled_count > 1"),
        [(3.0, None, "missing", 2), (2.5, None, "b", 2)],
    )


def test_saved_preprocessor_encodes_unseen_data(spark, tmp_path):
    Preprocessor.fit(
        create_local_df(spark, ROWS, SCHEMA), ["x", "constant", "blank"], ["kind"]
    ).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    scale = math.sqrt(10.36)
    assert_rows_equal(
        preprocessor.layout(),
        [
            (1, "x", None, 2.5, 3.7, scale),
            (2, "constant", None, 0.1, 0.1, 1.0),
            *(
                (slot, "kind", category, None, None, None)
                for slot, category in enumerate(["a", "b", "missing"], start=3)
            ),
        ],
    )
    unseen_df = create_local_df(
        spark, [(math.inf, 0.1, 5, "z"), (3.7, 2.1, 5, None)], SCHEMA
    )
    assert_rows_equal(
        preprocessor.matrix(unseen_df),
        [(-1.2 / scale, 0.0, None, [0, 0, 0]), (0.0, 2.0, None, [0, 0, 1])],
    )


def test_importance_weights_bins_equally_and_ranks_single_bin_features_last(spark):
    rows = [("a", 0, 1, f"t{n}", int(n < 3)) for n in range(15)] + [
        ("b", n // 4, 1, "t", int(n < 3)) for n in range(5)
    ]
    schema = "kind string, rare_flag bigint, constant int, transaction_id string, is_high_risk int"
    df = create_local_df(spark, rows, schema)
    assert_rows_equal(
        compute_feature_importance(df),
        [("kind", 2, math.sqrt(0.08), 1), ("rare_flag", 1, None, 2)],
    )


def test_importance_is_empty_without_feature_columns(spark):
    assert compute_feature_importance(
        create_local_df(spark, [("t", 1)], "transaction_id string, is_high_risk int")
    ).isEmpty()


def test_approximate_importance_is_close_to_exact(spark, medium_dir):
    exact_scores = (
        query_to_pandas(encoding_sql.FEATURE_IMPORTANCE_SQL, medium_dir)
        .set_index("feature")
        .importance_score
    )
    rows = encoding.approx_feature_importance(spark, medium_dir).collect()
    assert {row.feature: row.importance_score for row in rows} == pytest.approx(
        exact_scores.to_dict(), abs=0.01
    )
