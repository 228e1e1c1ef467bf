"""Test the reporting queries on a small dataset with hand-computed expected rows.

The customers and requests are synthetic. The serving model's margin is ``2 - total_amount / 100``, and
the latest model's is ``recency_days - 5``:

    customer  amounts   last txn  recency_days  serving  latest  label
    a         50, 250   Feb 10    1             -1       -4      0
    b         100       Jan 31    11             1        6      1
    c         200       Feb 9     2              0       -3      1
    d         missing   Jan 1     41             none     none   0
"""

import datetime
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans import exploration, labeling, serving, training
from riskloom.schema import FEATURES, RFM_MEASURES
from riskloom.sources.requests import REQUEST_FIELDS
from tests.comparing import assert_rows_equal

HIGH = "HIGH RISK"
LOW = "LOW RISK"
UNSCORED = "UNSCORED"
JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 1) for month in (1, 2, 3))

TRANSACTIONS = [
    ("a", 50.0, "01-05", "fuel", "web", 0),
    ("a", 250.0, "02-10", "fuel", "web", 0),
    ("b", 100.0, "01-31", "fuel", "web", 1),
    ("c", 200.0, "02-09", "fuel", "web", 1),
    ("d", None, "01-01", None, "app", 0),
    (None, 7.0, "01-02", "Fuel", "app", None),
]


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def make_request_payload(
    customer_id: str, total: float, recency_days: int, count: int = 1
) -> str:
    return json.dumps(
        dict(
            zip(
                (field.name for field in REQUEST_FIELDS),
                (customer_id, count, total, total, 0, recency_days),
            )
        )
    )


def model(version: int, alias: str | None, intercept: float, **weights: float) -> dict:
    term_defaults = {"mean": 0.0, "scale": 1.0, "weight": 0.0}
    default_params = {
        f"{feature}_{suffix}": value
        for feature in FEATURES
        for suffix, value in term_defaults.items()
    }
    return {
        "model_version": version,
        "model_alias": alias,
        "intercept": intercept,
        **default_params,
        **weights,
    }


def center(segment_id: int, monetary: float) -> dict:
    scales = {f"{name}_scale": 1.0 for name in RFM_MEASURES}
    return dict(
        segment_id=segment_id,
        recency_center=0.0,
        frequency_center=0.0,
        monetary_center=monetary,
        **scales,
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    transactions = [
        {
            "transaction_id": "t",
            "customer_id": customer_id,
            "currency_code": "XTS",
            "country_code": 999,
            "product_category": category,
            "channel_id": channel,
            "amount": amount,
            "transaction_start_time": f"2024-{month_day} 00:00:00",
            "is_high_risk": label,
        }
        for customer_id, amount, month_day, category, channel, label in TRANSACTIONS
    ]
    payloads = [
        make_request_payload("a", 100, 9),
        make_request_payload("a", 100, 7),
        make_request_payload("x", 300, 1),
        "{",
        make_request_payload("b", 1, -1, -1),
    ]
    received_at = datetime.datetime(2024, 3, 1, 12)
    rows_by_table = {
        "raw_transactions": transactions,
        "labeled_transactions": transactions,
        "score_requests": [
            dict(request_id=i, received_at=received_at, payload=payload)
            for i, payload in enumerate(payloads)
        ],
        "risk_models": [
            model(
                1, "production", 2.0, total_amount_scale=100.0, total_amount_weight=-1.0
            ),
            model(2, None, -5.0, recency_days_weight=1.0),
        ],
        "segment_centers": [center(1, 0.0), center(2, 260.0), center(3, 9000.0)],
    }
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in rows_by_table.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


EXPECTED = {
    serving.risk_band_migration: [
        (JANUARY, "NEW", HIGH, 2, 2 / 3),
        (JANUARY, "NEW", UNSCORED, 1, 1 / 3),
        (FEBRUARY, HIGH, LOW, 1, 0.5),
        (FEBRUARY, HIGH, HIGH, 1, 0.5),
        (FEBRUARY, "NEW", LOW, 1, 1.0),
        (FEBRUARY, UNSCORED, UNSCORED, 1, 1.0),
    ],
    serving.risk_exposure_by_category: [
        ("fuel", "web", LOW, 3, 2, 500.0),
        ("fuel", "web", HIGH, 1, 1, 100.0),
        ("missing", "app", UNSCORED, 1, 1, 0.0),
        ("Fuel", "app", UNSCORED, 1, 0, 7.0),
    ],
    serving.request_history_gap: [
        (0, "a", True, sigmoid(1), sigmoid(-1), True),
        (1, "a", True, sigmoid(1), sigmoid(-1), True),
        (2, "x", False, sigmoid(-1), None, None),
    ],
    serving.request_rejection_summary: [
        (MARCH, "payload", "malformed", 1, 0.2, 3),
        (MARCH, "Transaction_Count", "negative", 1, 0.2, 4),
        (MARCH, "RecencyDays", "negative", 1, 0.2, 4),
    ],
    serving.model_swap_matrix: [
        (True, True, 2, 1, sigmoid(1), (sigmoid(4) + sigmoid(2)) / 2),
        (False, False, 1, 1, sigmoid(-1), sigmoid(-4)),
        (True, False, 0, 0, None, None),
        (False, True, 0, 0, None, None),
    ],
    serving.riskiest_customers: [
        (1, "b", sigmoid(1), "transaction_count"),
        (2, "c", 0.5, "transaction_count"),
        (3, "a", sigmoid(-1), "transaction_count"),
    ],
    training.score_decile_lift: [
        (1, 1, 1, sigmoid(1), 1.0, 1.5, 0.5),
        (4, 1, 1, 0.5, 1.0, 1.5, 1.0),
        (7, 1, 0, sigmoid(-1), 0.0, 0.0, 1.0),
    ],
    labeling.segment_profiles: [
        (1, 2, 25.0, 1.0, 50.0, 1),
        (2, 2, 0.5, 1.5, 250.0, 0),
        (3, 0, None, None, None, 0),
    ],
    labeling.proxy_label_agreement: [
        *((0, 0, 0, 1), (1, 1, 0, 1), (1, 0, 0, 1), (0, 1, 1, 1)),
        *((0, 0, 1, 0), (0, 1, 0, 0), (1, 0, 1, 0), (1, 1, 1, 0)),
    ],
    exploration.category_counts: [
        ("product_category", "fuel", 4, 1),
        ("product_category", "Fuel", 1, 2),
        ("channel_id", "web", 4, 1),
        ("channel_id", "app", 2, 2),
        ("currency_code", "XTS", 6, 1),
        ("country_code", "999", 6, 1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, tables, query):
    assert_rows_equal(query(spark, tables), EXPECTED[query])


def test_score_explanations_rank_by_contribution_then_feature_order(spark, tables):
    features = {
        "a": (2, 300, 150, math.sqrt(20_000), 1),
        "b": (1, 100, 100, 0, 11),
        "c": (1, 200, 200, 0, 2),
    }
    expected = [
        (
            customer_id,
            name,
            float(value),
            -value / 100 if name == "total_amount" else 0.0,
            rank,
        )
        for customer_id, values in features.items()
        for name, value, rank in zip(FEATURES, values, (1, 5, 2, 3, 4), strict=True)
    ]
    assert_rows_equal(serving.explain_scores(spark, tables), expected)


def test_feature_drift_compares_proportions_using_customer_bins(spark, tables):
    # The inner bin edges are 60, 120, 180 and 240 for total_amount, and 1.6, 3.8, 9.2 and 23 for recency_days.
    drift_df = serving.request_feature_drift(spark, tables).filter(
        "feature IN ('total_amount', 'recency_days')"
    )
    psi_one_request = math.log(4 / 3) / 12
    psi_two_requests = math.log(8 / 3) * 5 / 12
    expected = {
        "total_amount": [
            (1, 0, None),
            (1, 2, psi_two_requests),
            (0, 0, None),
            (1, 0, None),
            (1, 1, psi_one_request),
        ],
        "recency_days": [
            (1, 1, psi_one_request),
            (1, 0, None),
            (0, 2, None),
            (1, 0, None),
            (1, 0, None),
        ],
    }
    assert_rows_equal(
        drift_df,
        [
            (name, bin_no, *row)
            for name, rows in expected.items()
            for bin_no, row in enumerate(rows, 1)
        ],
    )
