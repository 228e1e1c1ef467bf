"""DuckDB reference SQL for the scoring and monitoring queries."""

from riskloom.plans.features_sql import MONTHLY_SNAPSHOTS_SQL
from riskloom.plans.shared_sql import (
    BIN_NUMBER,
    RAW_CUSTOMERS,
    FEATURE_NAMES,
    LATEST_MODEL,
    RAW,
    SERVING_MODEL,
    VALID_REQUESTS,
    VALIDATED_REQUESTS,
    contribution,
    inner_quintile_edges,
    with_risk_scores,
)

_RISK_BAND = (
    "CASE WHEN margin > 0 THEN 'HIGH RISK' WHEN margin <= 0 THEN 'LOW RISK' END"
)

VALIDATED_REQUESTS_SQL = f"SELECT * EXCLUDE (received_at) FROM {VALIDATED_REQUESTS}"

REQUEST_ANSWERS_SQL = f"""
    SELECT request_id, accepted, customer_id, risk_score, margin > 0 AS is_high_risk
    FROM {with_risk_scores(VALIDATED_REQUESTS)}
"""

LATEST_PREDICTIONS_SQL = f"""
    SELECT customer_id, model_version, (margin > 0)::INT AS predicted, {_RISK_BAND} AS risk_band
    FROM {with_risk_scores(RAW_CUSTOMERS, LATEST_MODEL)}
"""

CUSTOMER_SCORES_SQL = f"""
    SELECT customer_id, margin, risk_score, margin > 0 AS is_high_risk FROM {with_risk_scores(RAW_CUSTOMERS)}
"""

SCORE_EXPLANATIONS_SQL = f"""
    WITH terms AS (
        SELECT customer_id, unnest(range(5)) AS position, unnest({list(FEATURE_NAMES)}) AS feature,
            unnest([{", ".join(FEATURE_NAMES)}]) AS feature_value,
            unnest([{", ".join(map(contribution, FEATURE_NAMES))}]) AS contribution
        FROM {RAW_CUSTOMERS}, {SERVING_MODEL} WHERE average_amount IS NOT NULL AND recency_days IS NOT NULL
    )
    SELECT customer_id, feature, feature_value, contribution,
        (row_number() OVER (
            PARTITION BY customer_id ORDER BY contribution DESC, position
        ))::INT AS reason_rank
    FROM terms
"""

RISKIEST_CUSTOMERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY round(margin, 9) DESC, customer_id))::INT AS risk_rank,
        customer_id, risk_score, feature AS main_reason
    FROM {with_risk_scores(RAW_CUSTOMERS)} JOIN ({SCORE_EXPLANATIONS_SQL}) USING (customer_id)
    WHERE reason_rank = 1 QUALIFY risk_rank <= 100
"""

RISK_EXPOSURE_SQL = f"""
    SELECT coalesce(product_category, 'missing') AS product_category,
        coalesce(channel_id, 'missing') AS channel_id, coalesce({_RISK_BAND}, 'UNSCORED') AS risk_band,
        count(*) AS row_count, count(DISTINCT customer_id) AS customers,
        round(coalesce(sum(amount), 0), 2) AS net_amount
    FROM {RAW} LEFT JOIN {with_risk_scores(RAW_CUSTOMERS)} USING (customer_id) GROUP BY 1, 2, 3
"""

BAND_MIGRATION_SQL = f"""
    WITH moves AS (
        SELECT snapshot_month, coalesce({_RISK_BAND}, 'UNSCORED') AS to_band,
            lag(to_band, 1, 'NEW') OVER (
                PARTITION BY customer_id ORDER BY snapshot_month
            ) AS from_band
        FROM {with_risk_scores(f"({MONTHLY_SNAPSHOTS_SQL})")}
    )
    SELECT snapshot_month, from_band, to_band, count(*) AS customers,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_month, from_band) AS from_share
    FROM moves GROUP BY snapshot_month, from_band, to_band
"""

REJECTION_SUMMARY_SQL = f"""
    WITH days AS (
        SELECT *, received_at::DATE AS request_day,
            count(*) OVER (PARTITION BY request_day) AS day_total
        FROM {VALIDATED_REQUESTS}
    )
    SELECT request_day, split_part(error, ':', 1) AS field_name,
        split_part(error, ':', 2) AS reason, count(*) AS requests,
        count(*) / max(day_total) AS day_share, min(request_id) AS first_request_id
    FROM days, unnest(errors) faults(error) GROUP BY ALL
"""

MODEL_SWAP_SQL = f"""
    WITH combinations AS (
        FROM (VALUES (false), (true)) s(serving_high_risk),
            (VALUES (false), (true)) l(latest_high_risk)
    ), decisions AS (
        SELECT s.customer_id, s.margin > 0 AS serving_high_risk, l.margin > 0 AS latest_high_risk,
            s.risk_score AS serving_score, l.risk_score AS latest_score
        FROM {with_risk_scores(VALID_REQUESTS)} s
        JOIN {with_risk_scores(VALID_REQUESTS, LATEST_MODEL)} l USING (request_id)
    )
    SELECT serving_high_risk, latest_high_risk, count(customer_id) AS requests,
        count(DISTINCT customer_id) AS customers, avg(serving_score) AS mean_serving_score,
        avg(latest_score) AS mean_latest_score
    FROM combinations LEFT JOIN decisions USING (serving_high_risk, latest_high_risk) GROUP BY ALL
"""


def _unpivot_features(relation: str) -> str:
    return f"""(
        UNPIVOT (SELECT round(COLUMNS({list(FEATURE_NAMES)})::DOUBLE, 6) FROM {relation})
        ON COLUMNS(*) INTO NAME feature VALUE value
    )"""


FEATURE_DRIFT_SQL = f"""
    WITH limits AS (
        FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature)
        LEFT JOIN {inner_quintile_edges(_unpivot_features(RAW_CUSTOMERS))} USING (feature)
    ), binned AS (
        SELECT feature, {BIN_NUMBER} AS bin_no, 'book' AS side
        FROM {_unpivot_features(RAW_CUSTOMERS)} JOIN limits USING (feature)
        UNION ALL
        SELECT feature, {BIN_NUMBER}, 'sent'
        FROM {_unpivot_features(VALID_REQUESTS)} JOIN limits USING (feature)
        UNION ALL
        SELECT feature, unnest(range(1, coalesce(len(edges), 0) + 2))::INT, NULL FROM limits
    ), shares AS (
        SELECT *, customers / sum(customers) OVER (PARTITION BY feature) AS p,
            requests / sum(requests) OVER (PARTITION BY feature) AS q
        FROM (
            SELECT feature, bin_no, count(*) FILTER (side = 'book') AS customers,
                count(*) FILTER (side = 'sent') AS requests
            FROM binned GROUP BY ALL
        )
    )
    SELECT feature, bin_no, customers, requests,
        CASE WHEN customers > 0 AND requests > 0 THEN (q - p) * ln(q / p) END AS drift
    FROM shares
"""

HISTORY_GAP_SQL = f"""
    SELECT request_id, customer_id, h.customer_id IS NOT NULL AS known_customer,
        r.risk_score AS request_score, h.risk_score AS history_score,
        (r.margin > 0) <> (h.margin > 0) AS decision_differs
    FROM {with_risk_scores(VALID_REQUESTS)} r LEFT JOIN {with_risk_scores(RAW_CUSTOMERS)} h USING (customer_id)
"""
