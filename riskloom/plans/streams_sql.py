"""DuckDB reference SQL that computes the final output of each streaming job as a batch query."""

from riskloom.plans.shared_sql import (
    RAW_CUSTOMERS,
    FEATURE_NAMES,
    IQR_FENCES,
    MESSAGES,
    RAW_AND_MESSAGES,
    VALID_REQUESTS,
    VALIDATED_REQUESTS,
    aggregate_by_customer,
    with_risk_scores,
)

RESPONSES_SQL = f"""
    SELECT request_id, received_at, customer_id, model_version, risk_score,
        margin > 0 AS is_high_risk
    FROM {with_risk_scores(VALID_REQUESTS)}
"""

LATEST_DECISIONS_SQL = f"""
    SELECT customer_id, request_id, received_at, risk_score, margin > 0 AS is_high_risk,
        count(*) OVER (PARTITION BY customer_id) AS requests
    FROM {with_risk_scores(VALID_REQUESTS)}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC
    ) = 1
"""

HOURLY_FIGURES_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
        count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (margin > 0) AS high_risk,
        avg(risk_score) AS mean_score
    FROM {with_risk_scores(VALIDATED_REQUESTS)} GROUP BY hour_start
"""

FEED_FEATURES_SQL = f"""
    SELECT customer_id, {", ".join(FEATURE_NAMES)}, last_transaction FROM {aggregate_by_customer(MESSAGES)}
"""

RESCORED_CUSTOMERS_SQL = f"""
    SELECT customer_id, b.risk_score AS score_before, a.risk_score AS score_after,
        (b.margin > 0) <> (a.margin > 0) AS class_changed
    FROM {with_risk_scores(aggregate_by_customer(RAW_AND_MESSAGES))} a LEFT JOIN {with_risk_scores(RAW_CUSTOMERS)} b USING (customer_id)
    WHERE customer_id IN (SELECT customer_id FROM transaction_feed)
"""

OUTLIER_ALERTS_SQL = f"""
    SELECT message_id, transaction_id, customer_id, amount,
        if(amount < lower_fence, 'low', 'high') AS side
    FROM {MESSAGES}, {IQR_FENCES} WHERE amount NOT BETWEEN lower_fence AND upper_fence
"""
