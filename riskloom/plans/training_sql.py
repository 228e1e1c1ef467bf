"""DuckDB reference SQL for the fold assignment and model evaluation queries."""

from riskloom.plans.shared_sql import (
    RAW,
    TRAINING_CUSTOMERS,
    aggregate_by_customer,
    with_risk_scores,
    with_rank_label,
    with_segment,
)

_CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND is_high_risk = 1) AS tp,
    count(*) FILTER (flagged AND is_high_risk = 0) AS fp,
    count(*) FILTER (NOT flagged AND is_high_risk = 1) AS fn,
    count(*) FILTER (NOT flagged AND is_high_risk = 0) AS tn"""
_METRIC_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

STRATIFIED_FOLDS_SQL = f"""
    SELECT customer_id, is_high_risk,
        (3 * (row_number() OVER (PARTITION BY is_high_risk ORDER BY customer_id) - 1)
            // count(*) OVER (PARTITION BY is_high_risk))::INT AS fold
    FROM {TRAINING_CUSTOMERS}
"""

MODEL_METRICS_SQL = f"""
    WITH ranked AS (
        SELECT *, margin > 0 AS flagged,
            rank() OVER (PARTITION BY model_version ORDER BY margin)
                + (count(*) OVER (PARTITION BY model_version, margin) - 1) / 2 AS place
        FROM {with_risk_scores(TRAINING_CUSTOMERS, "risk_models")}
    )
    SELECT model_version, {_CONFUSION_COUNTS},
        (sum(place * is_high_risk) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
        {_METRIC_EXPRS}, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy
    FROM risk_models LEFT JOIN ranked USING (model_version) GROUP BY model_version
"""

THRESHOLD_SWEEP_SQL = f"""
    WITH decisions AS (
        SELECT i::INT AS threshold_pct, risk_score > i / 100 AS flagged, is_high_risk
        FROM range(1, 100) levels(i) LEFT JOIN {with_risk_scores(TRAINING_CUSTOMERS)} ON true
    )
    SELECT threshold_pct, {_CONFUSION_COUNTS}, {_METRIC_EXPRS},
        coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
    FROM decisions GROUP BY threshold_pct
"""

DECILE_LIFT_SQL = f"""
    WITH placed AS (
        SELECT *, (10 * (row_number() OVER (ORDER BY round(margin, 9) DESC, customer_id) - 1)
            // count(*) OVER () + 1)::INT AS decile
        FROM {with_risk_scores(TRAINING_CUSTOMERS)}
    ), deciles AS (
        SELECT decile, count(*) AS customers, sum(is_high_risk)::BIGINT AS positives,
            avg(risk_score) AS mean_score, positives / customers AS positive_rate
        FROM placed GROUP BY decile
    )
    SELECT *, positive_rate * sum(customers) OVER () / nullif(sum(positives) OVER (), 0) AS lift,
        sum(positives) OVER (ORDER BY decile) / nullif(sum(positives) OVER (), 0) AS captured_share
    FROM deciles
"""

BACKTEST_SQL = f"""
    WITH timed AS (SELECT *, started_at <= max(started_at) OVER () - INTERVAL 90 DAY AS is_past FROM {RAW}),
    past AS MATERIALIZED (
        SELECT *, NOT EXISTS (FROM timed WHERE NOT is_past AND customer_id = c.customer_id) AS gone
        FROM {with_rank_label(with_segment(aggregate_by_customer("(FROM timed WHERE is_past)")))} c
        WHERE average_amount IS NOT NULL
    ), signals AS (
        SELECT 'model_' || model_version AS signal, round(margin, 9) AS value, gone FROM {with_risk_scores("past", "risk_models")}
        UNION ALL SELECT 'rank_proxy', rank_label, gone FROM past
        UNION ALL SELECT 'segment_proxy', segment_label, gone FROM past
    ), ranked AS (
        SELECT *, rank() OVER (PARTITION BY signal ORDER BY value)
            + (count(*) OVER (PARTITION BY signal, value) - 1) / 2 AS place
        FROM signals
    )
    SELECT signal, count(gone) AS customers, count(*) FILTER (gone) AS lapsed,
        count(*) FILTER (value > 0) AS flagged, count(*) FILTER (gone AND value > 0) AS caught,
        coalesce(caught / nullif(flagged, 0), 0) AS precision, coalesce(caught / nullif(lapsed, 0), 0) AS recall,
        (sum(place) FILTER (gone) - lapsed * (lapsed + 1) / 2) / nullif(lapsed * (customers - lapsed), 0) AS roc_auc
    FROM (
        SELECT unnest(list('model_' || model_version) || ['rank_proxy', 'segment_proxy']) AS signal FROM risk_models
    ) LEFT JOIN ranked USING (signal)
    GROUP BY signal
"""
