"""DuckDB reference SQL for the segmentation and labelling queries."""

from riskloom.plans.shared_sql import (
    RAW_CUSTOMERS,
    LABELED_CUSTOMERS,
    TRAINING_CUSTOMERS,
    with_rank_label,
    with_segment,
)

ASSIGNED_SEGMENTS_SQL = f"SELECT customer_id, segment_id, squared_distance FROM {with_segment(RAW_CUSTOMERS)}"

SEGMENT_PROFILES_SQL = f"""
    SELECT segment_id, count(customer_id) AS customers, avg(recency) AS mean_recency,
        avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
        coalesce(max(segment_label), 0) AS is_high_risk
    FROM segment_centers LEFT JOIN {with_segment(RAW_CUSTOMERS)} USING (segment_id) GROUP BY segment_id
"""

TRANSACTION_LABELS_SQL = f"""
    SELECT transaction_id, customer_id, segment_id, segment_label AS is_high_risk
    FROM raw_transactions LEFT JOIN {with_segment(RAW_CUSTOMERS)} USING (customer_id)
"""

RANK_RISK_LABELS_SQL = f"""
    SELECT customer_id, recency_rank, amount_rank, rank_score, rank_label AS is_high_risk
    FROM {with_rank_label(RAW_CUSTOMERS)}
"""

CUSTOMER_LABEL_SQL = (
    f"SELECT customer_id, given_label AS is_high_risk FROM {LABELED_CUSTOMERS}"
)

LABEL_SUFFICIENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER ({label} IN (0, 1)) AS labeled_customers,
        count(DISTINCT customer_id) FILTER ({label} = 1) AS positives,
        greatest(2, customers // 20) AS min_positives, positives >= min_positives AS sufficient
    FROM {table}"""
    for table, label in [
        ("raw_transactions", "NULL"),
        ("labeled_transactions", "is_high_risk"),
        ("pilot_transactions", "is_high_risk"),
    ]
)

TRAINING_TABLE_SQL = f"FROM {TRAINING_CUSTOMERS}"

LABEL_AGREEMENT_SQL = f"""
    WITH combinations AS (
        FROM (VALUES (0), (1)) g(given_label), (VALUES (0), (1)) s(segment_label),
            (VALUES (0), (1)) r(rank_label)
    )
    SELECT given_label, segment_label, rank_label, count(customer_id) AS customers
    FROM combinations LEFT JOIN {with_rank_label(with_segment(LABELED_CUSTOMERS))}
        USING (given_label, segment_label, rank_label)
    GROUP BY ALL
"""
