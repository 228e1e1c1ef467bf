"""DuckDB reference SQL for the feature engineering queries."""

from riskloom.plans.shared_sql import (
    BIN_NUMBER,
    RAW_CUSTOMERS,
    FEATURE_NAMES,
    RAW,
    RAW_AND_MESSAGES,
    aggregate_by_customer,
    inner_quintile_edges,
    pairwise_correlations,
    whole_days_between,
    with_customer_stats,
)

_FEATURES = ", ".join(FEATURE_NAMES)

TIME_FEATURES_SQL = f"""
    SELECT transaction_id, transaction_start_time, started_at,
        hour(started_at)::INT AS transaction_hour, day(started_at)::INT AS transaction_day,
        month(started_at)::INT AS transaction_month, year(started_at)::INT AS transaction_year
    FROM {RAW}
"""

SNAPSHOT_TIME_SQL = f"""
    SELECT max(started_at) AS latest_time, latest_time + INTERVAL 1 DAY AS snapshot_time FROM {RAW}
"""

ATTACHED_CUSTOMER_STATS_SQL = f"""
    SELECT transaction_id, customer_id, amount, total_amount, average_amount, transaction_count,
        std_amount
    FROM {with_customer_stats(RAW)}
"""

CUSTOMER_FEATURES_SQL = f"SELECT customer_id, {_FEATURES} FROM {RAW_CUSTOMERS}"

ACTIVITY_SPAN_SQL = f"""
    SELECT customer_id, first_transaction, last_transaction, active_days FROM {RAW_CUSTOMERS}
"""

RFM_METRICS_SQL = rf"""
    WITH measures AS (SELECT customer_id, recency, frequency, monetary FROM {RAW_CUSTOMERS})
    FROM measures LEFT JOIN (
        SELECT customer_id,
            (COLUMNS(* EXCLUDE customer_id) - avg(COLUMNS(* EXCLUDE customer_id)) OVER ())
            / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE customer_id)) OVER (), 0), 1) AS "\0_z"
        FROM measures WHERE recency IS NOT NULL
    ) USING (customer_id)
"""

RFM_QUINTILES_SQL = f"""
    WITH cells AS (
        UNPIVOT (SELECT customer_id, recency, frequency, round(monetary, 2) AS monetary FROM {RAW_CUSTOMERS})
        ON recency, frequency, monetary INTO NAME feature VALUE value
    ), binned AS (
        SELECT *, {BIN_NUMBER} AS bin FROM cells JOIN {inner_quintile_edges("cells")} USING (feature)
    )
    SELECT customer_id, max(bin) FILTER (feature = 'recency') AS recency_bin,
        max(bin) FILTER (feature = 'frequency') AS frequency_bin,
        max(bin) FILTER (feature = 'monetary') AS monetary_bin
    FROM binned GROUP BY customer_id
"""

FEATURE_CORRELATIONS_SQL = (
    f"WITH book AS MATERIALIZED {RAW_CUSTOMERS} "
    + pairwise_correlations(
        "book", [*FEATURE_NAMES, "frequency", "active_days"], "feature", "customers"
    )
)

MONTHLY_SNAPSHOTS_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', started_at)::DATE AS snapshot_month, max(started_at) AS latest
        FROM {RAW} WHERE started_at IS NOT NULL GROUP BY 1
    )
    SELECT snapshot_month, customer_id, count(amount) AS transaction_count,
        coalesce(sum(amount), 0) AS total_amount, avg(amount) AS average_amount,
        coalesce(stddev_samp(amount), 0) AS std_amount,
        {whole_days_between("max(started_at)", "latest")} + 1 AS recency_days
    FROM months JOIN {RAW} ON started_at <= latest
    WHERE customer_id IS NOT NULL GROUP BY snapshot_month, latest, customer_id
"""

REFRESHED_FEATURES_SQL = (
    f"SELECT customer_id, {_FEATURES} FROM {aggregate_by_customer(RAW_AND_MESSAGES)}"
)
