"""DuckDB reference SQL for the exploratory data analysis queries."""

from riskloom.plans.shared_sql import (
    IQR_FENCES,
    RAW,
    pairwise_correlations,
    doubled_average_rank,
)

_UNPIVOTED_MONEY = f"(UNPIVOT (SELECT amount, txn_value FROM {RAW}) ON COLUMNS(*) INTO NAME column_name VALUE v)"

# Unpivot all columns as strings. An empty table yields one row per column with a null `cell`.
_UNPIVOTED_CELLS = f"""(
    WITH layout AS (
        SELECT column_name, (row_number() OVER ())::INT AS column_no,
            replace(lower(column_type), 'varchar', 'string') AS data_type
        FROM (DESCRIBE raw_transactions)
    ), texts AS (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT * EXCLUDE (started_at) REPLACE (
                if(amount = 0, 0, amount) AS amount, if(txn_value = 0, 0, txn_value) AS txn_value
            ) FROM {RAW}
        )
    )
    FROM layout LEFT JOIN (
        FROM texts UNPIVOT INCLUDE NULLS (text FOR cell IN (COLUMNS(*)))
    ) ON cell = column_name
)"""

COLUMN_SUMMARY_SQL = f"""
    WITH cells AS (
        SELECT *,
            if(column_name IN ('country_code', 'amount', 'txn_value', 'pricing_strategy'),
                'number', 'text') AS kind,
            if(kind = 'number', try_cast(text AS DOUBLE), NULL) AS v
        FROM {_UNPIVOTED_CELLS}
    )
    SELECT column_name, kind, count(cell) AS row_count, count(cell) - count(text) AS missing_count,
        count(text) AS present_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM cells GROUP BY ALL
"""

TABLE_OVERVIEW_SQL = f"""
    SELECT column_name, column_no, data_type, count(cell) AS row_count,
        count(cell) - count(text) AS missing_count, count(text) AS present_count
    FROM {_UNPIVOTED_CELLS} GROUP BY ALL
"""

PREVIEW_ROWS_SQL = "FROM raw_transactions ORDER BY ALL NULLS LAST LIMIT 5"

AMOUNT_HISTOGRAMS_SQL = f"""
    WITH spans AS (
        SELECT column_name, if(min(v) = max(v), 0.5, 0) AS padding,
            min(v) - padding AS low, max(v) + padding AS high
        FROM {_UNPIVOTED_MONEY} GROUP BY column_name
    ), bins AS (
        SELECT column_name, i::INT + 1 AS bin_no, low + (high - low) * i / 50 AS lower_edge,
            low + (high - low) * (i + 1) / 50 AS upper_edge
        FROM spans, range(50) steps(i)
    )
    SELECT bins.*, count(v) AS row_count
    FROM bins LEFT JOIN {_UNPIVOTED_MONEY} m
        ON m.column_name = bins.column_name AND v >= lower_edge AND (v < upper_edge OR bin_no = 50)
    GROUP BY ALL
"""

AMOUNT_DENSITY_SQL = f"""
    WITH spans AS (
        SELECT column_name, count(*) AS n, min(v) AS low, max(v) AS high,
            stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM {_UNPIVOTED_MONEY} GROUP BY column_name HAVING low < high
    ), curve AS (
        SELECT column_name, i::INT + 1 AS point_no, low + (high - low) * i / 199 AS grid_value,
            n * (high - low) / 50 AS per_density,
            avg(exp(-pow((low + (high - low) * i / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
        FROM spans JOIN {_UNPIVOTED_MONEY} USING (column_name), range(200) steps(i) GROUP BY ALL
    )
    SELECT column_name, point_no, grid_value, if(raw < 1e-30, 0, raw) AS density,
        density * per_density AS scaled_count
    FROM curve
"""

CATEGORY_COUNTS_SQL = f"""
    SELECT column_name, text AS category, count(*) AS row_count,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) AS count_rank
    FROM {_UNPIVOTED_CELLS}
    WHERE column_name IN ('channel_id', 'product_category', 'currency_code', 'country_code')
        AND text IS NOT NULL
    GROUP BY column_name, text
"""

CORRELATION_MATRIX_SQL = f"WITH t AS MATERIALIZED {RAW} " + pairwise_correlations(
    "t",
    ["country_code", "amount", "txn_value", "pricing_strategy"],
    "column",
    "pair_count",
)

AMOUNT_BOX_STATS_SQL = f"""
    SELECT f.*, min(amount) FILTER (amount >= lower_fence) AS lower_whisker,
        max(amount) FILTER (amount <= upper_fence) AS upper_whisker,
        count(*) FILTER (amount < lower_fence) AS low_outliers,
        count(*) FILTER (amount > upper_fence) AS high_outliers
    FROM {IQR_FENCES} f LEFT JOIN {RAW} ON true GROUP BY ALL
"""

AMOUNT_OUTLIERS_SQL = f"""
    SELECT transaction_id, customer_id, amount, if(amount < lower_fence, 'low', 'high') AS side
    FROM {RAW}, {IQR_FENCES} WHERE amount NOT BETWEEN lower_fence AND upper_fence
"""

CATEGORY_AMOUNT_SUMMARY_SQL = f"""
    SELECT coalesce(product_category, 'missing') AS product_category, count(amount) AS value_count,
        avg(amount) AS mean_value, stddev_samp(amount) AS std_value, min(amount) AS min_value,
        quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS q2,
        quantile_cont(amount, 0.75) AS q3, quantile_cont(amount, 0.9) AS p90,
        max(amount) AS max_value
    FROM {RAW} GROUP BY 1
"""

VARYING_COLUMNS_SQL = f"""
    SELECT column_name, count(DISTINCT text) AS distinct_count, distinct_count > 1 AS varies,
        varies AND column_name NOT IN (
            'transaction_id', 'batch_id', 'account_id', 'customer_id', 'transaction_start_time',
            'currency_code', 'country_code'
        ) AS is_predictor
    FROM {_UNPIVOTED_CELLS} GROUP BY column_name
"""

AMOUNT_PERCENTILE_RANKS_SQL = f"""
    SELECT transaction_id, customer_id, amount,
        {doubled_average_rank("amount")} / (2 * count(amount) OVER ()) AS amount_rank
    FROM {RAW}
"""

AMOUNT_QUANTILES_SQL = f"""
    WITH sorted AS (
        SELECT column_name, count(*) AS value_count,
            quantile_cont(v, {[percent / 100 for percent in range(1, 100)]}) AS quantiles
        FROM {_UNPIVOTED_MONEY} GROUP BY column_name
    )
    SELECT column_name, i::INT AS level_pct, value_count, quantiles[i] AS quantile
    FROM sorted, range(1, 100) levels(i)
"""
