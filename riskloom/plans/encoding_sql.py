"""DuckDB reference SQL for the encoding and feature importance queries."""

from riskloom.plans.shared_sql import (
    BIN_NUMBER,
    LABELED,
    MESSAGES,
    PILOT,
    RAW,
    inner_quintile_edges,
    with_customer_stats,
)

_NUMERIC_COLUMNS = [
    "amount",
    "txn_value",
    "total_amount",
    "average_amount",
    "transaction_count",
    "std_amount",
]

IMPUTED_TRANSACTIONS_SQL = f"""
    SELECT transaction_id, coalesce(t.amount, median(t.amount) OVER ()) AS amount,
        coalesce(t.txn_value, median(t.txn_value) OVER ()) AS txn_value,
        coalesce(t.product_category, 'missing') AS product_category,
        coalesce(t.channel_id, 'missing') AS channel_id,
        (t.amount IS NULL)::INT + (t.txn_value IS NULL)::INT + (t.product_category IS NULL)::INT
            + (t.channel_id IS NULL)::INT AS filled_count
    FROM {RAW} t
"""


def _build_layout_sql(transactions: str) -> str:
    return f"""
        WITH cells AS (
            FROM (SELECT COLUMNS({_NUMERIC_COLUMNS})::DOUBLE FROM {with_customer_stats(transactions)})
            UNPIVOT INCLUDE NULLS (v FOR source_column IN (COLUMNS(*)))
        ), numbers AS (
            SELECT source_column, fill_value, avg(coalesce(v, fill_value)) AS mean_value,
                if(min(v) < max(v), stddev_pop(coalesce(v, fill_value)), 1) AS scale_value
            FROM cells JOIN (
                SELECT source_column, median(v) AS fill_value FROM cells GROUP BY ALL
            ) USING (source_column)
            WHERE fill_value IS NOT NULL GROUP BY ALL
        ), categories AS (
            SELECT 'product_category' AS source_column,
                coalesce(product_category, 'missing') AS category FROM {transactions}
            UNION SELECT 'channel_id', coalesce(channel_id, 'missing') FROM {transactions}
        )
        SELECT (row_number() OVER (ORDER BY list_position(
                {[*_NUMERIC_COLUMNS, "product_category", "channel_id"]}, source_column
            ), category))::INT AS slot,
            source_column, category, fill_value, mean_value, scale_value
        FROM (FROM numbers UNION ALL BY NAME FROM categories)
    """


_ENCODED_NUMERIC_COLUMNS = ", ".join(
    f"""(SELECT (coalesce(t.{name}, fill_value) - mean_value) / scale_value
        FROM layout WHERE source_column = '{name}') AS {name}_z"""
    for name in _NUMERIC_COLUMNS
)


def _slot(column: str) -> str:
    return f"(SELECT slot FROM layout WHERE source_column = '{column}' AND category = coalesce(t.{column}, 'missing'))"


def _build_encoding_sql(transactions: str, key: str, learned_from: str) -> str:
    one_hot_columns = ", ".join(
        f"""(SELECT coalesce(list((category = coalesce(t.{name}, 'missing'))::INT ORDER BY slot), [])
            FROM layout WHERE source_column = '{name}') AS {alias}"""
        for name, alias in [
            ("product_category", "category_flags"),
            ("channel_id", "channel_flags"),
        ]
    )
    return f"""
        WITH layout AS MATERIALIZED ({_build_layout_sql(learned_from)})
        SELECT {key}, {_ENCODED_NUMERIC_COLUMNS}, {one_hot_columns} FROM {with_customer_stats(transactions)} t
    """


MATRIX_LAYOUT_SQL = _build_layout_sql(RAW)
ENCODED_TRANSACTIONS_SQL = _build_encoding_sql(RAW, "transaction_id", learned_from=RAW)
ENCODED_MESSAGES_SQL = _build_encoding_sql(MESSAGES, "message_id", learned_from=RAW)
PILOT_MATRIX_SQL = f"""
    WITH layout AS MATERIALIZED ({MATRIX_LAYOUT_SQL})
    SELECT transaction_id, {_ENCODED_NUMERIC_COLUMNS},
        {" + ".join(f"({name} IS NULL)::INT" for name in _NUMERIC_COLUMNS)} AS filled_count,
        {_slot("product_category")} AS category_slot, {_slot("channel_id")} AS channel_slot
    FROM {with_customer_stats(PILOT)} t
"""
LABELED_LAYOUT_SQL = _build_layout_sql(LABELED)
LABELED_MATRIX_SQL = _build_encoding_sql(LABELED, "is_high_risk", learned_from=LABELED)

_BINNED_CELLS = f"""
    WITH t AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {with_customer_stats(LABELED)}),
    numbers AS (
        UNPIVOT (
            SELECT row_no, is_high_risk, round(COLUMNS({[*_NUMERIC_COLUMNS, "pricing_strategy"]})::DOUBLE, 6) FROM t
        ) ON COLUMNS(* EXCLUDE (row_no, is_high_risk)) INTO NAME feature VALUE value
    ), categories AS (
        UNPIVOT (
            SELECT row_no, is_high_risk, product_category, channel_id,
                hour(started_at)::VARCHAR AS transaction_hour,
                day(started_at)::VARCHAR AS transaction_day,
                month(started_at)::VARCHAR AS transaction_month,
                year(started_at)::VARCHAR AS transaction_year
            FROM t
        ) ON COLUMNS(* EXCLUDE (row_no, is_high_risk)) INTO NAME feature VALUE value
    ), cells AS (
        SELECT feature, {BIN_NUMBER}::VARCHAR AS bin_label, is_high_risk, row_no
        FROM numbers JOIN {inner_quintile_edges("numbers")} USING (feature)
        QUALIFY min(value) OVER (PARTITION BY feature) < max(value) OVER (PARTITION BY feature)
        UNION ALL
        SELECT feature, value, is_high_risk, row_no FROM categories
        QUALIFY min(value) OVER (PARTITION BY feature) < max(value) OVER (PARTITION BY feature)
    )"""

_BIN_COUNTS = """(
    SELECT feature, bin_label, count(*) FILTER (is_high_risk IN (0, 1)) AS row_count,
        count(*) FILTER (is_high_risk = 1) AS positives,
        positives / nullif(row_count, 0) AS positive_rate
    FROM cells GROUP BY feature, bin_label
)"""

_ALL_BINS = f"({_BINNED_CELLS} FROM {_BIN_COUNTS})"

BIN_TARGET_RATES_SQL = f"FROM {_ALL_BINS} WHERE row_count > 0"

_WOE_COLUMNS = ", ".join(
    f"coalesce(max(weight) FILTER (feature = '{name}'), 0) AS {name}_woe"
    for name in (
        *("product_category", "channel_id", "amount", "txn_value", "pricing_strategy"),
        *(
            "transaction_hour",
            "transaction_day",
            "transaction_month",
            "transaction_year",
            *_NUMERIC_COLUMNS[2:],
        ),
    )
)

EVIDENCE_WEIGHTS_SQL = f"""
    SELECT feature, bin_label,
        (positives + 0.5) / sum(positives + 0.5) OVER (PARTITION BY feature) AS p,
        (row_count - positives + 0.5) / sum(row_count - positives + 0.5) OVER (PARTITION BY feature) AS q,
        ln(p / q) AS weight
    FROM {_ALL_BINS} WHERE row_count > 0
"""

EVIDENCE_ENCODING_SQL = f"""
    {_BINNED_CELLS}
    SELECT transaction_id, t.is_high_risk, {_WOE_COLUMNS}
    FROM t LEFT JOIN cells USING (row_no) LEFT JOIN ({EVIDENCE_WEIGHTS_SQL}) USING (feature, bin_label)
    GROUP BY row_no, transaction_id, t.is_high_risk
"""

FEATURE_IMPORTANCE_SQL = f"""
    SELECT feature, count(positive_rate) AS bin_count,
        stddev_samp(positive_rate) AS importance_score,
        (row_number() OVER (
            ORDER BY round(stddev_samp(positive_rate), 9) DESC NULLS LAST, feature
        ))::INT AS importance_rank
    FROM {_ALL_BINS} GROUP BY feature
"""
