"""DuckDB reference SQL for the CSV ingestion and export queries."""

from riskloom.functions.csv_fields import MISSING_MARKERS
from riskloom.schema import EXPORT_HEADER

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_SPLIT_LINES = f"""(
    SELECT line_id, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_sound,
        list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            ),
            lambda f: if(f IN {MISSING_MARKERS}, NULL, f)
        ) AS f
    FROM export_lines
    WHERE trim(line_text, ' ') <> '' AND line_text <> '{",".join(EXPORT_HEADER)}'
)"""


def _is_decimal(expr: str) -> str:
    return rf"""(regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), {expr} IS NULL))"""


def _is_integer(expr: str) -> str:
    return f"""({_is_decimal(expr)} AND try_cast({expr} AS DOUBLE) % 1 = 0
        AND ({expr} IS NULL OR try_cast({expr} AS BIGINT) IS NOT NULL))"""


INGESTED_LINES_SQL = f"""
    WITH judged AS (
        SELECT line_id,
            CASE WHEN NOT is_sound THEN 'quoting' WHEN len(f) > 12 THEN 'too_many_fields'
                WHEN NOT ({_is_integer("f[6]")} AND {_is_decimal("f[9]")}
                    AND {_is_decimal("f[10]")} AND {_is_integer("f[12]")}) THEN 'bad_number'
            END AS problem,
            if(problem IS NULL, f, NULL) AS v
        FROM {_SPLIT_LINES}
    )
    SELECT line_id, problem, v[1] AS transaction_id, v[2] AS batch_id, v[3] AS account_id,
        v[4] AS customer_id, v[5] AS currency_code, v[6]::BIGINT AS country_code,
        v[7] AS product_category, v[8] AS channel_id, v[9]::DOUBLE AS amount,
        v[10]::DOUBLE AS txn_value, v[11] AS transaction_start_time,
        v[12]::BIGINT AS pricing_strategy
    FROM judged
"""

INFERRED_SCHEMA_SQL = rf"""
    WITH kinds AS (
        SELECT i, CASE WHEN f[i] IS NULL THEN 'missing'
            WHEN regexp_full_match(f[i], ' *[+-]?\d+ *') AND try_cast(f[i] AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN {_is_decimal("f[i]")} THEN 'decimal' ELSE 'text' END AS kind
        FROM {_SPLIT_LINES}, range(1, 13) columns(i) WHERE is_sound AND len(f) <= 12
    )
    SELECT {list(EXPORT_HEADER)}[i] AS column_name, i::INT AS column_no,
        count(*) FILTER (kind = 'missing') AS missing_count,
        count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count,
        count(*) FILTER (kind = 'text') AS text_count,
        CASE WHEN text_count > 0 THEN 'string'
            WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM range(1, 13) columns(i) LEFT JOIN kinds USING (i) GROUP BY i
"""

EXPORTED_TRANSACTIONS_SQL = """
    SELECT nullif(transaction_id, '') AS transaction_id, nullif(batch_id, '') AS batch_id,
        nullif(account_id, '') AS account_id, nullif(customer_id, '') AS customer_id,
        nullif(currency_code, '') AS currency_code, country_code,
        nullif(product_category, '') AS product_category, nullif(channel_id, '') AS channel_id,
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(txn_value), txn_value, NULL) AS txn_value,
        nullif(transaction_start_time, '') AS transaction_start_time, pricing_strategy
    FROM raw_transactions
"""
