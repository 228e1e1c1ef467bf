"""DuckDB SQL fragments shared by the reference queries.

The SQL favors clarity and correctness over performance. It shares no code with the operators.
"""

FEATURE_NAMES = (
    "transaction_count",
    "total_amount",
    "average_amount",
    "std_amount",
    "recency_days",
)

SERVING_MODEL = """(
    FROM risk_models
    ORDER BY model_alias IS NOT DISTINCT FROM 'production' DESC, model_version DESC LIMIT 1
)"""
LATEST_MODEL = "(FROM risk_models ORDER BY model_version DESC LIMIT 1)"

_PARSED_START_TIME = r"""
    CASE WHEN regexp_full_match(
        transaction_start_time,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    ) AND transaction_start_time NOT LIKE '0000%'
    THEN try_cast(regexp_extract(transaction_start_time, '^.{19}(\.\d+)?') AS TIMESTAMP) END"""
_FINITE_MONEY = """
    * REPLACE (
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(txn_value), txn_value, NULL) AS txn_value
    )"""

# Transactions with non-finite monetary values set to null and the timestamp exposed as `started_at`.
RAW = f"(SELECT {_FINITE_MONEY}, {_PARSED_START_TIME} AS started_at FROM raw_transactions)"
LABELED = f"(SELECT {_FINITE_MONEY}, transaction_time AS started_at FROM labeled_transactions)"
PILOT = (
    f"(SELECT {_FINITE_MONEY}, transaction_time AS started_at FROM pilot_transactions)"
)
MESSAGES = f"""(
    SELECT DISTINCT ON (message_id) {_FINITE_MONEY}, {_PARSED_START_TIME} AS started_at
    FROM transaction_feed
)"""
RAW_AND_MESSAGES = f"(FROM {RAW} UNION ALL BY NAME FROM {MESSAGES})"

IQR_FENCES = f"""(
    SELECT count(amount) AS value_count,
        quantile_cont(amount, 0.25) AS q1,
        quantile_cont(amount, 0.5) AS q2,
        quantile_cont(amount, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {RAW}
)"""

VALIDATED_REQUESTS = r"""(
    WITH bodies AS (
        SELECT request_id, received_at, if(
            json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            ), payload, NULL) AS body
        FROM score_requests
    ), sent AS (
        SELECT request_id, key AS name, arg_max(type, id) AS kind,
            arg_max(coalesce(value ->> '$', ''), id) AS text
        FROM bodies, json_each(body) GROUP BY ALL
    ), members(position, name, whole, non_negative) AS (
        VALUES (1, 'CustomerId', false, false), (2, 'Transaction_Count', true, true),
            (3, 'Total_Amount', false, false), (4, 'Average_Amount', false, false),
            (5, 'Std_Amount', false, true), (6, 'RecencyDays', true, true)
    ), checked AS (
        SELECT *,
            CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN kind <> 'VARCHAR' OR regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *')
                THEN try_cast(text AS DOUBLE) END AS number,
            CASE WHEN kind IS NULL THEN 'missing'
                WHEN name = 'CustomerId' THEN if(kind = 'VARCHAR', NULL, 'invalid')
                WHEN number IS NULL OR NOT isfinite(number) THEN 'invalid'
                WHEN whole AND number <> floor(number) THEN 'invalid'
                WHEN whole AND kind <> 'BOOLEAN' AND try_cast(text AS BIGINT) IS NULL THEN 'invalid'
                WHEN non_negative AND number < 0 THEN 'negative' END AS reason
        FROM (FROM bodies, members) LEFT JOIN sent USING (request_id, name)
    ), gathered AS (
        SELECT request_id, received_at, any_value(body) IS NULL AS malformed,
            list(name || ':' || reason ORDER BY position) FILTER (reason IS NOT NULL) AS faults,
            any_value(text) FILTER (position = 1) AS sent_id,
            list(number ORDER BY position) AS numbers
        FROM checked GROUP BY ALL
    )
    SELECT request_id, received_at, faults IS NULL AS accepted,
        if(malformed, ['payload:malformed'], coalesce(faults, [])) AS errors,
        if(accepted, sent_id, NULL) AS customer_id,
        if(accepted, try_cast(numbers[2] AS BIGINT), NULL) AS transaction_count,
        if(accepted, numbers[3], NULL) AS total_amount,
        if(accepted, numbers[4], NULL) AS average_amount,
        if(accepted, numbers[5], NULL) AS std_amount,
        if(accepted, try_cast(numbers[6] AS BIGINT), NULL) AS recency_days
    FROM gathered
)"""
VALID_REQUESTS = f"(FROM {VALIDATED_REQUESTS} WHERE accepted)"


def whole_days_between(start: str, end: str) -> str:
    """Return SQL for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def aggregate_by_customer(transactions: str) -> str:
    """Return SQL for each customer's features, RFM measures and activity period."""
    return f"""(
        SELECT customer_id, count(amount) AS transaction_count,
            coalesce(sum(amount), 0) AS total_amount, avg(amount) AS average_amount,
            coalesce(stddev_samp(amount), 0) AS std_amount,
            min(started_at) AS first_transaction, max(started_at) AS last_transaction,
            {whole_days_between("max(started_at)", "max(max(started_at)) OVER ()")} AS recency,
            recency + 1 AS recency_days, count(transaction_id) AS frequency,
            total_amount AS monetary,
            {whole_days_between("first_transaction", "last_transaction")} + 1 AS active_days
        FROM {transactions} GROUP BY customer_id QUALIFY customer_id IS NOT NULL
    )"""


def with_customer_stats(transactions: str) -> str:
    """Return SQL that joins the four per-customer amount statistics onto each transaction."""
    return f"""(
        SELECT t.*, total_amount, average_amount, transaction_count, std_amount
        FROM {transactions} t LEFT JOIN {aggregate_by_customer(transactions)} USING (customer_id)
    )"""


def contribution(feature: str) -> str:
    """Return SQL for a feature's contribution to the margin, using model parameters from the same row."""
    return f"{feature}_weight * ({feature} - {feature}_mean) / {feature}_scale"


def with_risk_scores(features: str, models: str = SERVING_MODEL) -> str:
    """Return SQL that cross joins features with models and adds the model version, margin and risk score."""
    return f"""(
        SELECT f.*, model_version,
            intercept + {" + ".join(map(contribution, FEATURE_NAMES))} AS margin,
            1 / (1 + exp(-margin)) AS risk_score
        FROM {features} f, {models}
    )"""


def doubled_average_rank(expr: str) -> str:
    """Return SQL for twice the average rank, which remains an integer even with ties."""
    return f"""if({expr} IS NULL, NULL,
        2 * rank() OVER (ORDER BY {expr} NULLS LAST) + count(*) OVER (PARTITION BY {expr}) - 1)"""


def with_rank_label(customers: str) -> str:
    """Return SQL that adds recency and amount ranks, `rank_score` and `rank_label`, comparing scores as integers."""
    return f"""(
        WITH ranked AS (
            SELECT *, {doubled_average_rank("recency_days")} AS r, count(recency_days) OVER () AS timed,
                {doubled_average_rank("round(total_amount, 2)")} AS a, count(*) OVER () AS n
            FROM {customers}
        ), blended AS (SELECT *, 3 * r * n + 2 * (2 * n - a) * timed AS points FROM ranked)
        SELECT *, r / (2 * timed) AS recency_rank, a / (2 * n) AS amount_rank,
            points / (10 * timed * n) AS rank_score,
            coalesce(points >= (
                SELECT list_sort(list(points))[(9 * (count(points) - 1) + 9) // 10 + 1] FROM blended
            ), false)::INT AS rank_label
        FROM blended
    )"""


def with_segment(customers: str) -> str:
    """Return SQL that assigns each customer to the nearest stored centroid and adds `segment_label`."""
    return f"""(
        WITH nearest AS (
            SELECT c.*, if(recency IS NULL, NULL, s.segment_id) AS segment_id,
                pow((recency - recency_center) / recency_scale, 2)
                + pow((frequency - frequency_center) / frequency_scale, 2)
                + pow((monetary - monetary_center) / monetary_scale, 2) AS squared_distance
            FROM {customers} c, segment_centers s
            QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY squared_distance, s.segment_id
            ) = 1
        )
        SELECT *, (segment_id = (
            SELECT segment_id FROM nearest WHERE segment_id IS NOT NULL
            GROUP BY segment_id ORDER BY avg(monetary), segment_id LIMIT 1
        ))::INT AS segment_label
        FROM nearest
    )"""


def inner_quintile_edges(feature_values: str) -> str:
    """Return SQL for each feature's inner quintile `edges`, given rows of `feature` and `value`."""
    return f"""(
        WITH sorted AS (
            SELECT feature, list(value ORDER BY value) AS v, count(*) - 1 AS last
            FROM {feature_values} WHERE value IS NOT NULL GROUP BY feature
        ), quintiles AS (
            SELECT feature, v[k * last // 5 + 1] AS below, v[(k * last + 4) // 5 + 1] AS above,
                round(below + (above - below) * (k * last % 5) / 5, 7) AS edge
            FROM sorted, range(6) steps(k)
        )
        SELECT feature, list_sort(list(DISTINCT edge))[2:-2] AS edges FROM quintiles GROUP BY feature
    )"""


def pairwise_correlations(
    table: str, columns: list[str], alias_prefix: str, count_alias: str
) -> str:
    """Return SQL for the Pearson correlation of each ordered column pair, excluding nulls pairwise."""
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS {alias_prefix}_a, '{b}' AS {alias_prefix}_b, count(*) AS {count_alias},
            if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in columns
        for b in columns
    )


BIN_NUMBER = (
    "(1 + len(list_filter(coalesce(edges, []), lambda edge: edge < value)))::INT"
)

RAW_CUSTOMERS = aggregate_by_customer(RAW)

LABELED_CUSTOMERS = f"""(
    FROM {aggregate_by_customer(LABELED)} JOIN (
        SELECT customer_id, max(is_high_risk) FILTER (is_high_risk IN (0, 1)) AS given_label
        FROM labeled_transactions GROUP BY customer_id
    ) USING (customer_id)
)"""

TRAINING_CUSTOMERS = f"""(
    WITH decided AS (
        SELECT *, coalesce(sum(given_label) OVER (), 0) >= greatest(2, n // 20) AS sufficient
        FROM {with_rank_label(LABELED_CUSTOMERS)}
    )
    SELECT customer_id, {", ".join(FEATURE_NAMES)},
        if(sufficient, given_label, rank_label) AS is_high_risk,
        if(sufficient, 'given', 'rank') AS label_source
    FROM decided
    WHERE average_amount IS NOT NULL AND recency_days IS NOT NULL AND is_high_risk IS NOT NULL
)"""
