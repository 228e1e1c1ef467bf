"""Column names and table schemas shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from riskloom.errors import InvalidInputError

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("batch_id", StringType()),
        StructField("account_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("currency_code", StringType()),
        StructField("country_code", LongType()),
        StructField("product_category", StringType()),
        StructField("channel_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("txn_value", DoubleType()),
        StructField("transaction_start_time", StringType()),
        StructField("pricing_strategy", LongType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRANSACTION_SCHEMA.fields,
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

# Maps transaction export headers, in file order, to internal column names.
EXPORT_HEADER = {
    "TransactionId": "transaction_id",
    "BatchId": "batch_id",
    "AccountId": "account_id",
    "CustomerId": "customer_id",
    "CurrencyCode": "currency_code",
    "CountryCode": "country_code",
    "ProductCategory": "product_category",
    "ChannelId": "channel_id",
    "Amount": "amount",
    "Value": "txn_value",
    "TransactionStartTime": "transaction_start_time",
    "PricingStrategy": "pricing_strategy",
}

# Additional header mappings for training extracts and externally prepared files.
EXTRACT_HEADER = {
    "TransactionTime": "transaction_time",
    "TransactionHour": "transaction_hour",
    "TransactionDay": "transaction_day",
    "TransactionMonth": "transaction_month",
    "TransactionYear": "transaction_year",
    "Total_Amount": "total_amount",
    "Average_Amount": "average_amount",
    "Transaction_Count": "transaction_count",
    "Std_Amount": "std_amount",
    "RecencyDays": "recency_days",
}

CUSTOMER_KEY = "customer_id"
TARGET = "is_high_risk"

# Timestamp columns in priority order; the first one present in a table is used.
TIME_COLUMNS = ("transaction_start_time", "transaction_time")
TIME_PARTS = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)

MONEY_COLUMNS = ("amount", "txn_value")
CATEGORY_COLUMNS = ("product_category", "channel_id")
MARKET_COLUMNS = ("currency_code", "country_code")
ID_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "customer_id",
    "message_id",
    "line_id",
    "source_file",
)
NON_PREDICTORS = (*ID_COLUMNS, *TIME_COLUMNS, *MARKET_COLUMNS)

# Per-customer aggregates used for transaction enrichment, model input and clustering, respectively.
AMOUNT_STATS = ("total_amount", "average_amount", "transaction_count", "std_amount")
FEATURES = (
    "transaction_count",
    "total_amount",
    "average_amount",
    "std_amount",
    "recency_days",
)
RFM_MEASURES = ("recency", "frequency", "monetary")

# Placeholder for null categorical values.
MISSING_CATEGORY = "missing"


def require_columns(df: DataFrame, *column_names: str) -> None:
    """Fail fast with ``InvalidInputError`` if any required column is missing."""
    if missing_columns := [name for name in column_names if name not in df.columns]:
        raise InvalidInputError(
            f"the input lacks the columns {missing_columns}; it has {df.columns}"
        )
