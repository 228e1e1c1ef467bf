"""Parse JSON scoring requests into typed records, reporting all validation errors for each request."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import add_pushdown_barrier
from riskloom.functions.numbers import finite, parse_whole_number
from riskloom.schema import REQUEST_SCHEMA, require_columns
from riskloom.sources.tables import is_parquet
from riskloom.sources.text_lines import read_numbered_lines


@dataclass(frozen=True)
class RequestField:
    """A required request field and the column it maps to."""

    name: str
    column: str
    data_type: str
    non_negative: bool = False


# Request fields, in the order their errors are reported.
REQUEST_FIELDS = (
    RequestField("CustomerId", "customer_id", "string"),
    RequestField("Transaction_Count", "transaction_count", "bigint", non_negative=True),
    RequestField("Total_Amount", "total_amount", "double"),
    RequestField("Average_Amount", "average_amount", "double"),
    RequestField("Std_Amount", "std_amount", "double", non_negative=True),
    RequestField("RecencyDays", "recency_days", "bigint", non_negative=True),
)

# A number that is sent as a JSON string must be a plain decimal.
_DECIMAL_PATTERN = r"\A *+[+-]?\d++(?:\.\d++)? *+\z"

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Matches the common case: only the required fields, in order, as a string without escapes and five numbers.
_FAST_PATH_FIELDS_PATTERN = ", ?".join(
    f'"{field.name}": ?'
    + (
        r'"([^"\\\x00-\x1f]*+)"'
        if field.data_type == "string"
        else f"({_JSON_NUMBER_PATTERN})"
    )
    for field in REQUEST_FIELDS
)

# Matches a string (possibly unterminated), or a number or null that is not used as a key.
_JSON_SCALAR_PATTERN = (
    rf'(?s)"((?:[^"\\]++|\\.)*+)"?|(?<!\d)({_JSON_NUMBER_PATTERN}|null)(?!\s*+:)'
)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a Parquet table or from JSON Lines files with one payload per line.

    For JSON Lines, the request ID is the line number across files sorted by name, and the received time is null.
    """
    if is_parquet(spark, path):
        requests_df = spark.read.parquet(path)
        require_columns(requests_df, "request_id", "payload")
    else:
        requests_df = read_numbered_lines(spark, path).selectExpr(
            "line_id AS request_id", "line_text AS payload"
        )
    return requests_df.to(REQUEST_SCHEMA)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each ``payload`` and add ``accepted``, ``errors`` and the six typed fields.

    Errors have the form ``payload:malformed``, or ``<field>:missing``, ``:invalid`` or ``:negative``.
    Typed fields are null for rejected requests. Unknown fields are ignored, and duplicate keys use
    the last value. Supports batch and streaming DataFrames without a shuffle.
    """
    payload = F.col("payload")
    fast_path_values = F.col("_usual")
    raw_values = F.col("_sent")
    is_fast_path = fast_path_values[1] != ""
    typed_df = (
        requests_df.withColumn("_usual", _parse_fast_path(payload))
        .withColumn("_envelope", F.when(~is_fast_path, _parse_with_envelope(payload)))
        .withColumn(
            "_sent",
            F.when(is_fast_path, fast_path_values).otherwise(
                _unwrap_envelope(F.col("_envelope"))
            ),
        )
        .withColumns(
            {
                field.column: _cast_field(raw_values[i], field)
                for i, field in enumerate(REQUEST_FIELDS)
            }
        )
    )
    field_errors = F.concat_ws(
        ",",
        *(
            _get_field_error(raw_values[i], field)
            for i, field in enumerate(REQUEST_FIELDS)
        ),
    )
    validated_df = typed_df.withColumn(
        "_errors",
        F.when(raw_values.isNull(), "payload:malformed").otherwise(field_errors),
    )
    columns = [field.column for field in REQUEST_FIELDS]
    is_accepted = F.col("_errors") == ""
    return add_pushdown_barrier(validated_df, "_errors", *columns).select(
        *requests_df.columns,
        is_accepted.alias("accepted"),
        F.array_remove(F.split("_errors", ","), "").alias("errors"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in columns),
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the accepted requests with their typed fields."""
    return validate_requests(requests_df).filter("accepted").drop("accepted", "errors")


# Both parsing paths return each field's raw text, or null if the field is missing. JSON strings
# are prefixed with a space to distinguish them from other value types.


def _parse_fast_path(payload: Column) -> Column:
    """Extract fields by regex at a third of the cost of a JSON parse. Return empty strings if there is no match."""
    pattern = rf"\A(?:\{{{_FAST_PATH_FIELDS_PATTERN}\}}\z|(?s:.*))"
    group_refs = '"'.join(f"${index}" for index in range(1, len(REQUEST_FIELDS) + 1))
    return F.split(F.regexp_replace(payload, pattern, f" {group_refs}"), '"')


def _parse_with_envelope(payload: Column) -> Column:
    """Parse an arbitrary payload, working around two lenient behaviors of ``from_json``.

    First, it conflates 3 with "3" and null with missing, and rounds numbers. To avoid this, numbers
    and nulls are quoted before parsing, and strings (including keys) are prefixed with a space.
    Second, it ignores anything after the first value. To detect this, a sentinel is appended, which
    is parsed as the second item only if the payload was exactly one value.
    """
    tagged_payload = F.regexp_replace(payload, _JSON_SCALAR_PATTERN, '"$2 $1"')
    fields_ddl = ", ".join(f"` {field.name}`: string" for field in REQUEST_FIELDS)
    return F.from_json(
        F.concat(F.lit('{"items":['), tagged_payload, F.lit(',{"seal":true}]}')),
        f"items array<struct<{fields_ddl}, seal: boolean>>, corrupt string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "corrupt",
        },
    )


def _unwrap_envelope(envelope: Column) -> Column:
    """Return the raw field values, or null unless the payload was exactly one valid JSON object."""
    body = F.get(envelope["items"], 0)
    sentinel = F.get(envelope["items"], 1)["seal"]
    raw_values = F.array(*(body[f" {field.name}"] for field in REQUEST_FIELDS))
    return F.when(
        envelope["corrupt"].isNull() & sentinel & body.isNotNull(), raw_values
    )


def _cast_field(raw_value: Column, field: RequestField) -> Column:
    """Cast a raw value to the field's type, returning null if it is invalid for that type."""
    is_string = raw_value.startswith(" ")
    if field.data_type == "string":
        return F.when(is_string, F.substr(raw_value, F.lit(2)))
    number = (
        parse_whole_number(raw_value)
        if field.data_type == "bigint"
        else finite(raw_value.try_cast("double"))
    )
    return (
        F.when(raw_value == "true", 1)
        .when(raw_value == "false", 0)
        .when(~is_string | raw_value.rlike(_DECIMAL_PATTERN), number)
    )


def _get_field_error(raw_value: Column, field: RequestField) -> Column:
    value = F.col(field.column)
    error = F.when(raw_value.isNull(), f"{field.name}:missing").when(
        value.isNull(), f"{field.name}:invalid"
    )
    return (
        error.when(value < 0, f"{field.name}:negative") if field.non_negative else error
    )
