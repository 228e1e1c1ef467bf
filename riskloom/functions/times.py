"""Timestamp parsing, component extraction and arithmetic.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.errors import InvalidInputError
from riskloom.functions.columns import quote_identifier
from riskloom.schema import TIME_COLUMNS, TIME_PARTS

# ISO timestamp with an optional UTC offset. The group captures the local time without the offset.
TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

# Regex for each format token, ordered from year to second.
FORMAT_PARTS = {
    "YYYY": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "DD": r"\d\d",
    "hh": r"\d\d",
    "mm": r"\d\d",
    "ss": r"[0-5]\d",
}


def parse_time(column: str) -> Column:
    """Parse an ISO timestamp, ignoring any UTC offset. Return null for malformed text or invalid dates.

    The regex would be the most expensive step of most jobs, so timestamps with whole seconds and no
    offset take a fast path that checks the separators and lets the cast validate the digits.
    """
    quoted_col = quote_identifier(column)

    def byte_at(position: int) -> str:
        return f"string(substr(binary({quoted_col}), {position}, 1))"

    use_fast_path = f"""
        octet_length({quoted_col}) = if(endswith({quoted_col}, 'Z'), 20, 19) AND {quoted_col} > '0001'
        AND {byte_at(5)} = '-' AND {byte_at(8)} = '-' AND {byte_at(11)} IN ('T', ' ')
        AND {byte_at(14)} = ':' AND {byte_at(17)} = ':' AND {byte_at(19)} BETWEEN '0' AND '9'
    """
    local_time = F.when(
        F.expr(use_fast_path), F.expr(f"string(substr(binary({quoted_col}), 1, 19))")
    )
    return local_time.otherwise(F.regexp_extract(quoted_col, TIME_PATTERN, 1)).try_cast(
        "timestamp_ntz"
    )


def parse_formatted_time(text: Column, time_format: str) -> Column:
    """Parse a timestamp in a format such as ``DD/MM/YYYY hh:mm``.

    Return null unless the entire string matches and is a valid timestamp. Components must be
    zero-padded, other characters match literally, and omitted time components default to 0.
    """
    tokens = re.findall("|".join([*FORMAT_PARTS, "."]), time_format, re.DOTALL)
    if not {"YYYY", "MM", "DD"} <= set(tokens) or any(
        tokens.count(part) > 1 for part in FORMAT_PARTS
    ):
        raise InvalidInputError(
            f"a time format has YYYY, MM and DD, and may have hh, mm and ss: {time_format}"
        )
    pattern = "".join(
        FORMAT_PARTS.get(token) or rf"\x{{{ord(token):x}}}" for token in tokens
    )
    start_positions = {
        token: len("".join(tokens[:index])) + 1 for index, token in enumerate(tokens)
    }
    parts = [
        (
            F.substring(text, start_positions[part], len(part)).try_cast("int")
            if part in start_positions
            else F.lit(0)
        )
        for part in FORMAT_PARTS
    ]
    return F.when(text.rlike(rf"\A{pattern}\z"), F.try_make_timestamp_ntz(*parts))


def time_column(transactions: DataFrame) -> str:
    """Return the name of the transaction timestamp column."""
    for name in TIME_COLUMNS:
        if name in transactions.columns:
            return name
    raise InvalidInputError(
        f"transactions need a {' or '.join(TIME_COLUMNS)} column; found {transactions.columns}"
    )


def transaction_time(transactions: DataFrame, time_format: str | None = None) -> Column:
    """Return the transaction start time from either a string or a timestamp column."""
    time_col = time_column(transactions)
    if isinstance(transactions.schema[time_col].dataType, StringType):
        return (
            parse_formatted_time(F.col(time_col), time_format)
            if time_format
            else parse_time(time_col)
        )
    return F.col(time_col).cast("timestamp_ntz")


def extract_time_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, month and year, keyed by output column name."""
    return dict(
        zip(
            TIME_PARTS,
            (
                F.hour(timestamp),
                F.dayofmonth(timestamp),
                F.month(timestamp),
                F.year(timestamp),
            ),
        )
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps, e.g. 23:00 to 01:00 the next day is 0.

    ``timestamp_diff`` would convert through the session time zone, where some local times do not exist.
    """
    return F.extract(F.lit("DAY"), end - start).cast("long")


def time_literal(text: str | None) -> Column:
    """Convert a collected timestamp string back to a literal. These strings sort chronologically."""
    return F.lit(text).cast("timestamp_ntz")
