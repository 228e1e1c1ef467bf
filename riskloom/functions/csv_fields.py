"""CSV line splitting and field type inference.

Spark's built-in CSV parser silently repairs malformed quoting, so it cannot report the affected lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import parse_decimal, parse_integer

# Missing-value markers used by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and non-recursive on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def unless_marker(field: Column) -> Column:
    """Return the field, or null if it exactly matches a missing-value marker."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def infer_field_type(field: Column) -> Column:
    """Classify a field as ``missing``, ``integer``, ``decimal`` or ``text``."""
    return (
        F.when(unless_marker(field).isNull(), "missing")
        .when(parse_integer(field).isNotNull(), "integer")
        .when(parse_decimal(field).isNotNull(), "decimal")
        .otherwise("text")
    )


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), content).otherwise(field)
