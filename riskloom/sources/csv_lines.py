"""Read external CSV files with line-level validation.

Spark's CSV parser silently repairs malformed quoting, and one unclosed quote can make it consume
the rest of a file. This reader treats each line as a record by default, and every data line becomes
either a typed row or a rejected line with its file name, line number and error code.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskloom.errors import InvalidInputError
from riskloom.functions.columns import add_pushdown_barrier
from riskloom.functions.csv_fields import split_fields, unless_marker
from riskloom.functions.numbers import parse_decimal, parse_whole_number
from riskloom.operators.ranking import with_running_totals
from riskloom.sources.csv_files import standard_name, profile_field_types
from riskloom.sources.text_lines import (
    compute_block_offsets,
    read_lines,
    read_numbered_lines,
    with_line_numbers,
)
from riskloom.storage.scratch import materialize

PARSE_ERROR_MESSAGES = {
    "quoting": "a quote is unclosed or misplaced; if fields hold line breaks, read the file as multi-line",
    "too_many_fields": "the row has more fields than the header",
    "bad_number": "a number column holds something else",
    "bad_value": "a value does not fit the type of its column",
}


@dataclass(frozen=True)
class ParsedCsv:
    """Materialized parse results for every line of a CSV input. Field ``i`` is stored in column ``field_i``."""

    lines: DataFrame
    names: list[str]

    @cached_property
    def _offsets(self) -> DataFrame:
        return compute_block_offsets(self.lines)

    def rows(self, *extra_columns: Column) -> DataFrame:
        """Return the valid data lines as typed rows."""
        fields = (
            F.col(f"field_{position}").alias(name)
            for position, name in enumerate(self.names)
        )
        return self.lines.filter("kind = 'data' AND problem IS NULL").select(
            *fields, *extra_columns
        )

    def bad_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no``, ``problem`` and ``line_text`` for each malformed line."""
        numbered_df = with_line_numbers(
            self.lines.filter(F.isnotnull("problem")), self._offsets
        )
        return numbered_df.select("file_name", "line_no", "problem", "line_text")

    def counts(self) -> dict:
        """Return the count of loaded ``rows`` and the counts of ``rejected`` lines by error code."""
        counts_by_error = dict(
            self.lines.filter("kind = 'data'").groupBy("problem").count().collect()
        )
        return {"rows": counts_by_error.pop(None, 0), "rejected": counts_by_error}

    def files(self) -> DataFrame:
        """Return each file's line counts by parse outcome and its first malformed line number."""
        is_data = F.col("kind") == "data"
        error_code = F.col("problem")
        count_conditions = {
            "data_lines": is_data,
            "loaded_rows": is_data & error_code.isNull(),
        }
        count_conditions |= {
            f"{name}_lines": error_code == name for name in PARSE_ERROR_MESSAGES
        }
        block_stats_df = self.lines.groupBy("file_name", "block").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(F.when(error_code.isNotNull(), F.col("serial"))).alias("serial"),
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in count_conditions),
            F.min("line_no").alias("first_bad_line"),
        ]
        return (
            with_line_numbers(block_stats_df, self._offsets)
            .groupBy("file_name")
            .agg(*agg_exprs)
        )

    def require_sound(self) -> None:
        """Raise ``InvalidInputError`` with the location of the first malformed line, if any."""
        if not self.lines.filter(F.isnotnull("problem")).isEmpty():
            _raise_on_malformed_lines(self.bad_lines())


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: str | None = None,
    multi_line: bool = False,
) -> ParsedCsv:
    """Parse a CSV file or a folder of CSV files. Large files are read in parallel.

    Known headers are mapped to standard column names, and missing-value markers become null.
    Column types come from ``schema``, matched by name, and are otherwise inferred from all rows.
    Every file must start with the same header unless ``header`` is provided. Blank lines and repeated
    headers are skipped. With ``multi_line``, quoted fields may contain line breaks; malformed quoting
    then makes later record boundaries ambiguous, so it always fails the read.
    """
    lines_df = (
        _read_multiline_records(spark, path) if multi_line else read_lines(spark, path)
    )
    header_line = header or _get_first_line(
        lines_df.orderBy("serial") if multi_line else lines_df, path
    )
    names = [
        standard_name(name) or f"_c{i}"
        for i, name in enumerate(next(csv.reader([header_line])))
    ]
    if len({name.lower() for name in names}) < len(names):
        raise InvalidInputError(
            f"the CSV header of {path} repeats a column: {header_line}"
        )

    lines_df = lines_df.withColumn("kind", classify_line(header_line))
    lines_df = lines_df.withColumn(
        "line_text", F.when(F.col("kind") == "data", F.col("line_text"))
    )
    fields = [
        StructField(f"field_{i}", dtype)
        for i, dtype in enumerate(_resolve_column_types(lines_df, names, schema))
    ]
    parsed_df = parse_lines(lines_df, StructType(fields))
    materialized_df = materialize(
        parsed_df.withColumn(
            "line_text", F.when(F.isnotnull("problem"), F.col("line_text"))
        )
    )
    if header is None:
        _validate_headers(materialized_df, header_line)
    return ParsedCsv(materialized_df, names)


def classify_line(header: str) -> Column:
    """Classify ``line_text`` as ``blank``, ``header`` or ``data``."""
    text = F.col("line_text")
    return (
        F.when(F.trim(text) == "", "blank")
        .when(text == header, "header")
        .otherwise("data")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into typed columns and record any error code in ``problem``.

    Missing trailing fields are null, as are all fields of a malformed line.
    """
    cast_exprs = {}
    error_conditions = {"bad_number": F.lit(False), "bad_value": F.lit(False)}
    for position, field in enumerate(schema):
        text = F.get("contents", position)
        cast_exprs[field.name] = _strict_cast(text, field.dataType)
        if not isinstance(field.dataType, StringType):
            error_code = (
                "bad_number" if isinstance(field.dataType, NumericType) else "bad_value"
            )
            error_conditions[error_code] |= text.isNotNull() & F.isnull(field.name)
    error_code = F.when(F.isnull("contents") & F.isnotnull("line_text"), "quoting")
    error_code = error_code.when(F.size("contents") > len(schema), "too_many_fields")
    for name, condition in error_conditions.items():
        error_code = error_code.when(condition, name)

    raw_values = F.transform(split_fields(F.col("line_text")), unless_marker)
    typed_df = (
        lines_df.withColumn("contents", raw_values)
        .withColumns(cast_exprs)
        .withColumn("problem", error_code)
    )
    return add_pushdown_barrier(typed_df, "problem", *cast_exprs).select(
        *lines_df.columns,
        "problem",
        *(F.when(F.isnull("problem"), F.col(name)).alias(name) for name in cast_exprs),
    )


def infer_types(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer column types from every ``line_text`` with valid quoting and no extra fields."""
    fields_df = add_pushdown_barrier(
        lines_df.select(split_fields(F.col("line_text")).alias("fields")), "fields"
    )
    return profile_field_types(
        fields_df.filter(F.size("fields").between(1, len(names))), names
    )


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast with strict numeric parsing, since Spark's casts accept ``12d`` and ``0x1p3`` as numbers."""
    if isinstance(data_type, IntegralType):
        text = parse_whole_number(text)
    elif isinstance(data_type, DecimalType):
        text = F.when(parse_decimal(text).isNotNull(), text)
    elif isinstance(data_type, NumericType):
        text = parse_decimal(text)
    return text.try_cast(data_type)


def _resolve_column_types(
    lines_df: DataFrame, names: Sequence[str], schema: StructType | None
) -> list[DataType]:
    types = {field.name: field.dataType for field in schema or ()}
    if not types.keys() >= set(names):
        inferred_types = (
            infer_types(lines_df, names)
            .select("column_name", "inferred_type")
            .collect()
        )
        types = {
            name: DataType.fromDDL(type_ddl) for name, type_ddl in inferred_types
        } | types
    return [types[name] for name in names]


def _get_first_line(lines_df: DataFrame, path: str) -> str:
    first_row = (
        lines_df.filter("block = 0 AND trim(line_text) != ''")
        .select("line_text")
        .first()
    )
    if first_row is None:
        raise InvalidInputError(f"there is no CSV header in {path}")
    return first_row.line_text


def _validate_headers(lines_df: DataFrame, header: str) -> None:
    is_header = F.min_by(F.col("kind") == "header", "serial").alias("is_header")
    first_lines_df = (
        lines_df.filter("block = 0 AND kind != 'blank'")
        .groupBy("file_name")
        .agg(is_header)
    )
    if mismatch := first_lines_df.filter("NOT is_header").first():
        raise InvalidInputError(
            f"the CSV header does not conform in {mismatch.file_name}: expected {header}"
        )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Combine lines into records. A line starts a record if an even number of quotes precedes it in the file."""
    window_keys = (["file_name"], ["line_no"])
    text = F.col("line_text")
    lines_df = read_numbered_lines(spark, path, "\n")
    lines_df = lines_df.withColumn(
        "quotes", F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    )
    lines_df = with_running_totals(materialize(lines_df), *window_keys, ["quotes"])
    lines_df = materialize(
        lines_df.withColumn("begins", 1 - F.col("quotes_before") % 2)
    )

    # Each line of a valid record is valid on its own once the open quotes at either end are balanced.
    running_quotes = F.col("quotes_before") + F.col("quotes")
    prefix, suffix = (
        F.repeat(F.lit('"'), (count % 2).cast("int"))
        for count in (F.col("quotes_before"), running_quotes)
    )
    is_malformed = split_fields(
        F.concat(prefix, _strip_trailing_cr(text), suffix)
    ).isNull()
    is_unclosed = (running_quotes == F.col("quotes_total")) & (running_quotes % 2 == 1)
    lines_df = with_running_totals(lines_df, *window_keys, ["begins"]).withColumn(
        "record", F.expr("begins_before + begins")
    )
    by_record = materialize(
        lines_df.withColumn("is_bad", is_malformed | is_unclosed)
    ).groupBy("file_name", "record")

    first_line_aggs = (
        F.min("line_no").alias("line_no"),
        F.min_by(text, "line_no").alias("line_text"),
    )
    malformed_df = by_record.agg(
        *first_line_aggs, F.max("is_bad").alias("is_bad")
    ).filter("is_bad")
    _raise_on_malformed_lines(malformed_df.withColumn("problem", F.lit("quoting")))
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"], "\n"
    )
    records_df = by_record.agg(
        F.min("line_no").alias("serial"),
        _strip_trailing_cr(record_text).alias("line_text"),
    )
    return materialize(
        records_df.select("file_name", F.lit(0).alias("block"), "serial", "line_text")
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _raise_on_malformed_lines(malformed_df: DataFrame) -> None:
    if row := malformed_df.orderBy("file_name", "line_no").first():
        raise InvalidInputError(
            f"{row.file_name}, line {row.line_no}: {PARSE_ERROR_MESSAGES[row.problem]}: {row.line_text[:200]}"
        )
