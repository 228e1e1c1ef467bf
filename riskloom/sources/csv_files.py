"""Lossless CSV I/O with headers, plus column name mapping and type inference for external files."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import create_local_df
from riskloom.functions.csv_fields import infer_field_type
from riskloom.functions.numbers import present
from riskloom.schema import EXPORT_HEADER, EXTRACT_HEADER
from riskloom.storage import filesystem

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_SCHEMA_FILE = "_schema.json"
_VALUE_TYPES = ("missing", "integer", "decimal", "text")

# Fields may contain line breaks, so files are not splittable and must be kept small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, *, keep_empty_text: bool = True) -> None:
    """Write a DataFrame to a new directory of CSV files with a schema sidecar file.

    Nulls and missing numeric values become empty fields. Empty strings are written as ``""`` to
    distinguish them from null, unless ``keep_empty_text`` is False.
    """
    normalized_df = df.select([present(field).alias(field.name) for field in df.schema])
    writer = normalized_df.write.options(
        **_DIALECT, **_TIME_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, lineSep="\n", emptyValue='""' if keep_empty_text else "")
    filesystem.write_text(df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.json())


def is_managed_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains the schema sidecar file written by :func:`write_csv`."""
    return filesystem.is_file(spark, f"{path}/{_SCHEMA_FILE}")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output with its saved schema. Strings such as ``NA`` are not parsed as null."""
    schema = StructType.fromJson(
        json.loads(filesystem.read_bytes(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Unquoted empty fields are always null. A random nullValue prevents "" from being read as null too.
    return reader.csv(path, schema, lineSep="\n", nullValue=uuid.uuid4().hex)


def standard_name(name: str) -> str:
    """Map a header such as ``CustomerId`` to its internal column name, leaving unknown headers unchanged."""
    return (EXPORT_HEADER | EXTRACT_HEADER).get(name, name)


def profile_field_types(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count values by type for each column in the ``fields`` array and infer its narrowest type.

    A column with any text value is ``string``. Otherwise it is ``bigint`` if it has integers
    and no decimals, and ``double`` in all other cases.
    """
    padding = F.array_repeat(
        F.lit(None).cast("string"), len(column_names) - F.size("fields")
    )
    type_counts_df = (
        lines_df.select(
            F.posexplode(F.concat("fields", padding)).alias("position", "field")
        )
        .groupBy(
            (F.col("position") + 1).alias("column_no"),
            infer_field_type(F.col("field")).alias("kind"),
        )
        .count()
    )
    header_df = create_local_df(
        lines_df.sparkSession,
        enumerate(column_names, start=1),
        "column_no int, column_name string",
    )
    count_exprs = [
        F.expr(f"sum(if(kind = '{value_type}', count, 0))").alias(f"{value_type}_count")
        for value_type in _VALUE_TYPES
    ]
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when((F.col("integer_count") > 0) & (F.col("decimal_count") == 0), "bigint")
        .otherwise("double")
    )
    return (
        header_df.join(type_counts_df, "column_no", "left")
        .groupBy("column_name", "column_no")
        .agg(*count_exprs)
        .withColumn("inferred_type", inferred_type)
    )
