"""Detect the format of an input path and read it as a DataFrame."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.functions.times import time_column, transaction_time
from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.sources.csv_files import is_managed_csv, read_csv, standard_name
from riskloom.sources.csv_lines import ParsedCsv, load_csv
from riskloom.storage import filesystem
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import VersionedFolder

# Manifest key that names the table downstream jobs should read.
MAIN_TABLE = "main_table"

_PARQUET_SIGNATURE = b"PAR1"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadOptions:
    """Format options for a transaction dataset. These options are never auto-detected.

    ``schema`` sets the column types of an external CSV file; ``None`` infers all of them. ``header``
    and ``multi_line`` are passed to :func:`load_csv`. A malformed line fails the read with its
    location unless ``bad_lines`` specifies a quarantine folder. ``time_format``, such as
    ``DD/MM/YYYY hh:mm``, overrides the default ISO timestamp format.
    """

    schema: StructType | None = field(default_factory=lambda: TRANSACTION_SCHEMA)
    header: str | None = None
    multi_line: bool = False
    bad_lines: str | None = None
    time_format: str | None = None

    def load_csv(self, spark: SparkSession, path: str) -> ParsedCsv:
        """Parse the external CSV files at the path."""
        filesystem.require_path_exists(spark, path)
        return load_csv(spark, path, self.schema, self.header, self.multi_line)

    def with_times_read(self, transactions_df: DataFrame) -> DataFrame:
        """Parse the time column into timestamps using ``time_format``, if set."""
        if self.time_format is None:
            return transactions_df
        return transactions_df.withColumn(
            time_column(transactions_df),
            transaction_time(transactions_df, self.time_format),
        )


STRICT_READ_OPTIONS = ReadOptions()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named standard table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table by name."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, raising ``MissingInputError`` if it does not exist."""
    filesystem.require_path_exists(spark, path)
    return spark.read.parquet(path)


def read_transactions(
    spark: SparkSession, path: str, options: ReadOptions = STRICT_READ_OPTIONS
) -> DataFrame:
    """Read transactions from Parquet, CSV with a header, or another job's output folder."""
    path = resolve_input_path(spark, path)
    if is_managed_csv(spark, path):
        transactions_df = read_csv(spark, path)
    elif is_parquet(spark, path):
        transactions_df = spark.read.parquet(path)
        transactions_df = transactions_df.toDF(
            *map(standard_name, transactions_df.columns)
        )
    else:
        transactions_df = _read_foreign_csv(spark, path, options)
    return options.with_times_read(transactions_df)


def read_materialized_transactions(
    spark: SparkSession, path: str, options: ReadOptions = STRICT_READ_OPTIONS
) -> DataFrame:
    """Like :func:`read_transactions`, but materialize CSV input so it is parsed only once."""
    transactions_df = read_transactions(spark, path, options)
    return (
        materialize(transactions_df)
        if is_managed_csv(spark, resolve_input_path(spark, path))
        else transactions_df
    )


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Resolve a job's output folder to its current main table. Return any other path unchanged."""
    folder = VersionedFolder(spark, path)
    if not folder.is_in_use():
        return path
    current_version = folder.current()
    if MAIN_TABLE not in current_version.notes:
        raise MissingInputError(
            f"the job that wrote {path} left no transaction table there"
        )
    return current_version.path(current_version.notes[MAIN_TABLE])


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains Parquet data, based on magic bytes rather than file extension."""
    sample_file = filesystem.find_first_data_file(spark, path)
    if sample_file is None:
        raise MissingInputError(f"input not found: {path}")
    return (
        filesystem.read_bytes(spark, sample_file, len(_PARQUET_SIGNATURE))
        == _PARQUET_SIGNATURE
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short fingerprint that changes when a file under the path is added, removed or rewritten."""
    filesystem.require_path_exists(spark, path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def _read_foreign_csv(
    spark: SparkSession, path: str, options: ReadOptions
) -> DataFrame:
    parsed_csv = options.load_csv(spark, path)
    if options.bad_lines is None:
        parsed_csv.require_sound()
        return parsed_csv.rows()
    with VersionedFolder(spark, options.bad_lines).publish() as version:
        parsed_csv.bad_lines().write.parquet(version.path("rejected"))
        version.notes.update(source=path, **parsed_csv.counts())
    if version.notes["rejected"]:
        log.warning(
            "lines of %s were set aside in %s: %s",
            path,
            version.folder,
            version.notes["rejected"],
        )
    return parsed_csv.rows()
