"""Tests for reading and writing CSV files. All test data is synthetic, and some is deliberately malformed."""

import csv
import datetime
import gzip
import itertools
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.errors import InvalidInputError, MissingInputError
from riskloom.functions.columns import create_local_df
from riskloom.jobs.exchange import export_transactions, ingest_exports, load_files
from riskloom.schema import EXPORT_HEADER
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.export_lines import read_export_lines
from riskloom.sources.tables import ReadOptions, read_transactions
from riskloom.storage import filesystem
from tests.comparing import assert_rows_equal


def round_trip_csv(spark, directory, rows, schema: str):
    write_csv(create_local_df(spark, rows, schema), f"{directory}/table")
    return read_csv(spark, f"{directory}/table")


def test_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ,"\\\n\r#\t\0\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(text, text) for text in [*texts, "", "NA", "x" * 100_000]] + [
        (None, None),
        (" ", None),
        (None, "a"),
    ]
    assert_rows_equal(
        round_trip_csv(spark, tmp_path, rows, "first string, last string"), rows
    )


@given(
    st.lists(
        st.tuples(
            st.text(), st.floats(), st.integers(-(2**63), 2**63 - 1), st.datetimes()
        ),
        min_size=50,
    )
)
def test_round_trip_preserves_values_except_non_finite_floats(
    spark, tmp_path_factory, rows
):
    schema = "text string, number double, whole bigint, time timestamp_ntz"
    actual = round_trip_csv(
        spark, tmp_path_factory.mktemp("csv"), rows, schema
    ).collect()
    expected = [
        (text, number if math.isfinite(number) else None, *rest)
        for text, number, *rest in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_round_trip_preserves_schema_of_empty_dataframe(spark, tmp_path):
    df = round_trip_csv(spark, tmp_path, [], "text string, day date")
    assert df.isEmpty() and df.dtypes == [("text", "string"), ("day", "date")]


def test_normalizes_column_names_and_infers_types_for_external_csv(spark, tmp_path):
    path = tmp_path / "data.csv"
    lines = [
        "﻿CustomerId,Amount,Value,no.te,Flag",
        '007,5,N/A,"a\nb",1',
        'NA, 6 ,2.5,"""q""",0',
        "8,7",
        "",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    inferred_df = read_transactions(
        spark, str(path), ReadOptions(schema=None, multi_line=True)
    )
    assert inferred_df.dtypes == list(
        zip(
            ["customer_id", "amount", "txn_value", "no.te", "Flag"],
            ["bigint", "bigint", "double", "string", "bigint"],
        )
    )
    assert_rows_equal(
        inferred_df,
        [(7, 5, None, "a\nb", 1), (None, 6, 2.5, '"q"', 0), (8, 7, None, None, None)],
    )
    typed_df = read_transactions(spark, str(path), ReadOptions(multi_line=True)).select(
        "customer_id", "amount"
    )
    assert_rows_equal(typed_df, [("007", 5.0), (None, 6.0), ("8", 7.0)])


def test_large_file_is_split_into_multiple_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [(f'c"{i},', i / 4) for i in range(1000)]
    with open(tmp_path / "data.csv", "w", newline="") as file:
        csv.writer(file).writerows([("CustomerId", "Amount"), *rows])
    df = read_transactions(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 5
    assert_rows_equal(df, rows)


@pytest.mark.parametrize("value", ["plenty", "12d", "0x1p3"])
def test_invalid_number_error_reports_location_and_value(spark, tmp_path, value):
    (tmp_path / "data.csv").write_text(f"CustomerId,Amount\n\na,{value}\n")
    with pytest.raises(
        InvalidInputError,
        match=f"data.csv, line 3: a number column holds something else: a,{value}",
    ):
        read_transactions(spark, str(tmp_path))


@pytest.mark.parametrize("row", ["a,1,200", 'a,,"x"', '"a\nb",1,2'])
def test_row_with_extra_fields_raises_instead_of_truncating(spark, tmp_path, row):
    (tmp_path / "data.csv").write_text(f"CustomerId,Amount\n{row}\nb,2\n")
    with pytest.raises(
        InvalidInputError, match="line 2: the row has more fields than the header"
    ):
        read_transactions(spark, str(tmp_path), ReadOptions(multi_line="\n" in row))


@pytest.mark.parametrize(
    "later",
    ["c,3", 'c,3\n"d,4\ne,5'],
    ids=["left open", "closed by another stray quote"],
)
def test_unclosed_quote_raises_in_multi_line_mode(spark, tmp_path, later):
    (tmp_path / "data.csv").write_text(f'CustomerId,Amount\n"a\n\n",1\n"b,2\n{later}\n')
    with pytest.raises(InvalidInputError, match="line 5: a quote is unclosed"):
        read_transactions(
            spark,
            f"{tmp_path}/data.csv",
            ReadOptions(multi_line=True, bad_lines=f"{tmp_path}/bad"),
        )


def test_load_files_reconciles_line_counts_per_file(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "in").mkdir()
    lines = [
        '"first,1',
        *["a,0.1", "b,NA"] * 50,
        '"middle,1',
        "",
        "a,1,2",
        "a,x",
        *["a,0.2"] * 50,
        '"last',
    ]
    (tmp_path / "in" / "1.csv").write_text("\n".join(["CustomerId,Amount", *lines]))
    (tmp_path / "in" / "2.csv").write_text("\nCustomerId,Amount\n")
    version = load_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    files_df = spark.read.parquet(version.path("files"))
    assert_rows_equal(
        files_df.drop("file_name"),
        [(155, 150, 3, 1, 1, 0, 2, 2, 15.0), (0, 0, 0, 0, 0, 0, None, 0, 0.0)],
    )
    assert_rows_equal(
        spark.read.parquet(version.path("rejected")).select("line_no"),
        zip([2, 103, 105, 106, 157]),
    )
    assert (
        read_transactions(spark, f"{tmp_path}/out").count()
        == version.notes["rows"]
        == 150
    )


def test_missing_input_raises(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(MissingInputError, match="input not found"):
            read_transactions(spark, str(path))


def test_empty_file_raises(spark, tmp_path):
    (tmp_path / "data.csv").touch()
    with pytest.raises(InvalidInputError, match="no CSV header"):
        read_transactions(spark, str(tmp_path))


def test_header_mismatch_across_files_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("CustomerId,ChannelId\na,web\n")
    (tmp_path / "2.csv").write_text("ChannelId,CustomerId\nweb,a\n")
    with pytest.raises(InvalidInputError, match="CSV header does not conform"):
        read_transactions(spark, str(tmp_path)).collect()


def test_export_overwrites_previous_export_for_all_readers(
    spark, tmp_path, monkeypatch
):
    unrelated_file = tmp_path / "export" / "v00000000" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    for day in (1, 2):
        rows = [("a", datetime.datetime(2024, 1, day, microsecond=7))]
        df = create_local_df(
            spark, rows, "customer_id string, transaction_time timestamp_ntz"
        )
        df.write.parquet(f"{tmp_path}/{day}")
        export_transactions(spark, f"{tmp_path}/{day}", f"{tmp_path}/export")
        assert_rows_equal(read_transactions(spark, f"{tmp_path}/export"), rows)
    text_df = spark.read.text(
        f"{tmp_path}/export", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    assert [row.value for row in text_df.collect()] == [
        "customer_id,transaction_time",
        "a,2024-01-02 00:00:00.000007",
    ]
    assert unrelated_file.read_text() == "not ours"

    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(filesystem, "write_text", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        export_transactions(spark, f"{tmp_path}/1", f"{tmp_path}/export")
    assert_rows_equal(read_transactions(spark, f"{tmp_path}/export"), rows)


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, line_count in (("a", 900), ("b", 3), ("c", 300)):
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, line_count + 1))
        )
    lines = read_export_lines(spark, str(tmp_path)).collect()
    assert [line.line_id for line in sorted(lines, key=lambda line: line[1:3])] == list(
        range(1, 1204)
    )
    assert all(
        line.line_text == f"{line.file_name[-1]}{line.line_no}" for line in lines
    )


def test_ingest_quarantines_malformed_lines_with_file_and_line_number(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    header = ",".join(EXPORT_HEADER)
    (exports_dir / "1.csv").write_text(
        f'\ufeff{header}\r\nt1,,,c1,,2.0,"a,b",,.5\r\n\r\nt2,"open\r\n'
    )
    (exports_dir / "2.csv.gz").write_bytes(
        gzip.compress(f"{header}\n{',' * 12}\nt3,,,,,2.5\n".encode())
    )
    version = ingest_exports(spark, str(exports_dir), f"{tmp_path}/out")

    rejected_df = spark.read.parquet(version.path("rejected"))
    assert_rows_equal(
        rejected_df.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "problem"
        ),
        [
            ("1.csv", 4, "quoting"),
            ("2.csv.gz", 2, "too_many_fields"),
            ("2.csv.gz", 3, "bad_number"),
        ],
    )
    valid_df = read_transactions(spark, f"{tmp_path}/out")
    assert_rows_equal(
        valid_df.select("transaction_id", "country_code", "product_category", "amount"),
        [("t1", 2, "a,b", 0.5)],
    )
    assert (version.notes["rows"], sum(version.notes["rejected"].values())) == (1, 3)
