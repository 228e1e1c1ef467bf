"""Tests for column expressions. The malformed timestamps, numbers and CSV lines are synthetic."""

import bisect
import csv
import datetime
import itertools
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.csv_fields import infer_field_type, split_fields
from riskloom.functions.numbers import (
    magnitude_bucket,
    parse_decimal,
    parse_whole_number,
    sigmoid,
    zero_if_missing,
)
from riskloom.functions.search import with_count_below
from riskloom.functions.times import elapsed_days, parse_time, time_literal
from tests.comparing import evaluate_each


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def clock_time(text: str) -> datetime.datetime | None:
    pattern = r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|[+-](\d\d):(\d\d))?"
    match = re.fullmatch(pattern, text, re.ASCII)
    if not match or int(match[8] or 0) > 23 or int(match[9] or 0) > 59:
        return None
    try:
        return datetime.datetime(
            *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0"))
        )
    except ValueError:
        return None


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_time_preserves_wall_clock_time(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    texts = [
        "2025-01-01T01:00:00+03:00",
        "2025-03-09 02:30:00",
        "2024-02-29T23:59:59.5Z",
        None,
    ]
    assert evaluate_each(spark, texts, parse_time("text")) == [
        datetime.datetime(2025, 1, 1, 1),
        datetime.datetime(2025, 3, 9, 2, 30),
        datetime.datetime(2024, 2, 29, 23, 59, 59, 500000),
        None,
    ]


def test_parse_time_matches_reference_on_mutated_timestamps(spark):
    texts = [
        text[:position] + replacement + text[position + num_removed :]
        for text in (
            "2000-02-29T20:50:50Z",
            "2025-12-31 23:59:59",
            "2025-04-30T00:00:00.123456-23:59",
        )
        for position in range(len(text) + 1)
        for num_removed in (0, 1, 2)
        for replacement in generate_all_strings("046 TZ+-:.\n\u0663", 2)
    ]
    assert evaluate_each(spark, texts, parse_time("text")) == list(
        map(clock_time, texts)
    )


def test_elapsed_days_counts_24_hour_periods_not_calendar_days(spark):
    end_times = [
        "2025-01-02 01:00:00",
        "2025-01-02 22:59:59.999999",
        "2025-01-02 23:00:00",
    ]
    days = elapsed_days(time_literal("2025-01-01 23:00:00"), parse_time("text"))
    assert evaluate_each(spark, end_times, days) == [0, 0, 1]


def test_elapsed_days_ignores_dst_gap_in_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    days = elapsed_days(time_literal("2025-03-09 02:30:00"), parse_time("text"))
    assert evaluate_each(
        spark, ["2025-03-10 02:29:59", "2025-03-10 02:30:00"], days
    ) == [0, 1]


def test_number_parsing_is_strict_and_exact(spark):
    texts = generate_all_strings("-+01.e d", 5) + [
        *(
            "NaN",
            "Infinity",
            "0x10",
            "1,200",
            "1\t",
            "\u0663",
            "1e999",
            "0e99999999999",
            "1e-99999999999",
        ),
        *(
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808.00",
            "9.223372036854775807e18",
        ),
        *("9007199254740993.0", "2.0000000000000000000000001", "0" * 30 + "12.0"),
    ]

    def reference_parse(text: str) -> tuple:
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text, re.ASCII
        ) or math.isinf(float(text)):
            return None, None
        exact = Decimal(text)
        return float(text), (
            int(exact)
            if exact == exact.to_integral() and -(2**63) <= exact < 2**63
            else None
        )

    parsed = F.struct(parse_decimal(F.col("text")), parse_whole_number(F.col("text")))
    assert list(map(tuple, evaluate_each(spark, texts, parsed))) == list(
        map(reference_parse, texts)
    )


def test_split_fields_follows_csv_standard_for_all_short_lines(spark):
    lines = generate_all_strings('a,"\\', 7)[1:]

    def reference_split(line: str) -> list[str] | None:
        field_pattern = r'("([^"]|"")*"|[^",]*)'
        return (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        )

    assert evaluate_each(spark, lines, split_fields(F.col("text"))) == list(
        map(reference_split, lines)
    )


def test_split_fields_does_not_truncate_long_lines(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",b" * 100_000
    assert evaluate_each(spark, [line], split_fields(F.col("text"))) == [
        ['a"' * 100_000] + ["b"] * 100_000
    ]


def test_infers_field_types(spark):
    expected = {
        None: "missing",
        "NA": "missing",
        " NA": "text",
        " 7 ": "integer",
        "2.0": "decimal",
        "9" * 19: "decimal",
    }
    assert evaluate_each(
        spark, list(expected), infer_field_type(F.col("text"))
    ) == list(expected.values())


def test_numeric_functions_handle_missing_and_extreme_values(spark):
    number = F.col("text").cast("double")
    assert evaluate_each(
        spark, [None, "NaN", "-Infinity", "-2"], zero_if_missing(number)
    ) == [0, 0, 0, -2]
    assert evaluate_each(spark, ["-1e300", "0", "1e300"], sigmoid(number)) == [
        0,
        0.5,
        1,
    ]
    buckets = evaluate_each(
        spark,
        ["-1e308", "-1", "-1e-300", "-0.0", "0", "1e-300", "1e308"],
        magnitude_bucket(number, 8),
    )
    assert (
        buckets == sorted(buckets)
        and buckets[3] == buckets[4]
        and buckets[-1] - buckets[0] <= 1420 * 8
    )


@pytest.mark.parametrize("boundaries", [[], [3], [1, 3, 3, 3, 4, 8, 8, 9]])
def test_binary_search_matches_bisect_left(spark, boundaries):
    df = create_local_df(spark, zip(range(11)), "value int")
    result_df = with_count_below(df, "below", df.value, boundaries)
    assert result_df.collect() == [
        (value, bisect.bisect_left(boundaries, value)) for value in range(11)
    ]
