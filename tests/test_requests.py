"""Test request validation with synthetic payloads, many of them intentionally invalid."""

import json
import math
import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.columns import create_local_df
from riskloom.sources.requests import (
    REQUEST_FIELDS,
    filter_valid_requests,
    validate_requests,
)

FIELD_NAMES = [field.name for field in REQUEST_FIELDS]
EDIT_STRATEGY = st.tuples(
    st.integers(0, 130), st.integers(0, 3), st.text('{}[]",:\\ -.e01', max_size=3)
)


def make_payload(**overrides: str | None) -> str:
    fields = dict(zip(FIELD_NAMES, ['"c1"', "3", "-30.5", "10", "0", "7"])) | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


def validate_payloads(spark, payloads: list[str | None]) -> list[tuple]:
    rows = (
        validate_requests(create_local_df(spark, zip(payloads), "payload string"))
        .drop("payload")
        .collect()
    )
    return list(map(tuple, rows))


def expected(text: str | None) -> tuple:
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        body = json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return False, ["payload:malformed"], *[None] * 6
    values = [
        cast_value(body.get(field.name), field.data_type) for field in REQUEST_FIELDS
    ]
    errors = [
        f"{field.name}:{'missing' if field.name not in body else 'invalid' if value is None else 'negative'}"
        for field, value in zip(REQUEST_FIELDS, values)
        if value is None or (field.non_negative and value < 0)
    ]
    return not errors, errors, *([None] * 6 if errors else values)


def cast_value(value, data_type: str):
    if data_type == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value):
        value = Decimal(value)
    if not isinstance(value, (int, Decimal)) or math.isinf(float(Decimal(value))):
        return None
    if data_type == "double":
        return float(value)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


@pytest.mark.parametrize(
    ("text", "errors"),
    [
        (
            make_payload(
                Transaction_Count="3.0", RecencyDays='" 3 "', Std_Amount="true"
            ),
            [],
        ),
        (
            make_payload(Transaction_Count="3.5", Std_Amount="-1"),
            ["Transaction_Count:invalid", "Std_Amount:negative"],
        ),
        (
            make_payload(CustomerId="12", RecencyDays=None),
            ["CustomerId:invalid", "RecencyDays:missing"],
        ),
        (make_payload(Std_Amount="NaN"), ["payload:malformed"]),
        (
            '{"CountryCode": 999, "TransactionHour": 9}',
            [f"{name}:missing" for name in FIELD_NAMES],
        ),
    ],
)
def test_reports_validation_errors(spark, text, errors):
    assert validate_payloads(spark, [text])[0][:2] == (not errors, errors)


def test_validates_each_field_across_value_types(spark):
    values = [
        *(
            "null",
            "true",
            "false",
            "0",
            "-0",
            "-0.0",
            "-1",
            "3.0",
            "-3.5",
            "1e2",
            "1.5e0",
            "1e999",
            "[]",
            "[3]",
            "{}",
        ),
        *(
            "9223372036854775807",
            "9223372036854775807.0",
            "9223372036854775808",
            "1" + "0" * 400,
            "0.1" + "0" * 60,
        ),
        *(
            '""',
            '"3"',
            '" +3.0 "',
            '"-3"',
            '"3."',
            '".5"',
            '"1e2"',
            '"true"',
            '"NaN"',
            '"3\\n"',
            '"\\u00e9"',
            None,
        ),
        *(
            '{"a": 1, "a": 2}',
            '[{"b": {"a": 1, "a": 2}, "c": 1}]',
            "NaN",
            "-Infinity",
            "03",
            "+3",
            ".5",
            "'3'",
            "nul",
        ),
    ]
    payloads = [
        make_payload(**{name: value})
        for name in [*FIELD_NAMES, "other"]
        for value in values
    ]
    payloads += [f" {text}" for text in payloads]
    assert validate_payloads(spark, payloads) == list(map(expected, payloads))


def test_payload_must_be_a_single_complete_json_object(spark):
    valid_json = make_payload()
    payloads = [
        None,
        "null",
        "3",
        '"x"',
        f"[{valid_json}]",
        f" \n{valid_json}\t\r",
        f"\ufeff{valid_json}",
        f"/**/{valid_json}",
        "{}",
    ]
    payloads += [valid_json[:length] for length in range(len(valid_json))]
    payloads += [
        valid_json + suffix
        for suffix in (
            "x",
            ",",
            "}",
            "]",
            "]}",
            valid_json,
            f",{valid_json}",
            f",{valid_json}]}}",
            '],"x":[{}',
        )
    ]
    payloads += [
        valid_json[:-1] + suffix
        for suffix in (",}", ', "RecencyDays": -1}', ', "x": "\t"}', ', "x": "\\q"}')
    ]
    payloads += [
        valid_json[:-1] + suffix
        for suffix in (", null: 1}", ", 12 : 1}", ', "x": "\\1}', '},{"seal":true}]}')
    ]
    payloads += [
        '{"RecencyDays": {"a": 1, "a": 2}, ' + valid_json[1:],
        valid_json.replace("CustomerId", "\\u0043ustomerId"),
    ]
    assert validate_payloads(spark, payloads) == list(map(expected, payloads))


def test_large_payloads_are_parsed_without_truncation(spark):
    long_values = [
        json.dumps('a"\\' * 100_000),
        json.dumps("a" * 300_000),
        json.dumps([1.5, None] * 50_000),
    ]
    payloads = [
        make_payload(**{name: value})
        for name in ("CustomerId", "note")
        for value in long_values
    ]
    payloads += [text[:-2] for text in payloads]
    assert validate_payloads(spark, payloads) == list(map(expected, payloads))


@given(st.lists(EDIT_STRATEGY, min_size=300))
def test_validation_matches_reference_on_fuzzed_payloads(spark, edits):
    valid_json = make_payload(note='["a", {"b": null}]')
    payloads = [
        valid_json[:position] + inserted + valid_json[position + num_removed :]
        for position, num_removed, inserted in edits
    ]
    assert validate_payloads(spark, payloads) == list(map(expected, payloads))


def test_filtering_does_not_parse_a_payload_twice(spark, sample_dir, capsys):
    filter_valid_requests(
        spark.read.parquet(f"{sample_dir}/score_requests.parquet")
    ).filter("recency_days > 3").explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and "Exchange" not in plan
