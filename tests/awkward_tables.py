"""Generate small versions of the standard tables, filled with edge cases that their schemas allow.

All ids, amounts and payloads are synthetic test data, and the malformed values are intentional.
"""

import csv
import datetime
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import EXPORT_HEADER, FEATURES, RFM_MEASURES, TRANSACTION_SCHEMA

START = datetime.datetime(2024, 11, 1)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_TIMESTAMP = pa.timestamp("us")
_TRANSACTION_FIELDS = [
    (field.name, _ARROW_TYPES[field.dataType.simpleString()])
    for field in TRANSACTION_SCHEMA
]
_MESSAGE_FIELDS = [
    ("message_id", pa.int64()),
    ("received_at", _TIMESTAMP),
    *_TRANSACTION_FIELDS,
]
_LABELED_FIELDS = [
    *(
        ("transaction_time", _TIMESTAMP) if name.endswith("_time") else (name, dtype)
        for name, dtype in _TRANSACTION_FIELDS
    ),
    ("is_high_risk", pa.int32()),
]

_EDGE_CASE_IDS = [
    None,
    "",
    "c1 ",
    "C1",
    "caf\u00e9",
    "cafe\u0301",
    "NA",
    "\uff5e",
    "\U0001f600",
]
_CATEGORIES = [
    "airtime",
    "airtime",
    "Airtime",
    "",
    " ",
    "NA",
    "missing",
    None,
    'a,"b"',
    "x\\",
    "two\r\nlines",
    "#1",
]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    500.0,
    500.0,
    0.1,
    -2e5,
    3e5,
]
_EDGE_CASE_NUMBERS = [" 2 ", "2.0", "2.5", ".5", "5.", "1e3", "1e999", "1d", "N/A", " "]
_EDGE_CASE_TIMESTAMPS = [
    *(None, "", "soon", "2025-01-01"),
    *("2025-02-30T10:00:00Z", "2025-01-01 24:00:00", "2025-01-01T01:00:00+25:00"),
]
_TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%f-01:30",
]
# 02:30 does not exist on this date in US time zones because of the DST transition.
_DST_GAP_TIMESTAMP = datetime.datetime(2025, 3, 9, 2, 30)


def write(output_dir: Path, rows: int) -> str:
    """Write all tables, most with approximately ``rows`` rows, and return the output directory."""
    rng = random.Random(7)

    def write_table(name: str, records: list[dict], fields: list | None = None) -> None:
        table = pa.Table.from_pylist(records, pa.schema(fields) if fields else None)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + rng.sample(records, len(records) // 8)

    write_table(
        "raw_transactions",
        with_duplicates(_generate_transactions(rng, rows)),
        _TRANSACTION_FIELDS,
    )
    for name, high_risk_rate in (
        ("labeled_transactions", 0.15),
        ("pilot_transactions", 0.0),
    ):
        labeled = _generate_transactions(rng, rows)
        for row in labeled:
            row["is_high_risk"] = (
                1
                if rng.random() < high_risk_rate
                else rng.choice([0, 0, 0, None, 2, -1])
            )
        write_table(name, with_duplicates(labeled), _LABELED_FIELDS)

    feed = [
        {"message_id": message_id, "received_at": START, **row}
        for message_id, row in enumerate(
            _generate_transactions(rng, rows // 2, days=170)
        )
    ]
    write_table("transaction_feed", with_duplicates(feed), _MESSAGE_FIELDS)

    lines = [
        _generate_export_line(rng, row) for row in _generate_transactions(rng, rows)
    ]
    write_table(
        "export_lines",
        [
            {"line_id": n, "file_name": "a.csv", "line_no": n + 1, "line_text": text}
            for n, text in enumerate(lines)
        ],
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_no", pa.int32()),
            ("line_text", pa.string()),
        ],
    )
    write_table(
        "score_requests",
        [
            {
                "request_id": n,
                "received_at": _DST_GAP_TIMESTAMP + datetime.timedelta(hours=n % 30),
                "payload": _generate_payload(rng),
            }
            for n in range(rows)
        ],
        [
            ("request_id", pa.int64()),
            ("received_at", _TIMESTAMP),
            ("payload", pa.string()),
        ],
    )
    write_table(
        "risk_models",
        [
            _generate_model(rng, 7, None),
            _generate_model(rng, 2, "production"),
            _generate_model(rng, 4, "production"),
        ],
    )
    write_table(
        "segment_centers",
        [
            _center(5, 9, 3, 900),
            _center(2, 90, 1, 0),
            _center(8, 90, 1, 0),
            _center(3, 0, 80, 1e5),
        ],
    )
    return str(output_dir)


def _generate_transactions(
    rng: random.Random, rows: int, days: int = 140
) -> list[dict]:
    records = []
    for index in range(rows):
        timestamp = (
            START + datetime.timedelta(seconds=rng.uniform(0, days * 86400))
            if index
            else _DST_GAP_TIMESTAMP
        )
        if timestamp.month == 1:
            timestamp -= datetime.timedelta(days=31)
        has_valid_timestamp = rng.random() > 0.15
        amount = (
            rng.choice(_EDGE_CASE_AMOUNTS)
            if rng.random() < 0.35
            else round(rng.gauss(900, 1500), 2)
        )
        regular_id = f"c{rng.randrange(rows // 4)}"
        records.append(
            {
                "transaction_id": rng.choice([f"t{index}"] * 8 + ["t0", None]),
                "batch_id": None,
                "account_id": f"a{index % 7}",
                "customer_id": rng.choice(
                    [
                        "busy",
                        "busy",
                        regular_id,
                        regular_id,
                        regular_id,
                        rng.choice(_EDGE_CASE_IDS),
                    ]
                ),
                "currency_code": rng.choice(["XTS", None]),
                "country_code": rng.choice([999, 999, None]),
                "product_category": rng.choice(_CATEGORIES),
                "channel_id": rng.choice(["app", "web", None, f"new{days}"]),
                "amount": amount,
                "txn_value": rng.choice(
                    [amount, rng.choice(_EDGE_CASE_AMOUNTS), rng.random() * 1000]
                ),
                "transaction_start_time": (
                    timestamp.strftime(rng.choice(_TIMESTAMP_FORMATS))
                    if has_valid_timestamp
                    else rng.choice(_EDGE_CASE_TIMESTAMPS)
                ),
                "transaction_time": timestamp if has_valid_timestamp else None,
                "pricing_strategy": rng.choice([2] * 12 + [4, None]),
            }
        )
    return records


def _generate_export_line(rng: random.Random, row: dict) -> str:
    fields = [row[name] for name in EXPORT_HEADER.values()]
    if rng.random() < 0.2:
        fields[rng.choice([5, 8, 9, 11])] = rng.choice(_EDGE_CASE_NUMBERS)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    line = buffer.getvalue().replace("\r\n", "")
    return rng.choice(
        [line] * 12
        + [
            "",
            "  ",
            ",".join(EXPORT_HEADER),
            line + ",",
            line + '"',
            line[: len(line) // 2],
        ]
    )


def _generate_payload(rng: random.Random) -> str | None:
    fields = {
        "CustomerId": rng.choice(
            ["busy", f"c{rng.randrange(150)}", rng.choice(_EDGE_CASE_IDS)]
        ),
        "Transaction_Count": rng.randrange(6),
        "Total_Amount": round(rng.gauss(2000, 4000), 2),
        "Average_Amount": round(rng.gauss(900, 1000), 2),
        "Std_Amount": round(rng.random() * 2000, 2),
        "RecencyDays": rng.randrange(120),
    }
    for _ in range(rng.choice([0, 0, 1, 2])):
        fields[rng.choice(list(fields))] = rng.choice(
            [None, True, -1, 3.0, 3.5, " 4 ", "1e3", "", [1], math.nan]
        )
    if rng.random() < 0.05:
        del fields[rng.choice(list(fields))]
    text = json.dumps(fields)
    return rng.choice(
        [text] * 20
        + [None, "", "{}", f"[{text}]", text[:-1], f"{text} x", text[:-1] + ",}"]
    )


def _generate_model(rng: random.Random, version: int, alias: str | None) -> dict:
    model = {
        "model_version": version,
        "model_alias": alias,
        "registered_at": START,
        "intercept": -0.25,
    }
    for name, scale in zip(FEATURES, (4.0, 4096.0, 1024.0, 1024.0, 32.0)):
        # The latest model uses only the transaction count, so that many customers have tied scores.
        weight = (
            0.0 if version == 7 and name != "transaction_count" else rng.uniform(-1, 1)
        )
        model |= {
            f"{name}_mean": scale / 2,
            f"{name}_scale": scale,
            f"{name}_weight": weight,
        }
    return model


def _center(segment_id: int, *coordinates: float) -> dict:
    center = {"segment_id": segment_id}
    for name, value, scale in zip(RFM_MEASURES, coordinates, (32.0, 16.0, 65536.0)):
        center |= {f"{name}_center": float(value), f"{name}_scale": scale}
    return center
