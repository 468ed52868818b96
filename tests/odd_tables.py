"""Build a copy of the smallest generated dataset with edge-case values in 10% of the cells.

The values and the corruption injected into the landed files are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from tallyrisk.schemas import REQUEST_NUMERIC_FIELDS, TABLE_SCHEMAS
from tests.support import data_dir, write_all_tables, run_sql

ID_COLUMNS = {"update_id", "request_id", "call_id", "file_id"}
NON_NULL_COLUMNS = {
    *("landed_on", "issued_at", "landed_at", "received_at", "started_at"),
    *("file_name", "dataset", "caller"),
}
FIXED_TABLES = {"model_versions", "keyword_rules"}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        "N/A",
        'a"b',
        "x,y",
        "two\nlines",
        "\r",
        "\\",
        "\x00",
        "#c",
        "a=b/c",
    ),
    *("\U0001f4b3 rent", "\uffff", "\ue000", "\u212aiosk fee", "amazon\u00a0prime"),
    *("BET\tcasino", "salary advance loan", "rent " * 900),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        datetime(1000, 1, 1),
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ),
    *(
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        datetime(2024, 3, 1),
        datetime(2500, 12, 31),
    ),
    *(datetime(2024, 11, 3, 1, 30), datetime(2025, 3, 9, 2, 30)),
]
EDGE_CASES_BY_COLUMN = {
    "transaction_id": [
        "",
        "T0",
        "T1",
        "T01",
        "T" + "9" * 18,
        "T" + "1" * 19,
        "T5\n",
        "T\u0661",
    ],
    "amount": [
        "1e308",
        "-1e-320",
        "1e309",
        "-0",
        ".",
        "1000000",
        "1000000.001",
        " 5 ",
        "0.005",
    ],
    "txn_timestamp": [
        *("0001-01-01T00:00:00", "9999-12-31T23:59:59", "2000-01-01T00:00:00"),
        *("2026-06-01T00:00:00", "2026-06-01T00:00:01", "2025-13-01T00:00:00"),
    ],
}
EDGE_CASES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.timestamp("us"): EDGE_CASE_TIMESTAMPS,
    pa.date32(): [timestamp.date() for timestamp in EDGE_CASE_TIMESTAMPS],
    pa.decimal128(18, 2): [
        *map(Decimal, ["0.01", "-0.01", "0", "123456.78", "9" * 16 + ".99"])
    ],
    pa.float64(): [0.0, -0.0, -5.0, 100.0, 1e-9, 1e12, 1e100],
    pa.int32(): [-(2**31), 2**31 - 1, -1, 0, 1, 2, 200, 399, 400, 499, 500, 600],
}


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    """Write tables with injected edge cases. Rows sharing an ID_COLUMNS key stay identical."""
    rng, tables = random.Random(seed), {}
    for name in TABLE_SCHEMAS:
        table = run_sql(data_dir("sf0.001"), f"FROM {name}")
        rows, key_column = table.to_pylist(), table.schema.names[0]
        for field in [] if name in FIXED_TABLES else table.schema:
            for row in (
                [] if field.name in ID_COLUMNS else rng.sample(rows, len(rows) // 10)
            ):
                row[field.name] = _sample_edge_case_value(rng, field, row[field.name])
        if key_column in ID_COLUMNS:
            rows_by_id = {row[key_column]: row for row in rows}
            rows = [rows_by_id[row[key_column]] for row in rows]
        tables[name] = [tuple(row.values()) for row in rows]
    return write_all_tables(directory, tables)


def _sample_edge_case_value(rng: random.Random, field: pa.Field, value):
    if field.name not in NON_NULL_COLUMNS and (value is None or rng.random() < 0.2):
        return None
    if field.name == "content":
        offset = rng.randrange(len(value) + 1)
        return (
            value[:offset]
            + rng.choice(['"', "\n", ",", "\r\n\r\n", "\ufeff"])
            + value[offset:]
        )
    if field.name == "body":
        request = {
            name: rng.choice([0, -1e308, 1e308, 5e-324, 3])
            for name in REQUEST_NUMERIC_FIELDS
        }
        response = {
            "probability": rng.choice([0, 1, 0.3, 0.7, 1e-300]),
            "prediction": -0.0,
        }
        return json.dumps(request | response)
    if isinstance(value, datetime) and rng.random() < 0.5:
        return value + timedelta(microseconds=rng.randrange(10**6))
    if isinstance(value, str) and field.name in EDGE_CASES_BY_COLUMN:
        return rng.choice(EDGE_CASES_BY_COLUMN[field.name])
    return rng.choice(EDGE_CASES_BY_TYPE[field.type])
