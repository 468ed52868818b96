"""Fuzz tests comparing request and response parsing with Python's JSON parser.

All bodies are synthetic, and many are deliberately malformed.
"""

import json
import math
import random
import re

from tallyrisk.operators.requests import validate_requests
from tallyrisk.operators.service import deduplicate_calls
from tallyrisk.schemas import (
    REQUEST_FIELDS,
    REQUEST_FLAG_FIELDS,
    REQUEST_NUMERIC_FIELDS,
)
from tests.support import at, call, create_df, to_tuples

NUMBERS = [
    *(
        "0",
        "-0",
        "1.0",
        "0.5",
        "2",
        "-3.25",
        "1E2",
        "10e-1",
        "1e-400",
        "1e999",
        "-1e308",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483649",
        "0.1234567890123456789012",
        "9" * 25,
        "9" * 400,
    ),
]
NON_NUMERIC_VALUES = [
    *(
        "true",
        "false",
        "null",
        '"1"',
        '" 2.5 "',
        '"true"',
        '""',
        '"NaN"',
        '"1d"',
        '"\\u0031"',
    ),
    *("[]", "[1]", "{}", '{"kw_rent": 1, "prediction": 1}', '[{"a": 1, "a": 2}, 3]'),
    *(
        '{"b": {"a": 1, "a": 2}, "txn_count": 7}',
        '"\\"txn_count\\": 5"',
        '"\\\\"',
        '"caf\u00e9"',
    ),
    *("NaN", "Infinity", "01", "1.", ".5", "+1", "'1'", '"\\q"', '"\t"', "tru"),
]
NOISE_CHARACTERS = [*'{}[],:"\\ 1e.-/', "\n", "\x00", "\x0c", "\ufeff"]


def generate_bodies(required: tuple[str, ...], optional: tuple[str, ...]) -> list[str]:
    rng = random.Random(0)

    def generate_body() -> str:
        names = [name for name in required if rng.random() < 0.95]
        extra_names = [
            *required,
            *optional,
            f"x_{required[0]}",
            required[0].upper(),
            "",
            "a b",
        ]
        names += rng.choices(extra_names, k=rng.randrange(4))
        rng.shuffle(names)
        whitespace = rng.choice(["", " ", " ", "\r\n\t"])
        values = (
            rng.choice(rng.choices(["01", NUMBERS, NON_NUMERIC_VALUES], [6, 2, 1])[0])
            for _ in names
        )
        body = (
            "{"
            + f",{whitespace}".join(
                f'"{n}":{whitespace}{v}' for n, v in zip(names, values)
            )
            + "}"
        )
        if rng.random() < 0.2:
            offset = rng.choice([0, len(body), rng.randrange(len(body))])
            body = (
                body[:offset]
                + rng.choice(NOISE_CHARACTERS)
                + body[offset + rng.randrange(2) :]
            )
        return body

    return [generate_body() for _ in range(4000)]


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        decoded = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    return decoded if isinstance(decoded, dict) else None


def to_valid_number(value) -> float | None:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if (
        isinstance(value, float | bool)
        or isinstance(value, str)
        and re.fullmatch(number_pattern, value)
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def expected_request(body: str) -> str | tuple:
    payload = parse_strict_json_object(body)
    field_values = []
    if payload is None:
        return "bad_json"
    for name in REQUEST_FIELDS:
        if name in REQUEST_NUMERIC_FIELDS and name not in payload:
            return f"missing:{name}"
        value = to_valid_number(payload.get(name, 0.0))
        if (
            value is None
            or name in REQUEST_FLAG_FIELDS
            and (value % 1 or not -(2**31) <= value < 2**31)
        ):
            return f"invalid:{name}"
        field_values.append(value)
    return tuple(field_values)


def expected_response(body: str) -> tuple:
    payload = parse_strict_json_object(body)
    if payload is None:
        return "invalid_json", None, None
    if "prediction" not in payload:
        return "missing_prediction", None, None
    prediction = payload["prediction"]
    probability = payload.get("probability")
    if not isinstance(prediction, float):
        return "bad_type", None, None
    if prediction not in (0, 1):
        return "bad_value", None, None
    is_valid_probability = isinstance(probability, float) and 0 <= probability <= 1
    return "ok", prediction, probability if is_valid_probability else None


def test_request_validation_matches_strict_json_parser(spark):
    bodies = generate_bodies(REQUEST_NUMERIC_FIELDS, REQUEST_FLAG_FIELDS)
    requests = [
        (index, at("2025-03-03"), "v1", body) for index, body in enumerate(bodies)
    ]
    validated = to_tuples(
        validate_requests(create_df(spark, "score_requests", requests))
    )
    actual = {
        bodies[index]: reason or tuple(fields)
        for index, _, reason, *fields in validated
    }
    assert {
        body: actual[body] for body in bodies if actual[body] != expected_request(body)
    } == {}


def test_response_validation_matches_strict_json_parser(spark):
    bodies = generate_bodies(("prediction", "probability"), ())
    log_df = create_df(
        spark, "request_log", [call(n, body=body) for n, body in enumerate(bodies)]
    )
    calls = to_tuples(deduplicate_calls(log_df, "outcome", "prediction", "probability"))
    actual = {bodies[index]: tuple(response) for index, *response in calls}
    assert {
        body: actual[body] for body in bodies if actual[body] != expected_response(body)
    } == {}
