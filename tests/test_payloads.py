"""Payload parsing matches Python's JSON parser. All test payloads are synthetic."""

import json
import math
import random
from decimal import Decimal

import pytest
from leadrank.sources.payloads import explode_records, parse_payloads
from leadrank.sources.schemas import LEAD
from tests.support import create_df

FIELD_VALUES = r"""
    34 34.0 3.4e1 1E2 37.5 -0 -0.0 0.1 1e-30 1e400 1e18 9223372036854775807 9223372036854775808
    -9223372036854775808 9007199254740993.0 9007199254740993.5
    12345678901234567890123456789012345678901
    NaN null true false "34" "NaN" "Yes" "" "Infinity" "a\"b\\" "é\n" "傷" [] [1] {} {"age":1}
    [NaN] {"a":1,"a":2} Infinity -Infinity +1 01 1. .5 'x' nan
""".split()
FIELD_NAMES = [
    "id",
    "age",
    "annual_premium",
    "gender",
    "vehicle_damage",
    "Age",
    "id.1",
    r"age",
]
PAYLOAD_SHAPES = [
    *[
        None,
        "",
        " \n",
        "null",
        "{}",
        " { } ",
        "[ ]",
        "7",
        '"ping"',
        '""',
        "NaN",
        "true",
        "[{}]",
    ],
    *[
        "[null]",
        "[[]]",
        "[[{}]]",
        '[""]',
        "[{},7]",
        "[7,{}]",
        "[{},]",
        '{"id":1,}',
        "[NaN]",
    ],
    *[
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '[{"id":1}],[{}]',
    ],
    *[
        '[{"id":1}]]',
        '{"id":1}],[{"id":2}',
        '{"id":1} // note',
        "{id:1}",
        '{"gender":"a\tb"}',
    ],
]


def expected_outcome(payload):
    def reject_infinity(name):
        if name != "NaN":
            raise ValueError(name)

    if payload is None or payload.strip() in ("", "null"):
        return "empty", []
    try:
        body = json.loads(
            payload,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_infinity,
        )
    except ValueError:
        return "malformed", []
    if body in ({}, []):
        return "empty", []
    records = body if isinstance(body, list) else [body]
    if not all(isinstance(record, dict) for record in records):
        return "malformed", []
    return "ok", [
        tuple(cast_value(record.get(f.name), f.dataType) for f in LEAD)
        for record in records
    ]


def cast_value(value, data_type):
    if data_type.typeName() == "string":
        return value if isinstance(value, str) else None
    if not isinstance(value, Decimal):
        return None
    if data_type.typeName() == "double":
        return float(value) if math.isfinite(value) else None
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def generate_random_payloads(count):
    rng = random.Random(3)

    def generate_record():
        fields = [
            f'"{rng.choice(FIELD_NAMES)}": {rng.choice(FIELD_VALUES)}' for _ in range(3)
        ]
        return "{" + ",\n".join(fields[: rng.randint(0, 3)]) + "}"

    for _ in range(count):
        text = (
            generate_record()
            if rng.random() < 0.5
            else f"[{generate_record()}, {generate_record()}]"
        )
        offset = rng.randrange(len(text))
        yield rng.choice(
            [text, text, text, text[:offset], text[:offset] + text[offset + 1 :]]
        )


@pytest.mark.parametrize(
    "payloads",
    [
        PAYLOAD_SHAPES,
        [
            f'{{"{name}": {value}, "vintage": 5}}'
            for name in FIELD_NAMES
            for value in FIELD_VALUES
        ],
        list(generate_random_payloads(3000)),
    ],
    ids=["shapes", "values", "random"],
)
def test_parsing_matches_python_json_parser(spark, payloads):
    requests_df = create_df(spark, zip(set(payloads)), "payload string")
    records_df = explode_records(
        parse_payloads(requests_df), keep=["payload", "status"]
    )
    outcomes = {}
    for payload, status, position, *fields in records_df.orderBy("position").collect():
        _, parsed_records = outcomes.setdefault(payload, (status, []))
        if position:
            parsed_records.append(tuple(fields))
    assert outcomes == {payload: expected_outcome(payload) for payload in payloads}
