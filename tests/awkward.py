"""A small edge-case dataset for the tests. All data, including the malformed text, is synthetic."""

import json
from datetime import UTC, datetime

NAN = float("nan")
SPECIAL_CHARS_TEXT = ' rear "door",\r\nn\\a; 傷\n'
LARGE_ID_BASE = 2**40


def _make_timestamp(day, hour=12, micros=0):
    return datetime(2025, 3, day, hour, 5, 9, micros, UTC)


def _make_json_record(**overrides):
    defaults = {
        "id": 1,
        "age": 30,
        "annual_premium": 100.5,
        "vintage": 9,
        "vehicle_damage": "Yes",
    }
    return json.dumps(defaults | overrides)


_VALID_CSV_LINE = "1,Male,34.0,5.0,7.0,1,0,100.5,9,1,1,1,< 1 Year,Yes"

TABLES = {
    "users": [
        (
            LARGE_ID_BASE + n,
            ["Male", "Female", "male", None, ""][n % 5],
            age,
            region,
            channel,
        )
        for n, (age, region, channel) in enumerate(
            [
                (20, 1.0, 7.0),
                (21, 1.0, 7.0),
                (30, NAN, 7.0),
                (31, 2.0, None),
                (80, 2.0, NAN),
            ]
            * 8
            + [
                (81, 3.0, 8.0),
                (0, None, 8.0),
                (None, 4.0, 9.0),
                (45, -0.0, 0.0),
                (45, 0.0, -0.0),
            ]
        )
    ],
    "insurance": [
        (
            LARGE_ID_BASE + n,
            n % 2,
            [3150.0, 3150.0, 40000.0, 40000.5, -5.0, 0.0, NAN, 9e5, 17.25][n % 9],
            [7, 365, 100, 100, 12, 50, 0, 33, 8, 9, None][n % 11],
            [1, 0, 0, 0, 1, 0, None][n % 7],
        )
        for n in range(1, 48)
    ],
    "vehicle": [
        (
            LARGE_ID_BASE + n,
            1,
            ["< 1 Year", "1-2 Year", "> 2 Years", "1–2 Year"][n % 4],
            [
                *["Yes", "No"] * 3,
                SPECIAL_CHARS_TEXT,
                "Yes",
                None,
                "No",
                "Yes ",
                "",
                "No",
            ][n % 13],
        )
        for n in range(2, 50)
    ],
    "prospects": [
        (
            1,
            "Male",
            30,
            1.0,
            7.0,
            0,
            100.0,
            10,
            1,
            "< 1 Year",
            "Yes",
            _make_timestamp(1, micros=120_999),
        ),
        (
            1,
            "Male",
            30,
            1.0,
            7.0,
            0,
            100.0,
            10,
            1,
            "< 1 Year",
            "Yes",
            _make_timestamp(1, micros=120_999),
        ),
        (
            1,
            "Male",
            30,
            1.0,
            7.0,
            0,
            100.0,
            10,
            1,
            "< 1 Year",
            "No",
            _make_timestamp(2),
        ),
        (2, " ", 120, 99.0, 99.0, 1, 1e12, 1, 0, "", "No", None),
        (
            3,
            None,
            0,
            NAN,
            NAN,
            None,
            NAN,
            0,
            None,
            None,
            SPECIAL_CHARS_TEXT,
            _make_timestamp(3, hour=23),
        ),
        (
            4,
            "Female",
            18,
            99.0,
            None,
            0,
            -1.0,
            400,
            1,
            "> 2 Years",
            "Yes",
            _make_timestamp(4, hour=0),
        ),
        (5, None, None, None, None, None, None, None, None, None, None, None),
    ],
    "lead_lines": [
        ("header_only.csv", 1, "id,gender"),
        *[
            ("mixed.csv", line_no, line)
            for line_no, line in enumerate(
                [
                    _VALID_CSV_LINE,
                    _VALID_CSV_LINE,
                    _VALID_CSV_LINE,
                    "",
                    " ",
                    '"2","","","","","","","","","","","",""," a ""b"", c\\"',
                    "3, Male ,,,,,,,,,,,,#x",
                    "," * 13,
                    _VALID_CSV_LINE + ",",
                    _VALID_CSV_LINE[:-4],
                    _VALID_CSV_LINE.replace("Male", 'Ma"le'),
                    _VALID_CSV_LINE.replace("Male", '"Male"x'),
                    _VALID_CSV_LINE.replace("Yes", '"Yes'),
                    _VALID_CSV_LINE.replace("34.0", "34.5"),
                    _VALID_CSV_LINE.replace("34.0", "9223372036854775808"),
                    _VALID_CSV_LINE.replace("34.0", "-9223372036854775808.00"),
                    _VALID_CSV_LINE.replace("34.0", " 34"),
                    _VALID_CSV_LINE.replace("100.5", "1e3"),
                    _VALID_CSV_LINE.replace("100.5", "NaN"),
                    _VALID_CSV_LINE.replace("7.0,1,", "7.0,x,"),
                ],
                start=1,
            )
        ],
    ],
    "score_requests": [
        (
            1,
            _make_timestamp(1, hour=23),
            "desk",
            _make_json_record(policy_sales_channel=7),
        ),
        (
            1,
            _make_timestamp(1, hour=23),
            "desk",
            _make_json_record(policy_sales_channel=7),
        ),
        (
            2,
            _make_timestamp(1, hour=23),
            "Desk",
            f"[{_make_json_record(age=31.0)}, {{}}, {_make_json_record(age='31')}]",
        ),
        (
            3,
            _make_timestamp(1, hour=0),
            None,
            _make_json_record(annual_premium=NAN, gender=NAN, vintage=0),
        ),
        (
            4,
            _make_timestamp(2),
            None,
            _make_json_record(id=None, vehicle_damage=SPECIAL_CHARS_TEXT),
        ),
        (
            5,
            _make_timestamp(2),
            None,
            _make_json_record(id=2, age=37.5, vehicle_damage=1, response=True),
        ),
        (6, _make_timestamp(2), "desk", None),
        (7, _make_timestamp(2), "desk", " [ ]\n"),
        (8, _make_timestamp(2), "desk", f"[{_make_json_record()}, 7]"),
        (9, _make_timestamp(2), "desk", f"{_make_json_record()} and more"),
    ],
    "scored_leads": [
        *[
            (n, "tied", n % 2 + 1, [0.5, 0.25][n % 2], int(n % 3 == 0))
            for n in range(30)
        ],
        *[(7, "copies", 1, 0.9, 1)] * 12,
        *[(8, "copies", 1, 0.9, 0)] * 5,
        (9, "copies", 2, 0.0, 1),
        (1, "no_positives", 1, 1.0, 0),
        (2, "no_positives", 2, 0.5, 0),
        (1, "one_row", 1, 0.7, 1),
        (1, "unanswered", 1, 0.7, None),
        (1, "unscored", 1, NAN, 1),
        (2, "unscored", 1, None, 0),
    ],
}
