"""Tests for payload, timestamp and CSV parsing against Python's standard parsers. All input is synthetic."""

import csv
import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import INF, NAN, assert_same_rows, at, create_df, collect_rows
from tickstrata.functions.csv_fields import parse_csv_number
from tickstrata.functions.times import event_time, detect_time_format
from tickstrata.operators import ingest
from tickstrata.operators.broker import schema_drift
from tickstrata.operators.history import split_header
from tickstrata.schemas import BINARY, DOUBLE, STRING, schema
from tickstrata.session import configured

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TEXT_SCHEMA = schema(text=STRING)
TICK_FIELDS_SCHEMA = schema(ts_text=STRING, price=DOUBLE, volume=DOUBLE)


def messages(spark, payloads):
    return create_df(
        spark,
        [(p.encode() if isinstance(p, str) else p,) for p in payloads],
        schema(payload=BINARY),
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_timestamp_parsing_and_format_detection(spark, either_ansi_mode):
    valid = {
        "1704067200": (at(), "seconds"),
        "0001704067200.5": (at(seconds=0.5), "seconds"),
        "1704067200.1234569": (at(microseconds=123456), "seconds"),
        "0": (EPOCH, "seconds"),
        "2024": (EPOCH + timedelta(seconds=2024), "seconds"),
        "99999999999": (EPOCH + timedelta(seconds=10**11 - 1), "seconds"),
        "100000000000": (EPOCH + timedelta(seconds=10**8), "millis"),
        "1704067200123.4569": (at(microseconds=123456), "millis"),
        "2024-01-01": (at(), "text"),
        "2024-01-01T00:05": (at(5), "text"),
        "2024-01-01 00:00:07": (at(seconds=7), "text"),
        "2024-01-01T00:00:00.9999999999Z": (at(microseconds=999999), "text"),
        "2024-01-01T05:30:00+05:30": (at(), "text"),
        "2023-12-31 23:30:00.5-00:30": (at(seconds=0.5), "text"),
        "2024-01-01 23:00:00+23:00": (at(), "text"),
        "2024-03-10 02:30:00": (at(150, days=69), "text"),
    }
    invalid = [
        *(
            "",
            " 1704067200",
            "1704067200\n",
            "-1",
            "+1",
            "1.",
            ".5",
            "1e9",
            "١٧٠٤",
            "9" * 40,
            None,
        ),
        *(
            "100000000000000",
            "12:00:00",
            "2023-02-29",
            "2024-1-1",
            "2024-01-01T",
            "0000-01-01",
        ),
        *(
            "2024-01-01 24:00",
            "2024-01-01 00:00Z",
            "2024-01-01 00:00:60",
            "2024-01-01 00:00:00+0100",
        ),
    ]
    ts_col = event_time(col("text"))
    actual = create_df(spark, zip([*valid, *invalid]), TEXT_SCHEMA).select(
        ts_col, detect_time_format(col("text"), ts_col)
    )
    assert collect_rows(actual) == [
        *valid.values(),
        *[(None, "unreadable")] * len(invalid),
    ]


def test_parse_ticks_preserves_timestamp_text_and_enforces_numeric_types(
    spark, either_ansi_mode
):
    cases = {
        '{"timestamp": 1704067200.500, "price": 1e2, "volume": 2}': (
            "1704067200.500",
            100,
            2,
        ),
        '{"volume": 2, "timestamp": 1.70E9, "price": -0.5}': ("1.70E9", -0.5, 2),
        '{"timestamp": "a\\u0062:", "price": "1.5", "volume": true}': (
            "ab:",
            None,
            None,
        ),
        '{"timestamp": false, "price": NaN, "volume": "-Infinity"}': (
            "false",
            NAN,
            -INF,
        ),
        '{"timestamp": null, "price": "INF", "volume": 1e999}': (None, None, INF),
        '{"price": 1, "price": "x", "volume": [], "volume": 3}': (None, None, 3),
        '{"timestamp": [1.50, {"a": "]"}], "x": {"timestamp": [2]}}': (
            '[1.50, {"a": "]"}]',
            None,
            None,
        ),
        '{"Price": 1, "x": {"price": 2}, "\\u0076olume": 3}': (None, None, 3),
        b'{"timestamp": "\xff", "price": 1, "volume": 1}': ("�", 1, 1),
        json.dumps({"note": '\\"' * 40_000, "price": 1}): (None, 1, None),
    }
    parsed = ingest.parse_ticks(messages(spark, cases)).select(
        *TICK_FIELDS_SCHEMA.names
    )
    for actual, expected in zip(collect_rows(parsed), cases.values(), strict=True):
        assert_same_rows([actual], [expected])


def test_parse_ticks_handles_deeply_nested_json(spark, either_ansi_mode):
    nested_array = "[ " * 40 + '1,\n"x\\""' + "]" * 40
    nested_object = '{"a": [' * 1500 + "{}" + "]}" * 1500
    cases = {
        f'{{"timestamp": {nested_array}, "price": 1}}': (True, nested_array, 1, None),
        '{"time\\u0073tamp": [1, "x"], "volume": 2}': (True, '[1, "x"]', None, 2),
        '{"timestamp": [1], "timestamp": {} }': (True, "{}", None, None),
        f'{{"timestamp": 7, "extra": {nested_object}, "price": 1, "volume": 2}}': (
            True,
            "7",
            1,
            2,
        ),
        f'{{"timestamp": 7, "extra": {nested_object.replace("{}", "{,}")}, "price": 1}}': (
            False,
            None,
            None,
            None,
        ),
        b'{"timestamp": ["\xff"], "price": [1], "volume": 3}': (
            True,
            '["\ufffd"]',
            None,
            3,
        ),
    }
    assert collect_rows(
        ingest.parse_ticks(messages(spark, cases)).select(
            "is_object", *TICK_FIELDS_SCHEMA.names
        )
    ) == [*cases.values()]


def test_string_field_uses_last_duplicate_key(spark):
    payloads = [
        '{"side": "x", "side": "buy"}',
        '{"side": "buy", "side": 1}',
        '{"Side": "buy", "x": {"side": "buy"}}',
        "[",
    ]
    assert collect_rows(
        ingest.with_string_field(messages(spark, payloads), "side").select("side")
    ) == [("buy",), *[(None,)] * 3]


def test_rejection_reasons_follow_precedence(spark):
    valid = '{"timestamp": 0, "price": -1, "volume": NaN}'
    cases = {
        None: "empty",
        "": "empty",
        **dict.fromkeys(
            [
                " ",
                "null",
                "7",
                valid[:-1],
                f"[{valid}]",
                f"{valid},{valid}",
                f"{valid} x",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [valid + ',{"end":""}]', "{'price': 1}", '{"price": +INF}', "{1: 2}"],
            "malformed",
        ),
        "{}": "bad_price",
        '{"price": 1}': "bad_volume",
        '{"price": 1, "volume": 1}': "bad_time",
        f"\n {valid}\r\n": None,
    }
    actual = collect_rows(
        ingest.validate_messages(messages(spark, cases)).select("reason")
    )
    assert dict(zip(cases, (reason for (reason,) in actual))) == cases


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def reference_parse_payload(payload: str) -> tuple:
    try:
        fields = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=RawJsonNumber,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None
    raw_values = (fields.get(name) for name in ("price", "volume"))
    numbers = [
        float(n) if isinstance(n, RawJsonNumber) or n in ("NaN", "Infinity") else None
        for n in raw_values
    ]
    timestamp = fields.get("timestamp")
    return True, timestamp and str(timestamp), *numbers


def test_parse_ticks_matches_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    seed_payloads = [
        '{"timestamp": 1704067200.50, "price": 10.25, "volume": 0}',
        '{"timestamp":"2024-01-01 00:00","price":-1e3,"volume":20}',
        '{"a": {"b": [1, "x\\"y"], "b": null}, "price": NaN, "volume": "NaN", "timestamp": "1"}',
    ]

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:\\ \n-+.e01x'])
            + text[position + rng.randrange(2) :]
        )

    payloads = sorted(
        {mutate(rng.choice([text, mutate(text)])) for text in seed_payloads * 3000}
    )
    parsed = ingest.parse_ticks(messages(spark, payloads)).select(
        ingest.decode_payload(), "is_object", *TICK_FIELDS_SCHEMA.names
    )
    assert_same_rows(
        parsed,
        [(text, *reference_parse_payload(text)) for text in payloads],
        tolerance=0,
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(st.none() | st.text(), st.floats(), st.floats()), min_size=50)
)
def test_encode_and_parse_round_trip(spark, ticks):
    parsed = ingest.parse_ticks(
        ingest.encode_ticks(create_df(spark, ticks, TICK_FIELDS_SCHEMA))
    )
    assert_same_rows(parsed.select(*TICK_FIELDS_SCHEMA.names), ticks, tolerance=0)


def test_repair_ticks_combines_repairs_and_prefers_exact_field_names(spark):
    cases = {
        '{"TIMESTAMP": 1704067200000001, "Price": 1, "PRICE": "+2e0", "volume": ".5"}': (
            2,
            0.5,
            at(microseconds=1),
        ),
        '{"timestamp": "100000000000000000", "price": null, "Price": 1, "volume": " 1"}': (
            None,
            None,
            None,
        ),
        '{"timestamp": 1704067200000000.5, "prıce": 1, "volume": true}': (
            None,
            None,
            None,
        ),
    }
    repaired = ingest.repair_ticks(messages(spark, cases)).select(
        "price", "volume", "event_time"
    )
    assert collect_rows(repaired) == list(cases.values())


def test_schema_drift_uses_last_duplicate_key(spark):
    payload = '{"price": "1", "price": NaN, "": null, "x": {"y": 1, "y": 2}, "volume": "NaN", "z": "[", "t": true}'
    messages_df = messages(spark, [payload]).withColumns(
        {"topic": lit("a"), "broker_ts": lit(at())}
    )
    assert_same_rows(
        schema_drift(messages_df).select("field_name", "json_type", "expected"),
        [
            ("price", "number", True),
            ("", "null", False),
            ("x", "object", False),
            ("volume", "string", False),
            ("z", "string", False),
            ("t", "boolean", False),
        ],
    )


def test_split_header_matches_python_csv_reader(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices('a ,"é', k=rng.randint(1, 10))) for _ in range(3000)]
    lines.append('"' + 'x""' * 30_000 + '",end')
    actual = create_df(spark, zip(lines), TEXT_SCHEMA).select(split_header(col("text")))
    assert collect_rows(actual) == [(next(csv.reader([line])),) for line in lines]


def test_csv_number_parsing(spark, either_ansi_mode):
    valid = {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "+2.": 2,
        "1E+2": 100,
        "NaN": NAN,
        "+Infinity": math.inf,
    }
    invalid = ["", "1d", "1_000", "inf", "nan", "0x1p3", "1,2", "\t1", "1e", "."]
    actual = create_df(spark, zip([*valid, *invalid]), TEXT_SCHEMA).select(
        "text", parse_csv_number(col("text"))
    )
    assert_same_rows(actual, [*valid.items(), *((text, None) for text in invalid)])
