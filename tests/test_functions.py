import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgermart.functions import timestamps
from ledgermart.functions.json_fields import with_json_diagnostics, with_json_field
from ledgermart.functions.keys import surrogate_key
from ledgermart.functions.money import cents, parse_fee, finite, is_unreadable_fee
from tests.made_up import make_df


def evaluate(spark, data_type, values, column):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column).collect()]


def test_cents_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {
        2.345: "2.35",
        -2.345: "-2.35",
        1.005: "1.01",
        1.25 * 1.14: "1.43",
        1.42499: "1.42",
    }
    assert evaluate(spark, "double", cases, cents("x")) == list(
        map(Decimal, cases.values())
    )


@pytest.mark.parametrize("function", [cents, finite])
def test_nan_and_infinity_become_null(spark, function):
    values = [math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", values, function("x")) == [None] * 4


def test_parse_fee_accepts_only_finite_decimal_numbers(spark):
    valid_fees = {
        "1.5": 1.5,
        " +1.5E+00 ": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "007": 7.0,
        None: None,
    }
    # Synthetic test data: malformed fee strings, some of which a plain cast would accept.
    invalid_fees = ["", " ", "N/A", "NaN", "Infinity", "1,5", "1.5%"]
    invalid_fees += ["1d", "0x1p3", "1\n", "1e999", "١"]
    texts = [*valid_fees, *invalid_fees]
    expected = [*valid_fees.values(), *[None] * len(invalid_fees)]
    assert evaluate(spark, "string", texts, parse_fee("x")) == expected
    invalid_flags = evaluate(spark, "string", texts, is_unreadable_fee("x"))
    assert invalid_flags == [text in invalid_fees for text in texts]


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    df = make_df(spark, "x timestamp_ntz", [(dst_gap_ts,)]).select(
        timestamps.minute_of_day("x"),
        timestamps.truncate_to_month("x"),
        timestamps.seconds_between(
            "x", timestamps.timestamp_ntz_literal(datetime(2024, 3, 10, 4, 31))
        ),
        timestamps.time_bucket("x", timedelta(hours=1)) % 24,
    )
    assert tuple(df.first()) == (150, date(2024, 3, 1), 7200.000001, 2)


def test_parse_minute_of_day_accepts_only_valid_whole_minutes(spark):
    texts = [
        "00:00:00",
        "23:59:00",
        "23:59:59",
        "24:00:00",
        "1:30:00",
        "01:30:00 ",
        None,
    ]
    minutes = evaluate(spark, "string", texts, timestamps.parse_minute_of_day("x"))
    assert minutes == [0, 1439, None, None, None, None, None]


def test_surrogate_keys_are_unique_for_distinct_grain_values(spark):
    texts = [None, "", "a", "|", "a|", "1|a", "0"]
    grain_values = [(a, b, n) for a in texts for b in texts for n in (None, 0.0, 1.0)]
    df = make_df(spark, "a string, b string, n double", grain_values)
    assert df.select(surrogate_key(["a", "b"], ["n"])).distinct().count() == len(
        grain_values
    )


# Synthetic test data: valid, edge-case and malformed JSON.
JSON_TEXTS = [
    None,
    "",
    " ",
    "7",
    "null",
    '"id"',
    "{}",
    '[{"id": "1"}]',
    '{"id": "1"}',
    ' {"a": true, "id" : "1", "b": -1.5e3}\n',
    '{"id": ""}',
    '{"id": 1.50}',
    '{"id": -0}',
    '{"id": 1E2}',
    '{"id": 123456789012345678901234567890123456789012}',
    '{"id": 01}',
    '{"id": NaN}',
    '{"id": null}',
    '{"id": true}',
    '{"id": {"id": "1"}}',
    '{"ID": "1"}',
    '{"a": {"id": 1}}',
    '{"a": {"id": 1}, "b": [{"id": 2}, []], "id": 3}',
    '{"a": [[[[{"id": 1}]]]], "id": "deep"}',
    '{"id": {"a": 1, "a": 2}}',
    '{"id": "=", "a": {"b": 1, "b": 2}}',
    '{"id": nullable}',
    '{"id": "1", "a": ' + "9" * 1200 + "}",
    '{"id": "1", "a": [0.' + "9" * 1200 + "]}",
    '{"id": "1", "a": [0' + "9" * 1200 + "]}",
    '{"id": ' + "9" * 1200 + "}",
    '{"id": "1", "a": ' + "[" * 900 + "]" * 900 + "}",
    '{"a": [1, ], "id": "1"}',
    '{"a": {"b"}, "id": "1"}',
    r'{"note": "\"id\": 5", "id": "6"}',
    r'{"note": "\x", "id": "6"}',
    r'{"\u0069d": "1"}',
    r'{"\u0069d": 1.50}',
    r'{"id": "1\n"}',
    '{"id": "tab\there"}',
    "{'id': '1'}",
    '{"id": "1",}',
    '{"id": "1"',
    '{"id": "1"} x',
    '{"id": "1"}}',
    '{"id": "1"}, {"id": "2"}',
    '{"id": "1"} {"id": "2"}',
    '{"note": "' + "é\\n" * 50_000 + '", "id": "last"}',
]


def reference_parse_id(text):
    def reject_constant(constant):
        raise ValueError(constant)

    if text is None:
        return None, "absent"
    try:
        parsed = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None, "invalid"
    if not isinstance(parsed, dict):
        return None, "not_object"
    if "id" not in parsed:
        return None, "no_key"
    return (parsed["id"], None) if isinstance(parsed["id"], str) else (None, "unusable")


def test_json_field_extraction_matches_strict_parser(spark):
    df = make_df(spark, "text string", [(text,) for text in JSON_TEXTS])
    df = with_json_field(df, "text", "id", "quickly")
    for row in with_json_diagnostics(df, "text", "id", "value", "problem").collect():
        assert (row.value, row.problem) == reference_parse_id(row.text), row.text
        assert row.quickly == row.value, row.text
