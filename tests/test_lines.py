"""Tests for parsing and encoding CSV lines. The malformed lines are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlens.functions.fields import parse_field, strip_whitespace
from faultlens.operators.lines import (
    encode_line,
    is_encodable,
    parse_lines,
    parse_messages,
    parse_trace_lines,
)
from faultlens.schemas import TRACE_LAYOUTS, WIRE_LAYOUT, names
from tests.rows import frame, values

FIELDS = {
    "bigint": {
        **{
            "7": 7,
            "7.0": 7,
            "7.9": 7,
            "7.": 7,
            "-7.9": -7,
            "+007": 7,
            " 7\t": 7,
            "9007199254740993.0": 2**53 + 1,
        },
        **{"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(
            [
                "",
                ".5",
                "1e3",
                "7 7",
                "7.x",
                "\xa07",
                "\u0667",
                "7L",
                "9223372036854775808",
            ]
        ),
    },
    "float": {
        **{
            "0.5": 0.5,
            ".5": 0.5,
            "5.": 5.0,
            "-25E-2": -0.25,
            " 1 ": 1.0,
            "-Infinity": -math.inf,
        },
        **dict.fromkeys(["", ".", "1f", "1d", "0x1p3", "inf", "1e"]),
    },
    "boolean": {
        **dict.fromkeys(["1", "t", "TRUE", "y", " Yes "], True),
        **dict.fromkeys(["0", "F", "false", "n", "no\t"], False),
        **dict.fromkeys(["", "1.0", "2", "on"]),
    },
}
STRATEGIES_BY_TYPE = {
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False),
    "boolean": st.booleans(),
    "string": st.text(
        st.characters(codec="utf-8", exclude_characters=",\n\r"), min_size=1
    ),
}


def texts(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def messages(spark, *payloads):
    return frame(
        spark,
        "topic_messages",
        ({"msg_offset": n, "payload": data} for n, data in enumerate(payloads)),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", FIELDS)
def test_field_parsing_is_lenient_and_never_raises(spark, data_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed = texts(session, *FIELDS[data_type]).select(
        "value", parse_field(F.col("value"), data_type)
    )
    assert dict(parsed.collect()) == FIELDS[data_type]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    lines = texts(spark, "\t\xa0 a b\u3000\r", "\u200ba\x1f", "  ")
    assert values(lines, strip_whitespace("value")) == [
        ("",),
        ("a b",),
        ("\u200ba\x1f",),
    ]


def test_malformed_messages_are_not_dropped(spark):
    payloads = [
        b"5,,100,3,7.0,5",
        b'5,,1,2,3,4,"a,b",9',
        b"5,,1,2,3,x,,0,0,0,0,0,1,extra",
        b"garbage",
        b"",
        None,
    ]
    parsed = parse_messages(messages(spark, *payloads))
    assert values(
        parsed,
        "msg_offset",
        "time_ms",
        "machine_id",
        "event_type",
        "user_hash",
        "priority",
    ) == [
        (0, 5, 7, 5, None, None),
        (1, 5, 3, 4, '"a', 9),
        (2, 5, 3, None, "", 0),
        *((offset, None, None, None, None, None) for offset in (3, 4, 5)),
    ]


def test_invalid_utf8_nulls_only_the_affected_field(spark):
    parsed = parse_messages(messages(spark, b"5,,100,\xff\xfe,7,3"))
    assert values(parsed, "job_id", "task_index", "machine_id", "event_type") == [
        (100, None, 7, 3)
    ]


def test_event_time_is_null_outside_1970_to_9999(spark):
    parsed = parse_messages(
        messages(spark, b"-1", b"0", b"253402300799999", b"253402300800000", b"9" * 18)
    )
    min_ts = datetime(1970, 1, 1, tzinfo=UTC)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC)
    assert [ts for _, ts in values(parsed, "msg_offset", "event_ts")] == [
        None,
        min_ts,
        max_ts,
        None,
        None,
    ]


def test_trace_parsing_skips_blank_lines_and_reads_empty_strings_as_null(spark):
    parsed = parse_trace_lines(
        texts(spark, "", "   ", "\t", "1,2,name,,0"), "machine_attributes"
    )
    assert values(parsed) == [(None,) * 5, (1, 2, "name", None, False)]


def test_rejects_unknown_field(spark):
    with pytest.raises(ValueError, match="machine"):
        parse_lines(texts(spark, ""), F.col("value"), WIRE_LAYOUT, ["machine"])


def test_encodes_nulls_as_empty_fields_and_booleans_as_digits(spark):
    events = frame(
        spark, "task_events", [{"job_id": 3, "different_machines_restriction": True}]
    )
    assert values(events, encode_line(TRACE_LAYOUTS["task_events"])) == [
        (",,3,,,,,,,,,,1",)
    ]


def test_strings_with_delimiters_are_not_encodable(spark):
    events = frame(
        spark,
        "task_events",
        ({"user_hash": user} for user in ("a,b", "a\n", "a\rb", '"a"', None)),
    )
    assert values(events.filter(is_encodable()), "user_hash") == [(None,), ('"a"',)]


@pytest.mark.parametrize("table", TRACE_LAYOUTS)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_encode_parse_round_trip(spark, table, data):
    layout = TRACE_LAYOUTS[table]
    row_strategy = st.fixed_dictionaries(
        {field.name: STRATEGIES_BY_TYPE[field.type] | st.none() for field in layout}
    )
    df = frame(
        spark, table, data.draw(st.lists(row_strategy, min_size=12, max_size=12))
    ).select(*names(layout))
    assert values(
        parse_trace_lines(df.select(encode_line(layout).alias("value")), table)
    ) == values(df)
