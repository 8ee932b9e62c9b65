"""Fuzz-test validation against Python's JSON parser using randomly corrupted payloads.

All payloads here are synthetic.
"""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from tallyhouse.events import ORDER
from tallyhouse.operators.audits import profile_payloads
from tallyhouse.operators.parsing import union_event_kinds, validate_events
from tallyhouse.sources.tables import MESSAGES
from tests.support import (
    make_dataframe,
    message,
    order,
    make_payload,
    to_records,
    to_sorted_rows,
)

JSON_FRAGMENTS = [
    *"{}[],:\"\\'-+.0123456789eETZ \t\n\x00/*é",
    *["null", "true", "NaN", "Infinity", "INF", '""', '"x":', "\\u0041", "1e999", "﻿"],
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    0,
    -0.0,
    1,
    -1,
    2.5,
    10**30,
    1e-320,
    True,
    "1",
    [],
    {"a": [1]},
    math.nan,
]
ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d(:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?)?)?",
    re.ASCII,
)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(9)
    timestamps = [
        "2026-10-01T12:34:56.789+01:30",
        "2026-10-01 23:59:59-05",
        "2024-02-29T00:00:00Z",
    ]

    def make_fuzzed_payload():
        overrides = {
            "event_time": rng.choice(timestamps),
            "note": rng.choice(EDGE_CASE_VALUES),
        }
        if rng.random() < 0.3:
            overrides[rng.choice(["schema_version", *ORDER.fields])] = rng.choice(
                EDGE_CASE_VALUES
            )
        text = make_payload(order(), **overrides)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[pos + rng.randrange(2) :]
            )
        return text

    return [make_fuzzed_payload() for _ in range(60_000)]


def read_object(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def parse_timestamp(value):
    try:
        timestamp = datetime.fromisoformat(ISO_TIME.fullmatch(value)[0])
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def expected_validation_result(text):
    """Return the expected ``(error_reason, amount, event_time)`` for a payload."""
    fields = read_object(text) or {}
    version = fields.get("schema_version")
    amount = fields.get("amount")
    if type(amount) not in (int, float) or amount == 0:
        fields["amount"] = amount = None
    event_time = parse_timestamp(fields.get("event_time"))
    violations = {
        "unsupported schema version": type(version) is not int or version != 1,
        **{f"missing {name}": fields.get(name) in (None, "") for name in ORDER.fields},
        "amount must be positive": amount and amount < 0,
        "invalid event_time": event_time is None,
        "amount out of range": amount and not amount < 1e22,
    }
    reason = next(filter(violations.get, violations), None)
    return (reason, None, None) if reason else (None, float(amount), event_time)


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        MESSAGES,
        [message(text, log_offset=n) for n, text in enumerate(payloads)],
    )


def test_validation_results_match_reference_parser(spark, payloads):
    validated_df = validate_events(make_messages_df(spark, payloads), ORDER).verdicts
    actual = to_sorted_rows(
        validated_df.select("log_offset", "error_reason", "amount", "event_time")
    )
    pairs = zip(payloads, actual, strict=True)
    assert [
        (text, row[1:])
        for text, row in pairs
        if row[1:] != expected_validation_result(text)
    ] == []


def test_profile_field_counts_match_reference_parser(spark, payloads):
    expected = Counter()
    for fields in map(read_object, payloads):
        field_types = {
            key: JSON_TYPES.get(type(v), "number") for key, v in (fields or {}).items()
        }
        expected.update([("", "unreadable")] if fields is None else field_types.items())
    profile = to_records(
        profile_payloads(union_event_kinds({ORDER: make_messages_df(spark, payloads)}))
    )
    assert {
        (row["field_name"], row["json_type"]): row["messages"] for row in profile
    } == expected
