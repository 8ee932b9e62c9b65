"""Tests for message validation and rejection reasons. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.events import ORDER, PAYMENT
from tallyhouse.operators.parsing import validate_events, validate_messages
from tallyhouse.operators.rules import Contract, Rule
from tallyhouse.plans import ingest, ingest_sql
from tallyhouse.sources.tables import MESSAGES, ORDER_MESSAGES, PAYMENT_MESSAGES
from tallyhouse.streaming.flows import Flow, StreamSettings, append_writer, run_flows
from tests.support import (
    ABSENT,
    NOON,
    assert_same_rows,
    time_at,
    make_dataframe,
    message,
    order,
    make_payload,
    payment,
    read_rows,
    to_records,
    to_sorted_rows,
    run_sql,
    parametrize_jobs,
)

UNSUPPORTED_VERSION_REASON = "unsupported schema version"
VALID_ORDER_PAYLOAD = make_payload(order())


def make_order_payload(**overrides):
    return make_payload(order(), **overrides)


def make_payment_payload(**overrides):
    return make_payload(payment(), **overrides)


ORDER_VALIDATION_CASES = {
    "sound": (VALID_ORDER_PAYLOAD, None),
    "surrounded by white space": (f" \n{VALID_ORDER_PAYLOAD}\r\n", None),
    "unknown and nested keys": (
        make_order_payload(event_type="payment", note={"a": [1]}),
        None,
    ),
    "blank id": (make_order_payload(event_id=" "), None),
    "numeric id": (make_order_payload(event_id=7), None),
    "integer amount": (make_order_payload(amount=7), None),
    "null": (None, UNSUPPORTED_VERSION_REASON),
    "empty": ("", UNSUPPORTED_VERSION_REASON),
    "not JSON": ("{bad", UNSUPPORTED_VERSION_REASON),
    "not UTF-8": (b"\xff\xfe", UNSUPPORTED_VERSION_REASON),
    "cut off": (VALID_ORDER_PAYLOAD[:-1], UNSUPPORTED_VERSION_REASON),
    "followed by text": (VALID_ORDER_PAYLOAD + "x", UNSUPPORTED_VERSION_REASON),
    "two objects": (
        f"{VALID_ORDER_PAYLOAD},{VALID_ORDER_PAYLOAD}",
        UNSUPPORTED_VERSION_REASON,
    ),
    "in a list": (f"[{VALID_ORDER_PAYLOAD}]", UNSUPPORTED_VERSION_REASON),
    "followed by closing brackets": (
        VALID_ORDER_PAYLOAD + ",null]}",
        UNSUPPORTED_VERSION_REASON,
    ),
    "followed by an object and closing brackets": (
        VALID_ORDER_PAYLOAD + ",{}]}",
        UNSUPPORTED_VERSION_REASON,
    ),
    "followed by the start of a list": (
        VALID_ORDER_PAYLOAD + ',null],"more":[0',
        UNSUPPORTED_VERSION_REASON,
    ),
    "single quotes": (
        VALID_ORDER_PAYLOAD.replace('"', "'"),
        UNSUPPORTED_VERSION_REASON,
    ),
    "no version": (
        make_order_payload(schema_version=ABSENT),
        UNSUPPORTED_VERSION_REASON,
    ),
    "version 2 without an id": (
        make_order_payload(schema_version=2, event_id=ABSENT),
        UNSUPPORTED_VERSION_REASON,
    ),
    "quoted version": (
        make_order_payload(schema_version="1"),
        UNSUPPORTED_VERSION_REASON,
    ),
    "fractional version": (
        make_order_payload(schema_version=1.0),
        UNSUPPORTED_VERSION_REASON,
    ),
    "version beyond 32 bits": (
        make_order_payload(schema_version=2**32 + 1),
        UNSUPPORTED_VERSION_REASON,
    ),
    "no id": (make_order_payload(event_id=ABSENT), "missing event_id"),
    "empty id": (make_order_payload(event_id=""), "missing event_id"),
    "key in another case": (
        VALID_ORDER_PAYLOAD.replace("user_id", "User_id"),
        "missing user_id",
    ),
    "zero amount": (make_order_payload(amount=0), "missing amount"),
    "quoted amount": (make_order_payload(amount="12.5"), "missing amount"),
    "quoted NaN": (make_order_payload(amount="NaN"), "missing amount"),
    "zero amount and no region": (
        make_order_payload(amount=0, region=None),
        "missing amount",
    ),
    "negative amount and no region": (
        make_order_payload(amount=-1, region=None),
        "missing region",
    ),
    "negative amount": (make_order_payload(amount=-1), "amount must be positive"),
    "negative infinity": (
        make_order_payload(amount=-math.inf),
        "amount must be positive",
    ),
    "NaN": (make_order_payload(amount=math.nan), "amount out of range"),
    "infinity": (make_order_payload(amount=math.inf), "amount out of range"),
    "at the limit": (make_order_payload(amount=10**22), "amount out of range"),
    "huge amount at a bad time": (
        make_order_payload(amount=1e30, event_time="soon"),
        "invalid event_time",
    ),
    "empty time": (make_order_payload(event_time=""), "missing event_time"),
}
PAYMENT_VALIDATION_CASES = {
    "sound": (make_payment_payload(), None),
    "failed": (make_payment_payload(status="failed"), None),
    "an order": (VALID_ORDER_PAYLOAD, "missing payment_id"),
    "empty status": (make_payment_payload(status=""), "missing status"),
    "pending": (make_payment_payload(status="pending"), "invalid payment status"),
    "upper case": (make_payment_payload(status="SUCCEEDED"), "invalid payment status"),
    "pending and negative": (
        make_payment_payload(status="pending", amount=-1),
        "amount must be positive",
    ),
    "pending and NaN": (
        make_payment_payload(status="pending", amount=math.nan),
        "invalid payment status",
    ),
}
TIMESTAMP_CASES = {
    "2026-10-01": time_at(-720),
    "2026-10-01T12": NOON,
    "2026-10-01 12:00": NOON,
    "2026-10-01 12:00:00": NOON,
    "2026-10-01T12:00:00.5": time_at(micros=500_000),
    "2026-10-01T12:00:00.123456789Z": time_at(micros=123_456),
    "2026-10-01T14:00:00+02": NOON,
    "2026-10-01T17:30:00+0530": NOON,
    "2026-10-01T08:30:00.000-03:30": NOON,
    "1970-01-01T00:00:00Z": datetime(1970, 1, 1, tzinfo=UTC),
    "2026-10-02T07:00:00+19:00": NOON,
    "2026-09-30T12:01:00.0-2359": NOON,
    "2026-09-30T16:00:00-20": NOON,
    "2026-10-01T12:00:00+24:00": None,
    "2026-10-01T12:00:00+19:60": None,
    "2026": None,
    "2026-1-1": None,
    "12:00:00": None,
    "20261001": None,
    "2026-W40-4": None,
    "2026-02-30T00:00:00Z": None,
    "2026-10-01T24:00:00Z": None,
    "2026-10-01T12:00Z": None,
    " 2026-10-01": None,
    "2026-10-01\n": None,
}


def verdicts(spark, event_type, payloads: dict) -> dict:
    messages = [message(payload, topic=label) for label, payload in payloads.items()]
    validated = validate_events(make_dataframe(spark, MESSAGES, messages), event_type)
    return {row["source_topic"]: row for row in to_records(validated.verdicts)}


@pytest.mark.parametrize(
    ("kind", "cases"),
    [(ORDER, ORDER_VALIDATION_CASES), (PAYMENT, PAYMENT_VALIDATION_CASES)],
)
def test_error_reason_is_first_failed_rule(spark, kind, cases):
    results = verdicts(
        spark, kind, {label: payload for label, (payload, _) in cases.items()}
    )
    reasons = {label: row["error_reason"] for label, row in results.items()}
    assert reasons == {label: reason for label, (_, reason) in cases.items()}


def test_timestamps_parse_as_iso_and_default_to_utc(spark):
    results = verdicts(
        spark,
        ORDER,
        {text: make_order_payload(event_time=text) for text in TIMESTAMP_CASES},
    )
    assert {text: row["event_time"] for text, row in results.items()} == TIMESTAMP_CASES
    assert {row["error_reason"] for row in results.values()} == {
        None,
        "invalid event_time",
    }


def test_field_values_are_preserved(spark):
    long_id = "p" * 70_000
    payload = make_order_payload(
        event_id=7, order_id=True, user_id=" Zoë\n", product_id=long_id
    )
    row = verdicts(spark, ORDER, {"t": payload.encode().replace(b"west", b"w\xe9st")})[
        "t"
    ]
    field_names = ("event_id", "order_id", "user_id", "product_id", "region")
    assert [row[name] for name in field_names] == [
        "7",
        "true",
        " Zoë\n",
        long_id,
        "w�st",
    ]


def test_rejected_messages_retain_raw_payload(spark):
    messages_df = make_dataframe(
        spark, MESSAGES, map(message, [None, "", b" {\xff ", VALID_ORDER_PAYLOAD])
    )
    rejected_df = validate_events(messages_df, ORDER).rejects
    assert to_sorted_rows(rejected_df.select("raw_payload")) == [
        (None,),
        ("",),
        (" {� ",),
    ]


def test_contract_supports_custom_fields_and_rules(spark):
    contract = Contract(
        {"gift.wrap": "boolean", "items": "bigint", "ship_by": "timestamp"},
        [
            Rule("not wrapped", F.col("`gift.wrap`")),
            Rule("too many items", F.col("items") < 2**40),
        ],
    )
    payloads = [
        {"gift.wrap": True, "items": 2**35, "ship_by": "2026-10-01T12:00:00Z"},
        {"gift.wrap": "true", "items": 1},
        {"gift.wrap": True, "items": 1.5},
    ]
    messages_df = make_dataframe(
        spark, MESSAGES, [message(json.dumps(fields)) for fields in payloads]
    )
    validated = validate_messages(messages_df, contract)
    accepted_df = validated.accepted.select("`gift.wrap`", "items", "ship_by")
    assert to_sorted_rows(accepted_df) == [(True, 2**35, NOON)]
    assert to_sorted_rows(validated.rejects.select("error_reason", "raw_payload")) == [
        ("not wrapped", json.dumps(payloads[1])),
        ("too many items", json.dumps(payloads[2])),
    ]


def test_rule_supports_pandas_udf(spark):
    @F.pandas_udf("boolean")
    def is_palindrome(codes: pd.Series) -> pd.Series:
        return codes == codes.str[::-1]

    contract = Contract({"code": "string"}, [Rule("bad code", is_palindrome("code"))])
    messages = [message(json.dumps({"code": code})) for code in ("abba", "abc", None)]
    actual_df = validate_messages(
        make_dataframe(spark, MESSAGES, messages), contract
    ).verdicts
    assert to_sorted_rows(actual_df.select("error_reason", "code")) == [
        (None, "abba"),
        *[("bad code", None)] * 2,
    ]


def test_invalid_contracts_raise_value_error(spark):
    with pytest.raises(ValueError, match="has type date"):
        Contract({"day": "date"}, [])
    with pytest.raises(ValueError, match="clash"):
        validate_messages(
            make_dataframe(spark, MESSAGES, []), Contract({"log_offset": "bigint"}, [])
        )


def test_streaming_validation_matches_batch(spark, data_dirs, tmp_path):
    messages_df = ORDER_MESSAGES.stream(spark, data_dirs["awkward"])
    writer = append_writer(
        validate_events(messages_df, ORDER).accepted, str(tmp_path / "events")
    )
    run_flows(
        spark, [Flow("parse", writer)], StreamSettings(str(tmp_path / "progress"))
    )
    expected = run_sql(ingest_sql.VALID_ORDERS, data_dirs["awkward"])
    actual_df = spark.read.parquet(str(tmp_path / "events"))
    assert_same_rows(actual_df.select(expected.column_names), expected)


def read_decoded_messages(data_dir: str) -> dict[tuple, tuple]:
    return {
        (event_type, row["partition_id"], row["log_offset"]): (
            row["topic"],
            (
                None
                if row["msg_value"] is None
                else row["msg_value"].decode(errors="replace")
            ),
        )
        for event_type, spec in (
            ("order", ORDER_MESSAGES),
            ("payment", PAYMENT_MESSAGES),
        )
        for row in read_rows(spec, data_dir)
    }


@parametrize_jobs([ingest.decode_envelope], "small", "awkward", "empty")
def test_every_message_is_fully_decoded(data_dir, result):
    assert_same_rows(
        result,
        [(*key, *values) for key, values in read_decoded_messages(data_dir).items()],
    )


def test_numbers_in_string_fields_preserve_original_format(spark):
    literals = [
        "1.10",
        "1e3",
        "-0",
        "NaN",
        "7",
        "true",
        '[1.50,{"a":"2.50 \\"x"}]',
        '"1.10"',
    ]
    literals += ["12345678901234567890.1", "12345678901234567890.2"]
    payloads = [
        make_order_payload(note='"event_id":3.0').replace('"e1"', literal)
        for literal in literals
    ]
    accepted_df = validate_events(
        make_dataframe(spark, MESSAGES, map(message, payloads)), ORDER
    ).accepted
    event_ids = [
        row["event_id"] for row in to_records(accepted_df.orderBy("log_offset"))
    ]
    assert event_ids == [literal.strip('"') for literal in literals]
