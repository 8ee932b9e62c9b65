"""Generate small, schema-valid tables full of edge cases.

All data, including the corrupted payloads, is synthetic. Each key is skewed, with one hot value in
a third of the rows. Timestamps tie, fall on window boundaries and precede the epoch; duplicates
conflict; rows are shuffled. The data also spans a DST transition in the test session's time zone.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import accumulate, product

from tallyhouse.events import DEAD_LETTER_TOPIC, ORDER, PAYMENT
from tests.support import ABSENT, make_payload

START = datetime(2025, 3, 5, 17, tzinfo=UTC)
CLOCK_CHANGE = datetime(2025, 3, 9, 4, 30, tzinfo=UTC)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, tzinfo=UTC)


class EdgeCaseRandom(random.Random):
    def mostly(self, default, *edge_cases, chance=0.05):
        return self.choice(edge_cases) if self.random() < chance else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        default = self.mostly(
            f"{prefix}{self.randrange(cardinality)}", f"{prefix}hot", chance=1 / 3
        )
        return self.mostly(
            default, None, "", " ", f"{prefix.upper()}1", "é", "é", "\U0001f600"
        )

    def amount(self) -> float | None:
        default = self.choice([0.1, 0.2, 0.3, 5.0, 5.004, 19.99, 1000.0])
        return self.mostly(
            default, None, 0.0, -1.0, 1e-9, 1e22, math.nan, math.inf, -math.inf
        )

    def time(self) -> datetime:
        base = self.mostly(START, CLOCK_CHANGE, CLOCK_CHANGE, BEFORE_EPOCH, chance=0.3)
        micros = self.mostly(0, -1, 1, 999, 500_000, chance=0.3)
        return base + timedelta(minutes=5 * self.randrange(24), microseconds=micros)


def _make_journal(rng: EdgeCaseRandom, event_type, num_rows: int) -> list[dict]:
    generators = {
        "event_id": lambda: rng.key("e", num_rows),
        "order_id": lambda: rng.key("o", num_rows // 5),
        "payment_id": lambda: rng.mostly(
            f"m{rng.randrange(num_rows * 2)}", None, "", "o1"
        ),
        "user_id": lambda: rng.key("u", 40),
        "product_id": lambda: rng.key("p", 300),
        "region": lambda: rng.key("r", 3),
        "status": lambda: rng.mostly(
            rng.choice(["succeeded", "failed"]), None, "Failed", ""
        ),
        "amount": rng.amount,
        "event_time": lambda: rng.mostly(rng.time(), None, chance=0.02),
    }
    arrival_times = sorted(
        rng.mostly(rng.time(), START, chance=1 / 3) for _ in range(num_rows)
    )
    return [
        {
            "record_id": n,
            "recorded_at": arrived_at,
            **{name: generators[name]() for name in event_type.fields},
        }
        for n, arrived_at in enumerate(arrival_times)
    ]


def _make_payload(rng: EdgeCaseRandom, event: dict) -> bytes | None:
    event_time = event["event_time"]
    if event_time:
        local_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        event_time = rng.mostly(
            event_time,
            local_time,
            event_time.replace(tzinfo=None),
            "soon",
            7,
            chance=0.2,
        )
    text = make_payload(
        event,
        event_time=event_time,
        schema_version=rng.mostly(1, 2, 2, 2, "1", 1.0, ABSENT, chance=0.1),
        amount=rng.mostly(event["amount"], "12.5", "NaN", True, 7, ABSENT),
        order_id=rng.mostly(event["order_id"], 7, False, [1, 2]),
        currency=rng.mostly(ABSENT, "EUR", "true", {"code": 978}, None, chance=0.2),
    )
    malformed = (
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        "",
        "null",
        text.replace('"', "'"),
    )
    return rng.mostly(
        rng.mostly(text, *malformed).encode(), None, b"\xff\xfe", chance=0.02
    )


def _make_topic(
    rng: EdgeCaseRandom, topic: str, records: list[tuple[datetime, bytes | None]]
) -> list[dict]:
    offsets = {0: 0, 1: 60, 2: 2**22 - 300, 2**40: 2**33}
    messages = []
    for appended_at, value in records:
        partition = rng.choice([*offsets, 2])
        offsets[partition] += rng.mostly(1, 2, 9, 40 * partition % 200 + 1)
        position = {
            "partition_id": partition,
            "log_offset": offsets[partition],
            "topic": topic,
        }
        key = rng.mostly(b"k", None, b"")
        messages.append(
            position | {"appended_at": appended_at, "msg_key": key, "msg_value": value}
        )
    return messages


def _make_event_topic(rng: EdgeCaseRandom, event_type) -> list[dict]:
    records = []
    for event in _make_journal(rng, event_type, 700):
        sent_at = max(START, event["event_time"] or START)
        delay = timedelta(minutes=rng.mostly(0, 10, 60, 420, 800, chance=0.3))
        records.append(
            (
                sent_at + delay if sent_at < CLOCK_CHANGE else sent_at,
                _make_payload(rng, event),
            )
        )
    return _make_topic(rng, event_type.topic, records)


def _make_dead_letters(rng: EdgeCaseRandom) -> list[dict]:
    records = []
    for event_type in (ORDER, PAYMENT):
        for event in _make_journal(rng, event_type, 100):
            payload = _make_payload(rng, event)
            dead_letter = {
                "source_topic": rng.mostly(event_type.topic, None, "elsewhere"),
                "error_reason": rng.mostly("some reason", None, ""),
                **(
                    {}
                    if payload is None
                    else {"raw_payload": payload.decode(errors="replace")}
                ),
            }
            encoded = json.dumps(dead_letter).encode()
            records.append(
                (rng.time(), rng.mostly(encoded, None, encoded[:-1], encoded + b"x"))
            )
    return _make_topic(rng, DEAD_LETTER_TOPIC, records)


def _make_minute_metrics(rng: EdgeCaseRandom) -> list[tuple]:
    rows = {}
    metrics = ("orders", "revenue", "payments", "payment_success_rate", "Orders")
    for minute, metric in product(range(300), metrics):
        start = START + timedelta(
            minutes=minute, seconds=rng.mostly(0, 30, -90, chance=0.02)
        )
        base_value = rng.uniform(0, 9) if minute % 100 < 75 else 80.0
        rows[start, metric] = rng.mostly(
            base_value, 0.0, 10.0, math.nan, math.inf, chance=0.03
        )
    return [(*key, value) for key, value in rows.items()]


def _make_product_window(rng: EdgeCaseRandom) -> tuple:
    start = rng.choice([START, START + timedelta(hours=6), BEFORE_EPOCH])
    start += timedelta(minutes=5 * rng.randrange(24))
    end = start + timedelta(minutes=rng.mostly(5, 10))
    revenue = rng.amount()
    return (
        start,
        end,
        rng.key("p", 20) or "",
        rng.mostly(1, 5, 9, chance=0.3),
        revenue or 5.0,
    )


def _make_scrape_times(rng: EdgeCaseRandom, num_samples: int) -> list[datetime]:
    start = CLOCK_CHANGE + timedelta(minutes=20, seconds=rng.choice([0, 7.5]))
    times = [
        start + timedelta(seconds=15 * n)
        for n in range(num_samples)
        if rng.random() > 0.01
    ]
    times += [time + timedelta(seconds=1) for time in rng.sample(times, 10)]
    return sorted(times) + [
        start + timedelta(hours=7),
        start + timedelta(hours=7, seconds=15),
    ]


def _make_scrapes(rng: EdgeCaseRandom) -> tuple[list[tuple], list[tuple]]:
    counters, histograms = [], []
    for series in product(["a", "A"], ["/", ""]):
        counts = [0] * 15
        for n, time in enumerate(_make_scrape_times(rng, 480)):
            counts = rng.mostly(list(counts), [0] * 15, chance=0.02)
            if not 400 < n < 440:
                counts[rng.randrange(15 if n % 200 > 100 else 7)] += 1
            buckets = list(accumulate(counts))
            invalid_buckets = (
                None,
                buckets[1:],
                [None, *buckets[1:]],
                [-1, *buckets[1:]],
            )
            num_copies = rng.mostly(1, 2, 30)
            histograms += [
                (time, *series, rng.mostly(buckets, *invalid_buckets), 1.0)
            ] * num_copies
            counters += [
                (time, *series, 200, rng.mostly(buckets[-1], None))
            ] * num_copies
    return counters, histograms


def _make_offsets(rng: EdgeCaseRandom) -> list[tuple]:
    rows = []
    for series in product(["g", "G"], ["t"], [0, 1, 2]):
        end = committed = rng.choice([0, 2**33])
        is_stalled = False
        for time in _make_scrape_times(rng, 480):
            end = rng.mostly(end + rng.choice([0, 3, 700]), 5, chance=0.005)
            is_stalled = rng.mostly(is_stalled, not is_stalled, chance=0.02)
            if not is_stalled or committed > end:
                committed = min(
                    end + rng.mostly(0, 2), committed + rng.choice([1, 20, 4000])
                )
            offsets = (
                rng.mostly(offset, None, chance=0.005) for offset in (end, committed)
            )
            rows += [(time, *series, *offsets)] * rng.mostly(1, 2)
    return rows


def _make_request(rng: EdgeCaseRandom) -> tuple:
    finished_at = CLOCK_CHANGE + timedelta(
        hours=rng.choice([0, 1, 4]), seconds=rng.randrange(99)
    )
    status = rng.mostly(200, None, 404, 500, chance=0.1)
    valid_duration = rng.mostly(rng.expovariate(3), 0.5, 0.005, 10.0, 30.0, chance=0.4)
    duration = rng.mostly(valid_duration, None, math.nan, math.inf, -0.2, 0.0)
    return finished_at, rng.choice("ab"), rng.key("/", 2) or "", status, duration


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = EdgeCaseRandom(seed)
    counters, histograms = _make_scrapes(rng)
    windows_by_key = {
        row[:3]: row for row in (_make_product_window(rng) for _ in range(700))
    }
    staged_rows = [
        (
            rng.randrange(4),
            *(rng.mostly(v, None, chance=0.01) for v in _make_product_window(rng)),
        )
        for _ in range(500)
    ]
    tables = {
        "order_messages": _make_event_topic(rng, ORDER),
        "payment_messages": _make_event_topic(rng, PAYMENT),
        "dead_letter_messages": _make_dead_letters(rng),
        "order_events": _make_journal(rng, ORDER, 1200),
        "payment_events": _make_journal(rng, PAYMENT, 900),
        "minute_metrics": _make_minute_metrics(rng),
        "product_window_metrics": list(windows_by_key.values()),
        "product_metric_batches": [
            *staged_rows,
            *staged_rows[:50],
            (9, *_make_product_window(rng)),
        ],
        "api_requests": [_make_request(rng) for _ in range(900)],
        "counter_scrapes": counters,
        "latency_scrapes": histograms,
        "offset_snapshots": _make_offsets(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["paired_minute_metrics"] = tables["minute_metrics"]
    tables["paired_product_metrics"] = tables["product_window_metrics"]
    return tables
