"""Tests for producer validation, serialization, topics and dead-letter redrive."""

import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.events import EVENT_KINDS, ORDER, PAYMENT
from tallyhouse.operators.dead_letters import REDRIVEN, redrive
from tallyhouse.operators.parsing import validate_events
from tallyhouse.plans import producer, producer_sql
from tallyhouse.plans.inputs import JOURNAL_TABLES
from tallyhouse.sources.keyed import ParquetTable
from tallyhouse.sources.tables import MESSAGES, ORDER_EVENTS, PAYMENT_EVENTS
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.support import (
    NOON,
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
    write_tables,
)


@pytest.fixture
def topics(tmp_path):
    return {
        k: FolderTopic(f"shop.{k.name}", str(tmp_path / k.name)) for k in EVENT_KINDS
    }


@pytest.mark.parametrize("job", [producer.check_outgoing, producer.publish_events])
def test_rejects_files_with_timezone_naive_timestamps(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, order_events=[order()])
    for file in Path(ORDER_EVENTS.path(data_dir)).iterdir():
        table = pq.read_table(file)
        naive_times = table["event_time"].cast(pa.timestamp("us"))
        pq.write_table(
            table.drop_columns("event_time").append_column("event_time", naive_times),
            file,
        )
    with pytest.raises(
        ValueError, match="order events: event_time must be timezone-aware"
    ):
        job(spark, data_dir)


@parametrize_jobs([producer.publish_events], "small", "awkward", "empty")
def test_every_valid_row_is_published_unchanged(data_dir, result):
    expected = Counter()
    for kind, spec in JOURNAL_TABLES.items():
        for row in read_rows(spec, data_dir):
            has_valid_amount = row["amount"] is not None and not row["amount"] <= 0
            has_valid_status = row.get("status", "failed") in ("succeeded", "failed")
            if (
                row["event_id"]
                and row["event_time"]
                and has_valid_amount
                and has_valid_status
            ):
                event_time = row["event_time"].replace(tzinfo=None).isoformat() + "Z"
                fields = {name: row[name] for name in kind.fields} | {
                    "event_time": event_time
                }
                payload = json.dumps(
                    {"event_type": kind.name, "schema_version": 1, **fields}
                )
                expected[
                    kind.topic, row["order_id"], row["event_id"], event_time, payload
                ] += 1
    published = Counter(
        (*row[:-1], json.dumps(json.loads(row[-1]))) for row in to_sorted_rows(result)
    )
    assert published == expected


@parametrize_jobs([producer.publish_partitioned_topics], "small", "awkward", "empty")
def test_key_partitioning_is_stable_and_offsets_are_contiguous_across_runs(
    tables, data_dir, result
):
    is_second_run = {
        (kind.topic, row["record_id"]): row["recorded_at"]
        >= producer.DEFAULT_SECOND_RUN
        for kind, spec in JOURNAL_TABLES.items()
        for row in read_rows(spec, data_dir)
    }
    in_journal_order = to_records(result.sort_by("record_id"))
    published = sorted(
        in_journal_order, key=lambda row: is_second_run[row["topic"], row["record_id"]]
    )
    next_offsets = Counter()
    key_counts = Counter()
    partitions_by_key = defaultdict(set)
    for topic, _, key, partition, offset, position in (
        row.values() for row in published
    ):
        assert offset == next_offsets[topic, partition]
        next_offsets[topic, partition] += 1
        key_counts[topic, key] += 1
        assert position == (None if key is None else key_counts[topic, key])
        partitions_by_key[key].add(partition)

    assert len(published) == sum(
        *to_sorted_rows(run_sql(producer_sql.PUBLISH_COUNTS, data_dir))
    )
    keys_per_partition = Counter(
        partition
        for key, (partition, *others) in partitions_by_key.items()
        if not others
    )
    assert keys_per_partition.total() >= len(partitions_by_key.keys() - {None})
    if tables == "small":
        assert (
            set(keys_per_partition) == {0, 1, 2}
            and min(keys_per_partition.values()) > keys_per_partition.total() / 4
        )


def test_redrive_resends_each_event_once_and_quarantines_unrecoverable_messages(
    spark, topics, tmp_path
):
    def make_dead_letter(payload, topic="shop.order"):
        return json.dumps(
            {"source_topic": topic, "raw_payload": payload, "error_reason": "version"}
        )

    order_json, duplicate_json = (
        make_payload(order(amount=amount), schema_version=2) for amount in (1.0, 2.0)
    )
    payment_json = make_payload(payment(), schema_version=2)
    # The malformed dead letters are synthetic test data.
    unrecoverable = [
        make_dead_letter(make_payload(order(), schema_version=3)),
        make_dead_letter(order_json, "elsewhere"),
        "{",
        None,
    ]
    dead_letters = [
        make_dead_letter(order_json),
        make_dead_letter(duplicate_json),
        make_dead_letter(payment_json, "shop.payment"),
        *unrecoverable,
    ]
    quarantine = FolderTopic("quarantine", str(tmp_path / "quarantine"))
    redriven_table = ParquetTable(spark, str(tmp_path / "sent"), REDRIVEN)
    dead_letters_df = make_dataframe(spark, MESSAGES, map(message, dead_letters))
    for _ in range(2):
        recovered_df = redrive(
            dead_letters_df, (1, 2), topics, quarantine, redriven_table
        )
    assert redrive(
        quarantine.read(spark), (1, 2), topics, quarantine, redriven_table
    ).isEmpty()

    def count_payloads(topic):
        payloads_df = topic.read(spark).selectExpr("string(msg_value)")
        return Counter(payload for (payload,) in to_sorted_rows(payloads_df))

    assert to_sorted_rows(recovered_df.select("source_topic", "amount", "letters")) == [
        ("shop.order", 1.0, 2),
        ("shop.payment", 10.0, 1),
    ]
    assert (count_payloads(topics[ORDER]), count_payloads(topics[PAYMENT])) == (
        {order_json: 1},
        {payment_json: 1},
    )
    assert count_payloads(quarantine) == Counter(unrecoverable)


def test_kafka_starting_offsets_default_to_earliest():
    topic = KafkaTopic("orders", "broker:9092", {"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "5",
    }
    consumer_defaults = {"subscribe": "orders", "startingOffsets": "earliest"}
    assert topic.consumer_options == {**common_options, **consumer_defaults}
    assert topic.producer_options == {**common_options, "topic": "orders"}


def test_kafka_records_map_to_messages_and_back(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = make_dataframe(
        spark, f"{columns}, timestamp timestamp", [(b"k", b"v", "t", 2, 2**33, NOON)]
    )
    messages_df = from_kafka(kafka_df)
    assert messages_df.dtypes == list(MESSAGES.columns.items())
    assert to_sorted_rows(messages_df) == [(2, 2**33, "t", NOON, b"k", b"v")]
    assert to_records(to_kafka(messages_df)) == [{"key": b"k", "value": b"v"}]
