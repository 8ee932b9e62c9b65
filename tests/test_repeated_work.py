"""Test that expensive results are computed once and are not scanned unnecessarily."""

import random
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators import sequences
from tallyhouse.plans import producer
from tallyhouse.sources.keyed import ParquetTable
from tallyhouse.sources.tables import MESSAGES, TableSpec
from tallyhouse.sources.topics import FolderTopic
from tests.support import (
    make_dataframe,
    message,
    order,
    payment,
    to_records,
    to_sorted_rows,
    write_tables,
)


def test_topic_append_evaluates_each_payload_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def encode(offset):
        call_count.add(1)
        return str(offset).encode()

    messages_df = make_dataframe(
        spark, MESSAGES, [message(None, log_offset=n) for n in range(50)]
    )
    topic = FolderTopic("t", str(tmp_path / "t"))
    assert topic.append(messages_df.withColumn("msg_value", encode("log_offset"))) == 50
    assert call_count.value == 50
    stored_df = topic.read(spark)
    assert [
        int(row["msg_value"]) for row in to_records(stored_df.orderBy("appended_at"))
    ] == [*range(50)]
    assert len(stored_df.inputFiles()) == 1


@pytest.mark.parametrize("small_task", [1, 200, 10_000])
def test_row_numbers_are_correct_for_any_offsets_and_task_size(
    at_scale, monkeypatch, small_task
):
    monkeypatch.setattr(sequences, "_SMALL_TASK_ROWS", small_task)
    rng = random.Random(6)
    offsets = [
        None,
        -(2**63),
        2**63 - 1,
        *range(60),
        *[rng.getrandbits(62) for _ in range(60)],
    ]
    rows = [
        (partition, offset, rng.choice("aaaabc"))
        for partition in (None, 0, 7)
        for offset in offsets
    ]
    rows += [*rows[::3], (9, 0, "rare")]
    rng.shuffle(rows)
    df = make_dataframe(at_scale, "part bigint, offset bigint, name string", rows)

    group_counts, expected = Counter(), []
    for row_number, row in enumerate(to_sorted_rows(df)):
        expected.append((*row, row_number, group_counts[row[2]]))
        group_counts[row[2]] += 1
    assert (
        to_sorted_rows(sequences.add_row_numbers(df, ["part", "offset"], "name"))
        == expected
    )
    assert sequences.add_row_numbers(
        df.filter("part < 0"), ["part", "offset"], "name"
    ).isEmpty()


def test_row_numbering_fails_if_input_grows_after_counting(spark, tmp_path):
    marker_file = tmp_path / "grown"
    is_visible = F.udf(lambda row_id: row_id < 5 or marker_file.exists(), "boolean")
    df = spark.range(9).filter(is_visible("id")).withColumn("parity", F.col("id") % 2)
    numbered_df = sequences.add_row_numbers(df, ["id"], "parity")
    marker_file.touch()
    with pytest.raises(PySparkException, match="the rows changed"):
        numbered_df.collect()


def test_keyed_and_unkeyed_messages_are_read_in_one_scan_per_topic(
    spark, tmp_path, capsys
):
    keys = ["o1", None, "", "o1", None, ""]
    orders, payments = (
        [make_event(order_id=key) for key in keys] for make_event in (order, payment)
    )
    data_dir = write_tables(tmp_path, order_events=orders, payment_events=payments)
    messages_df = producer.publish_partitioned_topics(spark, data_dir)
    messages_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert to_sorted_rows(
        messages_df.select("record_id", "topic", "msg_key", "key_position")
    ) == [
        (event["record_id"], topic, event["order_id"], position)
        for topic, events in (
            ("market.orders.v1", orders),
            ("market.payments.v1", payments),
        )
        for event, position in zip(events, [1, None, 1, 2, None, 2])
    ]


def count_completed_tasks(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize(("bucketed_by", "lookups"), [("id", 0), (None, 1)])
def test_upsert_does_not_rescan_its_output(at_scale, tmp_path, bucketed_by, lookups):
    spec = TableSpec(
        "t", {"id": "bigint", "value": "bigint"}, key=("id",), bucketed_by=bucketed_by
    )
    table = ParquetTable(at_scale, str(tmp_path), spec)
    df = at_scale.range(400).selectExpr("id", "id AS value")
    table.upsert(df.filter("id < 0"))
    assert not list(tmp_path.glob("*/*"))

    upsert_task_count = count_completed_tasks(at_scale, lambda: table.upsert(df))
    assert to_sorted_rows(table.read()) == to_sorted_rows(df)
    assert (
        upsert_task_count
        == count_completed_tasks(at_scale, lambda: table.replace(df)) + lookups
    )
