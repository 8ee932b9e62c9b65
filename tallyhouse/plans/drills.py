"""Restart, crash, late-data and load drills that run the production flows on recorded traffic."""

import logging
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.events import ORDER, PAYMENT, EventKind
from tallyhouse.functions.times import HOUR, SECOND, floor_time
from tallyhouse.operators.audits import find_late_events
from tallyhouse.operators.parsing import union_event_kinds, validate_events
from tallyhouse.plans.inputs import (
    TOPIC_TABLES,
    get_recorded_topic,
    read_validated_stream,
)
from tallyhouse.plans.outputs import JobOutputs
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import (
    MINUTE_METRICS,
    ORDER_MESSAGES,
    PRODUCT_WINDOW_METRICS,
)
from tallyhouse.streaming import marketplace
from tallyhouse.streaming.flows import FlowFailedError, run_flows
from tallyhouse.streaming.progress import FLOW_PROGRESS, ProgressLog
from tallyhouse.streaming.replay import Replay, run_replays

# Default cutoff at which the restart drill stops its flows.
DEFAULT_STOP = datetime(2025, 3, 5, 18, 7, 30, tzinfo=UTC)

_log = logging.getLogger(__name__)


def _create_replay(
    spark: SparkSession,
    data_dir: str,
    kind: EventKind,
    delivery: Column,
    outputs: JobOutputs,
) -> Replay:
    messages = get_recorded_topic(spark, data_dir, kind).read(spark)
    return Replay(messages, delivery, kind.topic, outputs.folder)


def _stream_valid_events(
    spark: SparkSession, replay: Replay, kind: EventKind
) -> DataFrame:
    return validate_events(replay.topic.stream(spark), kind).accepted


def _arrival_bucket(interval: timedelta) -> Column:
    return F.unix_seconds(floor_time("appended_at", interval))


class _CrashAfterWrite:
    """Table wrapper that injects a failure into its flow after a batch is written."""

    def __init__(self, table: KeyedTable) -> None:
        self.has_crashed = False
        self._table = table

    def upsert(self, rows: DataFrame) -> None:
        self._table.upsert(rows)
        self.has_crashed = True
        raise RuntimeError(
            "drill: deliberate crash before the batch is recorded as done"
        )


def stream_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_STOP
) -> DataFrame:
    """Stop the minute flows at ``cutoff``, deliver the rest, and resume from their checkpoints."""
    outputs = JobOutputs(spark, data_dir, "resume")
    table = outputs.keyed_table(MINUTE_METRICS)
    after_cutoff = F.col("appended_at") >= F.lit(cutoff)
    orders, payments = (
        _create_replay(spark, data_dir, k, after_cutoff, outputs)
        for k in (ORDER, PAYMENT)
    )
    # The no-data micro-batch at the end of the first run makes its watermark take effect.
    settings = replace(outputs.settings(*TOPIC_TABLES.values()), idle_batches=True)
    policy = outputs.policy()
    flows = [
        marketplace.order_minute_flow(
            _stream_valid_events(spark, orders, ORDER), table, policy
        ),
        marketplace.payment_minute_flow(
            _stream_valid_events(spark, payments, PAYMENT), table, policy
        ),
    ]
    for delivery in (0, 1):
        orders.deliver(delivery)
        payments.deliver(delivery)
        run_flows(spark, flows, settings)
    return table.read()


def stream_replay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the product flow after a write, restart it, then replay it without its checkpoint."""
    outputs = JobOutputs(spark, data_dir, "crash")
    table = outputs.keyed_table(PRODUCT_WINDOW_METRICS)
    orders = read_validated_stream(spark, data_dir, ORDER).accepted
    policy = outputs.policy()

    def run_product_flow(sink: KeyedTable, run_outputs: JobOutputs) -> None:
        run_outputs.drain(
            [marketplace.product_window_flow(orders, sink, policy)], ORDER_MESSAGES
        )

    failing_sink = _CrashAfterWrite(table)
    try:
        run_product_flow(failing_sink, outputs)
    except FlowFailedError:
        if not failing_sink.has_crashed:
            raise
    run_product_flow(table, outputs)
    run_product_flow(table, JobOutputs(spark, data_dir, "lost-progress"))
    return table.read()


def stream_late_data(
    spark: SparkSession, data_dir: str, delivery: timedelta = 6 * HOUR
) -> DataFrame:
    """Replay orders one batch at a time, so late orders update their window or are dropped."""
    outputs = JobOutputs(spark, data_dir, "late-data")
    table = outputs.keyed_table(MINUTE_METRICS)
    orders = _create_replay(spark, data_dir, ORDER, _arrival_bucket(delivery), outputs)
    policy = outputs.policy()
    flow = marketplace.order_minute_flow(
        _stream_valid_events(spark, orders, ORDER), table, policy
    )
    run_replays(spark, [orders], [flow], outputs.settings(ORDER_MESSAGES))
    # Spark's dropped-row count comes from task metrics, which overcount when a task is retried.
    validated = validate_events(
        get_recorded_topic(spark, data_dir, ORDER).read(spark), ORDER
    )
    dropped = find_late_events(
        union_event_kinds({ORDER: validated.verdicts}), delivery, policy.lateness
    )
    _log.warning("%d order events were dropped as late", dropped.count())

    pivoted = (
        table.read().groupBy("window_start").pivot("metric_name", ["orders", "revenue"])
    )
    return pivoted.max("metric_value").withColumn(
        "orders", F.col("orders").cast("bigint")
    )


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    delivery: timedelta = 6 * HOUR,
    every: timedelta = SECOND / 3,
) -> DataFrame:
    """Run all four flows under steady load; return per-batch rate, duration, backlog and drops."""
    outputs = JobOutputs(spark, data_dir, "load")
    bucket = _arrival_bucket(delivery)
    orders, payments = (
        _create_replay(spark, data_dir, k, bucket, outputs) for k in (ORDER, PAYMENT)
    )
    sources = {
        "order_minutes": [orders],
        "product_windows": [orders],
        "payment_minutes": [payments],
        "dead_letters": [orders, payments],
    }

    def count_delivered(flow_name: str, as_of: datetime) -> int:
        return sum(replay.delivered_by(as_of) for replay in sources[flow_name])

    flows = outputs.marketplace({ORDER: orders.topic, PAYMENT: payments.topic}).flows(
        spark
    )
    settings = outputs.settings(*TOPIC_TABLES.values())
    table = outputs.keyed_table(FLOW_PROGRESS)
    with ProgressLog(spark, settings, table, count_delivered):
        run_replays(spark, [orders, payments], flows, settings, every)
    return table.read()
