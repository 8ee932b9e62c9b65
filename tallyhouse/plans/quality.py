"""Data quality reports for the topics and journals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR
from tallyhouse.operators import audits
from tallyhouse.operators.dedup import filter_valid_events
from tallyhouse.operators.parsing import union_event_kinds, validate_events
from tallyhouse.plans import inputs
from tallyhouse.sources import tables


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = inputs.read_topics(spark, data_dir)
    return union_event_kinds(
        {kind: validate_events(topics[kind], kind).accepted for kind in topics}
    )


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's rejection rate by hour and error reason."""
    return audits.compute_reject_rates(inputs.read_validation_results(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule, including those masked by an earlier rule."""
    topics = inputs.read_topics(spark, data_dir)
    counts = {
        kind: audits.count_rule_violations(validate_events(topics[kind], kind))
        for kind in topics
    }
    return union_event_kinds(counts).select(
        "event_type",
        "rule_no",
        "error_reason",
        "broken_by",
        "reported_for",
        "only_fault_of",
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed on each topic, with first-seen times."""
    return audits.profile_payloads(
        union_event_kinds(inputs.read_topics(spark, data_dir))
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events would inflate per-minute order counts and revenue."""
    return audits.compute_duplicate_impact(tables.ORDER_EVENTS.read(spark, data_dir))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting payloads, which deduplication by ID would mishandle."""
    return audits.find_id_conflicts(inputs.read_journals(spark, data_dir))


def late_audit(
    spark: SparkSession, data_dir: str, delivery: timedelta = 6 * HOUR
) -> DataFrame:
    """Find valid events a stream would drop as late with one micro-batch per delivery interval."""
    return audits.find_late_events(
        inputs.read_validation_results(spark, data_dir), delivery
    )


def data_loss_audit(
    spark: SparkSession, data_dir: str, delivery: timedelta = 6 * HOUR
) -> DataFrame:
    """Summarize hourly messages and amounts by outcome: counted, duplicate, late or rejected."""
    return audits.summarize_message_outcomes(
        inputs.read_validation_results(spark, data_dir), delivery
    )


def watermark_sizing(
    spark: SparkSession,
    data_dir: str,
    allowance_minutes: Sequence[int] = (1, 5, 10, 30, 60, 360),
) -> DataFrame:
    """Compute the event count and amount at risk for each candidate watermark delay."""
    journals = inputs.read_journals(spark, data_dir)
    events_df = union_event_kinds(
        {kind: filter_valid_events(df) for kind, df in journals.items()}
    )
    return audits.compute_lateness_risk(events_df, allowance_minutes)


def event_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event-to-broker latency and the number of events future-dated by clock skew."""
    return audits.compute_delivery_delays(_read_valid_messages(spark, data_dir))


def order_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose messages span multiple partitions or lack a partition key."""
    events_by_kind = {
        kind: validate_events(
            df.withColumn("keyed", F.isnotnull("msg_key")), kind
        ).accepted
        for kind, df in inputs.read_topics(spark, data_dir).items()
    }
    return audits.find_ordering_risks(union_event_kinds(events_by_kind))


def replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition offset ranges for replaying each hour, including its late events."""
    return audits.compute_replay_ranges(_read_valid_messages(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, unkeyed messages and relative load for each topic partition."""
    return audits.compute_partition_health(
        {
            "orders": tables.ORDER_MESSAGES.read(spark, data_dir),
            "payments": tables.PAYMENT_MESSAGES.read(spark, data_dir),
            "dead_letters": tables.DEAD_LETTER_MESSAGES.read(spark, data_dir),
        }
    )
