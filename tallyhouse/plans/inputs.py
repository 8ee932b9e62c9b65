"""Shared readers for the topics and journals in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import EVENT_KINDS, ORDER, PAYMENT, EventKind
from tallyhouse.operators import publishing
from tallyhouse.operators.dedup import deduplicate_valid_events
from tallyhouse.operators.parsing import (
    ValidationResult,
    union_event_kinds,
    validate_events,
)
from tallyhouse.operators.skew import SkewProfile, measure_skew
from tallyhouse.sources import tables
from tallyhouse.sources.files import suggest_partition_count
from tallyhouse.sources.topics import FolderTopic

TOPIC_TABLES = {ORDER: tables.ORDER_MESSAGES, PAYMENT: tables.PAYMENT_MESSAGES}
JOURNAL_TABLES = {ORDER: tables.ORDER_EVENTS, PAYMENT: tables.PAYMENT_EVENTS}


def get_recorded_topic(
    spark: SparkSession, data_dir: str, kind: EventKind
) -> FolderTopic:
    """Return the order or payment topic recorded in the data directory."""
    path = TOPIC_TABLES[kind].path(data_dir)
    return FolderTopic(kind.topic, path, tasks=suggest_partition_count(spark, path))


def read_topics(spark: SparkSession, data_dir: str) -> dict[EventKind, DataFrame]:
    """Read all recorded messages from both topics."""
    return {
        kind: get_recorded_topic(spark, data_dir, kind).read(spark)
        for kind in EVENT_KINDS
    }


def read_validated_stream(
    spark: SparkSession, data_dir: str, kind: EventKind
) -> ValidationResult:
    """Stream a recorded topic and split it into valid events and rejected messages."""
    return validate_events(
        get_recorded_topic(spark, data_dir, kind).stream(spark), kind
    )


def read_journals(spark: SparkSession, data_dir: str) -> dict[EventKind, DataFrame]:
    """Read both journals without validation."""
    return {kind: spec.read(spark, data_dir) for kind, spec in JOURNAL_TABLES.items()}


def read_raw_journals(spark: SparkSession, data_dir: str) -> dict[EventKind, DataFrame]:
    """Read both journals with inferred schemas.

    An explicit schema would make naive timestamps timezone-aware.
    """
    return {
        kind: spark.read.parquet(spec.path(data_dir))
        for kind, spec in JOURNAL_TABLES.items()
    }


def outgoing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply producer validation to both journals, repartitioning to encode on all cores."""
    journals = read_raw_journals(spark, data_dir)
    for kind, spec in JOURNAL_TABLES.items():
        if num_partitions := suggest_partition_count(spark, spec.path(data_dir)):
            journals[kind] = journals[kind].repartition(num_partitions, "record_id")
    return publishing.outgoing_events(journals)


def read_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both topics' messages with ``event_type`` and parsed fields or ``error_reason``."""
    topics = read_topics(spark, data_dir)
    return union_event_kinds(
        {kind: validate_events(topics[kind], kind).verdicts for kind in topics}
    )


def read_deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order journal, keeping the first valid record for each event."""
    return deduplicate_valid_events(tables.ORDER_EVENTS.read(spark, data_dir))


def read_deduplicated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment journal, keeping the first valid record for each event."""
    return deduplicate_valid_events(tables.PAYMENT_EVENTS.read(spark, data_dir))


def measure_journal_skew(
    spark: SparkSession, data_dir: str, kind: EventKind, key: str
) -> SkewProfile:
    """Measure the skew of a journal's key column, scanning only that column."""
    return measure_skew(JOURNAL_TABLES[kind].read(spark, data_dir), [key])
