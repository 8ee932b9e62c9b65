"""Batch jobs that parse, validate and deduplicate events from raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.events import (
    ARRIVAL_ORDER,
    JOURNAL_ORDER,
    ORDER,
    PAYMENT,
    QUARANTINE_TOPIC,
    EventKind,
)
from tallyhouse.functions.predicates import has_text
from tallyhouse.operators import metrics, parsing
from tallyhouse.operators.dead_letters import REDRIVEN, redrive
from tallyhouse.operators.dedup import (
    deduplicate,
    deduplicate_with_counts,
    filter_valid_events,
)
from tallyhouse.operators.rules import Contract, Rule
from tallyhouse.plans import inputs
from tallyhouse.plans.outputs import JobOutputs
from tallyhouse.sources.tables import DEAD_LETTER_MESSAGES

_OFFSET_COLUMNS = ("partition_id", "log_offset")


def _read_valid_events(
    spark: SparkSession, data_dir: str, kind: EventKind
) -> DataFrame:
    messages = inputs.get_recorded_topic(spark, data_dir, kind).read(spark)
    return parsing.validate_events(messages, kind).accepted


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, kind: EventKind
) -> DataFrame:
    return deduplicate(
        _read_valid_events(spark, data_dir, kind), ["event_id"], ARRIVAL_ORDER
    )


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages of both topics as text, for inspecting and searching raw traffic."""
    topics = {
        kind: table.read(spark, data_dir) for kind, table in inputs.TOPIC_TABLES.items()
    }
    messages = parsing.decode_messages(parsing.union_event_kinds(topics))
    return messages.select(
        "event_type", *_OFFSET_COLUMNS, "source_topic", "raw_payload"
    )


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid order messages into typed events, including duplicates."""
    return _read_valid_events(spark, data_dir, ORDER).select(
        *_OFFSET_COLUMNS, "schema_version", *ORDER.fields
    )


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid payment messages into typed events, including duplicates."""
    return _read_valid_events(spark, data_dir, PAYMENT).select(
        *_OFFSET_COLUMNS, "schema_version", *PAYMENT.fields
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset and first failed rule of each invalid message in both topics."""
    rejected = inputs.read_validation_results(spark, data_dir).filter(
        F.isnotnull("error_reason")
    )
    return rejected.select(
        "event_type", *_OFFSET_COLUMNS, "source_topic", "error_reason"
    )


def custom_contract(
    spark: SparkSession, data_dir: str, contract: Contract | None = None
) -> DataFrame:
    """Validate each order message against the fields and rules of a custom contract.

    The default contract accepts small orders of schema version 1 or 2 and includes their currency.
    """
    contract = contract or Contract(
        {
            "schema_version": "int",
            "event_id": "string",
            "amount": "double",
            "currency": "string",
        },
        [
            Rule("unsupported schema version", F.col("schema_version").isin(1, 2)),
            Rule("missing event_id", has_text("event_id")),
            Rule("bad amount", (F.col("amount") > 0) & (F.col("amount") <= 1000)),
        ],
    )
    messages = inputs.get_recorded_topic(spark, data_dir, ORDER).read(spark)
    validated = parsing.validate_messages(messages, contract)
    return validated.verdicts.select(*_OFFSET_COLUMNS, "error_reason", *contract.fields)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid journal record and occurrence count of each order or payment event."""
    deduplicated = parsing.union_event_kinds(
        {
            kind: deduplicate_with_counts(
                filter_valid_events(journal), ["event_id"], JOURNAL_ORDER
            )
            for kind, journal in inputs.read_journals(spark, data_dir).items()
        }
    )
    return deduplicated.select(
        "event_type",
        "event_id",
        "record_id",
        "order_id",
        "amount",
        "event_time",
        "copies",
    )


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per minute from the raw topic, including late events."""
    return metrics.order_minutes(_read_deduplicated_events(spark, data_dir, ORDER))


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment count and success rate per minute from the raw topic."""
    return metrics.payment_minutes(_read_deduplicated_events(spark, data_dir, PAYMENT))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per product and five-minute window from the raw topic."""
    return metrics.product_windows(_read_deduplicated_events(spark, data_dir, ORDER))


def dead_letter_redrive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    versions: tuple[int, ...] = (1, 2),
) -> DataFrame:
    """Redrive dead-lettered events valid under newer schema versions and quarantine the rest."""
    outputs = JobOutputs(spark, data_dir, "redrive", work_dir)
    return redrive(
        DEAD_LETTER_MESSAGES.read(spark, data_dir),
        versions,
        outputs.event_topics(),
        outputs.topic(QUARANTINE_TOPIC),
        outputs.keyed_table(REDRIVEN),
    )
