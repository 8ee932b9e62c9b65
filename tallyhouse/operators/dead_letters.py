"""Dead-letter queue handling: invalid messages stored with their payload and rejection reason."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import ARRIVAL_ORDER, EventKind
from tallyhouse.functions.payloads import parse_object
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.parsing import validate_payloads, with_json_fields
from tallyhouse.operators.rules import event_contract
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.topics import Topic
from tallyhouse.workspace import materialize

DEAD_LETTER_FIELDS = ("source_topic", "raw_payload", "error_reason")

# Tracks redriven messages by destination and digest of the event ID or quarantined dead letter.
REDRIVEN = TableSpec(
    "redriven",
    {"destination": "string", "digest": "string", "sent_at": "timestamp"},
    key=("destination", "digest"),
)


def dead_letters(rejects: Sequence[DataFrame]) -> DataFrame:
    """Build an unkeyed JSON message per rejected row of each topic, omitting null ``raw_payload``.

    Each source partition maps to its own output partition to preserve message order.
    """
    renumbered = [
        df.withColumn(
            "partition_id", F.col("partition_id") * len(rejects) + topic_index
        )
        for topic_index, df in enumerate(rejects)
    ]
    payload = F.to_json(F.struct(*DEAD_LETTER_FIELDS), {"ignoreNullFields": "true"})
    return reduce(DataFrame.unionByName, renumbered).select(
        "partition_id",
        "log_offset",
        F.lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Add the ``DEAD_LETTER_FIELDS`` columns, all null if the value is not a valid JSON object."""
    parsed = parse_object(
        F.col("msg_value").cast("string"), dict.fromkeys(DEAD_LETTER_FIELDS, "string")
    )
    return with_json_fields(
        messages,
        parsed,
        lambda record: {name: record[name] for name in DEAD_LETTER_FIELDS},
    )


def build_error_rows(messages: DataFrame) -> DataFrame:
    """Convert parseable dead letters to error table rows with no nulls, timestamped by arrival."""
    parsed = parse_dead_letters(messages).dropna(
        subset=["source_topic", "error_reason"]
    )
    return parsed.select(
        F.col("appended_at").alias("event_time"),
        "source_topic",
        "error_reason",
        F.coalesce("raw_payload", F.lit("")).alias("raw_payload"),
    )


def redrive(
    messages: DataFrame,
    versions: Sequence[int],
    topics: Mapping[EventKind, Topic],
    quarantine: Topic,
    redrive_log: KeyedTable,
) -> DataFrame:
    """Revalidate dead letters against schema ``versions`` and return the recovered events.

    The payload of each recovered event's first dead letter is republished unchanged to its topic.
    Unparseable or still invalid messages go to ``quarantine``, which can be redriven later.
    ``redrive_log`` has the ``REDRIVEN`` schema and prevents later redrives from resending either.
    It is written last for at-least-once delivery: a crash can duplicate a message but not lose one.
    """
    parsed = parse_dead_letters(messages).drop("error_reason")
    is_known_topic = F.col("source_topic").isin(
        [topic.name for topic in topics.values()]
    )
    validated = parsed.filter(~is_known_topic.eqNullSafe(True)).withColumn(
        "error_reason", F.lit("topic")
    )
    for kind, topic in topics.items():
        topic_messages = parsed.filter(F.col("source_topic") == topic.name)
        result = validate_payloads(topic_messages, event_contract(kind, versions))
        validated = validated.unionByName(result.rows, allowMissingColumns=True)
    validated = materialize(validated, "redrive")

    valid = validated.filter(F.isnull("error_reason"))
    recovered = deduplicate_with_counts(
        valid, ["source_topic", "event_id"], ARRIVAL_ORDER
    )
    events = recovered.select(
        F.col("source_topic").alias("destination"),
        F.sha2("event_id", 256).alias("digest"),
        "partition_id",
        "log_offset",
        F.col("order_id").cast("binary").alias("msg_key"),
        F.col("raw_payload").cast("binary").alias("msg_value"),
    )
    message_columns = ("partition_id", "log_offset", "msg_key", "msg_value")
    not_from_quarantine = ~F.col("topic").eqNullSafe(quarantine.name)
    to_quarantine = validated.filter(
        F.isnotnull("error_reason") & not_from_quarantine
    ).select(
        F.lit(quarantine.name),
        F.sha2(F.to_json(F.struct(*message_columns)), 256),
        *message_columns
    )
    unsent = events.union(to_quarantine).join(
        redrive_log.read(), list(REDRIVEN.key), "left_anti"
    )
    pending = materialize(unsent.dropDuplicates(list(REDRIVEN.key)), "unsent")
    for topic in (*topics.values(), quarantine):
        topic.append(pending.filter(F.col("destination") == topic.name))
    redrive_log.upsert(pending.withColumn("sent_at", F.current_timestamp()))
    return recovered.select(
        "source_topic",
        "event_id",
        "schema_version",
        "order_id",
        "amount",
        "event_time",
        F.col("copies").alias("letters"),
    )
