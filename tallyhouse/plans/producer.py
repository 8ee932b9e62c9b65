"""Jobs that validate, publish and export the producer's journals."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import publishing
from tallyhouse.operators.parsing import union_event_kinds
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.plans import inputs
from tallyhouse.plans.outputs import JobOutputs
from tallyhouse.sources import jsonl

# Default cutoff between the first and second publishing runs.
DEFAULT_SECOND_RUN = datetime(2025, 3, 6, tzinfo=UTC)


def _read_outgoing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.outgoing_events(inputs.read_raw_journals(spark, data_dir))


def check_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal records that fail producer validation, with their error reasons."""
    rejected_df = publishing.refused(_read_outgoing_events(spark, data_dir))
    return rejected_df.select("event_type", "record_id", "error_reason")


def publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and payments that a publishing run would send."""
    return publishing.count_sendable(_read_outgoing_events(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both journals to their topics and read the messages back as a consumer would."""
    topics = JobOutputs(spark, data_dir, "publish").event_topics()
    publishing.publish(inputs.outgoing_events(spark, data_dir), topics)
    messages_df = union_event_kinds(
        {kind: topic.read(spark) for kind, topic in topics.items()}
    )
    payload = F.col("msg_value").cast("string")
    fields = F.from_json(payload, "event_id string, event_time string")
    return messages_df.withColumn("fields", fields).select(
        "topic",
        F.col("msg_key").cast("string"),
        "fields.event_id",
        F.col("fields.event_time").alias("event_time_text"),
        payload.alias("payload"),
    )


def publish_partitioned_topics(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_SECOND_RUN
) -> DataFrame:
    """Publish in two runs; return each message's partition, offset and per-key sequence number."""
    topics = JobOutputs(spark, data_dir, "partitioned").event_topics()
    events_df = _read_outgoing_events(spark, data_dir)
    before_cutoff = F.col("recorded_at") < F.lit(cutoff)
    for run_filter in (before_cutoff, ~before_cutoff):
        publishing.publish(events_df.filter(run_filter), topics)

    published_df = union_event_kinds(
        {kind: topic.read_appended(spark) for kind, topic in topics.items()}
    )
    messages_df = published_df.select(
        "event_type",
        F.col("source_offset").alias("record_id"),
        F.col("msg_key").cast("string"),
        "partition_id",
        "log_offset",
        # Null keys are processed in the same pass. Salt them by offset to spread them across tasks.
        F.when(F.isnull("msg_key"), F.col("log_offset")).alias("unkeyed"),
    )
    sequences = SlicedSequences.cut_hot_keys(
        messages_df, ["msg_key", "event_type", "unkeyed"], ["log_offset"]
    )
    # Topic names are longer than event types, so add them after the sort to keep sorted rows small.
    topic_map_args = [
        F.lit(name)
        for kind, topic in topics.items()
        for name in (kind.name, topic.name)
    ]
    return sequences.with_running(F.sum, key_position=F.lit(1)).select(
        F.create_map(*topic_map_args)[F.col("event_type")].alias("topic"),
        "record_id",
        "msg_key",
        "partition_id",
        "log_offset",
        F.when(F.isnotnull("msg_key"), F.col("key_position")).alias("key_position"),
    )


def export_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the publishable events as JSON Lines and read the files back.

    Events with NaN or infinite amounts are excluded because standard JSON cannot represent them.
    """
    path = JobOutputs(spark, data_dir, "export").folder
    jsonl.write_lines(
        publishing.export_lines(inputs.outgoing_events(spark, data_dir)), path
    )
    return jsonl.read_events(spark, path)
