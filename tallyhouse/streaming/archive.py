"""Streaming flows that write messages to append-only tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import EventKind
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.dead_letters import build_error_rows
from tallyhouse.sources.files import read_folder
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.flows import Flow, append_writer


def archive_spec(kind: EventKind) -> TableSpec:
    """Return the archive table spec for valid messages of the given event type."""
    metadata_cols = {
        "partition_id": "bigint",
        "log_offset": "bigint",
        "appended_at": "timestamp",
    }
    columns = {
        **metadata_cols,
        "schema_version": "int",
        **kind.fields,
        "event_date": "date",
    }
    return TableSpec(f"archived_{kind.name}s", columns)


def archive_flow(events: DataFrame, kind: EventKind, archive_dir: str) -> Flow:
    """Archive each valid message once, partitioned by event date, even if late or a duplicate."""
    spec = archive_spec(kind)
    archive_df = events.withColumn("event_date", utc_date("event_time")).select(
        *spec.columns
    )
    return Flow(
        spec.name, append_writer(archive_df, spec.path(archive_dir), ["event_date"])
    )


def read_archive(spark: SparkSession, kind: EventKind, archive_dir: str) -> DataFrame:
    """Read archived events of the given type. Filter on ``event_date`` for partition pruning."""
    spec = archive_spec(kind)
    return read_folder(spark, spec.path(archive_dir), spec.ddl)


def stream_archive(spark: SparkSession, kind: EventKind, archive_dir: str) -> DataFrame:
    """Stream from an existing archive, so downstream flows can skip payload parsing."""
    spec = archive_spec(kind)
    return spark.readStream.schema(spec.ddl).parquet(spec.path(archive_dir))


def error_log_flow(dead_letters: DataFrame, path: str) -> Flow:
    """Append every parseable dead-letter message to the error table."""
    return Flow("error_log", append_writer(build_error_rows(dead_letters), path))
