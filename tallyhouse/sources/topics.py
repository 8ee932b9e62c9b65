"""Topics: ordered message logs backed by Kafka or a directory of Parquet files.

Both backends read and write the ``tables.MESSAGES`` schema, so every job runs on either.
Producers omit ``topic`` and ``appended_at``. The ``partition_id`` and ``log_offset`` they supply
determine the send order within a write; the topic then assigns each message to a partition by
key.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.sequences import add_row_numbers
from tallyhouse.sources.files import SharedPath, read_folder, stream_folder
from tallyhouse.sources.tables import MESSAGES

# Default partition count for a file-backed topic.
PARTITIONS = 3


class Topic(Protocol):
    """Backend-independent interface for reading and writing a topic."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def append(self, messages: DataFrame) -> int:
        """Send messages from the executors and return the number sent."""

    def stream_writer(self, messages: DataFrame, producer_id: str) -> DataStreamWriter:
        """Return an unstarted writer. Keep ``producer_id`` stable for the checkpoint's lifetime."""


def _send(rows: DataFrame, **options: str) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("messages")).write.save(
        mode="append", **options
    )
    return observation.get.get("messages", 0)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for archived traffic and for running without a broker.

    ``files_per_batch`` limits the micro-batch size. ``tasks`` repartitions messages across that
    many tasks, which helps when there are too few files to parallelize parsing across all cores.

    Write to a directory with either sequential :meth:`append` calls or streaming writers. Streamed
    messages retain their source partition and offset. Each producer has its own subdirectory and
    file sink log, and :meth:`read` deduplicates across them by partition, offset and payload, so
    restarting a stream from scratch neither loses nor duplicates messages.
    """

    name: str
    path: str
    files_per_batch: int | None = None
    tasks: int | None = None
    partitions: int = PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        paths = self._folders(spark)
        messages = reduce(
            DataFrame.union, (read_folder(spark, p, MESSAGES.ddl) for p in paths)
        )
        if len(paths) > 1:
            messages = messages.dropDuplicates(
                ["partition_id", "log_offset", "msg_value"]
            )
        return self._deal(messages)

    def read_appended(self, spark: SparkSession) -> DataFrame:
        """Read appended messages, including the producer-supplied offset as ``source_offset``."""
        return read_folder(spark, self.path, f"{MESSAGES.ddl}, source_offset bigint")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream from existing producers. As with a broker, cross-producer duplicates are kept."""
        limit = self.files_per_batch
        streams = (
            stream_folder(spark, p, MESSAGES.ddl, limit) for p in self._folders(spark)
        )
        return self._deal(reduce(DataFrame.union, streams))

    def append(self, messages: DataFrame) -> int:
        """Append messages, hash-partitioning by key and assigning contiguous offsets.

        Arrival times increase by one microsecond per message to preserve order across partitions.
        Messages are counted before being written, so materialize the input first if it can change.
        """
        log_ends = self.read_appended(messages.sparkSession).groupBy("partition_id")
        log_ends = log_ends.agg(
            F.max("log_offset") + 1, F.unix_micros(F.max("appended_at")) + 1
        ).collect()
        next_offsets = {partition: offset for partition, offset, _ in log_ends}
        start_offsets = F.lit([next_offsets.get(i, 0) for i in range(self.partitions)])
        start_micros = max(
            [time.time_ns() // 1000, *(next_micros for *_, next_micros in log_ends)]
        )

        source_cols = {
            "partition_id": "source_partition",
            "log_offset": "source_offset",
        }
        partition_hash = F.nvl2(
            "msg_key", F.xxhash64("msg_key"), F.xxhash64(*source_cols.values())
        )
        routed_df = messages.withColumnsRenamed(source_cols).select(
            *[F.col(name).cast("bigint") for name in source_cols.values()],
            F.pmod(partition_hash, F.lit(self.partitions))
            .cast("int")
            .alias("partition_id"),
            "msg_key",
            "msg_value",
        )
        numbered_df = add_row_numbers(
            routed_df, list(source_cols.values()), "partition_id"
        ).withColumn(
            "log_offset",
            start_offsets[F.col("partition_id")] + F.col("number_in_group"),
        )
        output_df = self._stamp(
            numbered_df,
            F.timestamp_micros(start_micros + F.col("number")),
            "source_offset",
        )
        return _send(output_df, format="parquet", path=self.path)

    def stream_writer(self, messages: DataFrame, producer_id: str) -> DataStreamWriter:
        writer = self._stamp(messages, F.current_timestamp()).writeStream
        return writer.format("parquet").option(
            "path", f"{self.path}/sender-{producer_id}"
        )

    def _folders(self, spark: SparkSession) -> list[str]:
        producer_dirs = SharedPath(spark, self.path).children("sender-*")
        return [f"{self.path}/{producer_dir}" for producer_dir in producer_dirs] or [
            self.path
        ]

    def _deal(self, messages: DataFrame) -> DataFrame:
        if self.tasks is None:
            return messages
        return messages.repartition(self.tasks, "partition_id", "log_offset")

    def _stamp(
        self, messages: DataFrame, appended_at: Column, *extra_cols: str
    ) -> DataFrame:
        columns = [
            F.col(name).cast(sql_type) for name, sql_type in MESSAGES.columns.items()
        ]
        metadata_cols = {"topic": F.lit(self.name), "appended_at": appended_at}
        return messages.withColumns(metadata_cols).select(*columns, *extra_cols)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector: ``maxOffsetsPerTrigger`` limits the micro-batch
    size, and ``minPartitions`` splits a hot partition across multiple tasks.
    """

    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.consumer_options))

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.consumer_options)
        )

    def append(self, messages: DataFrame) -> int:
        # Range partitioning orders a key's messages within a task but can still split a skewed key.
        sorted_df = messages.orderBy("msg_key", "partition_id", "log_offset")
        return _send(to_kafka(sorted_df), format="kafka", **self.producer_options)

    def stream_writer(self, messages: DataFrame, producer_id: str) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.producer_options)
        )

    @property
    def consumer_options(self) -> dict[str, str]:
        return self._options(subscribe=self.name, startingOffsets="earliest")

    @property
    def producer_options(self) -> dict[str, str]:
        return self._options(topic=self.name)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGES`` schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        "topic",
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka assigns partitions by key."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
