"""Start a group of streaming queries and stop them all if one fails."""

import math
import time
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Self
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.times import format_interval
from tallyhouse.session import PARQUET_MICROS_CONF, scoped_conf
from tallyhouse.sources.files import SharedPath, read_or_create_text
from tallyhouse.sources.keyed import KeyedTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# For flows that must react to a watermark advance without waiting for more input.
NO_DATA_BATCHES_CONF = {_NO_DATA_BATCHES_KEY: "true"}

# Bytes of compressed backlog input that justify one state partition.
_BYTES_PER_STATE_PARTITION = 1024**2


@dataclass(frozen=True)
class FlowCheckpoint:
    """The checkpoint directory holding a flow's offsets and state."""

    spark: SparkSession
    path: str

    @property
    def identity(self) -> str:
        """A unique id that is stable across restarts for the lifetime of the checkpoint."""
        return read_or_create_text(
            self.spark, f"{self.path}/identity", lambda: uuid4().hex
        )

    def state_layout(self, layout_factory: Callable[[], str]) -> str:
        """Return the stored state key layout, created by ``layout_factory`` on the first run."""
        return read_or_create_text(
            self.spark, f"{self.path}/state_layout", layout_factory
        )


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for flows. Each checkpoints to its own directory under ``progress_dir``.

    Without ``trigger_every``, flows process the available input and stop. The number of state
    partitions (by default the session's shuffle partitions) and the state store provider are fixed
    by the first run. With ``idle_batches``, a watermark advance triggers a no-data micro-batch to
    evict state; otherwise eviction waits for the next input. ``count_state_rows`` includes the
    state row count in progress reports, at the cost of one RocksDB lookup per write. ``conf`` holds
    additional SQL settings for these flows only.

    RocksDB uses changelog checkpointing by default, which is fast for small batches but keeps the
    changes in each store's memory even after its task ends. With ``flush_state``, each commit
    flushes them to the store's files and frees that memory.
    """

    progress_dir: str
    trigger_every: timedelta | None = None
    state_partitions: int | None = None
    state_in_rocksdb: bool = True
    idle_batches: bool = True
    count_state_rows: bool = True
    conf: Mapping[str, str] = field(default_factory=dict)
    flush_state: bool = False

    @classmethod
    def for_backlog(
        cls, spark: SparkSession, progress_dir: str, inputs: Sequence[str]
    ) -> Self:
        """Return settings tuned for a single pass over existing files.

        Each state partition costs one commit per micro-batch and is never coalesced, so small
        backlogs get few partitions. Each task also returns a metric for every state partition, so
        the metrics per micro-batch grow quadratically with the partition count. Once all cores are
        in use, the count therefore scales with the square root of the backlog size, rounded up to
        a multiple of the core count.
        """
        input_bytes = sum(SharedPath(spark, path).size() for path in inputs)
        max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cores = spark.sparkContext.defaultParallelism
        partitions_by_size = max(2, math.ceil(input_bytes / _BYTES_PER_STATE_PARTITION))
        num_partitions = min(
            max_partitions,
            partitions_by_size,
            cores * math.ceil(math.sqrt(partitions_by_size) / cores),
        )
        return cls(
            progress_dir,
            state_partitions=num_partitions,
            idle_batches=False,
            count_state_rows=False,
            flush_state=partitions_by_size > num_partitions,
        )

    @property
    def name_suffix(self) -> str:
        """The query name suffix that distinguishes these flows from those of other jobs."""
        return f"-{zlib.crc32(self.progress_dir.encode()):08x}"

    def progress_of(self, spark: SparkSession, flow: str) -> FlowCheckpoint:
        return FlowCheckpoint(spark, f"{self.progress_dir}/{flow}")

    def sql_conf(self, spark: SparkSession) -> dict[str, str]:
        conf = {
            **PARQUET_MICROS_CONF,
            _NO_DATA_BATCHES_KEY: str(self.idle_batches).lower(),
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.state_in_rocksdb:
            prefix = "spark.sql.streaming.stateStore"
            changelog_enabled = not self.flush_state
            conf[f"{prefix}.providerClass"] = (
                f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
            )
            conf[f"{prefix}.rocksdb.changelogCheckpointing.enabled"] = str(
                changelog_enabled
            ).lower()
            conf[f"{prefix}.rocksdb.trackTotalNumberOfRows"] = str(
                self.count_state_rows
            ).lower()
        if SharedPath(spark, self.progress_dir).scheme == "file":
            # On mounted disks a plain rename is atomic; the default manager forks for each file.
            conf["spark.sql.streaming.checkpointFileManagerClass"] = (
                f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            )
        return {**conf, **self.conf}


# Builds a flow's writer once its checkpoint location is known.
WriterFactory = Callable[[FlowCheckpoint], DataStreamWriter]


@dataclass(frozen=True)
class Flow:
    """The definition of a named streaming query and the SQL settings it requires.

    ``state_layout`` describes the configuration that determines its state keys. A checkpoint can
    only be resumed with the layout it was created with.
    """

    name: str
    writer: WriterFactory
    conf: Mapping[str, str] = field(default_factory=dict)
    state_layout: str | None = None


def foreach_batch_writer(
    rows: DataFrame, write_batch: Callable[[DataFrame], None]
) -> WriterFactory:
    """Pass each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
    return lambda _: rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_batch(batch)
    )


def upsert_writer(rows: DataFrame, table: KeyedTable) -> WriterFactory:
    """Upsert each micro-batch's updated rows by key, so that batch replays are idempotent."""
    return foreach_batch_writer(rows, table.upsert)


def append_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> WriterFactory:
    """Append to a Parquet table, using the file sink's metadata log for exactly-once output.

    The sink silently skips batch ids that are already in its log. The flow therefore fails to
    start if its checkpoint is behind the log, as happens when the checkpoint is lost or replaced.
    """

    def build_writer(checkpoint: FlowCheckpoint) -> DataStreamWriter:
        logs = (f"{path}/_spark_metadata", f"{checkpoint.path}/offsets")
        sink_batch_id, checkpoint_batch_id = (
            _get_last_batch_id(checkpoint.spark, log) for log in logs
        )
        if sink_batch_id > checkpoint_batch_id:
            raise ValueError(
                f"{path} was written under other progress; choose a new output folder"
            )
        writer = rows.writeStream.format("parquet").option("path", path)
        return writer.partitionBy(*partition_by) if partition_by else writer

    return build_writer


def _get_last_batch_id(spark: SparkSession, log: str) -> int:
    file_names = SharedPath(spark, log).children("[0-9]*")
    return max((int(name.partition(".")[0]) for name in file_names), default=-1)


class FlowFailedError(RuntimeError):
    """Raised when a flow fails, with the original error as its cause."""

    def __init__(self, flow: str) -> None:
        super().__init__(f"streaming flow {flow!r} failed")
        self.flow = flow


class RunningFlows:
    """Started queries by flow name. Exiting a ``with`` block stops any that are still active."""

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def catch_up(self) -> None:
        """Block until every flow has processed all available input."""
        self._for_each(StreamingQuery.processAllAvailable)

    def wait(self, timeout: timedelta | None = None) -> bool:
        """Block until all flows terminate and return True, or return False on timeout.

        The first failure stops the other flows and is raised as :class:`FlowFailedError`.
        """
        deadline = (
            math.inf if timeout is None else time.monotonic() + timeout.total_seconds()
        )
        while not all(self._for_each(lambda query: query.awaitTermination(0.1))):
            if time.monotonic() >= deadline:
                return False
        return True

    def _for_each(
        self, action: Callable[[StreamingQuery], bool | None]
    ) -> list[bool | None]:
        results = []
        for name, query in self.queries.items():
            try:
                results.append(action(query))
            except StreamingQueryException as error:
                self.stop()
                raise FlowFailedError(name) from error
        return results


def start_stages(
    spark: SparkSession, stages: Iterable[Sequence[Flow]], settings: StreamSettings
) -> RunningFlows:
    """Start flows stage by stage, resuming from any checkpoints in ``settings.progress_dir``.

    Each stage reads the output of earlier ones, so with the ``availableNow`` trigger a stage must
    finish before the next one starts.
    """
    if settings.trigger_every is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": format_interval(settings.trigger_every)}
    shared_conf = settings.sql_conf(spark)

    def start_query(flow: Flow) -> StreamingQuery:
        checkpoint = settings.progress_of(spark, flow.name)
        layout = flow.state_layout
        if layout and checkpoint.state_layout(lambda: layout) != layout:
            raise ValueError(
                f"the state in {checkpoint.path} is laid out differently: not {layout}"
            )
        # A query copies the session's settings when it starts.
        with scoped_conf(spark, {**shared_conf, **flow.conf}):
            writer = flow.writer(checkpoint).trigger(**trigger)
            query_name = flow.name + settings.name_suffix
            return writer.start(
                queryName=query_name, checkpointLocation=checkpoint.path
            )

    running = RunningFlows()
    try:
        for flows in stages:
            if settings.trigger_every is None:
                running.wait()
            for flow in flows:
                running.queries[flow.name] = start_query(flow)
    except BaseException:
        running.stop()
        raise
    return running


def start_flows(
    spark: SparkSession, flows: Sequence[Flow], settings: StreamSettings
) -> RunningFlows:
    """Start or resume independent flows."""
    return start_stages(spark, [flows], settings)


def run_flows(
    spark: SparkSession, flows: Sequence[Flow], settings: StreamSettings
) -> RunningFlows:
    """Start flows and block until they terminate."""
    with start_flows(spark, flows, settings) as running:
        running.wait()
    return running
