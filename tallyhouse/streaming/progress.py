"""Per-micro-batch progress metrics for running flows, used to identify the first bottleneck."""

import json
import logging
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from threading import Condition
from typing import Self

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.flows import StreamSettings

FLOW_PROGRESS = TableSpec(
    "flow_progress",
    {
        "flow": "string",
        "batch_id": "bigint",
        "started_at": "timestamp",
        "input_rows": "bigint",
        "input_rows_per_second": "double",
        "processed_rows_per_second": "double",
        "batch_seconds": "double",
        "backlog_rows": "bigint",
        "late_rows": "bigint",
        "state_rows": "bigint",
        "state_bytes": "bigint",
    },
    key=("flow", "batch_id"),
    nullable=("backlog_rows",),
)

_BATCH_LOG_FORMAT = (
    "%(flow)s batch %(batch_id)d: %(input_rows)d rows in %(batch_seconds).1f s"
)

_FINAL_REPORT_TIMEOUT_SECONDS = 60

_log = logging.getLogger(__name__)

# Returns the number of rows delivered to a flow's input directories as of a timestamp.
DeliveredCountFn = Callable[[str, datetime], int]


def _sum_state_metric(progress: dict, metric: str) -> int:
    return sum(operator[metric] for operator in progress["stateOperators"])


def get_kafka_backlog(progress: dict) -> int | None:
    """Return the number of Kafka messages past the batch's end offsets, or None if unknown.

    The backlog is unknown for non-Kafka sources and for batches rerun after a restart.
    """
    sources = [
        source
        for source in progress["sources"]
        if source["description"].startswith("Kafka")
    ]
    if not sources or not all(source.get("latestOffset") for source in sources):
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    )


class ProgressLog(listener.StreamingQueryListener):
    """Records micro-batch metrics for flows run with ``settings`` inside a ``with`` block.

    Metrics are upserted into a table with the ``FLOW_PROGRESS`` schema on each :meth:`flush` and
    on exit, even if the block raises. A batch's backlog is the number of rows delivered but unread
    when it started. Kafka sources report this directly; file sources need ``delivered_count_fn``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        table: KeyedTable,
        delivered_count_fn: DeliveredCountFn | None = None,
    ) -> None:
        self._session = spark
        self._suffix = settings.name_suffix
        self._table = table
        self._delivered = delivered_count_fn
        self._read: Counter[str] = Counter()
        self._unwritten: dict[tuple[str, int], dict] = {}
        self._active_runs: set[object] = set()
        self._changed = Condition()

    def __enter__(self) -> Self:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Wait for the tracked queries to terminate, then flush.

        Events arrive asynchronously; a query's termination event follows all its progress events.
        """
        with self._changed:
            self._changed.wait_for(
                lambda: not self._active_runs, _FINAL_REPORT_TIMEOUT_SECONDS
            )
        self._session.streams.removeListener(self)
        self.flush()

    def flush(self) -> None:
        """Upsert the buffered batch metrics into the table."""
        with self._changed:
            rows, self._unwritten = list(self._unwritten.values()), {}
        if rows:
            self._table.upsert(
                self._session.createDataFrame(pa.Table.from_pylist(rows))
            )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if (event.name or "").endswith(self._suffix):
            with self._changed:
                self._active_runs.add(event.runId)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._active_runs.discard(event.runId)
            self._changed.notify_all()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = json.loads(event.progress.json)
        if (
            event.progress.runId in self._active_runs
            and "addBatch" in progress["durationMs"]
        ):
            row = self._row(progress["name"].removesuffix(self._suffix), progress)
            _log.info(_BATCH_LOG_FORMAT, row)
            with self._changed:
                self._read[row["flow"]] += row["input_rows"]
                self._unwritten[row["flow"], row["batch_id"]] = row

    def _row(self, flow_name: str, progress: dict) -> dict:
        started_at = datetime.fromisoformat(progress["timestamp"])
        input_rows = progress["numInputRows"]
        if self._delivered:
            # Files can arrive between the start of a batch and its directory listing.
            backlog = max(
                self._delivered(flow_name, started_at) - self._read[flow_name],
                input_rows,
            )
        else:
            backlog = (
                None
                if (lag := get_kafka_backlog(progress)) is None
                else input_rows + lag
            )
        return {
            "flow": flow_name,
            "batch_id": progress["batchId"],
            "started_at": started_at,
            "input_rows": input_rows,
            "input_rows_per_second": float(progress.get("inputRowsPerSecond", 0)),
            "processed_rows_per_second": float(
                progress.get("processedRowsPerSecond", 0)
            ),
            "batch_seconds": progress["durationMs"]["triggerExecution"] / 1000,
            "backlog_rows": backlog,
            "late_rows": _sum_state_metric(progress, "numRowsDroppedByWatermark"),
            "state_rows": _sum_state_metric(progress, "numRowsTotal"),
            "state_bytes": _sum_state_metric(progress, "memoryUsedBytes"),
        }
