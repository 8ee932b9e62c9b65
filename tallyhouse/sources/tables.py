"""Table definitions for the platform. Schemas are explicit and never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import ORDER, PAYMENT
from tallyhouse.sources.files import stream_folder


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name and schema, given as a mapping of column names to SQL types.

    Keyed tables also define a primary ``key`` and allow nulls only in ``nullable`` columns.
    They are partitioned on one key column: by the date of ``dated_by`` if set, otherwise by a hash
    of ``bucketed_by``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def required(self) -> list[str]:
        """The non-nullable column names."""
        return [name for name in self.columns if name not in self.nullable]

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_folder(spark, self.path(data_dir), self.ddl)


# Topic messages, as received by a consumer.
MESSAGES = TableSpec(
    "messages",
    {
        "partition_id": "bigint",
        "log_offset": "bigint",
        "topic": "string",
        "appended_at": "timestamp",
        "msg_key": "binary",
        "msg_value": "binary",
    },
)
ORDER_MESSAGES = TableSpec("order_messages", MESSAGES.columns)
PAYMENT_MESSAGES = TableSpec("payment_messages", MESSAGES.columns)
DEAD_LETTER_MESSAGES = TableSpec("dead_letter_messages", MESSAGES.columns)

# The producer's journals of typed events, before validation.
_JOURNAL_COLUMNS = {"record_id": "bigint", "recorded_at": "timestamp"}
ORDER_EVENTS = TableSpec("order_events", {**_JOURNAL_COLUMNS, **ORDER.fields})
PAYMENT_EVENTS = TableSpec("payment_events", {**_JOURNAL_COLUMNS, **PAYMENT.fields})

# Serving tables, staged product metric updates, and the error log for invalid messages.
MINUTE_METRICS = TableSpec(
    "minute_metrics",
    {"window_start": "timestamp", "metric_name": "string", "metric_value": "double"},
    key=("window_start", "metric_name"),
    dated_by="window_start",
)
PRODUCT_WINDOW_METRICS = TableSpec(
    "product_window_metrics",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "product_id": "string",
        "order_count": "bigint",
        "revenue": "double",
    },
    key=("window_start", "window_end", "product_id"),
    dated_by="window_end",
)
PRODUCT_METRIC_BATCHES = TableSpec(
    "product_metric_batches", {"batch_id": "bigint", **PRODUCT_WINDOW_METRICS.columns}
)
STREAM_ERRORS = TableSpec(
    "stream_errors",
    {
        "event_time": "timestamp",
        "source_topic": "string",
        "error_reason": "string",
        "raw_payload": "string",
    },
)

# Snapshots of both serving tables from a single run over the same orders.
PAIRED_MINUTE_METRICS = TableSpec("paired_minute_metrics", MINUTE_METRICS.columns)
PAIRED_PRODUCT_METRICS = TableSpec(
    "paired_product_metrics", PRODUCT_WINDOW_METRICS.columns
)

# Monitoring data from the query service and the broker.
API_REQUESTS = TableSpec(
    "api_requests",
    {
        "finished_at": "timestamp",
        "api_instance": "string",
        "path": "string",
        "status": "int",
        "duration_s": "double",
    },
)
_SCRAPE_COLUMNS = {
    "scraped_at": "timestamp",
    "api_instance": "string",
    "path": "string",
}
COUNTER_SCRAPES = TableSpec(
    "counter_scrapes", {**_SCRAPE_COLUMNS, "status": "int", "requests_total": "bigint"}
)
LATENCY_SCRAPES = TableSpec(
    "latency_scrapes",
    {**_SCRAPE_COLUMNS, "bucket_counts": "array<bigint>", "duration_sum": "double"},
)
OFFSET_SNAPSHOTS = TableSpec(
    "offset_snapshots",
    {
        "scraped_at": "timestamp",
        "consumer_group": "string",
        "topic": "string",
        "partition_id": "bigint",
        "end_offset": "bigint",
        "committed_offset": "bigint",
    },
)
