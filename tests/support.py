"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import tables
from tallyhouse.sources.files import stream_folder
from tallyhouse.sources.tables import TableSpec

INPUT_TABLES = (
    tables.ORDER_MESSAGES,
    tables.PAYMENT_MESSAGES,
    tables.DEAD_LETTER_MESSAGES,
    tables.ORDER_EVENTS,
    tables.PAYMENT_EVENTS,
    tables.MINUTE_METRICS,
    tables.PRODUCT_WINDOW_METRICS,
    tables.PRODUCT_METRIC_BATCHES,
    tables.PAIRED_MINUTE_METRICS,
    tables.PAIRED_PRODUCT_METRICS,
    tables.API_REQUESTS,
    tables.COUNTER_SCRAPES,
    tables.LATENCY_SCRAPES,
    tables.OFFSET_SNAPSHOTS,
)

NOON = datetime(2026, 10, 1, 12, tzinfo=UTC)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}
_positions = count(1)


def parametrize_jobs(jobs: Iterable[Callable], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test over each job's ``result`` on each named dataset in ``data_dirs``."""
    cases = [
        pytest.param(job, name, id=f"{job.__name__}-{name}")
        for name in datasets
        for job in jobs
    ]
    return pytest.mark.parametrize(("job", "tables"), cases)


def time_at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def order(
    event_id: str | None = "e1", event_time: datetime | None = NOON, **changes
) -> dict:
    """Build a valid order event row with a monotonically increasing ``record_id``."""
    row = {"record_id": next(_positions), "recorded_at": NOON, "event_id": event_id}
    row |= {
        "order_id": "o1",
        "user_id": "u1",
        "product_id": "p1",
        "amount": 10.0,
        "region": "west",
    }
    return {**row, "event_time": event_time, **changes}


def payment(
    event_id: str | None = "e1", event_time: datetime | None = NOON, **changes
) -> dict:
    """Build a valid payment event row with a monotonically increasing ``record_id``."""
    row = {"record_id": next(_positions), "recorded_at": NOON, "event_id": event_id}
    row |= {"payment_id": "m1", "order_id": "o1", "status": "succeeded", "amount": 10.0}
    return {**row, "event_time": event_time, **changes}


def make_payload(event: dict, **changes) -> str:
    """Serialize an event row as a JSON payload, omitting fields set to ``ABSENT``."""
    fields = {
        "schema_version": 1,
        **event,
        "record_id": ABSENT,
        "recorded_at": ABSENT,
        **changes,
    }
    payload = {key: value for key, value in fields.items() if value is not ABSENT}
    return json.dumps(payload, default=datetime.isoformat)


def message(value: dict | str | bytes | None, **changes) -> dict:
    """Build a message row with a monotonically increasing ``log_offset``."""
    payload = make_payload(value) if isinstance(value, dict) else value
    body = payload.encode() if isinstance(payload, str) else payload
    row = {
        "partition_id": 0,
        "log_offset": next(_positions),
        "topic": "t",
        "appended_at": NOON,
    }
    return {**row, "msg_key": None, "msg_value": body, **changes}


def make_arrow_table(spec: TableSpec, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, spec: TableSpec | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame using a table spec or a DDL schema such as ``"id int, name string"``."""
    if isinstance(spec, str):
        spec = TableSpec("rows", dict(column.split() for column in spec.split(", ")))
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict | tuple]) -> str:
    """Write each table's rows round-robin to three Parquet files; omitted tables are empty."""
    for spec in INPUT_TABLES:
        path = Path(spec.path(str(data_dir)))
        path.mkdir(parents=True)
        for part in range(3):
            rows = rows_by_table.get(spec.name, [])[part::3]
            pq.write_table(make_arrow_table(spec, rows), path / f"part-{part}.parquet")
    return str(data_dir)


class FileStreamSource:
    """A directory-backed streaming source for tests; each ``deliver`` call writes one file."""

    def __init__(self, folder: Path, spec: TableSpec) -> None:
        folder.mkdir()
        self._folder = folder
        self._spec = spec
        self._deliveries = count(1)

    def deliver(self, *rows: dict | tuple) -> None:
        batch_number = next(self._deliveries)
        path = self._folder / f"{batch_number}.parquet"
        pq.write_table(make_arrow_table(self._spec, rows), path)
        os.utime(path, (batch_number, batch_number))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return stream_folder(
            spark, str(self._folder), self._spec.ddl, files_per_batch=1
        )


def read_deduplicated_events(spec: TableSpec, data_dir: str) -> list[dict]:
    """Return the first valid row for each ``event_id``, computed in pure Python."""
    first_by_event_id = {}
    for row in sorted(read_rows(spec, data_dir), key=lambda row: row["record_id"]):
        is_valid = (
            row["event_id"] and row["event_time"] and 0 < (row["amount"] or 0) < 1e22
        )
        if is_valid and row.get("status", "failed") in ("succeeded", "failed"):
            first_by_event_id.setdefault(row["event_id"], row)
    return list(first_by_event_id.values())


def read_rows(spec: TableSpec, data_dir: str) -> list[dict]:
    return pq.read_table(spec.path(data_dir)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(spec.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""
    non_float_key = [
        (v is not None, v) for v in (None if isinstance(v, float) else v for v in row)
    ]
    return non_float_key, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    return sorted(
        (tuple(record.values()) for record in to_records(result)), key=_sort_key
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.column_names
        expected = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
