"""Primary-key tables with idempotent upserts."""

import json
import operator
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import timedelta
from functools import partial
from threading import Lock
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    DAY,
    timestamp_literal,
    to_micros,
    collect_epoch_micros,
    utc_date,
)
from tallyhouse.session import PARQUET_MICROS_CONF, scoped_conf
from tallyhouse.sources.files import UniquePath, SharedPath, empty_dataframe
from tallyhouse.sources.tables import TableSpec

# Serialize commits within a process, regardless of the file system's guarantees.
_commit_lock = Lock()

_BUCKETS = 16
_PART = "part"

# Partition pruning predicate: takes an epoch day or bucket ID and returns whether to read it.
PartitionFilter = Callable[[int], bool]


class KeyedTable(Protocol):
    """A primary-key table whose writes are atomic and fail on constraint violations."""

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""

    def read_newest(self, time_col: str) -> DataFrame:
        """Return current rows with the latest value of a key column, avoiding a full scan."""

    def read_since(self, since_micros: int) -> DataFrame:
        """Return current rows dated at or after ``since_micros`` (epoch microseconds)."""

    def read_buckets(self, rows: DataFrame) -> DataFrame:
        """Return all current rows that match ``rows`` on the bucket column; may include others."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and overwrite existing ones. Values are never accumulated."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""


def enforce_constraints(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to the table schema and add lazy unique-key and NOT NULL assertions."""
    key_sql = ", ".join(spec.key)
    checks = [
        f"WHEN {name} IS NULL THEN 'null {name} at key '" for name in spec.required
    ]
    checks.append(
        f"WHEN row_number() OVER (PARTITION BY {key_sql} ORDER BY {key_sql}) > 1 THEN 'repeated key '"
    )
    message = f"'{spec.name}: ' || _fault || string(struct({key_sql}))"
    return (
        rows.selectExpr(
            *[f"CAST({name} AS {sql_type})" for name, sql_type in spec.columns.items()]
        )
        .withColumn("_fault", F.expr(f"CASE {' '.join(checks)} END"))
        .filter(f"assert_true(_fault IS NULL, {message}) IS NULL")
        .drop("_fault")
    )


class ParquetTable:
    """A merge-on-read keyed table in Parquet, for clusters without a database or table format.

    Each write creates a directory under ``data``, then commits a numbered manifest of the table's
    directories under ``versions``. Readers take each key from the latest listed directory that
    contains it, so upsert cost scales with the incoming rows and a crash leaves the table
    unchanged. Recent directories are compacted once there are more than ``fold_after`` in total.
    Each directory is partitioned by UTC day or bucket, and reads list only the partitions needed.

    Multiple applications can write concurrently if renames never overwrite an existing file, as
    on HDFS. On a commit conflict, the writer retries with the next version number.

    Files written by this instance are deleted ``keep_for`` after being superseded, which limits how
    long a query can keep reading them. Files from earlier runs are not deleted; see :meth:`unused`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        fold_after: int = 24,
        keep_for: timedelta = timedelta(hours=1),
    ) -> None:
        self.path = path
        self.spec = spec
        self._spark = spark
        self._fold_after = fold_after
        self._keep_for = keep_for
        self._versions = f"{path}/versions"
        self._in_use: list[UniquePath] = []
        self._unused_since: dict[UniquePath, float] = {}

    def read(self) -> DataFrame:
        _, data_dirs = self._newest_version()
        return self._merge(data_dirs)

    def read_newest(self, time_col: str) -> DataFrame:
        _, data_dirs = self._newest_version()
        days = [day for data_dir in data_dirs for day in self._parts(data_dir)]
        predicate, is_recent = None, F.lit(True)
        if time_col == self.spec.dated_by and days:
            predicate = partial(operator.eq, max(days))
            is_recent = F.col(time_col) >= timestamp_literal(max(days) * to_micros(DAY))
        latest = collect_epoch_micros(
            self._scan(data_dirs, predicate).filter(is_recent), F.max(time_col)
        )
        return self._merge(data_dirs, predicate).filter(
            F.col(time_col) == timestamp_literal(latest)
        )

    def read_since(self, since_micros: int) -> DataFrame:
        _, data_dirs = self._newest_version()
        recent_df = self._merge(
            data_dirs, lambda day: day >= since_micros // to_micros(DAY)
        )
        return recent_df.filter(
            F.col(self.spec.dated_by) >= timestamp_literal(since_micros)
        )

    def read_buckets(self, rows: DataFrame) -> DataFrame:
        _, data_dirs = self._newest_version()
        buckets = rows.agg(F.collect_set(self._part_of())).first()[0]
        return self._merge(data_dirs, lambda bucket: bucket in buckets)

    def upsert(self, rows: DataFrame) -> None:
        data_dir = self._write(enforce_constraints(rows, self.spec))
        if not self._has_rows(data_dir.name):
            data_dir.remove()
            return
        data_dirs = self._publish(
            lambda current_dirs: [*current_dirs, data_dir.name], data_dir
        )
        if len(data_dirs) > self._fold_after:
            self._fold(self._cheap_to_fold(data_dirs))

    def replace(self, rows: DataFrame) -> None:
        data_dir = self._write(enforce_constraints(rows, self.spec))
        self._publish(lambda _: [data_dir.name], data_dir)

    def start_from(self, path: str) -> None:
        """Initialize a new table from existing Parquet files, without copying or modifying them.

        The files must already satisfy the table's constraints and remain in place while it is in
        use. A table that has already been written to keeps its contents.
        """
        source_path = SharedPath(self._spark, path).absolute
        self._publish(lambda current_dirs: current_dirs or [source_path])

    def unused(self) -> list[str]:
        """List data directories not in the latest manifest. Delete old ones with storage tools."""
        all_dirs = SharedPath(self._spark, f"{self.path}/data").children()
        _, active_dirs = self._newest_version()
        return [
            self._location(data_dir)
            for data_dir in all_dirs
            if data_dir not in active_dirs
        ]

    def _location(self, data_dir: str) -> str:
        """Resolve a manifest entry. Table-owned entries are relative so the table can be moved."""
        return data_dir if "/" in data_dir else f"{self.path}/data/{data_dir}"

    def _part_of(self) -> Column | None:
        if self.spec.dated_by:
            return F.unix_date(utc_date(self.spec.dated_by))
        if self.spec.bucketed_by:
            return F.pmod(F.xxhash64(self.spec.bucketed_by), F.lit(_BUCKETS))
        return None

    def _parts(self, data_dir: str) -> list[int]:
        names = SharedPath(self._spark, self._location(data_dir)).children(f"{_PART}=*")
        return [int(name.partition("=")[2]) for name in names]

    def _has_rows(self, data_dir: str) -> bool:
        """Check for partitions, which imply rows, then use ``take`` (less I/O than ``isEmpty``)."""
        return bool(
            self._parts(data_dir) or self._scan([data_dir]).select(F.lit(1)).take(1)
        )

    def _scan(
        self, data_dirs: Sequence[str], predicate: PartitionFilter | None = None
    ) -> DataFrame:
        """Scan matching partitions. Unpartitioned data, such as seed files, is read in full."""
        paths = []
        for data_dir in data_dirs:
            location, partitions = self._location(data_dir), (
                self._parts(data_dir) if predicate else []
            )
            selected = [
                f"{location}/{_PART}={value}" for value in filter(predicate, partitions)
            ]
            paths += selected if partitions else [location]
        if not paths:
            return empty_dataframe(self._spark, self.spec.ddl)
        return self._spark.read.schema(self.spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame) -> UniquePath:
        data_dir = UniquePath(self._spark, f"{self.path}/data", "rows")
        partition_expr = self._part_of()
        partition_cols = {} if partition_expr is None else {_PART: partition_expr}
        sorted_df = rows.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, *self.spec.key
        )
        session = rows.sparkSession
        is_set = all(
            session.conf.get(key) == value for key, value in PARQUET_MICROS_CONF.items()
        )
        with nullcontext() if is_set else scoped_conf(session, PARQUET_MICROS_CONF):
            sorted_df.write.parquet(
                data_dir.path, partitionBy=list(partition_cols) or None
            )
        return data_dir

    def _newest_version(self) -> tuple[int, list[str]]:
        """Return the latest version number and its data directories, oldest first."""
        name = SharedPath(self._spark, self._versions).last_child("[0-9]*")
        if name is None:
            return 0, []
        manifest = SharedPath(self._spark, f"{self._versions}/{name}")
        return int(name), json.loads(manifest.read_text())

    def _publish(
        self, update: Callable[[list[str]], list[str]], *new_dirs: UniquePath
    ) -> list[str]:
        """Apply ``update`` to the latest manifest and commit the result, retrying on conflict."""
        with _commit_lock:
            while True:
                version, current_dirs = self._newest_version()
                data_dirs = update(current_dirs)
                manifest = UniquePath(self._spark, self._versions, "draft")
                manifest.write_text(json.dumps(data_dirs))
                try:
                    manifest.move_to(f"{self._versions}/{version + 1:012}")
                    break
                except FileExistsError:
                    manifest.remove()
            self._in_use += [*new_dirs, manifest]
            self._expire(needed=[*data_dirs, manifest.name])
        return data_dirs

    def _expire(self, needed: Sequence[str]) -> None:
        """Mark this instance's unreferenced files and delete those past the retention period."""
        now = time.monotonic()
        self._unused_since |= {
            path: now for path in self._in_use if path.name not in needed
        }
        self._in_use = [path for path in self._in_use if path.name in needed]
        for path, unused_since in list(self._unused_since.items()):
            if now - unused_since >= self._keep_for.total_seconds():
                path.remove()
                del self._unused_since[path]

    def _cheap_to_fold(self, data_dirs: list[str]) -> list[str]:
        """Select recent directories for compaction.

        Stop at one larger than all newer ones combined, so historical data is rarely rewritten.
        """
        sizes = [
            SharedPath(self._spark, self._location(data_dir)).size()
            for data_dir in data_dirs
        ]
        start = len(data_dirs) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return data_dirs[start:]

    def _fold(self, data_dirs: list[str]) -> None:
        """Compact directories into one, unless a concurrent writer has replaced any of them."""
        compacted = self._write(self._merge(data_dirs))

        def update_manifest(current_dirs: list[str]) -> list[str]:
            if not set(data_dirs) <= set(current_dirs):
                return current_dirs
            start = current_dirs.index(data_dirs[0])
            return [
                *current_dirs[:start],
                compacted.name,
                *current_dirs[start + len(data_dirs) :],
            ]

        self._publish(update_manifest, compacted)

    def _merge(
        self, data_dirs: Sequence[str], predicate: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        The oldest directory usually holds most of the data, so it is anti-joined, not aggregated.
        """
        if len(data_dirs) < 2:
            return self._scan(data_dirs, predicate)
        base_dir, *delta_dirs = data_dirs
        key_cols = list(self.spec.key)
        changes_df = latest_df = self._scan(delta_dirs, predicate)
        if len(delta_dirs) > 1:
            dir_name = F.regexp_extract("_metadata.file_path", r".*/data/([^/]+)/", 1)
            versioned_df = changes_df.withColumn(
                "_write", F.find_in_set(dir_name, F.lit(",".join(delta_dirs)))
            )
            latest_values = [
                F.max_by(name, "_write").alias(name) for name in self.spec.values
            ]
            latest_df = versioned_df.groupBy(key_cols).agg(*latest_values)
        unchanged_df = self._scan([base_dir], predicate).join(
            changes_df, key_cols, "left_anti"
        )
        return unchanged_df.unionByName(latest_df).select(*self.spec.columns)
