"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import UniquePath


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> UniquePath:
    """Return a unique path under the shared directory."""
    return UniquePath(spark, get_shared_root(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads the result.

    This truncates the lineage, so downstream stages do not recompute the data, even after an
    executor is lost. The output directory is removed when the application exits.
    """
    return _store(rows, new_shared_path(rows.sparkSession, label))


def _store(rows: DataFrame, output_dir: UniquePath) -> DataFrame:
    rows.write.parquet(output_dir.path)
    output_dir.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir.path)


class ScratchSpace:
    """Context manager that stores DataFrames like :func:`materialize` and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[UniquePath] = []

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        self._folders.append(new_shared_path(rows.sparkSession, label))
        return _store(rows, self._folders[-1])

    def replace(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows``, then delete all earlier results in this scratch space."""
        materialized_df = self.store(rows, label)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return materialized_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def set_aside(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, truncating the lineage.

    Unlike :class:`ScratchSpace`, this registers no path for cleanup at application exit, so a
    long-running stream can safely call it in every micro-batch.
    """
    temp_dir = new_shared_path(rows.sparkSession, label)
    try:
        rows.write.parquet(temp_dir.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(temp_dir.path)
    finally:
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
