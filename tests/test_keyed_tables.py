"""Tests for Parquet and JDBC keyed tables. JDBC uses Spark's bundled Derby, embedded in memory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.keyed import ParquetTable
from tallyhouse.sources.tables import MINUTE_METRICS, TableSpec
from tests.support import time_at, make_dataframe, to_sorted_rows

A1 = (time_at(0), "a", 1.0)
B2 = (time_at(1), "b", 2.0)
B5 = (time_at(1), "b", 5.0)
C3 = (time_at(90), "c", 3.0)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, MINUTE_METRICS, values)


@pytest.fixture
def open_parquet(spark, tmp_path):
    return lambda **options: ParquetTable(
        spark, str(tmp_path), MINUTE_METRICS, **options
    )


@pytest.fixture(params=["open_parquet", "open_derby"])
def open_table(request):
    return request.getfixturevalue(request.param)


def test_crash_before_commit_leaves_table_unchanged(open_parquet, rows, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    open_parquet().upsert(rows(A1, B2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", raise_storage_error)
        open_parquet().upsert(rows(B5, C3))
    assert to_sorted_rows(open_parquet().read()) == [A1, B2]
    assert len(open_parquet().unused()) == 1


def test_compaction_preserves_rows_and_deletes_only_current_run_directories(
    open_parquet, rows, tmp_path
):
    open_parquet().upsert(rows(A1, B2))
    (previous_run_dir,) = (tmp_path / "data").iterdir()

    table = open_parquet(fold_after=2, keep_for=timedelta(0))
    for value in range(5):
        table.upsert(
            rows((time_at(1), "b", float(value)), (time_at(value), "new", 1.0))
        )
    expected = sorted(
        [A1, (time_at(1), "b", 4.0), *[(time_at(n), "new", 1.0) for n in range(5)]]
    )
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(open_parquet().read())
        == expected
    )
    assert [Path(directory) for directory in table.unused()] == [previous_run_dir]
    assert len(list((tmp_path / "data").iterdir())) <= 3


def test_in_flight_query_can_read_superseded_snapshot(open_parquet, rows):
    table = open_parquet()
    table.upsert(rows(A1))
    snapshot_df = table.read()
    table.replace(rows(B2))
    assert to_sorted_rows(snapshot_df) == [A1]


def test_commit_conflict_retries_with_next_version(open_parquet, rows, monkeypatch):
    table = open_parquet()
    table.upsert(rows(A1))
    table.upsert(rows(B2))
    versions_dir = Path(table.path) / "versions"
    original_move_to = SharedPath.move_to

    def move_after_concurrent_rollback(source, destination):
        (versions_dir / f"{3:012}").write_text((versions_dir / f"{1:012}").read_text())
        original_move_to(source, destination)

    monkeypatch.setattr(SharedPath, "move_to", move_after_concurrent_rollback)
    table.upsert(rows(C3))
    assert to_sorted_rows(open_parquet().read()) == [A1, C3]
    assert not list(versions_dir.glob("draft*"))


def test_supports_concurrent_upserts_and_compaction(open_parquet, rows):
    table = open_parquet(fold_after=2)

    def upsert_metric(name):
        for value in range(3):
            table.upsert(
                rows((time_at(0), name, float(value)), (time_at(value + 1), name, 0.0))
            )

    with ThreadPoolExecutor() as pool:
        list(pool.map(upsert_metric, "abc"))
    expected = {time_at(0): 2.0, time_at(1): 0.0, time_at(2): 0.0, time_at(3): 0.0}
    assert to_sorted_rows(table.read()) == [
        (t, name, v) for t, v in expected.items() for name in "abc"
    ]


def test_seed_files_are_never_modified(open_parquet, rows, tmp_path):
    seed_dir = tmp_path / "original"
    rows(A1, B2).write.parquet(str(seed_dir))
    original_contents = {file: file.read_bytes() for file in seed_dir.iterdir()}

    table = open_parquet(fold_after=2, keep_for=timedelta(0))
    table.start_from(str(seed_dir))
    for _ in range(3):
        table.upsert(rows(B5, C3))
        assert to_sorted_rows(open_parquet().read()) == [A1, B5, C3]
    table.replace(rows())
    assert {file: file.read_bytes() for file in seed_dir.iterdir()} == original_contents


def test_reading_recent_rows_prunes_date_partitions(open_parquet, rows):
    def get_input_partitions(df):
        return {Path(file).parent.name for file in df.inputFiles()}

    table = open_parquet()
    daily_rows = [(time_at(1440 * day), "a", 1.0) for day in range(4)]
    for batch in (daily_rows, daily_rows[1:]):
        table.upsert(rows(*batch))
    latest_df = table.read_newest("window_start")
    recent_df = table.read_since(int(daily_rows[2][0].timestamp()) * 10**6)
    assert (to_sorted_rows(latest_df), len(get_input_partitions(latest_df))) == (
        daily_rows[3:],
        1,
    )
    assert (to_sorted_rows(recent_df), len(get_input_partitions(recent_df))) == (
        daily_rows[2:],
        2,
    )


def test_key_lookup_prunes_buckets(spark, tmp_path):
    spec = TableSpec(
        "t", {"id": "bigint", "value": "bigint"}, key=("id",), bucketed_by="id"
    )
    table = ParquetTable(spark, str(tmp_path), spec)
    table.upsert(spark.range(400).selectExpr("id", "id AS value"))
    bucket_rows = to_sorted_rows(table.read_buckets(spark.range(7, 8)))
    assert (7, 7) in bucket_rows and len(bucket_rows) < 50


def test_timestamp_statistics_are_written_regardless_of_session_config(
    at_scale, tmp_path
):
    at_scale.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    table = ParquetTable(at_scale, str(tmp_path), MINUTE_METRICS)
    table.upsert(make_dataframe(at_scale, MINUTE_METRICS, [A1]))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == time_at(0)
    assert at_scale.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
