"""Tests for state partitioning and checkpointing when a backlog is processed in a single pass."""

from pathlib import Path

import pytest

from tallyhouse.operators.skew import BROADCAST_BYTES_CONF
from tallyhouse.plans import drills, live
from tallyhouse.sources.files import SharedPath
from tallyhouse.streaming import flows
from tests.support import time_at, message, order, payment, to_sorted_rows, write_tables


class BacklogHarness:
    """Run a job on a small input that simulates a backlog of two state partitions per core."""

    def __init__(self, spark, base_dir: Path, monkeypatch):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        self.spark.conf.set("spark.checkpoint.dir", str(base_dir / "shared"))
        self._shares = 2 * spark.sparkContext.defaultParallelism
        self.spark.conf.set("spark.sql.shuffle.partitions", self._shares)
        self.one_wave = max(2, self._shares // 2)
        self._folder = base_dir
        self._monkeypatch = monkeypatch

    def run(self, job, **tables):
        data_dir = write_tables(self._folder / "data", **tables)
        size_bytes = sum(
            SharedPath(self.spark, f"{data_dir}/{name}.parquet").size()
            for name in tables
        )
        self._monkeypatch.setattr(
            flows, "_BYTES_PER_STATE_PARTITION", size_bytes // self._shares + 1
        )
        return job(self.spark, data_dir)

    def state(self, pattern):
        return list(self._folder.glob(f"shared/*/progress/*/state/*/{pattern}"))

    def state_partitions(self):
        return len({path.name for path in self.state("[0-9]*")})


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    return BacklogHarness(spark, tmp_path, monkeypatch)


def test_state_partitions_scale_with_square_root_of_backlog_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(flows, "_BYTES_PER_STATE_PARTITION", 1)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 25 * cores)

    def get_partition_count(size_bytes):
        path = tmp_path / str(size_bytes)
        path.write_bytes(bytes(size_bytes))
        return flows.StreamSettings.for_backlog(
            session, "unused", [str(path)]
        ).state_partitions

    partition_counts = [
        get_partition_count(factor * cores**2) for factor in (0, 4, 400, 900)
    ]
    assert partition_counts == [2, 2 * cores, 20 * cores, 25 * cores]


def test_late_data_stream_uses_one_state_partition_per_core(backlog):
    metrics_df = backlog.run(drills.stream_late_data, order_messages=[message(order())])
    assert to_sorted_rows(metrics_df) == [(time_at(0), 1, 10.0)]
    assert backlog.state_partitions() == backlog.one_wave


def test_restart_restores_deduplication_state_with_one_partition_per_core(backlog):
    pre_restart_message = message(
        order("a"), appended_at=drills.DEFAULT_STOP.replace(hour=0)
    )
    messages = [pre_restart_message, message(order("a")), message(order("b"))]
    metrics_df = backlog.run(drills.stream_resume, order_messages=messages)
    assert to_sorted_rows(metrics_df) == [
        (time_at(0), "orders", 2.0),
        (time_at(0), "revenue", 20.0),
    ]
    assert backlog.state_partitions() == backlog.one_wave


def test_flows_under_load_use_one_state_partition_per_core(backlog):
    progress_df = backlog.run(
        drills.stream_progress_metrics, order_messages=[message(order())]
    )
    input_rows_by_flow = dict(
        to_sorted_rows(progress_df.groupBy("flow").sum("input_rows"))
    )
    assert input_rows_by_flow == {
        "dead_letters": 1,
        "order_minutes": 1,
        "product_windows": 1,
    }
    assert backlog.state_partitions() == backlog.one_wave


def test_large_backlog_checkpoints_state_as_snapshots_without_changelogs(backlog):
    unpaid_df = backlog.run(
        live.stream_unpaid_orders,
        order_events=[order("paid"), order("unpaid", order_id="o2")],
        payment_events=[payment(event_time=time_at(30))],
    )
    assert to_sorted_rows(unpaid_df) == [("unpaid", "o2", 10.0, time_at(30))]
    assert backlog.state("**/1.zip") and not backlog.state("**/*.changelog")


def test_order_status_stream_uses_one_state_partition_per_core(backlog):
    backlog.spark.conf.set(BROADCAST_BYTES_CONF, "0")
    statuses = ["failed", "succeeded", "failed", "failed"]
    attempts = [
        payment(f"e{n}", time_at(n), status=status) for n, status in enumerate(statuses)
    ]
    status_df = backlog.run(live.stream_order_status, payment_events=attempts)
    assert to_sorted_rows(status_df) == [("o1", "failed", "m1", time_at(3), 4, 2)]
    assert backlog.state_partitions() == backlog.one_wave
