"""Jobs with a work folder carry on from their last run."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import live
from tallyhouse.plans.catalog import JOBS
from tallyhouse.sources.tables import ORDER_EVENTS, ORDER_MESSAGES, PAYMENT_EVENTS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    time_at,
    order,
    payment,
    to_sorted_rows,
    write_tables,
)


def append_parquet_file(data_dir, spec, rows):
    pq.write_table(make_arrow_table(spec, rows), f"{spec.path(data_dir)}/later.parquet")


def test_a_second_run_without_new_input_changes_nothing(spark, data_dirs, tmp_path):
    def run_twice(job):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        first, second = (
            job(session, data_dirs["awkward"], str(tmp_path)).toArrow() for _ in "12"
        )
        assert first.num_rows > 0, job.__name__
        assert_same_rows(second, first)

    resumable = [
        job for job in JOBS.values() if "work_dir" in inspect.signature(job).parameters
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert len(list(pool.map(run_twice, resumable))) > 10


def test_a_session_stays_open_from_one_run_to_the_next(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_events=[order("a", time_at(0))])
    assert live.stream_buyer_sessions(spark, data_dir, str(tmp_path)).isEmpty()
    append_parquet_file(
        data_dir, ORDER_EVENTS, [order("b", time_at(20)), order("c", time_at(300))]
    )
    sessions = live.stream_buyer_sessions(spark, data_dir, str(tmp_path))
    assert to_sorted_rows(sessions) == [("u1", time_at(0), time_at(20), 2, 20.0)]


@pytest.mark.parametrize(
    ("first", "second", "unrelated"),
    [(1, 60, 0), (30, 0, 40_000)],
    ids=["heats up", "cools down"],
)
def test_joins_resume_when_an_order_changes_heat(
    at_scale, tmp_path, first, second, unrelated
):
    def run():
        with ThreadPoolExecutor() as pool:
            jobs = live.stream_order_payment_join, live.stream_unpaid_orders
            return list(
                pool.map(lambda job: job(at_scale, data_dir, str(tmp_path)), jobs)
            )

    at_scale.conf.set("spark.sql.shuffle.partitions", "2")
    events = [order(f"e{n}") for n in range(first + second)]
    data_dir = write_tables(
        tmp_path / "data",
        order_events=[*events[:first], order("never paid", order_id="o2")],
        payment_events=[payment("early", time_at(1))],
    )
    run()
    others = [order(None, order_id=f"other {n}") for n in range(unrelated)]
    append_parquet_file(
        data_dir,
        ORDER_EVENTS,
        [*events[first:], *others, order("z", time_at(300), order_id="o3")],
    )
    payments = [payment("late", time_at(2)), payment("z", time_at(300), order_id="o4")]
    append_parquet_file(data_dir, PAYMENT_EVENTS, payments)
    pairs, notices = run()
    assert pairs.count() == pairs.distinct().count() == 2 * len(events)
    assert to_sorted_rows(notices.select("event_id")) == [("never paid",)]
