"""Tests for streaming flows across micro-batches and restarts, using the RocksDB state store."""

import json
import re
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.events import ORDER, PAYMENT
from tallyhouse.functions.times import DAY, SECOND
from tallyhouse.operators.parsing import validate_events
from tallyhouse.operators.skew import SkewProfile
from tallyhouse.plans import drills, live_sql, quality
from tallyhouse.sources.files import read_folder
from tallyhouse.sources.keyed import ParquetTable
from tallyhouse.sources.tables import (
    MESSAGES,
    MINUTE_METRICS,
    OFFSET_SNAPSHOTS,
    ORDER_EVENTS,
    ORDER_MESSAGES,
    PAYMENT_EVENTS,
    PAYMENT_MESSAGES,
    PRODUCT_WINDOW_METRICS,
)
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming import (
    archive,
    arrivals,
    lag_watch,
    marketplace,
    matching,
    order_status,
    orders,
)
from tallyhouse.streaming.arrivals import ArrivalPolicy, EndOfInputSignal
from tallyhouse.streaming.flows import (
    Flow,
    FlowFailedError,
    StreamSettings,
    append_writer,
    foreach_batch_writer,
    run_flows,
    start_flows,
)
from tallyhouse.streaming.progress import FLOW_PROGRESS, ProgressLog, get_kafka_backlog
from tallyhouse.streaming.replay import Replay, run_replays
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    time_at,
    make_dataframe,
    message,
    order,
    payment,
    read_rows,
    to_records,
    to_sorted_rows,
    run_sql,
    parametrize_jobs,
)

STATUS_TABLES = order_status.ORDER_STATUS, order_status.FAILED_ATTEMPTS


class StreamingHarness:
    """Per-test sources, sinks and checkpoints. Each ``run`` restarts from the latest checkpoint."""

    def __init__(self, spark, base_dir):
        self.settings = StreamSettings(str(base_dir / "progress"), state_partitions=2)
        self._spark = spark
        self._folder = base_dir

    def feed(self, spec):
        return FileStreamSource(self._folder / f"feed-{spec.name}", spec)

    def path(self, name):
        return str(self._folder / name)

    def table(self, spec):
        return ParquetTable(self._spark, self.path(spec.name), spec)

    def appended(self, spec):
        return read_folder(self._spark, self.path(spec.name), spec.ddl)

    def progress_log(self, get_delivered=None):
        return ProgressLog(
            self._spark, self.settings, self.table(FLOW_PROGRESS), get_delivered
        )

    def run(self, *flows):
        return run_flows(self._spark, flows, self.settings)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def read_valid_events(spark, source, event_type=ORDER):
    return validate_events(source.stream(spark), event_type).accepted


def orders_per_minute(table):
    counts_df = table.read().filter(F.col("metric_name") == "orders")
    return dict(to_sorted_rows(counts_df.select("window_start", "metric_value")))


def get_batch_progress(query):
    reports = (json.loads(progress.json) for progress in query.recentProgress)
    return [report for report in reports if "addBatch" in report["durationMs"]]


def get_state_row_counts(running_flows, flow_name):
    """Return each stateful operator's state row count after the flow's last micro-batch."""
    *_, report = get_batch_progress(running_flows.queries[flow_name])
    return [operator["numRowsTotal"] for operator in report["stateOperators"]]


@pytest.mark.parametrize("split_ids", [False, True])
@pytest.mark.parametrize("forget_ids", [False, True])
def test_watermark_takes_effect_one_batch_late(spark, rig, forget_ids, split_ids):
    batches = [
        [("a", time_at(0, 10)), ("a", time_at(0, 10)), ("b", time_at(30))],
        [("behind but accepted", time_at(5))],
        [
            ("late", time_at(5, 30)),
            ("at the limit", time_at(20)),
            ("just ahead", time_at(20, 1)),
        ],
        [("h", time_at(40, 30))],
        [("revises its minute", time_at(40, 30))],
        [("late too", time_at(30, 10)), ("a", time_at(40))],
    ]
    source = rig.feed(MESSAGES)
    table = rig.table(MINUTE_METRICS)
    for events in batches:
        source.deliver(*[message(order(*event)) for event in events])
    policy = ArrivalPolicy(forget_ids=forget_ids, split_ids=split_ids)
    flow = marketplace.order_minute_flow(
        read_valid_events(spark, source), table, policy
    )
    with rig.progress_log():
        rig.run(flow)

    last_count = 3 if forget_ids else 2
    assert orders_per_minute(table) == {
        time_at(0): 1,
        time_at(5): 1,
        time_at(20): 1,
        time_at(30): 1,
        time_at(40): last_count,
    }
    assert (
        sum(row["late_rows"] for row in to_records(rig.table(FLOW_PROGRESS).read()))
        == 3
    )


@pytest.mark.parametrize("split_ids", [False, True])
def test_restart_restores_offsets_windows_dedup_state_and_watermark(
    spark, rig, split_ids
):
    source = rig.feed(MESSAGES)
    policy = ArrivalPolicy(split_ids=split_ids)

    def run_query():
        table = rig.table(MINUTE_METRICS)
        flow = marketplace.order_minute_flow(
            read_valid_events(spark, source), table, policy
        )
        return rig.run(flow).queries["order_minutes"]

    source.deliver(message(order("a", time_at(30))), message(order("b", time_at(30))))
    run_query()
    events = [
        ("a", time_at(31)),
        ("c", time_at(0)),
        ("c", time_at(30)),
        ("d", time_at(20)),
    ]
    source.deliver(*[message(order(*event)) for event in events])
    assert sum(
        report["numInputRows"] for report in get_batch_progress(run_query())
    ) == len(events)
    assert orders_per_minute(rig.table(MINUTE_METRICS)) == {time_at(30): 3}


def test_flows_pass_unsupported_operation_check_without_sorting(
    spark, rig, monkeypatch
):
    """The flows disable this Spark check, so run it here on every operation except sorting."""
    source = rig.feed(MESSAGES)
    valid_orders_df, valid_payments_df = (
        read_valid_events(spark, source, event_type) for event_type in (ORDER, PAYMENT)
    )
    orders_df, payments_df = (
        rig.feed(spec).stream(spark) for spec in (ORDER_EVENTS, PAYMENT_EVENTS)
    )
    monkeypatch.setattr(type(orders_df), "sortWithinPartitions", lambda df, *cols: df)
    flows = [
        marketplace.order_minute_flow(valid_orders_df, rig.table(MINUTE_METRICS)),
        marketplace.payment_minute_flow(valid_payments_df, rig.table(MINUTE_METRICS)),
        marketplace.product_window_flow(
            valid_orders_df, rig.table(PRODUCT_WINDOW_METRICS)
        ),
        orders.bounded_dedup_flow(orders_df, rig.path("passed")),
        orders.region_revenue_flow(orders_df, rig.table(orders.REGION_WINDOWS)),
        orders.buyer_session_flow(orders_df, rig.path("sessions")),
        matching.pairing_flow(orders_df, payments_df, rig.path("pairs")),
        matching.unpaid_order_flow(orders_df, payments_df, rig.path("unpaid")),
        order_status.order_status_flow(payments_df, *map(rig.table, STATUS_TABLES)),
    ]
    rig.run(*[Flow(flow.name, flow.writer) for flow in flows])


def test_one_failing_flow_stops_the_others(spark, rig):
    source = rig.feed(MESSAGES)
    source.deliver(message(order()))
    failing_df = source.stream(spark).select(
        F.raise_error("topic").cast("int").alias("n")
    )
    flows = [
        Flow("healthy", append_writer(source.stream(spark), rig.path("healthy"))),
        Flow("broken", append_writer(failing_df, rig.path("broken"))),
    ]
    settings = StreamSettings(rig.path("progress"), trigger_every=timedelta(seconds=1))
    with start_flows(spark, flows, settings) as running_flows:
        with pytest.raises(FlowFailedError, match="'broken'"):
            running_flows.wait(timedelta(minutes=2))
        assert not any(query.isActive for query in running_flows.queries.values())


def test_flows_preserve_session_config(spark, rig):
    original_conf = spark.conf.getAll
    rig.run(
        orders.bounded_dedup_flow(
            rig.feed(ORDER_EVENTS).stream(spark), rig.path("passed")
        )
    )
    assert spark.conf.getAll == original_conf


def test_archive_and_dead_letter_writes_are_exactly_once_across_restarts(spark, rig):
    source = rig.feed(MESSAGES)
    dlq = FolderTopic("dead", rig.path("dead"))
    # The malformed payloads are synthetic test data.
    for values in ([order("a"), None], [order("a"), order("old", time_at(-1440)), "{"]):
        source.deliver(*map(message, values))
        validated = validate_events(source.stream(spark), ORDER)
        rig.run(
            archive.archive_flow(validated.accepted, ORDER, rig.path("archive")),
            marketplace.dead_letter_flow([validated.rejects], dlq),
        )

    archived_df = archive.read_archive(spark, ORDER, rig.path("archive"))
    today = time_at(0).date()
    assert to_sorted_rows(archived_df.select("event_id", "event_date")) == [
        *[("a", today)] * 2,
        ("old", today - DAY),
    ]
    dead_letter = {"source_topic": "t", "error_reason": "unsupported schema version"}
    dlq_rows = to_records(dlq.read(spark).orderBy("log_offset"))
    assert [(row["msg_key"], json.loads(row["msg_value"])) for row in dlq_rows] == [
        (None, dead_letter),
        (None, {**dead_letter, "raw_payload": "{"}),
    ]


def test_checkpoint_loss_preserves_dead_letters_and_fails_flow_that_would_lose_rows(
    spark, rig
):
    source = rig.feed(MESSAGES)
    dlq = FolderTopic("dead", rig.path("dead"))
    validated = validate_events(source.stream(spark), ORDER)
    dlq_flow = marketplace.dead_letter_flow([validated.rejects], dlq)
    archive_flow = archive.archive_flow(validated.accepted, ORDER, rig.path("archive"))
    # The malformed payloads are synthetic test data.
    for payload in "abc":
        source.deliver(message(payload))
    rig.run(dlq_flow, archive_flow)

    source.deliver(message("d"), message("e"))
    new_settings = StreamSettings(rig.path("new-progress"))
    single_batch = validate_events(
        FolderTopic("t", rig.path("feed-messages")).stream(spark), ORDER
    )
    run_flows(
        spark, [marketplace.dead_letter_flow([single_batch.rejects], dlq)], new_settings
    )
    dead_letters = [json.loads(row["msg_value"]) for row in to_records(dlq.read(spark))]
    assert sorted(record["raw_payload"] for record in dead_letters) == list("abcde")
    with pytest.raises(ValueError, match="written under other progress"):
        run_flows(spark, [archive_flow], new_settings)


def test_join_rejects_restart_with_different_salting(spark, rig):
    streams = [rig.feed(spec).stream(spark) for spec in (ORDER_EVENTS, PAYMENT_EVENTS)]
    rig.run(matching.pairing_flow(*streams, rig.path("pairs")))
    salted_flow = matching.pairing_flow(
        *streams, rig.path("pairs"), order_skew=SkewProfile(lanes={0: 2})
    )
    with pytest.raises(ValueError, match="laid out differently"):
        rig.run(salted_flow)


def test_marketplace_parses_each_topic_in_only_one_flow(spark, rig, capsys):
    sources = [rig.feed(spec) for spec in (ORDER_MESSAGES, PAYMENT_MESSAGES)]
    topics = [
        FolderTopic(n, rig.path(n))
        for n in ("feed-order_messages", "feed-payment_messages")
    ]
    dlq = FolderTopic("dead", rig.path("dead"))
    metrics_table = rig.table(MINUTE_METRICS)
    job = marketplace.Marketplace(
        *topics, dlq, metrics_table, rig.table(PRODUCT_WINDOW_METRICS)
    )
    with job.start(spark, replace(rig.settings, trigger_every=SECOND / 5)) as flows:
        sources[0].deliver(message(order()), message(None))
        sources[1].deliver(message(payment()))
        flows.catch_up()
        parsing_flows = []
        for name, query in flows.queries.items():
            query.explain()
            parsing_flows += [name] * ("from_json(" in capsys.readouterr().out)
    assert parsing_flows == ["landed_orders", "landed_payments"]
    assert (
        orders_per_minute(metrics_table) == {time_at(0): 1}
        and dlq.read(spark).count() == 1
    )


def test_order_status_evicts_failed_payment_state(spark, rig, monkeypatch):
    monkeypatch.setattr(arrivals, "_CLOCK_TOLERANCE", timedelta(0))
    source = rig.feed(PAYMENT_EVENTS)
    source.deliver(*[payment(f"e{n}", time_at(n), status="failed") for n in range(9)])
    source.deliver(payment("late success", time_at(5, 30)))
    flow = order_status.order_status_flow(
        source.stream(spark), *map(rig.table, STATUS_TABLES)
    )
    summary_count, id_count, _ = get_state_row_counts(rig.run(flow), "order_status")
    assert (summary_count, id_count) == (1, 10)
    assert to_sorted_rows(rig.table(STATUS_TABLES[0]).read()) == [
        ("o1", "failed", "m1", time_at(8), 10, 3)
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_failure_after_success_updates_state_only_once(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    rig = StreamingHarness(spark, tmp_path)
    statuses = ["failed", "succeeded", "failed", "failed"]
    attempts = [
        payment(f"e{n}", time_at(n), status=s, payment_id=None)
        for n, s in enumerate(statuses)
    ]
    missing_id_payments = [
        payment("x", order_id=None),
        payment("y", order_id=""),
        payment(None, time_at(9)),
    ]
    source = rig.feed(PAYMENT_EVENTS)
    source.deliver(*attempts, *attempts, *missing_id_payments)
    flow = order_status.order_status_flow(
        source.stream(spark), *map(rig.table, STATUS_TABLES)
    )
    report, *_ = get_batch_progress(rig.run(flow).queries[flow.name])
    assert to_sorted_rows(rig.table(STATUS_TABLES[0]).read()) == [
        ("o1", "failed", None, time_at(3), 4, 2)
    ]
    assert report["stateOperators"][0]["numRowsUpdated"] == 1 + statuses.count("failed")


def test_flow_can_stream_from_archive_instead_of_topic(spark, rig):
    source = rig.feed(MESSAGES)
    table = rig.table(MINUTE_METRICS)
    archive_path = rig.path("archive")
    for events in (
        [order("a"), order("old", time_at(-1440))],
        [order("a", time_at(1)), order("b")],
    ):
        source.deliver(*map(message, events))
        rig.run(
            archive.archive_flow(read_valid_events(spark, source), ORDER, archive_path)
        )
        rig.run(
            marketplace.order_minute_flow(
                archive.stream_archive(spark, ORDER, archive_path), table
            )
        )
    assert orders_per_minute(table) == {time_at(-1440): 1, time_at(0): 2}


def test_bounded_dedup_evicts_expired_ids(spark, rig):
    source = rig.feed(ORDER_EVENTS)
    source.deliver(*[order(f"e{n}", recorded_at=time_at(0)) for n in range(50)])
    source.deliver(
        order("e0", recorded_at=time_at(9)), order("new", recorded_at=time_at(60))
    )
    flows = rig.run(
        orders.bounded_dedup_flow(source.stream(spark), rig.path(ORDER_EVENTS.name))
    )
    assert rig.appended(ORDER_EVENTS).count() == 51
    assert get_state_row_counts(flows, "retry_filter") == [1, 1]


def test_sessions_and_unpaid_notifications_wait_for_watermark(spark, rig):
    order_source = rig.feed(ORDER_EVENTS)
    payment_source = rig.feed(PAYMENT_EVENTS)
    policy = ArrivalPolicy(forget_ids=True)

    def run_queries():
        streams = order_source.stream(spark), payment_source.stream(spark)
        return rig.run(
            orders.buyer_session_flow(streams[0], rig.path("buyer_sessions"), policy),
            matching.unpaid_order_flow(*streams, rig.path("unpaid_notices"), policy),
            matching.pairing_flow(*streams, rig.path("order_payment_pairs"), policy),
        )

    order_source.deliver(
        order("a", time_at(0), order_id="paid"),
        order("b", time_at(30), order_id="unpaid"),
    )
    payment_source.deliver(
        payment("x", time_at(30), order_id="unpaid", status="failed")
    )
    run_queries()
    assert rig.appended(orders.BUYER_SESSIONS).isEmpty()
    assert rig.appended(matching.UNPAID_NOTIFICATIONS).isEmpty()

    order_source.deliver(order("c", time_at(200), order_id="new"))
    payment_source.deliver(
        payment("y", time_at(30), order_id="paid"), payment("z", time_at(200))
    )
    flows = run_queries()
    assert to_sorted_rows(rig.appended(orders.BUYER_SESSIONS)) == [
        ("u1", time_at(0), time_at(30), 2, 20.0)
    ]
    assert to_sorted_rows(rig.appended(matching.UNPAID_NOTIFICATIONS)) == [
        ("b", "unpaid", 10.0, time_at(60))
    ]
    assert to_sorted_rows(rig.appended(matching.ORDER_PAYMENT_PAIRS)) == [
        ("b", "x", "unpaid", "p1", "failed", 0.0)
    ]
    # Only the latest order and payment remain in state; the join stores a payment in two buckets.
    assert max(get_state_row_counts(flows, "order_payment_pairs")) <= 3


def run_unpaid_orders_query(spark, rig, order_rows, payment_rows, skew=SkewProfile()):
    """Run the unpaid order flow once over the given rows and return the completed query."""
    sources = rig.feed(ORDER_EVENTS), rig.feed(PAYMENT_EVENTS)
    for source, rows in zip(sources, (order_rows, payment_rows)):
        source.deliver(*rows)
    policy = ArrivalPolicy(end=EndOfInputSignal(rig.path("end")))
    policy.end.signal(spark)
    streams = (source.stream(spark) for source in sources)
    path = rig.path("unpaid_notices")
    flow = matching.unpaid_order_flow(*streams, path, policy, order_skew=skew)
    return rig.run(flow).queries[flow.name]


@pytest.mark.parametrize(
    "skew", [SkewProfile(), SkewProfile(lanes={0: 3})], ids=["calm", "busy"]
)
def test_successful_payments_are_shuffled_once_for_aggregation_and_join(
    spark, rig, capsys, skew
):
    order_ids = ["at once", "at the deadline", "too early", "too late", "", None]
    order_rows = [
        order(f"e{n}", time_at(7), order_id=order_id)
        for n, order_id in enumerate(order_ids)
    ]
    payment_times = [
        time_at(7),
        time_at(37),
        time_at(7, micros=-1),
        time_at(37, micros=1),
        time_at(99),
        time_at(99),
    ]
    payment_rows = [
        payment(f"e{n}", payment_times[n], order_id=order_id)
        for n, order_id in enumerate(order_ids)
    ]
    run_unpaid_orders_query(
        spark, rig, order_rows * 2, payment_rows * 2, skew
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(order_id") == 2
    assert to_sorted_rows(rig.appended(matching.UNPAID_NOTIFICATIONS)) == [
        ("e2", "too early", 10.0, time_at(37)),
        ("e3", "too late", 10.0, time_at(37)),
    ]


def test_dedup_does_not_shuffle_salt_or_status_columns(spark, rig, capsys):
    names = ["failed first", "paid first", "no status first", "no order first"]
    first_overrides = [{"status": "failed"}, {}, {"status": None}, {"order_id": None}]
    payment_rows = [
        payment(name, **{"order_id": name, **overrides})
        for name, overrides in zip(names, first_overrides)
    ]
    payment_rows += [payment("paid first", order_id="paid first", status="failed")]
    payment_rows += [payment(name, order_id=name) for name in names]
    run_unpaid_orders_query(
        spark, rig, [order(name, order_id=name) for name in names], payment_rows
    ).explain()
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(event_id.*\n(.*)", plan)
    assert len(shuffle_inputs) == 4 and not re.search(
        "_lane#|status#", "".join(shuffle_inputs)
    )
    notifications_df = rig.appended(matching.UNPAID_NOTIFICATIONS).select("order_id")
    assert to_sorted_rows(notifications_df) == [("failed first",), ("no order first",)]


def split_into_batches(spec, data_dir, sort_col, num_batches=3):
    rows = sorted(read_rows(spec, data_dir), key=lambda row: row[sort_col])
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def test_event_flows_match_reference_sql_across_restarts(spark, rig, data_dirs):
    data_dir = data_dirs["awkward"]
    sources = {spec: rig.feed(spec) for spec in (ORDER_EVENTS, PAYMENT_EVENTS)}
    batches = {
        spec: split_into_batches(spec, data_dir, "record_id") for spec in sources
    }
    policy = ArrivalPolicy(
        lateness=100 * 365 * DAY, end=EndOfInputSignal(rig.path("end"))
    )
    for batch_index in range(3):
        for spec, source in sources.items():
            source.deliver(*batches[spec][batch_index])
        if batch_index == 2:
            policy.end.signal(spark)
        orders_df, payments_df = (source.stream(spark) for source in sources.values())
        rig.run(
            orders.region_revenue_flow(
                orders_df, rig.table(orders.REGION_WINDOWS), policy
            ),
            orders.buyer_session_flow(orders_df, rig.path("buyer_sessions"), policy),
            matching.pairing_flow(
                orders_df, payments_df, rig.path("order_payment_pairs"), policy
            ),
            matching.unpaid_order_flow(
                orders_df, payments_df, rig.path("unpaid_notices"), policy
            ),
            order_status.order_status_flow(payments_df, *map(rig.table, STATUS_TABLES)),
        )

    outputs = {
        live_sql.SLIDING_REGION_TOTALS: rig.table(orders.REGION_WINDOWS).read(),
        live_sql.BUYER_SESSIONS: rig.appended(orders.BUYER_SESSIONS),
        live_sql.ORDER_PAYMENT_PAIRS: rig.appended(matching.ORDER_PAYMENT_PAIRS),
        live_sql.UNPAID_ORDERS: rig.appended(matching.UNPAID_NOTIFICATIONS),
        live_sql.ORDER_STATUS: rig.table(order_status.ORDER_STATUS).read(),
    }
    for sql, output_df in outputs.items():
        assert_same_rows(output_df, run_sql(sql, data_dir))


def test_lag_alerts_survive_restarts(spark, rig, data_dirs):
    source = rig.feed(OFFSET_SNAPSHOTS)
    for batch in split_into_batches(
        OFFSET_SNAPSHOTS, data_dirs["awkward"], "scraped_at"
    ):
        source.deliver(*batch)
        monitor = lag_watch.LagMonitor(rig.table)
        rig.run(monitor.flow(source.stream(spark)))
    assert not monitor.notices().isEmpty()
    monitor.finish()
    assert_same_rows(
        monitor.notices(), run_sql(live_sql.LAG_NOTIFICATIONS, data_dirs["awkward"])
    )


def test_lag_monitor_limits_lookback_to_open_alerts(spark, rig):
    source = rig.feed(OFFSET_SNAPSHOTS)
    monitor = lag_watch.LagMonitor(rig.table, settle=timedelta(0))

    def run_and_get_cursor(ticks, lag):
        source.deliver(*[(time_at(seconds=15 * n), "g", "t", 0, lag, 0) for n in ticks])
        rig.run(monitor.flow(source.stream(spark)))
        return dict(to_sorted_rows(rig.table(lag_watch.LAG_CURSORS).read()))["g"]

    assert run_and_get_cursor(range(21), 20_000) == time_at(0)
    assert monitor.notices().isEmpty()
    assert run_and_get_cursor(range(21, 400), 20_000) == time_at(0)
    assert run_and_get_cursor([800], 0) == time_at(195)
    assert to_sorted_rows(monitor.notices()) == [
        ("g", time_at(0), "firing", time_at(5)),
        ("g", time_at(0), "resolved", time_at(100)),
    ]


@pytest.mark.parametrize("settle", [timedelta(0), timedelta(minutes=1)])
def test_out_of_order_snapshots_converge_to_single_pass_notifications(
    spark, rig, settle
):
    source = rig.feed(OFFSET_SNAPSHOTS)
    monitor = lag_watch.LagMonitor(rig.table, settle=settle)

    def run_and_get_notifications(ticks):
        source.deliver(
            *[
                (time_at(seconds=15 * n), "g", "t", 0, 20_000 * (n < 60), 0)
                for n in ticks
            ]
        )
        rig.run(monitor.flow(source.stream(spark)))
        return [row[1:] for row in to_sorted_rows(monitor.notices())]

    firing_notification = (time_at(0), "firing", time_at(5))
    if settle:
        assert run_and_get_notifications([*range(30), 31]) == [firing_notification]
        remaining_ticks = [30, *range(32, 99)]
    else:
        assert len(run_and_get_notifications([*range(30), *range(31, 99)])) == 4
        remaining_ticks = [30]
    assert run_and_get_notifications(remaining_ticks) == [
        firing_notification,
        (time_at(0), "resolved", time_at(15)),
    ]


@parametrize_jobs([drills.stream_progress_metrics], "small", "empty")
def test_progress_accounts_for_every_message(data_dir, result):
    order_count, payment_count = (
        len(read_rows(spec, data_dir)) for spec in (ORDER_MESSAGES, PAYMENT_MESSAGES)
    )
    input_counts = {
        "order_minutes": order_count,
        "product_windows": order_count,
        "payment_minutes": payment_count,
    }
    for flow_name, unread_count in {
        **input_counts,
        "dead_letters": order_count + payment_count,
    }.items():
        batches = [
            row
            for row in to_records(result.sort_by("batch_id"))
            if row["flow"] == flow_name
        ]
        for batch in batches:
            assert batch["input_rows"] <= batch["backlog_rows"] <= unread_count
            assert batch["batch_seconds"] > 0
            unread_count -= batch["input_rows"]
        assert unread_count == 0


def test_slowest_flow_reports_largest_backlog(spark, rig):
    messages_df = make_dataframe(
        spark, MESSAGES, [message(None, log_offset=n) for n in range(12)]
    )
    replay = Replay(messages_df, F.col("log_offset"), "t", rig.path("replay"))

    def wait_for_replay(batch_df):
        batch_df.count()
        while replay.delivered_by(datetime.now(UTC)) < 12:
            time.sleep(0.2)

    handlers = {"quick": lambda batch_df: batch_df.count(), "slow": wait_for_replay}
    flows = [
        Flow(name, foreach_batch_writer(replay.topic.stream(spark), handlers[name]))
        for name in handlers
    ]
    with rig.progress_log(lambda _, timestamp: replay.delivered_by(timestamp)):
        run_replays(spark, [replay], flows, rig.settings, every=SECOND / 2)
    batches_by_flow = rig.table(FLOW_PROGRESS).read().groupBy("flow")
    max_backlog = dict(to_sorted_rows(batches_by_flow.max("backlog_rows")))
    assert max_backlog["quick"] < max_backlog["slow"] < 12
    assert dict(to_sorted_rows(batches_by_flow.sum("backlog_rows"))) == {
        "quick": 12,
        "slow": 12,
    }


def test_failed_flow_logs_progress_for_all_completed_batches(spark, rig):
    source = rig.feed(MESSAGES)
    for offset in range(4):
        source.deliver(message(None, log_offset=offset))
    failing_df = source.stream(spark).filter("assert_true(log_offset < 3) IS NULL")
    low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    with pytest.raises(FlowFailedError), rig.progress_log():
        rig.run(
            Flow(
                "doomed",
                append_writer(failing_df, rig.path("rows")),
                low_retention_conf,
            )
        )
    assert to_sorted_rows(rig.table(FLOW_PROGRESS).read().select("batch_id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_logged_late_event_count_matches_late_audit(spark, data_dirs, caplog):
    drills.stream_late_data(spark, data_dirs["awkward"])
    audit_df = quality.late_audit(spark, data_dirs["awkward"])
    late_count = audit_df.filter("event_type = 'order'").count()
    assert (
        late_count > 0
        and f"{late_count} order events were dropped as late" in caplog.messages
    )


def test_kafka_backlog_is_lag_behind_latest_offsets():
    offsets = {"endOffset": {"t": {"0": 5}}, "latestOffset": {"t": {"0": 12, "1": 3}}}
    assert (
        get_kafka_backlog({"sources": [{"description": "KafkaV2[t]", **offsets}]}) == 10
    )
    assert (
        get_kafka_backlog({"sources": [{"description": "FileStreamSource[t]"}]}) is None
    )
    rerun_progress = {"description": "KafkaV2[t]", **offsets, "latestOffset": None}
    assert get_kafka_backlog({"sources": [rerun_progress]}) is None
