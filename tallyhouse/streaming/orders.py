"""Streaming flows over a producer's order journal."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import JOURNAL_ORDER
from tallyhouse.functions.predicates import has_text
from tallyhouse.functions.times import MINUTE, format_interval
from tallyhouse.operators.dedup import filter_valid_events
from tallyhouse.operators.metrics import order_totals, aggregate_region_windows
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.arrivals import (
    SORTED_BATCHES_CONF,
    ArrivalPolicy,
    undo_clock_shift,
)
from tallyhouse.streaming.flows import (
    NO_DATA_BATCHES_CONF,
    Flow,
    append_writer,
    upsert_writer,
)

RECORDING_ORDER = ("recorded_at", *JOURNAL_ORDER)

_TOTAL_COLUMNS = {"order_count": "bigint", "revenue": "double"}
REGION_WINDOWS = TableSpec(
    "region_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "region": "string",
        **_TOTAL_COLUMNS,
    },
    key=("window_start", "region"),
    dated_by="window_start",
)
BUYER_SESSIONS = TableSpec(
    "buyer_sessions",
    {
        "user_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        **_TOTAL_COLUMNS,
    },
)

# Merge sessions within each partition before the shuffle to reduce skew from very active buyers.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def bounded_dedup_flow(
    journal: DataFrame, path: str, policy: ArrivalPolicy = ArrivalPolicy()
) -> Flow:
    """Deduplicate events, evicting each id from state after the policy's allowed lateness.

    The watermark is on arrival time, so an old event time never causes an event to be dropped.
    """
    bounded_policy = replace(policy, forget_ids=True)
    deduplicated = bounded_policy.admit(
        filter_valid_events(journal), RECORDING_ORDER, time="recorded_at"
    )
    writer = append_writer(undo_clock_shift(deduplicated, "recorded_at"), path)
    return Flow("retry_filter", writer, SORTED_BATCHES_CONF | NO_DATA_BATCHES_CONF)


def region_revenue_flow(
    journal: DataFrame, table: KeyedTable, policy: ArrivalPolicy = ArrivalPolicy()
) -> Flow:
    """Upsert each region's 15-minute sliding window totals, including open windows."""
    windows = aggregate_region_windows(
        policy.admit(filter_valid_events(journal), JOURNAL_ORDER)
    )
    rows = undo_clock_shift(windows, "window_start", "window_end")
    return Flow("region_windows", upsert_writer(rows, table), SORTED_BATCHES_CONF)


def buyer_session_flow(
    journal: DataFrame,
    path: str,
    policy: ArrivalPolicy = ArrivalPolicy(),
    session_gap: timedelta = 30 * MINUTE,
) -> Flow:
    """Append each shopping session once its buyer is inactive for longer than ``session_gap``."""
    orders = policy.admit(filter_valid_events(journal), JOURNAL_ORDER).filter(
        has_text("user_id")
    )
    sessions = orders.groupBy(
        "user_id", F.session_window("event_time", format_interval(session_gap))
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        *order_totals(),
    )
    rows = undo_clock_shift(sessions, "session_start", "session_end").select(
        *BUYER_SESSIONS.columns
    )
    conf = SORTED_BATCHES_CONF | NO_DATA_BATCHES_CONF | _LOCAL_SESSION_MERGE_CONF
    return Flow("buyer_sessions", append_writer(rows, path), conf)
