"""Stateful streaming jobs that process all available journal records and offset snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.plans.outputs import JobOutputs
from tallyhouse.sources.tables import OFFSET_SNAPSHOTS, ORDER_EVENTS, PAYMENT_EVENTS
from tallyhouse.streaming import lag_watch, matching, order_status, orders


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate retried orders with ten-minute state retention and count output rows per ID."""
    outputs = JobOutputs(spark, data_dir, "retry-filter", work_dir)
    order_stream = ORDER_EVENTS.stream(spark, data_dir)
    path = outputs.path(ORDER_EVENTS)
    policy = outputs.policy()
    outputs.drain([orders.bounded_dedup_flow(order_stream, path, policy)], ORDER_EVENTS)
    counts_df = deduplicate_with_counts(
        outputs.appended(ORDER_EVENTS), ["event_id"], orders.RECORDING_ORDER
    )
    return counts_df.select("event_id", "record_id", F.col("copies").alias("passed_on"))


def stream_sliding_region_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate orders and revenue by region in 15-minute windows that slide every five minutes."""
    outputs = JobOutputs(spark, data_dir, "region-windows", work_dir)
    table = outputs.keyed_table(orders.REGION_WINDOWS)
    order_stream = ORDER_EVENTS.stream(spark, data_dir)
    flow = orders.region_revenue_flow(order_stream, table, outputs.policy())
    outputs.drain([flow], ORDER_EVENTS)
    return table.read()


def stream_buyer_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize orders by buyer, closing sessions after a 30-minute gap or at end of input."""
    outputs = JobOutputs(spark, data_dir, "sessions", work_dir)
    flow = orders.buyer_session_flow(
        ORDER_EVENTS.stream(spark, data_dir),
        outputs.path(orders.BUYER_SESSIONS),
        outputs.closing_policy(),
    )
    outputs.drain([flow], ORDER_EVENTS)
    return outputs.appended(orders.BUYER_SESSIONS)


def stream_order_payment_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join order events to the payment attempts that follow within ten minutes."""
    outputs = JobOutputs(spark, data_dir, "pairs", work_dir)
    journals = (spec.read(spark, data_dir) for spec in (ORDER_EVENTS, PAYMENT_EVENTS))
    skew_profiles = matching.load_or_measure_skews(
        outputs.progress(matching.PAIRING_FLOW), *journals
    )
    flow = matching.pairing_flow(
        ORDER_EVENTS.stream(spark, data_dir),
        PAYMENT_EVENTS.stream(spark, data_dir),
        outputs.path(matching.ORDER_PAYMENT_PAIRS),
        outputs.policy(),
        order_skew=skew_profiles[0],
        payment_skew=skew_profiles[1],
    )
    outputs.drain([flow], ORDER_EVENTS, PAYMENT_EVENTS)
    return outputs.appended(matching.ORDER_PAYMENT_PAIRS)


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a notification for each order event with no successful payment within 30 minutes."""
    outputs = JobOutputs(spark, data_dir, "unpaid", work_dir)
    orders_df = ORDER_EVENTS.read(spark, data_dir)
    (order_skew,) = matching.load_or_measure_skews(
        outputs.progress(matching.UNPAID_FLOW), orders_df
    )
    flow = matching.unpaid_order_flow(
        ORDER_EVENTS.stream(spark, data_dir),
        PAYMENT_EVENTS.stream(spark, data_dir),
        outputs.path(matching.UNPAID_NOTIFICATIONS),
        outputs.closing_policy(),
        # Notification latency does not matter here, so use the longest interval to minimize state.
        check_every=matching.PAYMENT_DEADLINE,
        order_skew=order_skew,
    )
    outputs.drain([flow], ORDER_EVENTS, PAYMENT_EVENTS)
    return outputs.appended(matching.UNPAID_NOTIFICATIONS)


def stream_order_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each order's latest payment status and current count of consecutive failures."""
    outputs = JobOutputs(spark, data_dir, "order-status", work_dir)
    status_table = outputs.keyed_table(order_status.ORDER_STATUS)
    failures_table = outputs.keyed_table(order_status.FAILED_ATTEMPTS)
    flow = order_status.order_status_flow(
        PAYMENT_EVENTS.stream(spark, data_dir), status_table, failures_table
    )
    outputs.drain([flow], PAYMENT_EVENTS)
    return status_table.read()


def stream_lag_notifications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a notification when a consumer group's lag alert starts firing or resolves."""
    outputs = JobOutputs(spark, data_dir, "lag-watch", work_dir)
    monitor = lag_watch.LagMonitor(outputs.keyed_table)
    outputs.drain(
        [monitor.flow(OFFSET_SNAPSHOTS.stream(spark, data_dir))], OFFSET_SNAPSHOTS
    )
    if outputs.is_single_pass:
        monitor.finish()
    return monitor.notices()
