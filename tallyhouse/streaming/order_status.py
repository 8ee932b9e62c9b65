"""Maintain a table of each order's latest payment status and current failure streak.

Payments may arrive out of order and are never dropped as late. Streaming state holds a fixed-size
summary per order, which determines the streak unless the order fails again after a success. Only
for those orders is the streak counted from the matching buckets of a side table of failed attempts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import JOURNAL_ORDER
from tallyhouse.functions.predicates import has_text, is_payment_successful
from tallyhouse.functions.times import timestamp_literal, collect_epoch_micros
from tallyhouse.operators.dedup import filter_valid_events
from tallyhouse.operators.payments import EVENT_ORDER
from tallyhouse.operators.skew import with_shuffle_join_hint, fits_broadcast, skew_join
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.arrivals import (
    SORTED_BATCHES_CONF,
    max_timestamp,
    deduplicate_stream,
)
from tallyhouse.streaming.flows import Flow, foreach_batch_writer
from tallyhouse.workspace import cached, set_aside

ORDER_STATUS = TableSpec(
    "order_status",
    {
        "order_id": "string",
        "status": "string",
        "payment_id": "string",
        "updated_at": "timestamp",
        "attempts": "bigint",
        "failure_streak": "bigint",
    },
    key=("order_id",),
    nullable=("payment_id",),
)
FAILED_ATTEMPTS = TableSpec(
    "failed_attempts",
    {
        "order_id": "string",
        "event_time": "timestamp",
        "record_id": "bigint",
        "status": "string",
    },
    key=("order_id", *EVENT_ORDER),
    bucketed_by="order_id",
)


def order_status_flow(
    journal: DataFrame, status_table: KeyedTable, failures_table: KeyedTable
) -> Flow:
    """Upsert changed orders into ``status_table`` and failed attempts into ``failures_table``."""
    payments = deduplicate_stream(filter_valid_events(journal), JOURNAL_ORDER).filter(
        has_text("order_id")
    )
    sort_key = F.struct(*EVENT_ORDER)
    # Every payment is aggregated into its order's group, where `failure` is null. A failed payment
    # also gets its own group so that it is emitted to the side table; that group's state expires.
    failure_keys = F.when(is_payment_successful(), F.array(F.lit(None))).otherwise(
        F.array(F.lit(None), sort_key)
    )
    expiry = F.when(F.isnull("failure"), max_timestamp()).otherwise(F.col("seen_at"))
    changes = (
        payments.withColumn("failure", F.explode(failure_keys))
        .withColumn("seen_at", expiry)
        .withMetadata("seen_at", payments.schema["seen_at"].metadata)
        .groupBy("order_id", "failure", "seen_at")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct(*EVENT_ORDER, "status", "payment_id")).alias("last"),
            F.max(F.when(is_payment_successful(), sort_key)).alias("last_success"),
        )
    )

    def upsert_batch(batch: DataFrame) -> None:
        flattened = batch.select(
            "order_id", "failure", "attempts", "last_success", "last.*"
        )
        with cached(flattened) as groups:
            failures_table.upsert(groups.filter(F.isnotnull("failure")))
            orders = groups.filter(F.isnull("failure"))
            # A self-join on the micro-batch would miss the cache and rerun the state update.
            with set_aside(
                _filter_failed_after_success(orders), "relapsed"
            ) as failed_after_success:
                status_table.upsert(
                    _with_failure_streaks(orders, failed_after_success, failures_table)
                )

    return Flow(
        "order_status", foreach_batch_writer(changes, upsert_batch), SORTED_BATCHES_CONF
    )


def _filter_failed_after_success(orders: DataFrame) -> DataFrame:
    """Return the orders whose latest payment failed after an earlier success."""
    return (
        orders.filter(~is_payment_successful())
        .select("order_id", "last_success")
        .dropna()
    )


def _with_failure_streaks(
    orders: DataFrame, failed_after_success: DataFrame, failures_table: KeyedTable
) -> DataFrame:
    streak = F.when(is_payment_successful(), 0).otherwise(F.col("attempts"))
    since_micros = collect_epoch_micros(
        failed_after_success, F.min("last_success.event_time")
    )
    if since_micros is not None:
        recent_failures = failures_table.read_buckets(failed_after_success).filter(
            F.col("event_time") >= timestamp_literal(since_micros)
        )
        if fits_broadcast(failed_after_success):
            matched_failures = recent_failures.join(
                F.broadcast(failed_after_success), "order_id"
            )
        else:
            matched_failures = skew_join(
                recent_failures,
                with_shuffle_join_hint(failed_after_success),
                ["order_id"],
                ["record_id"],
            )
        streak_failures = matched_failures.filter(
            F.struct(*EVENT_ORDER) > F.col("last_success")
        )
        failure_counts = streak_failures.groupBy("order_id").count()
        orders = orders.join(failure_counts, "order_id", "left")
        streak = F.coalesce("count", streak)
    return orders.withColumns(
        {"updated_at": F.col("event_time"), "failure_streak": streak}
    )
