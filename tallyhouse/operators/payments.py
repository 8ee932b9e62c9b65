"""Payment reconciliation and metrics. Inputs must come from ``dedup.deduplicate_valid_events``.

The ``skew`` parameter is the skew profile of ``order_id``. Measuring it on the raw journal costs
a single-column scan; if omitted, it is measured on the input.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.money import amounts_match
from tallyhouse.functions.predicates import has_text, is_payment_successful
from tallyhouse.functions.times import seconds_between, utc_date
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.metrics import order_totals, region_or_blank
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import SkewProfile, skew_join
from tallyhouse.workspace import materialize

EVENT_ORDER = ("event_time", "record_id")


def _paid_amount() -> Column:
    return F.sum(F.when(is_payment_successful(), F.col("amount")).otherwise(0.0))


def _group_by_order(events: DataFrame) -> GroupedData:
    return events.filter(has_text("order_id")).groupBy("order_id")


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's ordered and paid amounts and classify the result in ``outcome``."""
    order_amounts = _group_by_order(orders).agg(F.sum("amount").alias("ordered_amount"))
    payment_totals = _group_by_order(payments).agg(
        F.count("*").alias("attempts"), _paid_amount().alias("paid_amount")
    )
    ordered_amount = F.col("ordered_amount")
    paid_amount = F.col("paid_amount")
    outcome = (
        F.when(ordered_amount.isNull(), "no_order")
        .when(F.col("attempts") == 0, "no_payment")
        .when(paid_amount == 0, "failed")
        .when(amounts_match(paid_amount, ordered_amount), "paid")
        .when(paid_amount < ordered_amount, "underpaid")
        .otherwise("overpaid")
    )
    joined_df = order_amounts.join(payment_totals, "order_id", "full").fillna(
        0, ["attempts", "paid_amount"]
    )
    return joined_df.withColumn("outcome", outcome)


def compute_paid_revenue(
    orders: DataFrame, payments: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Compute daily order counts and revenue per product, in total and for paid orders only."""
    paid_orders = _group_by_order(payments.filter(is_payment_successful())).agg(
        F.lit(True).alias("is_paid")
    )
    order_items = skew_join(
        orders.filter(has_text("product_id")),
        paid_orders,
        ["order_id"],
        ["event_id"],
        "left",
        skew,
    )
    return order_items.groupBy(
        utc_date("event_time").alias("event_date"), "product_id"
    ).agg(
        *order_totals(),
        F.count("is_paid").alias("paid_count"),
        F.sum(F.when(F.col("is_paid"), F.col("amount")).otherwise(0.0)).alias(
            "paid_revenue"
        ),
    )


def get_order_headers(orders: DataFrame) -> DataFrame:
    """Return the timestamp, user and region from each order's earliest event."""
    first_event = F.min(F.struct(*EVENT_ORDER, "user_id", region_or_blank()))
    return (
        _group_by_order(orders)
        .agg(first_event.alias("first"))
        .select(
            "order_id",
            F.col("first.event_time").alias("ordered_at"),
            "first.user_id",
            "first.region",
        )
    )


def compute_payment_delays(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time to first successful payment, by day and region."""
    first_payments = _group_by_order(payments.filter(is_payment_successful())).agg(
        F.min("event_time").alias("paid_at")
    )
    delays = (
        get_order_headers(orders)
        .join(first_payments, "order_id")
        .select(
            utc_date("ordered_at").alias("event_date"),
            "region",
            seconds_between("ordered_at", "paid_at").alias("delay"),
        )
    )
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1}
    result = exact_quantiles(delays, ["event_date", "region"], "delay", quantiles)
    return result.withColumnRenamed("value_count", "paid_orders")


def number_attempts(payments: DataFrame, skew: SkewProfile | None = None) -> DataFrame:
    """Add ``attempt_no`` and cumulative ``successes`` per order, dropping rows with no order ID."""
    attempts = payments.filter(has_text("order_id"))
    return SlicedSequences.cut_hot_keys(
        attempts, ["order_id"], EVENT_ORDER, skew
    ).with_running(
        F.sum, attempt_no=F.lit(1), successes=is_payment_successful().cast("int")
    )


def summarize_retry_outcomes(
    payments: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Aggregate outcomes by attempt number, up to and including each order's first success."""
    attempts = number_attempts(
        payments.select("order_id", "status", "amount", *EVENT_ORDER), skew
    )
    no_prior_success = F.col("successes") == is_payment_successful().cast("int")
    return (
        attempts.filter(no_prior_success)
        .groupBy(F.col("attempt_no").cast("int"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_payment_successful()).alias("succeeded"),
            (F.count_if(is_payment_successful()) / F.count("*") * 100).alias(
                "success_rate"
            ),
            _paid_amount().alias("collected_amount"),
        )
    )


def find_settlement_groups(payments: DataFrame) -> DataFrame:
    """Group orders connected by shared payment IDs, directly or transitively."""
    order_payments = materialize(
        payments.filter(has_text("order_id"))
        .groupBy("order_id", "payment_id")
        .agg(_paid_amount().alias("paid")),
        "payment-uses",
    )
    # Link each payment's orders to one anchor order to avoid generating all pairwise edges.
    payments_with_id = order_payments.filter(has_text("payment_id"))
    shared_payments = (
        payments_with_id.groupBy("payment_id")
        .agg(F.min("order_id").alias("anchor"), F.count("*").alias("orders"))
        .filter(F.col("orders") > 1)
    )
    edges = skew_join(payments_with_id, shared_payments, ["payment_id"], ["order_id"])
    components = connected_components(edges, "order_id", "anchor").toDF(
        "order_id", "component"
    )

    orders = order_payments.groupBy("order_id").agg(F.sum("paid").alias("paid"))
    linked_orders = materialize(orders.join(components, "order_id"), "linked-orders")
    groups = linked_orders.groupBy("component").agg(
        F.min("order_id").alias("group_id"),
        F.count("*").alias("group_orders"),
        F.sum("paid").alias("group_paid"),
    )
    singleton_groups = orders.join(linked_orders, "order_id", "left_anti").select(
        "order_id",
        F.col("order_id").alias("group_id"),
        F.lit(1).cast("bigint").alias("group_orders"),
        F.col("paid").alias("group_paid"),
    )
    grouped_orders = skew_join(linked_orders, groups, ["component"], ["order_id"])
    return singleton_groups.unionByName(
        grouped_orders.select(*singleton_groups.columns)
    )
