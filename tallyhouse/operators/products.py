"""Product analytics: revenue rankings over time, demand spikes and purchase transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_amount
from tallyhouse.functions.predicates import has_text, is_finite
from tallyhouse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    format_interval,
    shift_time,
)
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.metrics import PRODUCT_WINDOW, product_windows
from tallyhouse.operators.payments import EVENT_ORDER
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sequences import SlicedSequences, with_preceding_sums
from tallyhouse.operators.skew import SkewProfile, broadcast_or_skew_join
from tallyhouse.workspace import materialize


def _rank_top_products(totals: DataFrame, period_col: str, limit: int) -> DataFrame:
    order = [round_amount("revenue").desc(), "product_id"]
    return top_per_group(totals, [period_col], order, limit, "revenue_rank")


def compute_rolling_top_products(
    orders: DataFrame,
    length: timedelta = PRODUCT_WINDOW,
    step: timedelta = MINUTE,
    limit: int = 10,
) -> DataFrame:
    """Return the top products by revenue per sliding window, pre-aggregating orders per step."""
    if length % step:
        raise ValueError("length must be a multiple of step")
    window = F.window("step_start", format_interval(length), format_interval(step))
    totals = (
        product_windows(orders, step)
        .withColumnRenamed("window_start", "step_start")
        .groupBy(window, "product_id")
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return _rank_top_products(totals, "window_start", limit).select(
        "window_start",
        "window_end",
        "revenue_rank",
        "product_id",
        "order_count",
        "revenue",
    )


def compute_rank_changes(product_metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top products by revenue, with their previous hour's rank and revenue.

    The previous rank is unbounded, so it is computed by counting the products that outranked each
    top product. This avoids sorting all products in the hour.
    """
    hourly_revenue = (
        product_metrics.filter(is_finite("revenue"))
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    join_keys = ["hour_start", "product_id"]
    previous_hour = hourly_revenue.select(
        shift_time("hour_start", HOUR).alias("hour_start"),
        "product_id",
        F.col("revenue").alias("previous_revenue"),
    )
    top_products = materialize(
        _rank_top_products(hourly_revenue, "hour_start", limit).join(
            previous_hour, join_keys, "left"
        ),
        "leaders",
    )

    competitors = previous_hour.toDF("hour_start", "rival", "rival_revenue")
    ranks_higher = F.struct(-round_amount("rival_revenue"), "rival") < F.struct(
        -round_amount("previous_revenue"), F.col("product_id").alias("rival")
    )
    previous_ranks = (
        broadcast_or_skew_join(
            competitors, top_products.dropna(), ["hour_start"], spread_by=["rival"]
        )
        .filter(ranks_higher | (F.col("rival") == F.col("product_id")))
        .groupBy(join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        "hour_start",
        "revenue_rank",
        "product_id",
        "revenue",
        "previous_rank",
        "previous_revenue",
    )


def detect_demand_spikes(
    product_metrics: DataFrame,
    lookback: timedelta = HOUR,
    factor: int = 3,
    min_orders: int = 5,
) -> DataFrame:
    """Return windows where a product's order count exceeds ``factor`` times its trailing mean.

    Missing windows count as zero orders.
    """
    num_windows = lookback // PRODUCT_WINDOW
    order_count = F.col("order_count").cast("decimal(20, 0)")
    trailing_totals = with_preceding_sums(
        product_metrics, ["product_id"], "window_start", lookback, earlier=order_count
    )
    is_spike = (order_count >= min_orders) & (
        order_count * num_windows > F.col("earlier") * factor
    )
    baseline = F.col("earlier").cast("double") / num_windows
    return trailing_totals.filter(is_spike).select(
        "window_start",
        "window_end",
        "product_id",
        "order_count",
        baseline.alias("baseline"),
    )


def build_purchase_transitions(
    orders: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Pair each purchased product (``target``) with the user's previous purchase (``source``).

    The source is null for a user's first purchase and for consecutive purchases of the same
    product. ``skew`` is the skew profile of ``user_id``.
    """
    purchases = orders.filter(has_text("user_id") & has_text("product_id"))
    user_sequences = SlicedSequences.cut_hot_keys(
        purchases.select("user_id", "product_id", *EVENT_ORDER),
        ["user_id"],
        EVENT_ORDER,
        skew,
    )
    return user_sequences.with_previous("product_id").select(
        F.nullif("previous.product_id", "product_id").alias("source"),
        F.col("product_id").alias("target"),
    )


def compute_product_page_rank(
    orders: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Compute each product's PageRank over the graph of consecutive purchases."""
    edges = build_purchase_transitions(orders, skew).withColumn("weight", F.lit(1))
    return page_rank(edges).withColumnRenamed("node", "product_id")
