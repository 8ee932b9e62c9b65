"""Approximate aggregations using fixed-size sketches, which are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text, is_finite
from tallyhouse.functions.times import DAY, HOUR, floor_time, utc_date
from tallyhouse.sources.tables import TableSpec

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    {"hour_start": "timestamp", "order_count": "bigint", "buyers": "binary"},
    key=("hour_start",),
)

# A theta sketch keeps the 2**14 smallest hashes (at most 128 KiB). It is exact up to that many
# buyers and has a standard error of 0.8% above that.
_HLL_LG_CONFIG_K = 14


def hourly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order event count and a mergeable theta sketch of buyers for each hour."""
    return (
        orders.filter(has_text("user_id"))
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into hourly, daily and total order counts and buyer estimates."""
    day = floor_time("hour_start", DAY)
    periods = {
        "hour": F.col("hour_start"),
        "day": day,
        "total": F.lit(None).cast("timestamp"),
    }
    grouping_keys = F.array(
        *[
            F.struct(F.lit(name).alias("grain"), p.alias("period"))
            for name, p in periods.items()
        ]
    )
    merged = (
        sketches.select("*", F.inline(grouping_keys))
        .groupBy("grain", "period")
        .agg(
            F.min(F.coalesce("period", day)).alias("period_start"),
            F.sum("order_count").alias("order_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("buyers", _HLL_LG_CONFIG_K)
            ).alias("buyers"),
        )
    )
    return merged.drop("period")


def latency_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate latency percentiles per hour and path, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        "duration_s", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        requests.filter(is_finite("duration_s"))
        .groupBy(floor_time("finished_at", HOUR).alias("hour_start"), "path")
        .agg(
            F.count("*").alias("requests"),
            *[
                estimates[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ],
        )
    )


def find_frequent_products(journal: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of a day's raw rows, excluding any below half that.

    The error of a frequent-items sketch with ``n`` counters is less than ``3.5 / n`` of the rows.
    The sketch is sized to keep this below a quarter of ``min_share``, and the filter threshold is
    three quarters of ``min_share``.
    """
    threshold = 0.75 * min_share
    num_counters = math.ceil(3.5 / (min_share / 4))
    top_k = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(num_counters),
    )
    daily_top_k = (
        journal.filter(F.isnotnull("event_time") & has_text("product_id"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(top_k.alias("top"), F.count("*").alias("day_events"))
    )
    products = daily_top_k.select(
        "event_date",
        F.inline("top").alias("product_id", "estimated_events"),
        "day_events",
    )
    return products.filter(F.col("estimated_events") >= threshold * F.col("day_events"))
