"""Windowed business metrics over deduplicated events, for both batch and streaming.

Windows are UTC-aligned and end-exclusive. Empty windows produce no rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text, is_payment_successful
from tallyhouse.functions.times import MINUTE, format_interval

# Metric names in the minute table and the window duration of the product table.
MINUTE_METRIC_NAMES = ("orders", "revenue", "payments", "payment_success_rate")
PRODUCT_WINDOW = timedelta(minutes=5)


def order_totals() -> tuple[Column, Column]:
    """Return the ``order_count`` and ``revenue`` aggregate expressions."""
    return F.count("*").alias("order_count"), F.sum("amount").alias("revenue")


def region_or_blank() -> Column:
    """Return ``region`` with nulls replaced by an empty string for reporting."""
    return F.coalesce("region", F.lit("")).alias("region")


def _event_time_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    return F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )


def _with_window_bounds(df: DataFrame) -> DataFrame:
    start = F.col("window.start")
    end = F.col("window.end")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        "window"
    )


def order_minutes(orders: DataFrame) -> DataFrame:
    """Compute the order event count and revenue per minute, regardless of payment status."""
    totals = _with_window_bounds(
        orders.groupBy(_event_time_window(MINUTE)).agg(*order_totals())
    )
    return totals.select(
        "window_start", F.col("order_count").alias("orders"), "revenue"
    )


def payment_minutes(payments: DataFrame) -> DataFrame:
    """Compute the payment attempt count and success percentage per minute."""
    attempts = F.count("*")
    success_rate = F.count_if(is_payment_successful()) / attempts * 100
    totals = payments.groupBy(_event_time_window(MINUTE)).agg(
        attempts.alias("payments"), success_rate.alias("payment_success_rate")
    )
    return _with_window_bounds(totals).drop("window_end")


def product_windows(
    orders: DataFrame, duration: timedelta = PRODUCT_WINDOW
) -> DataFrame:
    """Aggregate orders and revenue per product and window, excluding orders without a product."""
    product_orders = orders.filter(has_text("product_id"))
    return _with_window_bounds(
        product_orders.groupBy(_event_time_window(duration), "product_id").agg(
            *order_totals()
        )
    )


def aggregate_region_windows(
    orders: DataFrame, duration: timedelta = 15 * MINUTE, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Aggregate orders and revenue per region over sliding windows starting every ``slide``."""
    grouped = orders.groupBy(_event_time_window(duration, slide), region_or_blank())
    return _with_window_bounds(grouped.agg(*order_totals()))


def unpivot_metrics(minute_metrics: DataFrame) -> DataFrame:
    """Unpivot to the serving table's long format: one row per minute and non-null metric."""
    metric_names = [
        name for name in MINUTE_METRIC_NAMES if name in minute_metrics.columns
    ]
    wide = minute_metrics.select(
        "window_start", *[F.col(name).cast("double") for name in metric_names]
    )
    unpivoted = wide.unpivot(
        "window_start", metric_names, "metric_name", "metric_value"
    )
    return unpivoted.filter(F.isnotnull("metric_value"))


def build_minute_metric_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build all four per-minute metrics in the serving table's long format."""
    return unpivot_metrics(order_minutes(orders)).unionByName(
        unpivot_metrics(payment_minutes(payments))
    )
