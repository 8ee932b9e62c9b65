"""Sketch and ML jobs. Their results are checked against error bounds rather than exact values."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import PAYMENT
from tallyhouse.models import (
    forecast,
    incidents,
    payment_risk,
    recommendations,
    segments,
)
from tallyhouse.operators import sketches
from tallyhouse.plans.inputs import (
    read_deduplicated_orders,
    read_deduplicated_payments,
    measure_journal_skew,
)
from tallyhouse.plans.outputs import JobOutputs
from tallyhouse.sources import tables

# Default training cutoff: models are trained on events before this time.
DEFAULT_CUTOFF = datetime(2025, 3, 7, tzinfo=UTC)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per hour, per day and overall from persisted hourly sketches."""
    table = JobOutputs(spark, data_dir, "buyer-sketches").keyed_table(
        sketches.BUYER_SKETCHES
    )
    table.replace(
        sketches.hourly_buyer_sketches(read_deduplicated_orders(spark, data_dir))
    )
    return sketches.estimate_distinct_buyers(table.read())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per path and hour, with bounded rank error."""
    return sketches.latency_percentiles(tables.API_REQUESTS.read(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a day's raw order events."""
    return sketches.find_frequent_products(tables.ORDER_EVENTS.read(spark, data_dir))


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each payment at or after the cutoff."""
    return payment_risk.score_payments(
        read_deduplicated_orders(spark, data_dir),
        read_deduplicated_payments(spark, data_dir),
        cutoff,
        measure_journal_skew(spark, data_dir, PAYMENT, "order_id"),
    )


def order_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual orders per region for the 24 hours starting at the cutoff."""
    return forecast.forecast_orders(read_deduplicated_orders(spark, data_dir), cutoff)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by order frequency and spend."""
    return segments.segment_buyers(read_deduplicated_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    limit: int = 10,
) -> DataFrame:
    """Recommend new products to each buyer using a model trained on orders before the cutoff."""
    return recommendations.recommend_products(
        read_deduplicated_orders(spark, data_dir), cutoff, limit
    )


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect request rate, latency or lag anomalies and the instances or partitions responsible."""
    return incidents.detect_incidents(
        tables.COUNTER_SCRAPES.read(spark, data_dir),
        tables.LATENCY_SCRAPES.read(spark, data_dir),
        tables.OFFSET_SNAPSHOTS.read(spark, data_dir),
    )
