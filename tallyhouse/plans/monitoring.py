"""Dashboards and alerts for the query service, the consumers and the payment provider."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import alerts, offsets, requests, scrapes
from tallyhouse.sources.tables import (
    API_REQUESTS,
    COUNTER_SCRAPES,
    LATENCY_SCRAPES,
    MINUTE_METRICS,
    OFFSET_SNAPSHOTS,
)


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the query service's responses by path and status."""
    return requests.count_responses(API_REQUESTS.read(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram and total duration for each path."""
    return requests.compute_latency_histogram(API_REQUESTS.read(spark, data_dir))


def counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct response counter samples from the request log at a 15-second scrape interval."""
    return requests.build_counter_samples(API_REQUESTS.read(spark, data_dir))


def api_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service metrics per path and five-minute window.

    Includes traffic, server errors, slow requests and exact p95 latency.
    """
    return requests.service_report(API_REQUESTS.read(spark, data_dir))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second over the trailing minute from scraped counters."""
    return scrapes.request_rate(COUNTER_SCRAPES.read(spark, data_dir))


def instance_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service instance restarts and measure the scrape gap around each one."""
    return scrapes.instance_restarts(COUNTER_SCRAPES.read(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency over the trailing five minutes from scraped histograms."""
    return scrapes.latency_quantile(LATENCY_SCRAPES.read(spark, data_dir))


def latency_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when p95 latency stayed above 0.5 seconds for at least five minutes."""
    periods_df = alerts.find_firing_periods(
        latency_p95(spark, data_dir), alerts.LATENCY_ALERT
    )
    return periods_df.withColumnRenamed("peak", "peak_p95_seconds")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total lag in messages across all consumers at 15-second intervals."""
    return offsets.consumer_lag(OFFSET_SNAPSHOTS.read(spark, data_dir))


def lag_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when total lag stayed above 10,000 messages for at least five minutes."""
    periods_df = alerts.find_firing_periods(
        consumer_lag(spark, data_dir), alerts.LAG_ALERT
    )
    return periods_df.withColumnRenamed("peak", "peak_lag")


def offset_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write throughput in records per second for each topic and hour."""
    return offsets.compute_throughput(OFFSET_SNAPSHOTS.read(spark, data_dir))


def consumer_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare produce and consume rates per consumer group and estimate the catch-up time."""
    return offsets.compute_consumer_rates(OFFSET_SNAPSHOTS.read(spark, data_dir))


def consumer_stall_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer stalls per partition, with the peak lag and recovery time of each."""
    return offsets.find_consumer_stalls(OFFSET_SNAPSHOTS.read(spark, data_dir))


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine request rate, p95 latency, consumer lag and both alert states into one timeline."""
    return alerts.build_dashboard(
        request_rate(spark, data_dir),
        latency_p95(spark, data_dir),
        consumer_lag(spark, data_dir),
    )


def payment_failure_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the payment failure rate stayed above 90% for at least five minutes."""
    return alerts.find_payment_outages(MINUTE_METRICS.read(spark, data_dir))
