"""Business reports on payments, products and buyers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import ORDER, PAYMENT
from tallyhouse.operators import baskets, buyers, payments, products
from tallyhouse.plans.inputs import (
    read_deduplicated_orders,
    read_deduplicated_payments,
    measure_journal_skew,
)
from tallyhouse.sources.tables import PRODUCT_WINDOW_METRICS


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders as paid, unpaid, underpaid or overpaid, and report unmatched payments."""
    return payments.reconcile_payments(
        read_deduplicated_orders(spark, data_dir),
        read_deduplicated_payments(spark, data_dir),
    )


def paid_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily booked revenue per product and the portion with a successful payment."""
    return payments.compute_paid_revenue(
        read_deduplicated_orders(spark, data_dir),
        read_deduplicated_payments(spark, data_dir),
        measure_journal_skew(spark, data_dir, ORDER, "order_id"),
    )


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the time from order to first successful payment, by day and region."""
    return payments.compute_payment_delays(
        read_deduplicated_orders(spark, data_dir),
        read_deduplicated_payments(spark, data_dir),
    )


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate and collected amount for each payment attempt number."""
    return payments.summarize_retry_outcomes(
        read_deduplicated_payments(spark, data_dir),
        measure_journal_skew(spark, data_dir, PAYMENT, "order_id"),
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders transitively linked by shared payments, which must be reconciled together."""
    return payments.find_settlement_groups(read_deduplicated_payments(spark, data_dir))


def rolling_top_products(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue for each five-minute window, sliding by one minute."""
    return products.compute_rolling_top_products(
        read_deduplicated_orders(spark, data_dir), limit=limit
    )


def product_rank_movers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each hour's top products by revenue, with their rank in the previous hour."""
    return products.compute_rank_changes(
        PRODUCT_WINDOW_METRICS.read(spark, data_dir), limit
    )


def product_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows where a product's orders far exceed its trailing-hour baseline."""
    return products.detect_demand_spikes(PRODUCT_WINDOW_METRICS.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that co-occur in orders, with their lift."""
    return baskets.find_frequent_pairs(read_deduplicated_orders(spark, data_dir))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the graph of buyers' consecutive purchases."""
    return products.compute_product_page_rank(
        read_deduplicated_orders(spark, data_dir),
        measure_journal_skew(spark, data_dir, ORDER, "user_id"),
    )


def regional_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by day and region, with subtotals and a grand total."""
    return buyers.compute_regional_rollup(read_deduplicated_orders(spark, data_dir))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue over time for each daily cohort of new buyers."""
    return buyers.compute_cohort_retention(read_deduplicated_orders(spark, data_dir))
