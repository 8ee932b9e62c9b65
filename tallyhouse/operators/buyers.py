"""Buyer, region and cohort reports. Inputs must come from ``dedup.deduplicate_valid_events``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.metrics import order_totals, region_or_blank

# Grouping columns per grain, ordered to match the grouping IDs of a cube over date and region.
_GRAINS = {
    "day_region": ("event_date", "region"),
    "day": ("event_date",),
    "region": ("region",),
    "total": (),
}


def compute_regional_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate events, distinct orders and buyers, and revenue by day and region, with subtotals.

    Orders and buyers are reduced to one row per day and region, and counted only on their first row
    in each group of a grain. This makes all metrics additive, so only a small aggregate is cubed.
    """
    dimensions = _GRAINS["day_region"]
    is_order = F.col("kind") == 0
    ids = F.posexplode(F.array("order_id", "user_id")).alias("kind", "id")
    occurrences = (
        orders.select(
            utc_date("event_time").alias("event_date"), region_or_blank(), "amount", ids
        )
        .groupBy("kind", "id", *dimensions)
        .agg(*order_totals())
    )
    # Apply the coarsest window first so the others reuse its partitioning.
    for grain, keys in reversed(_GRAINS.items()):
        grain_window = Window.partitionBy("kind", "id", *keys).orderBy(*dimensions)
        is_first = (
            F.lit(True)
            if keys == dimensions
            else F.row_number().over(grain_window) == 1
        )
        occurrences = occurrences.withColumn(f"in_{grain}", has_text("id") & is_first)
    preaggregated = occurrences.groupBy("kind", *dimensions).agg(
        *[F.count_if(f"in_{grain}").alias(f"in_{grain}") for grain in _GRAINS],
        *[F.sum(name).alias(name) for name in ("order_count", "revenue")],
    )

    def select_by_grain(values: list[Column]) -> Column:
        return F.get(F.array(*values), F.grouping_id().cast("int"))

    def count_distinct(condition: Column) -> Column:
        return select_by_grain(
            [F.sum(F.when(condition, F.col(f"in_{grain}"))) for grain in _GRAINS]
        )

    totals = preaggregated.cube(*dimensions).agg(
        select_by_grain(list(map(F.lit, _GRAINS))).alias("grain"),
        F.sum(F.when(is_order, F.col("order_count"))).alias("order_count"),
        count_distinct(is_order).alias("distinct_orders"),
        count_distinct(~is_order).alias("buyers"),
        F.sum(F.when(is_order, F.col("revenue"))).alias("revenue"),
    )
    return totals.select("grain", *[name for name in totals.columns if name != "grain"])


def compute_buyer_totals(orders: DataFrame) -> DataFrame:
    """Compute the order event count and revenue per buyer."""
    return orders.filter(has_text("user_id")).groupBy("user_id").agg(*order_totals())


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute daily retention for buyer cohorts defined by first order date.

    Both windows run over one row per day, regardless of how many orders a buyer or cohort has.
    """
    buyer_days = (
        orders.filter(has_text("user_id"))
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    )
    cohort_days = buyer_days.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").alias("days_since")
    ).agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_date"))
    return cohort_days.withColumn("retention", F.col("active_buyers") / cohort_size)
