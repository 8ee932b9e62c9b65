"""Rates and quantiles from scraped cumulative counters, which reset to zero on restart."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.histograms import LATENCY_BOUNDS, histogram_quantile
from tallyhouse.functions.ticks import ceil_to_tick, explode_window_ticks
from tallyhouse.functions.times import MINUTE, seconds_between
from tallyhouse.operators.requests import COUNTER_SERIES_KEY
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.workspace import materialize

HISTOGRAM_SERIES = ("api_instance", "path")


def _with_previous_sample(
    scrapes: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate, add the ``previous`` sample of any age, and drop each series' first sample."""
    samples = scrapes.select(*series_keys, "scraped_at", value_col).distinct()
    lagged_df = SlicedSequences.cut_hourly(
        samples, series_keys, "scraped_at"
    ).with_previous("scraped_at", value_col)
    return lagged_df.filter(F.isnotnull("previous"))


def counter_increases(scrapes: DataFrame) -> DataFrame:
    """Add each sample's ``increase``. After a counter reset, the increase is the current value."""
    current = F.col("requests_total")
    previous = F.col("previous.requests_total")
    samples = _with_previous_sample(
        scrapes.filter(current.isNotNull()), COUNTER_SERIES_KEY, "requests_total"
    )
    increase = F.when(current < previous, current).otherwise(current - previous)
    return samples.withColumn("increase", increase)


def instance_restarts(scrapes: DataFrame) -> DataFrame:
    """Detect restarts from counter resets, returning the surrounding scrape times and their gap.

    A series that is missing after a restart reports its reset late. This is not a second restart,
    because the series was last seen before the latest confirmed one. Only resets with overlapping
    scrape gaps can be duplicates, so each chain of overlapping gaps is deduplicated independently.
    """
    samples = counter_increases(scrapes)
    resets = (
        samples.filter(F.col("requests_total") < F.col("previous.requests_total"))
        .groupBy("api_instance", F.col("scraped_at").alias("back_at"))
        .agg(F.max("previous.scraped_at").alias("last_seen_at"))
    )

    def slice_by_hour(df: DataFrame) -> SlicedSequences:
        return SlicedSequences.cut_hourly(
            materialize(df, "falls"), ["api_instance"], "back_at"
        )

    def append_if_new_restart(acc: Column, reset: Column) -> Column:
        is_new = reset["last_seen_at"] >= F.element_at(acc, -1)["back_at"]
        return F.when(is_new, F.array_append(acc, reset)).otherwise(acc)

    overlaps = F.col("last_seen_at") < F.col("previous.back_at")
    chain_start = F.when(~overlaps.eqNullSafe(True), F.col("back_at"))
    chains = (
        slice_by_hour(slice_by_hour(resets).with_previous("back_at"))
        .with_running(F.max, chain=chain_start)
        .groupBy("api_instance", "chain")
        .agg(
            F.sort_array(F.collect_list(F.struct("back_at", "last_seen_at"))).alias(
                "falls"
            )
        )
    )
    first_reset = F.slice("falls", 1, 1).cast(
        "array<struct<back_at timestamp, last_seen_at timestamp>>"
    )
    restarts = chains.select(
        "api_instance",
        F.inline(F.aggregate("falls", first_reset, append_if_new_restart)),
    )
    gap_seconds = seconds_between("last_seen_at", "back_at").alias("silent_seconds")
    return restarts.select("api_instance", "last_seen_at", "back_at", gap_seconds)


def histogram_increases(
    scrapes: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Add each complete sample's ``increase`` per bucket. A decrease in any bucket is a reset."""
    current = F.col("bucket_counts")
    is_complete = (F.array_size(current) == len(bounds) + 1) & F.forall(
        current, lambda n: n >= 0
    )
    samples = _with_previous_sample(
        scrapes.filter(is_complete), HISTOGRAM_SERIES, "bucket_counts"
    )
    deltas = F.zip_with(
        current, "previous.bucket_counts", lambda curr, prev: curr - prev
    )
    return samples.withColumn("increase", deltas).withColumn(
        "increase",
        F.when(F.array_min("increase") < 0, current).otherwise(F.col("increase")),
    )


def sum_buckets(bounds: Sequence[float] = LATENCY_BOUNDS) -> Column:
    """Return an aggregate expression that sums the ``increase`` histograms element-wise."""
    sums = ", ".join(f"sum(increase[{index}])" for index in range(len(bounds) + 1))
    return F.expr(f"array({sums})")


def _trailing_window_total(
    increases: DataFrame, agg_expr: Column, length: timedelta
) -> DataFrame:
    """Sum over trailing windows, pre-aggregating all series so one row per tick is exploded."""
    tick_totals = increases.groupBy(ceil_to_tick("scraped_at")).agg(
        agg_expr.alias("increase")
    )
    windowed_df = tick_totals.withColumn("tick", explode_window_ticks(length))
    return windowed_df.groupBy("tick").agg(agg_expr.alias("increase"))


def request_rate(scrapes: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute requests per second over the trailing window at each tick, without extrapolation."""
    totals = _trailing_window_total(
        counter_increases(scrapes), F.sum("increase"), length
    )
    rate = F.col("increase") / length.total_seconds()
    return totals.select("tick", rate.alias("requests_per_second"))


def latency_quantile(
    scrapes: DataFrame,
    percentile: int = 95,
    length: timedelta = 5 * MINUTE,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Compute the request count and latency percentile, e.g. ``p95_seconds``, per trailing window."""
    totals = _trailing_window_total(
        histogram_increases(scrapes, bounds), sum_buckets(bounds), length
    )
    return totals.select(
        "tick",
        F.element_at("increase", -1).alias("requests"),
        histogram_quantile(F.col("increase"), percentile / 100, bounds).alias(
            f"p{percentile}_seconds"
        ),
    )
