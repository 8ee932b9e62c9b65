"""Traffic and latency metrics from the query service's request log. Rows are not deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.histograms import LATENCY_BOUNDS, cumulative_counts
from tallyhouse.functions.predicates import is_finite
from tallyhouse.functions.ticks import TICK, ceil_to_tick
from tallyhouse.functions.times import HOUR, MINUTE, floor_time, to_micros
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.skew import broadcast_or_skew_join

# The slow-request threshold, and the labels that identify a response counter series.
SLOW_SECONDS = 0.5
COUNTER_SERIES_KEY = ("api_instance", "path", "status")


def count_responses(requests: DataFrame) -> DataFrame:
    """Count responses by path and status, excluding handler crashes (null status)."""
    responses = requests.filter(F.isnotnull("status"))
    return responses.groupBy("path", "status").agg(F.count("*").alias("responses"))


def compute_latency_histogram(
    requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Return one row per path and bucket, including empty buckets. The last bucket is unbounded."""
    path_histograms = (
        requests.filter(is_finite("duration_s"))
        .groupBy("path")
        .agg(
            cumulative_counts("duration_s", bounds).alias("counts"),
            F.sum("duration_s").alias("duration_sum"),
        )
    )
    return path_histograms.select(
        "*", F.posexplode("counts").alias("index", "cumulative_count")
    ).select(
        "path",
        (F.col("index") + 1).alias("bucket_no"),
        F.get(F.lit([float(bound) for bound in bounds]), "index").alias("upper_bound"),
        "cumulative_count",
        "duration_sum",
    )


def build_counter_samples(requests: DataFrame) -> DataFrame:
    """Sample each response counter at every tick from its first request to its instance's last.

    Each hour of a series is seeded with the running total, so hours are forward-filled
    independently.
    """
    responses = requests.filter(F.isnotnull("status"))
    tick = ceil_to_tick("finished_at")
    increases = responses.groupBy(
        *COUNTER_SERIES_KEY,
        F.unix_micros(floor_time(tick, HOUR)).alias("hour"),
        F.unix_micros(tick).alias("at"),
    ).agg(F.count("*").alias("increase"))
    last_ticks = responses.groupBy("api_instance").agg(
        F.max(F.unix_micros(tick)).alias("end")
    )

    series_window = Window.partitionBy(*COUNTER_SERIES_KEY).orderBy("hour")
    active_hours = (
        increases.groupBy(*COUNTER_SERIES_KEY, "hour")
        .agg(F.sum("increase").alias("in_hour"))
        .withColumn("total", F.sum("in_hour").over(series_window))
        .withColumn("next_busy", F.lead("hour").over(series_window))
    )
    fill_until = F.coalesce(F.col("next_busy") - 1, F.col("end"))
    hours = F.posexplode(F.sequence("hour", fill_until, F.lit(to_micros(HOUR))))
    initial_total = F.col("total") - F.when(
        F.col("hours_on") == 0, F.col("in_hour")
    ).otherwise(0)
    seed_rows = (
        broadcast_or_skew_join(
            active_hours, last_ticks, ["api_instance"], spread_by=["path", "hour"]
        )
        .select("*", hours.alias("hours_on", "at"))
        .select(
            *COUNTER_SERIES_KEY,
            F.col("at").alias("hour"),
            "at",
            initial_total.alias("increase"),
            "end",
        )
    )

    hour_window = Window.partitionBy(*COUNTER_SERIES_KEY, "hour").orderBy("at")
    valid_until = F.least(
        F.lead("at").over(hour_window) - 1,
        F.col("hour") + to_micros(HOUR) - 1,
        F.max("end").over(hour_window),
    )
    counter_intervals = (
        increases.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "requests_total": F.sum("increase").over(hour_window),
                "until": valid_until,
            }
        )
        .filter((F.col("requests_total") > 0) & (F.col("until") >= F.col("at")))
    )
    samples = counter_intervals.withColumn(
        "at", F.explode(F.sequence("at", "until", F.lit(to_micros(TICK))))
    )
    return samples.select(
        *COUNTER_SERIES_KEY, F.timestamp_micros("at").alias("tick"), "requests_total"
    )


def service_report(
    requests: DataFrame,
    length: timedelta = 5 * MINUTE,
    slow_seconds: float = SLOW_SECONDS,
) -> DataFrame:
    """Report requests, errors (5xx or crash), slow requests and exact p95 per window and path."""
    group_keys = ["window_start", "path"]
    windowed_df = requests.withColumn("window_start", floor_time("finished_at", length))
    has_duration = is_finite("duration_s")
    error_count = F.count_if(F.isnull("status") | (F.col("status") >= 500))
    counts = windowed_df.groupBy(group_keys).agg(
        F.count("*").alias("requests"),
        error_count.alias("server_errors"),
        (error_count / F.count("*")).alias("error_share"),
        F.count_if(has_duration & (F.col("duration_s") > slow_seconds)).alias(
            "slow_requests"
        ),
    )
    p95_latencies = exact_quantiles(
        windowed_df.filter(has_duration),
        group_keys,
        "duration_s",
        {"p95_seconds": 0.95},
    )
    return counts.join(p95_latencies.drop("value_count"), group_keys, "left")
