"""Cumulative histograms: one count per upper bound, plus a final count for the +Inf bucket."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def cumulative_counts(col_name: str, bounds: Sequence[float]) -> Column:
    """Aggregate a column into an array of cumulative bucket counts."""
    return F.array(
        *[F.count_if(F.col(col_name) <= bound) for bound in bounds], F.count(col_name)
    )


def histogram_quantile(
    counts: Column, quantile: float, bounds: Sequence[float]
) -> Column:
    """Estimate a quantile by linear interpolation within the first bucket that reaches its rank.

    Return the largest finite bound for the +Inf bucket, and null for an empty histogram.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    total = F.element_at(counts, -1)
    rank = total * quantile
    bucket = F.array_position(
        F.transform(counts, lambda count: count >= rank), True
    ).cast("int")
    edges = F.lit([0.0, *map(float, bounds)])
    lower = F.get(edges, bucket - 1)
    upper = F.get(edges, bucket)
    count_below = F.coalesce(F.get(counts, bucket - 2), F.lit(0))
    bucket_count = F.get(counts, bucket - 1) - count_below
    estimate = F.when(bucket > len(bounds), lower).otherwise(
        lower + (upper - lower) * (rank - count_below) / bucket_count
    )
    return F.when(total > 0, estimate)
