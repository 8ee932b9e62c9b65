"""Top-k lists and exact quantiles per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import measure_skew, skew_join
from tallyhouse.workspace import materialize

# Up to this rank, Spark applies the window group limit map-side, before the shuffle.
MAX_RANK = 1000

# Quantile bins have a relative width of about 0.4% for magnitudes above 1e-6.
_BINS_PER_FACTOR_E = 256
_MIN_BIN_WIDTH = 1e-6


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``."""
    if not 1 <= limit <= MAX_RANK:
        raise ValueError(f"limit must be from 1 to {MAX_RANK}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and exact nearest-rank quantiles for each group.

    Keys must be non-null and values must be finite. A histogram with logarithmic bins locates
    the bin containing each target rank; only the distinct values in those bins are then sorted. A
    skewed bin, such as one containing a timeout value, is sorted in slices.
    """
    if not all(0 < quantile <= 1 for quantile in quantiles.values()):
        raise ValueError("quantiles must be above 0 and at most 1")

    def contains_rank(quantile: float) -> Column:
        fraction = Fraction(str(quantile))
        scaled_rank = F.col("value_count") * fraction.numerator
        scaled_offset = F.col("_below") * fraction.denominator
        return (scaled_offset < scaled_rank) & (
            scaled_rank <= scaled_offset + F.col("count") * fraction.denominator
        )

    magnitude = F.floor(F.log1p(F.abs(value_col) / _MIN_BIN_WIDTH) * _BINS_PER_FACTOR_E)
    value_counts = materialize(
        df.groupBy(*keys, value_col).count(), "value-counts"
    ).withColumn("_bin", F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude))
    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
        )
        .withColumn("value_count", F.sum("count").over(group_window))
        .filter(
            F.array_contains(F.array(*map(contains_rank, quantiles.values())), True)
        )
        .drop("count")
    )
    bin_keys = [*keys, "_bin"]
    skew = measure_skew(value_counts, bin_keys)
    candidates = skew_join(value_counts, target_bins, bin_keys, [value_col], skew=skew)
    quantile_exprs = [
        F.max(F.when(contains_rank(q), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        SlicedSequences.cut_hot_keys(candidates, bin_keys, [value_col], skew)
        .with_running(F.sum, _in_bin=F.col("count"))
        .withColumn("_below", F.col("_below") + F.col("_in_bin") - F.col("count"))
        .groupBy(*keys, "value_count")
        .agg(*quantile_exprs)
    )
