"""Skew-resistant window calculations that avoid processing a large key in a single task.

A window function sorts all rows of a key in one partition. These operators split a long sequence
into consecutive slices instead. Each slice is sorted independently, and state is carried forward
through one summary row per preceding slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.times import HOUR, floor_time, to_micros, shift_time
from tallyhouse.operators.skew import SkewProfile, measure_skew, get_shuffle_partitions
from tallyhouse.workspace import cached, materialize

_SLICE = "_slice"
_IS_ROW = "_is_row"

# Coalesce adjacent ranges into one task up to this many rows, to avoid writing many small files.
_SMALL_TASK_ROWS = 10_000
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class SlicedSequences:
    """Row sequences partitioned by ``keys``, sorted by ``order`` and split into slices.

    A null slice ID marks a sequence that is too short to need splitting.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut_at(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_expr: Column,
    ) -> Self:
        """Split sequences by ``slice_expr``, which must be non-decreasing in ``order``.

        Rows with a null slice ID are dropped. The slices and their summaries then share the same
        filtered input, which lets Spark reuse any upstream shuffle for both.
        """
        return cls(
            rows.withColumn(_SLICE, slice_expr).filter(F.isnotnull(_SLICE)), keys, order
        )

    @classmethod
    def cut_hourly(cls, rows: DataFrame, keys: Sequence[str], time: str) -> Self:
        """Split by hour. Suited to sampled time series, where rows per hour are bounded."""
        return cls.cut_at(rows, keys, [time], floor_time(time, HOUR))

    @classmethod
    def cut_hot_keys(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skew: SkewProfile | None = None,
    ) -> Self:
        """Split only the hot keys into equal-sized ranges. Suited to bursty event data."""
        skew = skew or measure_skew(rows, keys)
        is_hot = skew.lane_count(keys) > 1
        sliced_df = rows.filter(~is_hot).withColumn(_SLICE, F.lit(None).cast("int"))
        if skew.lanes:
            # Range bounds are sampled, so materialize the result to keep them stable across reads.
            partitioned_df = rows.filter(is_hot).repartitionByRange(*keys, *order)
            hot_slices = materialize(
                partitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
            )
            sliced_df = sliced_df.unionByName(hot_slices)
        return cls(sliced_df, keys, order)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns`` (null for the first row)."""
        values = F.struct(*columns)
        seed_rows = (
            self._per_slice(F.max_by(values, F.struct(*self.order)).alias("_last"))
            .withColumn(_SLICE, F.lead(_SLICE).over(self._across_slices()))
            .filter(F.isnotnull(_SLICE))
            .select(*self.keys, _SLICE, "_last.*")
        )
        return self._resume(
            self.rows, seed_rows, {"previous": F.lag(values).over(self._in_slice())}
        )

    def with_running(
        self, agg_func: Callable[[str], Column], **values: Column
    ) -> DataFrame:
        """Add a running aggregate of each value, up to and including the current row.

        ``agg_func`` must be able to merge its own partial results, as ``F.sum`` and ``F.max``
        can.
        """
        sequences = SlicedSequences(
            self.rows.withColumns(values), self.keys, self.order
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        seed_rows = sequences._per_slice(
            *[agg_func(name).alias(name) for name in values]
        ).withColumns({name: agg_func(name).over(preceding_window) for name in values})
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {name: agg_func(name).over(running_window) for name in values}
        return self._resume(sequences.rows, seed_rows, totals)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return (
            self.rows.filter(F.isnotnull(_SLICE))
            .groupBy(*self.keys, _SLICE)
            .agg(*aggregates)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(_IS_ROW, *self.order)

    @staticmethod
    def _resume(
        rows: DataFrame, seed_rows: DataFrame, window_exprs: dict[str, Column]
    ) -> DataFrame:
        """Evaluate window expressions with a seed row of prior state prepended to each slice."""
        seeded_df = rows.withColumn(_IS_ROW, F.lit(True)).unionByName(
            seed_rows.withColumn(_IS_ROW, F.lit(False)), allowMissingColumns=True
        )
        return seeded_df.withColumns(window_exprs).filter(_IS_ROW).drop(_IS_ROW, _SLICE)


def add_row_numbers(rows: DataFrame, order: Sequence[str], group: str) -> DataFrame:
    """Add 0-based row numbers sorted by ``order``: a global ``number`` and ``number_in_group``.

    The first pass range-partitions only the order and group columns and counts rows per range and
    group. The second computes the full rows, shuffles them once into the same ranges and numbers
    them per partition. Both passes must see the same rows; an uncounted row fails the job.
    The counts (one row per range and group) are broadcast, so groups must be a small, fixed set.
    """
    range_counts = _count_rows_per_range(rows, order, group)
    ranges = range_counts.groupBy(_SLICE).agg(F.min("first"), F.sum("rows")).collect()
    total_rows = sum(count for *_, count in ranges)
    ranges_per_task = max(1, len(ranges) * _SMALL_TASK_ROWS // max(1, total_rows))
    lower_bounds = [lower_bound for _, lower_bound, _ in sorted(ranges)][
        ::ranges_per_task
    ]

    local_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    partitioned_df = _partition_by_ranges(
        rows, order, lower_bounds
    ).sortWithinPartitions(*order)
    group_sorted_df = partitioned_df.withColumn(
        "number", local_index
    ).sortWithinPartitions(group, "number")
    numbered_df = group_sorted_df.withColumns(
        {"number_in_group": local_index, _SLICE: F.spark_partition_id()}
    )

    offsets = _compute_slice_offsets(
        range_counts.withColumn(_SLICE, (F.col(_SLICE) / ranges_per_task).cast("int")),
        group,
    )
    was_counted = F.col("number_in_group").between(F.col("_first"), F.col("_last"))
    joined_df = numbered_df.join(F.broadcast(offsets), [_SLICE, group], "left").filter(
        F.assert_true(
            was_counted, "the rows changed while they were being numbered"
        ).isNull()
    )
    row_numbers = {
        f"number{suffix}": F.col(f"number{suffix}") + F.col(f"_shift{suffix}")
        for suffix in ("", "_in_group")
    }
    return joined_df.withColumns(row_numbers).select(*rows.columns, *row_numbers)


def _count_rows_per_range(
    rows: DataFrame, order: Sequence[str], group: str
) -> DataFrame:
    """Return the count (``rows``) and minimum sort key (``first``) per balanced range and group."""
    with cached(rows.select(*order, group)) as keys_df:
        partitioned_df = keys_df.repartitionByRange(
            get_shuffle_partitions(rows), *order
        )
        range_counts = partitioned_df.groupBy(
            F.spark_partition_id().alias(_SLICE), group
        ).agg(F.count("*").alias("rows"), F.min(F.struct(*order)).alias("first"))
        # Range bounds are sampled, so materialize the result to keep them stable across reads.
        return materialize(range_counts, "ranges").coalesce(1)


def _partition_by_ranges(
    rows: DataFrame, order: Sequence[str], lower_bounds: Sequence[Row]
) -> DataFrame:
    """Range-partition rows using explicit lower bounds. Unlike a sort, this needs no sampling."""
    if len(lower_bounds) < 2:
        return rows.repartition(1)
    bounds = F.array(
        *[F.struct(*map(F.lit, lower_bound)) for lower_bound in lower_bounds]
    )
    bounds = bounds.cast(ArrayType(rows.select(*order).schema.toNullable()))

    def bisect(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(bounds, index + step) <= F.struct(*order), step
        ).otherwise(0)

    steps = [2**bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    return rows.repartitionById(
        len(lower_bounds), F.aggregate(F.lit(steps), F.lit(0), bisect)
    )


def _compute_slice_offsets(range_counts: DataFrame, group: str) -> DataFrame:
    """Compute local index bounds (``_first``, ``_last``) and row offsets per slice and group."""
    global_window = Window.partitionBy("_all")
    group_window = Window.partitionBy(group).orderBy(_SLICE)

    def count_preceding_rows(window: WindowSpec) -> Column:
        total = F.sum("rows").over(window.rangeBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    totals = (
        range_counts.withColumn("_all", F.isnull(_SLICE))
        .withColumn("_end", F.sum("rows").over(global_window.orderBy(_SLICE, group)))
        .withColumn("_shift", count_preceding_rows(global_window.orderBy(_SLICE)))
    )
    end_index = F.col("_end") - F.col("_shift")
    start_index = end_index - F.sum("rows").over(
        group_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    offsets = totals.select(
        _SLICE,
        group,
        start_index.alias("_first"),
        (end_index - 1).alias("_last"),
        "_shift",
        (count_preceding_rows(group_window) - start_index).alias("_shift_in_group"),
        F.lag(_SLICE).over(group_window).eqNullSafe(F.col(_SLICE)).alias("_is_repeat"),
    )
    return offsets.filter(~F.col("_is_repeat")).drop("_is_repeat")


def with_preceding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: timedelta,
    **values: Column,
) -> DataFrame:
    """Add each value's per-key sum over ``[time - lookback, time)``, or 0 if there are no rows.

    Rows are partitioned into time blocks, and those near the end of a block are replicated into the
    next. Values should be integers or decimals, since the sum is the difference of two running
    totals.
    """
    block_length = 24 * lookback
    primary_block = floor_time(time, block_length)
    blocks = F.array_distinct(
        F.array(primary_block, floor_time(shift_time(time, lookback), block_length))
    )
    block_window = Window.partitionBy(*keys, _SLICE).orderBy("_micros")

    def sum_before(name: str, offset_micros: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, -offset_micros - 1)
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    sums = {
        name: sum_before(name, 0) - sum_before(name, to_micros(lookback))
        for name in values
    }
    return (
        rows.withColumns({**values, "_micros": F.unix_micros(time)})
        .withColumn(_SLICE, F.explode(blocks))
        .withColumns(sums)
        .filter(F.col(_SLICE) == primary_block)
        .drop(_SLICE, "_micros")
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    state: Column,
    peak_exprs: Mapping[str, Column],
    step: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null ``state``.

    If ``step`` is set, consecutive rows must also be exactly that far apart. The result contains
    the keys, ``state``, ``first_at``, ``last_at`` and the maximum of each of ``peak_exprs``. The
    input must have at most one row per key and timestamp.

    Gaps-and-islands detection runs within each hour. Only the first and last run of each hour are
    then considered for merging across hours.
    """
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy("first_at")

    def merge_runs(partial_runs: DataFrame, adjacent: Column) -> DataFrame:
        continues_run = adjacent & F.lag("state").over(slice_window).eqNullSafe(
            F.col("state")
        )
        if step is not None:
            continues_run &= shift_time(
                F.lag("last_at").over(slice_window), step
            ) == F.col("first_at")
        return (
            partial_runs.withColumn(
                "_start", F.when(continues_run, None).otherwise(F.col("first_at"))
            )
            .withColumn("first_at", F.max("_start").over(slice_window))
            .groupBy(*keys, _SLICE, "state", "first_at")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("last_at", "_opens", "_closes", *peak_exprs)
                ]
            )
        )

    single_row_runs = rows.select(
        *keys,
        floor_time(time, HOUR).alias(_SLICE),
        state.alias("state"),
        F.col(time).alias("first_at"),
        *[value.alias(name) for name, value in peak_exprs.items()],
    ).withColumns(
        {
            "last_at": F.col("first_at"),
            "_opens": F.lag("first_at").over(slice_window).isNull(),
            "_closes": F.lead("first_at").over(slice_window).isNull(),
        }
    )
    is_boundary_run = F.col("_opens") | F.col("_closes")
    partial_runs = (
        merge_runs(single_row_runs, adjacent=F.lit(True))
        .filter(is_boundary_run | F.isnotnull("state"))
        .withColumn(_SLICE, F.when(~is_boundary_run, F.col("first_at")))
    )
    runs = merge_runs(
        partial_runs, adjacent=F.col("_opens") & F.lag("_closes").over(slice_window)
    )
    return runs.filter(F.isnotnull("state")).select(
        *keys, "state", "first_at", "last_at", *peak_exprs
    )
