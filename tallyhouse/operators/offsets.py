"""Consumer lag, throughput and stall detection from broker offset snapshots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ticks import ceil_to_tick
from tallyhouse.functions.times import HOUR, MINUTE, floor_time, seconds_between
from tallyhouse.operators.sequences import SlicedSequences, find_runs

LAG_SERIES_KEY = ("consumer_group", "topic", "partition_id")

# Offsets are grouped into buckets of size 16, 16**2, ..., up to the range of a 64-bit integer.
_LEVEL_BITS = 4
_LEVELS = 15


def _with_lag(snapshots: DataFrame) -> DataFrame:
    complete = snapshots.filter(
        F.isnotnull("end_offset") & F.isnotnull("committed_offset")
    )
    return complete.withColumn("lag", F.col("end_offset") - F.col("committed_offset"))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per series and ``tick``."""
    return readings.groupBy("tick", *LAG_SERIES_KEY).agg(
        F.max("scraped_at").alias("scraped_at"),
        F.max_by("lag", "scraped_at").alias("lag"),
    )


def compute_lag_readings(snapshots: DataFrame) -> DataFrame:
    """Compute ``lag`` per series and tick, negative if a commit is past the scraped end offset."""
    return get_latest_readings(
        _with_lag(snapshots).withColumn("tick", ceil_to_tick("scraped_at"))
    )


def consumer_lag(snapshots: DataFrame) -> DataFrame:
    """Compute total and maximum lag per tick, ignoring series with no reading at that tick."""
    return (
        compute_lag_readings(snapshots)
        .groupBy("tick")
        .agg(
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
            F.count("*").alias("series_count"),
        )
    )


def compute_throughput(snapshots: DataFrame) -> DataFrame:
    """Compute records written per topic and hour.

    A decrease in end offset indicates a recreated partition and counts as zero records.
    """
    readings = (
        snapshots.filter(F.isnotnull("end_offset"))
        .groupBy("topic", "partition_id", "scraped_at")
        .agg(F.max("end_offset").alias("end_offset"))
        .withColumn("hour_start", floor_time("scraped_at", HOUR))
    )
    hour_window = Window.partitionBy("topic", "partition_id", "hour_start").orderBy(
        "scraped_at"
    )
    offset_delta = F.greatest(
        F.col("end_offset") - F.lag("end_offset").over(hour_window), F.lit(0)
    )
    return (
        readings.withColumn("rise", offset_delta)
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("rise").alias("records"),
            seconds_between(F.min("scraped_at"), F.max("scraped_at")).alias(
                "elapsed_seconds"
            ),
        )
        .withColumn("records_per_second", F.try_divide("records", "elapsed_seconds"))
    )


def compute_consumer_rates(
    snapshots: DataFrame, duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute per-second write and consume rates and closing lag per group, topic and window.

    ``seconds_to_catch_up`` assumes constant rates and is null if the lag is not shrinking. The
    delta between two samples belongs to the later sample's window. Deltas where an offset decreases
    (a recreated partition) are excluded, and rates are null if there are no deltas.
    """
    series = SlicedSequences.cut_hourly(
        _with_lag(snapshots).distinct(), LAG_SERIES_KEY, "scraped_at"
    )
    deltas = series.with_previous(
        "scraped_at", "end_offset", "committed_offset"
    ).withColumns(
        {
            "window_start": floor_time("scraped_at", duration),
            "written": F.col("end_offset") - F.col("previous.end_offset"),
            "consumed": F.col("committed_offset") - F.col("previous.committed_offset"),
            "seconds": seconds_between("previous.scraped_at", "scraped_at"),
        }
    )

    def sum_deltas(name: str) -> Column:
        return F.sum(F.when(F.least("written", "consumed") >= 0, F.col(name)))

    rates = {
        f"{metric}_per_second": sum_deltas(metric) / sum_deltas("seconds")
        for metric in ("written", "consumed")
    }
    window_stats = (
        deltas.groupBy(*LAG_SERIES_KEY, "window_start")
        .agg(
            *[rate.alias(name) for name, rate in rates.items()],
            F.max_by("lag", "scraped_at").alias("closing_lag"),
        )
        .groupBy("consumer_group", "topic", "window_start")
        .agg(*[F.sum(name).alias(name) for name in (*rates, "closing_lag")])
    )
    lag = F.col("closing_lag")
    catch_up_rate = F.round(
        F.col("consumed_per_second") - F.col("written_per_second"), 6
    )
    catch_up_seconds = F.when(lag <= 0, 0.0).when(
        catch_up_rate > 0, lag / catch_up_rate
    )
    return window_stats.withColumn("seconds_to_catch_up", catch_up_seconds)


def _offset_bucket(offset_col: str) -> Column:
    return F.expr(f"shiftright({offset_col}, {_LEVEL_BITS} * level)")


def _bucket_commit_advances(series: SlicedSequences) -> DataFrame:
    """Explode each committed offset advance into the offset buckets it spans.

    Each advance uses the smallest bucket size that exceeds its length, so it spans one or two
    buckets and shares them with few other advances, regardless of the consumer's speed.
    """
    offset_delta = F.col("committed_offset") - F.col("previous.committed_offset")
    buckets = F.sequence(
        _offset_bucket("previous.committed_offset"), _offset_bucket("committed_offset")
    )
    return (
        series.with_previous("committed_offset")
        .filter(offset_delta > 0)
        .withColumn("level", F.least(F.length(F.hex(offset_delta)), F.lit(_LEVELS)))
        .withColumn("cell", F.explode(buckets))
    )


def find_consumer_stalls(
    snapshots: DataFrame, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find periods in which a series lags without committing, with the recovery time of each.

    Recovery is the first later commit that reaches the last end offset seen during the stall.
    Bucketing the offsets turns this range lookup into an equi-join.
    """
    # Apply the same filters to both sides of the join so they share one scan and shuffle.
    valid_snapshots = snapshots.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in LAG_SERIES_KEY)
    )
    series = SlicedSequences.cut_hourly(
        _with_lag(valid_snapshots.distinct()), LAG_SERIES_KEY, "scraped_at"
    )
    max_columns = {
        "peak_lag": F.col("lag"),
        "last": F.struct("scraped_at", "end_offset"),
    }
    stalled_offset = F.when(F.col("lag") > 0, F.col("committed_offset"))
    stalls = (
        find_runs(
            series.rows, LAG_SERIES_KEY, "scraped_at", stalled_offset, max_columns
        )
        .filter(seconds_between("first_at", "last_at") >= min_duration.total_seconds())
        .withColumnsRenamed({"first_at": "stalled_from", "last_at": "stalled_until"})
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_LEVELS))))
        .withColumn("cell", _offset_bucket("last.end_offset"))
    )
    is_recovered = (F.col("scraped_at") > F.col("stalled_until")) & (
        F.col("committed_offset") >= F.col("last.end_offset")
    )
    return (
        stalls.join(
            _bucket_commit_advances(series), [*LAG_SERIES_KEY, "level", "cell"], "left"
        )
        .groupBy(*LAG_SERIES_KEY, "stalled_from", "stalled_until", "peak_lag")
        .agg(F.min(F.when(is_recovered, F.col("scraped_at"))).alias("recovered_at"))
    )
