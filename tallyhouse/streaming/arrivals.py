"""Watermarking and deduplication for event streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.events import ALLOWED_LATENESS
from tallyhouse.functions.times import HOUR, format_interval, shift_time
from tallyhouse.sources.files import SharedPath, stream_folder

# Spark's watermark starts at the epoch, so events from reset clocks would be dropped as late even
# in the first micro-batch. Timestamps are therefore shifted forward by exactly 2,000 years for
# stateful operators. This preserves the date, the time of day and the alignment of any window
# whose length divides a day.
CLOCK_SHIFT = timedelta(days=730_485)

_MAX_TIMESTAMP_MICROS = 2**62
_SALTS_PER_ID = 4096
# Clock skew between machines that run the same flow in succession must be less than this.
_CLOCK_TOLERANCE = HOUR

# Required by flows that use this module's deduplication. Spark's unsupported operation check
# rejects all sorts on a stream, including sortWithinPartitions, which the engine runs correctly.
SORTED_BATCHES_CONF = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


@dataclass(frozen=True)
class EndOfInputSignal:
    """A marker directory that signals the end of input to a flow.

    Once signaled, the flow finalizes all state waiting on the watermark and drops further events.
    """

    path: str

    def signal(self, spark: SparkSession) -> None:
        """Write the marker. Call once the flow's next micro-batch will read all remaining input."""
        spark.range(1, numPartitions=1).write.mode("append").parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return stream_folder(spark, self.path, "id bigint")


@dataclass(frozen=True)
class ArrivalPolicy:
    """Allowed lateness and deduplication state retention for an event stream.

    By default ids are retained indefinitely, so every duplicate is dropped but state grows by one
    key per event. With ``forget_ids``, state is bounded by ``lateness``. Retries are still dropped,
    as either duplicates or late events; only an id reused with a new timestamp is counted again.

    ``split_ids`` salts ids to spread a burst of duplicates across tasks. It adds a second shuffle
    and a second, short-lived state store, and does not affect the result. Neither option may
    change for the lifetime of a flow's checkpoint.
    """

    lateness: timedelta = ALLOWED_LATENESS
    forget_ids: bool = False
    split_ids: bool = True
    end: EndOfInputSignal | None = None

    def admit(
        self, events: DataFrame, order: Sequence[str], time: str = "event_time"
    ) -> DataFrame:
        """Drop late events and deduplicate on ``event_id``, keeping the first row by ``order``.

        The returned ``time`` column is watermarked and shifted; see :func:`undo_clock_shift`.
        """
        shifted = events.withColumn(time, shift_time(time, CLOCK_SHIFT))
        if self.end:
            end_marker = self.end.stream(events.sparkSession).select(
                max_timestamp().alias(time)
            )
            shifted = shifted.unionByName(end_marker, allowMissingColumns=True)
        watermarked = shifted.withWatermark(time, format_interval(self.lateness))
        arrivals = watermarked.filter(F.col(time) < max_timestamp())
        if self.split_ids:
            arrivals = _deduplicate_by_salted_id(arrivals, order)
        return _deduplicate_by_key(arrivals, ["event_id"], order, self.forget_ids)


def max_timestamp() -> Column:
    """Return a sentinel timestamp later than any real one."""
    return F.timestamp_micros(F.lit(_MAX_TIMESTAMP_MICROS))


def deduplicate_stream(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the first row per ``event_id`` by ``order``, without dropping late events.

    Adds ``seen_at``, the micro-batch's processing time. Its watermark lets short-lived state
    expire without ever marking a row as late.
    """
    timestamped = events.withColumn("seen_at", F.current_timestamp())
    watermarked = timestamped.withWatermark(
        "seen_at", format_interval(_CLOCK_TOLERANCE)
    )
    return _deduplicate_by_key(
        _deduplicate_by_salted_id(watermarked, order), ["event_id"], order, forget=False
    )


def undo_clock_shift(rows: DataFrame, *columns: str) -> DataFrame:
    """Subtract ``CLOCK_SHIFT`` from ``columns``. Apply after the last stateful operator."""
    return rows.withColumns({name: shift_time(name, -CLOCK_SHIFT) for name in columns})


def _deduplicate_by_salted_id(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partially deduplicate on a salted id so that a hot id does not overload one task.

    This must be stateful, as only stateful operators apply the watermark. A stateless step could
    keep a late first copy and discard an on-time second one.
    """
    salt = F.pmod(F.xxhash64(*order), F.lit(_SALTS_PER_ID))
    return _deduplicate_by_key(
        events, ["event_id"], order, forget=True, _lane=salt
    ).drop("_lane")


def _deduplicate_by_key(
    events: DataFrame,
    keys: list[str],
    order: Sequence[str],
    forget: bool,
    **derived_keys: Column,
) -> DataFrame:
    """Deduplicate by key, sorting first so that a retried micro-batch keeps the same row.

    ``derived_keys`` columns are added after the shuffle, which is cheaper than shuffling them.
    """
    partitioned = events.repartition(*keys, *derived_keys.values()).withColumns(
        derived_keys
    )
    sorted_events = partitioned.sortWithinPartitions(*order)
    keys = [*keys, *derived_keys]
    return (
        sorted_events.dropDuplicatesWithinWatermark(keys)
        if forget
        else sorted_events.dropDuplicates(keys)
    )
