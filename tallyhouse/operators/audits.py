"""Data quality reports for topics and journals: invalid, duplicate, late and missing records."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.events import ALLOWED_LATENESS, ARRIVAL_ORDER, EventKind
from tallyhouse.functions import payloads
from tallyhouse.functions.predicates import has_text
from tallyhouse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from tallyhouse.operators.dedup import (
    deduplicate_valid_events,
    deduplicate,
    filter_valid_events,
)
from tallyhouse.operators.metrics import order_minutes
from tallyhouse.operators.parsing import (
    ValidationResult,
    decode_messages,
    union_event_kinds,
)
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import broadcast_or_skew_join, measure_skew
from tallyhouse.workspace import materialize

# Each bitmap covers 2**6 offsets. Bitmaps are sorted in slices of at most 2**16.
_BITMAP_BITS = 6
_SLICE_BITS = 16

_POSITION_COLUMNS = ["event_type", "partition_id", "log_offset"]


def compute_reject_rates(validated: DataFrame) -> DataFrame:
    """Compute the fraction of each topic's messages rejected per arrival hour and error reason."""
    counts = validated.groupBy(
        floor_time("appended_at", HOUR).alias("hour_start"),
        "source_topic",
        "error_reason",
    ).agg(F.count("*").alias("rejected"))
    topic_hour_window = Window.partitionBy("hour_start", "source_topic")
    return (
        counts.withColumn("messages", F.sum("rejected").over(topic_hour_window))
        .filter(F.isnotnull("error_reason"))
        .withColumn("error_share", F.col("rejected") / F.col("messages"))
    )


def count_rule_violations(result: ValidationResult) -> DataFrame:
    """Count, per rule, the messages that violate it, are reported for it, and violate no other.

    A rejected message reports only its first failed rule, which masks any others, so
    ``only_fault_of`` counts the messages with no other violation. A payload that is not a JSON
    object violates only the first rule, and a missing field does not violate rules on its value.
    """
    first_rule, *other_rules = rules = result.contract.rules
    checks = [
        first_rule.is_broken,
        *(F.col("is_object") & rule.is_own_fault for rule in other_rules),
    ]
    failed_rules = F.array_compact(
        F.array(*[F.when(check, n) for n, check in enumerate(checks, 1)])
    )
    pattern_counts = result.rows.groupBy(failed_rules.alias("broken")).count()
    per_rule = pattern_counts.select(
        "*", F.posexplode("broken").alias("position", "rule_no")
    )
    reason = F.element_at(F.lit([rule.reason for rule in rules]), F.col("rule_no"))
    message_count = F.col("count")
    return per_rule.groupBy("rule_no", reason.alias("error_reason")).agg(
        F.sum(message_count).alias("broken_by"),
        F.sum(F.when(F.col("position") == 0, message_count).otherwise(0)).alias(
            "reported_for"
        ),
        F.sum(F.when(F.array_size("broken") == 1, message_count).otherwise(0)).alias(
            "only_fault_of"
        ),
    )


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Profile top-level fields per ``event_type``: JSON type, count, and first and last arrival."""
    unreadable = F.struct(
        F.lit("").alias("field_name"), F.lit("unreadable").alias("json_type")
    )
    field_types = F.coalesce(payloads.member_types(F.col("shape")), F.array(unreadable))
    shape_stats = (
        decode_messages(messages)
        .withColumn("_parsed", payloads.parse_members(F.col("raw_payload")))
        .withColumn("_object", payloads.valid_object_or_null(F.col("_parsed")))
        .groupBy("event_type", payloads.object_shape(F.col("_object")).alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    return (
        shape_stats.select("*", F.inline(field_types))
        .groupBy("event_type", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_duplicate_impact(order_journal: DataFrame) -> DataFrame:
    """Compare orders and revenue per minute before and after deduplication."""
    before = order_minutes(filter_valid_events(order_journal)).alias("before")
    after = order_minutes(deduplicate_valid_events(order_journal)).alias("after")
    return before.join(after, "window_start", "left").select(
        "window_start",
        *[
            F.coalesce(f"{side}.{metric}", F.lit(0)).alias(f"{metric}_{side}")
            for metric in ("orders", "revenue")
            for side in ("before", "after")
        ],
    )


def find_id_conflicts(journals: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Find event IDs with conflicting content, with row and version counts per event kind."""
    versions = union_event_kinds(
        {
            kind: journal.filter(has_text("event_id")).groupBy(*kind.fields).count()
            for kind, journal in journals.items()
        }
    )
    agg_exprs = []
    for kind in journals:
        is_kind = F.col("event_type") == kind.name
        agg_exprs.append(
            F.sum(F.when(is_kind, F.col("count")).otherwise(0)).alias(
                f"{kind.name}_rows"
            )
        )
        agg_exprs.append(F.count_if(is_kind).alias(f"{kind.name}_versions"))
    per_id = versions.groupBy("event_id").agg(
        *agg_exprs, F.count("*").alias("versions")
    )
    return per_id.filter(F.col("versions") > 1).drop("versions")


def _with_batch_watermarks(
    validated: DataFrame,
    columns: Sequence[str],
    batch_interval: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Select message position, ID, time and ``columns``, adding ``delivery_no`` and ``late_limit``.

    A micro-batch drops events at or before the previous batch's watermark, which is derived from
    all batches before that one and has millisecond precision. Watermarks are per ``event_type``.
    """
    batch_start = floor_time("appended_at", batch_interval).alias("delivery")
    projected = validated.select(
        *_POSITION_COLUMNS, "event_id", "event_time", *columns, batch_start
    )
    messages = materialize(projected, "verdicts")

    batch_window = Window.partitionBy("event_type").orderBy("delivery")
    max_event_time = F.max("newest").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -2)
    )
    watermarks = (
        messages.groupBy("event_type", "delivery")
        .agg(F.max("event_time").alias("newest"))
        .withColumns(
            {"delivery_no": F.row_number().over(batch_window), "newest": max_event_time}
        )
        .withColumn(
            "late_limit",
            shift_time(floor_time("newest", timedelta(milliseconds=1)), -lateness),
        )
    )
    return broadcast_or_skew_join(
        messages, watermarks, ["event_type", "delivery"], spread_by=_POSITION_COLUMNS
    )


def find_late_events(
    validated: DataFrame,
    batch_interval: timedelta,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Find valid messages that a stream triggered every ``batch_interval`` would drop as late."""
    return (
        _with_batch_watermarks(validated, [], batch_interval, lateness)
        .filter(F.col("event_time") <= F.col("late_limit"))
        .select(
            *_POSITION_COLUMNS, "event_id", "event_time", "delivery_no", "late_limit"
        )
    )


def summarize_message_outcomes(
    validated: DataFrame,
    batch_interval: timedelta,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count messages and sum amounts per ``event_type``, arrival hour and outcome (``fate``).

    Simulates a stream triggered every ``batch_interval``. An event's first on-time message is
    "counted"; if all are late, the first is "lost". Its other messages are "duplicate", and
    invalid messages are "rejected".
    """
    is_late = (F.col("event_time") <= F.col("late_limit")).eqNullSafe(True)
    messages = _with_batch_watermarks(
        validated, ["appended_at", "amount"], batch_interval, lateness
    )
    valid = messages.filter(F.isnotnull("event_id")).withColumn("late", is_late)
    deduplicated = deduplicate(
        valid, ["event_type", "event_id"], ["late", *ARRIVAL_ORDER]
    )
    outcome = (
        F.when(F.isnull("event_id"), "rejected")
        .when(F.isnull("late"), "duplicate")
        .when(F.col("late"), "lost")
        .otherwise("counted")
    )
    hour = floor_time("appended_at", HOUR).alias("hour_start")
    return (
        messages.join(
            deduplicated.select(*_POSITION_COLUMNS, "late"), _POSITION_COLUMNS, "left"
        )
        .groupBy("event_type", hour, outcome.alias("fate"))
        .agg(F.count("*").alias("messages"), F.sum("amount").alias("total_amount"))
    )


def _with_running_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``frontier``, the running maximum event time per ``event_type`` in arrival order.

    Rows are sorted within one-minute partitions, and only skewed minutes are split further. Each
    minute is seeded with a row holding the maximum of all earlier minutes.
    """
    # Break arrival ties by event time so simultaneous rows do not make each other look late.
    keys = ["event_type", "minute"]
    order_by = ["recorded_at", "event_time", "record_id"]
    minute = floor_time("recorded_at", MINUTE).alias("minute")
    rows = events.select("event_type", minute, "amount", *order_by)
    minute_window = Window.partitionBy("event_type").orderBy("minute")
    prior_max = F.max("event_time").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_max = rows.groupBy(keys).agg(F.max("event_time").alias("event_time"))
    seeded = rows.unionByName(
        minute_max.withColumn("event_time", prior_max), allowMissingColumns=True
    )
    sequences = SlicedSequences.cut_hot_keys(
        seeded, keys, order_by, measure_skew(rows, keys)
    )
    return sequences.with_running(F.max, frontier=F.col("event_time")).dropna(
        subset="record_id"
    )


def compute_lateness_risk(
    events: DataFrame, allowance_minutes: Sequence[int]
) -> DataFrame:
    """Summarize late events per ``event_type`` and allowed lateness.

    An event is late if its event time trails an earlier arrival's by at least the allowance.
    """
    if min(allowance_minutes) <= 0:
        raise ValueError("allowances must be positive")
    arrivals = _with_running_max_event_time(events)

    def build_late_stats(minutes: int) -> Column:
        is_late = F.col("event_time") <= shift_time("frontier", -minutes * MINUTE)
        return F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.count_if(is_late).alias("late_events"),
            F.sum(F.when(is_late, F.col("amount")).otherwise(0.0)).alias("late_amount"),
            (F.count_if(is_late) / F.count("*")).alias("late_share"),
        )

    stats = arrivals.groupBy("event_type").agg(
        F.array(*map(build_late_stats, allowance_minutes)).alias("all")
    )
    return stats.select("event_type", F.inline("all"))


def compute_delivery_delays(
    events: DataFrame, clock_tolerance: timedelta = MINUTE
) -> DataFrame:
    """Compute exact event-to-broker latency percentiles per ``event_type`` and arrival hour.

    ``from_the_future`` counts events timestamped more than ``clock_tolerance`` after their arrival.
    These advance the watermark, reducing the effective allowed lateness for all other events.
    """
    keys = ["event_type", "hour_start"]
    hour = floor_time("appended_at", HOUR).alias("hour_start")
    delay = seconds_between("event_time", "appended_at").alias("delay")
    delays = materialize(events.select("event_type", hour, delay), "delays")
    counts = delays.groupBy(keys).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") < -clock_tolerance.total_seconds()).alias(
            "from_the_future"
        ),
    )
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return counts.join(
        exact_quantiles(delays, keys, "delay", quantiles).drop("value_count"), keys
    )


def find_ordering_risks(events: DataFrame) -> DataFrame:
    """Find orders whose messages of one ``event_type`` may be consumed out of order.

    The broker guarantees ordering only within a partition, which is chosen by message key.
    ``finding`` is the first that applies: "keyed apart" (e.g. after partitions are added to a
    topic), "unkeyed apart", or "unkeyed together" (in one partition only by chance). ``events``
    must have a ``keyed`` column.
    """
    partitions = F.sort_array(F.collect_set("partition_id"))
    keyed_partition = F.when(F.col("keyed"), F.col("partition_id"))
    unkeyed_count = F.count_if(~F.col("keyed"))
    finding = (
        F.when(F.min(keyed_partition) < F.max(keyed_partition), "keyed apart")
        .when(F.array_size(partitions) > 1, "unkeyed apart")
        .when(unkeyed_count > 0, "unkeyed together")
    )
    orders = events.groupBy("event_type", "order_id").agg(
        F.array_join(partitions.cast("array<string>"), ",").alias("partitions"),
        F.count("*").alias("messages"),
        unkeyed_count.alias("unkeyed"),
        finding.alias("finding"),
    )
    return orders.filter(F.isnotnull("finding"))


def compute_replay_ranges(events: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Compute the offset range that covers each event-time period, per topic and partition."""
    period_start = floor_time("event_time", period).alias("period_start")
    return events.groupBy("source_topic", period_start, "partition_id").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count("*").alias("events"),
    )


def compute_partition_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report offset range, offset gaps, unkeyed messages and load per log and partition.

    Offsets are packed into bitmaps before the shuffle, so gaps are found without sorting messages.
    """
    messages = reduce(
        DataFrame.unionByName,
        [log.withColumn("log_name", F.lit(name)) for name, log in logs.items()],
    )
    partition_keys = ["log_name", "partition_id"]
    bitmap_no = F.shiftright("log_offset", _BITMAP_BITS).alias("bitmap_no")
    bitmaps = messages.groupBy(*partition_keys, bitmap_no).agg(
        F.expr(
            f"bit_or(shiftleft(1L, int(pmod(log_offset, {2**_BITMAP_BITS}))))"
        ).alias("bitmap"),
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count_if(F.isnull("msg_key")).alias("unkeyed"),
        F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("payload_bytes"),
    )
    bitmaps_with_previous = SlicedSequences.cut_at(
        bitmaps, partition_keys, ["bitmap_no"], F.shiftright("bitmap_no", _SLICE_BITS)
    ).with_previous("last_offset")

    zero_runs = F.split(F.rtrim(F.bin("bitmap"), F.lit("0")), "1+")
    gap_inside = F.length(F.array_max(zero_runs))
    gap_before = F.col("first_offset") - F.col("previous.last_offset") - 1
    offset_span = F.max("last_offset") - F.min("first_offset") + 1
    partition_stats = bitmaps_with_previous.groupBy(*partition_keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (offset_span - F.sum(F.bit_count("bitmap"))).alias("missing_offsets"),
        F.max(F.greatest(gap_inside, gap_before)).alias("largest_gap"),
        F.sum("unkeyed").alias("unkeyed"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    mean_load = F.avg("messages").over(Window.partitionBy("log_name"))
    return partition_stats.withColumn("load_ratio", F.col("messages") / mean_load)
