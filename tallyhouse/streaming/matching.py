"""Stream-stream joins between orders and payments.

Join keys include a time bucket, so a hot order's events are only compared with those close in time.
Hot orders can also be salted by passing a :func:`busy_orders` profile of historical events. Salts
are part of the state keys, so a flow cannot resume with a different skew profile; see
:func:`load_or_measure_skews`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import JOURNAL_ORDER
from tallyhouse.functions.predicates import has_text, is_payment_successful
from tallyhouse.functions.times import (
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
    seconds_between,
    shift_time,
)
from tallyhouse.operators.dedup import filter_valid_events
from tallyhouse.operators.skew import SALT_COLUMN, SkewProfile, measure_skew
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.arrivals import (
    SORTED_BATCHES_CONF,
    ArrivalPolicy,
    undo_clock_shift,
)
from tallyhouse.streaming.flows import (
    NO_DATA_BATCHES_CONF,
    Flow,
    FlowCheckpoint,
    append_writer,
)

ORDER_PAYMENT_PAIRS = TableSpec(
    "order_payment_pairs",
    {
        "order_event_id": "string",
        "payment_event_id": "string",
        "order_id": "string",
        "product_id": "string",
        "status": "string",
        "delay_seconds": "double",
    },
)
UNPAID_NOTIFICATIONS = TableSpec(
    "unpaid_notices",
    {
        "event_id": "string",
        "order_id": "string",
        "amount": "double",
        "deadline": "timestamp",
    },
)

PAIRING_FLOW = "order_payment_pairs"
UNPAID_FLOW = "unpaid_orders"

PAIRING_WINDOW = 10 * MINUTE
PAYMENT_DEADLINE = 30 * MINUTE

_ORDER_JOIN_KEYS = ["order_id"]

# This many events per join side for one order and time bucket already produce 250,000 pairs.
_HOT_BUCKET_EVENTS = 500

# Spark only evicts join state when the time bound is written as a timestamp plus an interval, and
# it evaluates that sum in the session time zone.
_UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def _deduplicate_journal(journal: DataFrame, policy: ArrivalPolicy) -> DataFrame:
    return policy.admit(filter_valid_events(journal), JOURNAL_ORDER).filter(
        has_text("order_id")
    )


def _time_bucket_length(within: timedelta) -> timedelta:
    """Return the time bucket length for a join window.

    Longer buckets would compare more non-matching events; shorter ones would replicate more
    payments in state.
    """
    return 2 * within


def busy_orders(events: DataFrame, within: timedelta = PAIRING_WINDOW) -> SkewProfile:
    """Measure ``order_id`` skew in a table of events, using each order's busiest time bucket."""
    time_bucket = floor_time("event_time", _time_bucket_length(within))
    return measure_skew(
        events.filter(has_text("order_id")),
        _ORDER_JOIN_KEYS,
        time_bucket,
        _HOT_BUCKET_EVENTS,
    )


def load_or_measure_skews(
    checkpoint: FlowCheckpoint, *events: DataFrame
) -> list[SkewProfile]:
    """Return each table's :func:`busy_orders` profile, measured and saved on a flow's first run."""
    layout = checkpoint.state_layout(
        lambda: _serialize_state_layout(*map(busy_orders, events))
    )
    return [SkewProfile.from_text(line) for line in layout.splitlines()]


def _serialize_state_layout(*profiles: SkewProfile) -> str:
    return "\n".join(profile.to_text() for profile in profiles)


def pairing_flow(
    order_journal: DataFrame,
    payment_journal: DataFrame,
    path: str,
    policy: ArrivalPolicy = ArrivalPolicy(),
    within: timedelta = PAIRING_WINDOW,
    order_skew: SkewProfile = SkewProfile(),
    payment_skew: SkewProfile = SkewProfile(),
) -> Flow:
    """Join each order event to payment attempts at most ``within`` later and append the pairs.

    Only payments early in their time bucket are replicated, so they can also match orders in the
    previous bucket.
    """
    time_bucket = floor_time("event_time", _time_bucket_length(within))
    earliest_bucket = floor_time(
        shift_time("event_time", -within), _time_bucket_length(within)
    )
    orders = _deduplicate_journal(order_journal, policy).select(
        F.col("event_id").alias("order_event_id"),
        "order_id",
        "product_id",
        F.col("event_time").alias("ordered_at"),
        time_bucket.alias("slot"),
    )
    payments = _deduplicate_journal(payment_journal, policy).select(
        F.col("event_id").alias("payment_event_id"),
        "order_id",
        "status",
        F.col("event_time").alias("paid_at"),
        F.explode(F.array_distinct(F.array(time_bucket, earliest_bucket))).alias(
            "slot"
        ),
    )
    orders = order_skew.scatter(
        orders, _ORDER_JOIN_KEYS, ["order_event_id"]
    ).withColumnRenamed(SALT_COLUMN, "row")
    payments = order_skew.replicate(payments, _ORDER_JOIN_KEYS).withColumnRenamed(
        SALT_COLUMN, "row"
    )
    orders = payment_skew.replicate(orders, _ORDER_JOIN_KEYS)
    payments = payment_skew.scatter(payments, _ORDER_JOIN_KEYS, ["payment_event_id"])

    in_join_window = F.col("paid_at").between(
        F.col("ordered_at"), F.col("ordered_at") + F.lit(within)
    )
    pairs = (
        orders.join(payments, ["order_id", "slot", "row", SALT_COLUMN])
        .filter(in_join_window)
        .withColumn("delay_seconds", seconds_between("ordered_at", "paid_at"))
    )
    writer = append_writer(pairs.select(*ORDER_PAYMENT_PAIRS.columns), path)
    return Flow(
        PAIRING_FLOW,
        writer,
        SORTED_BATCHES_CONF | _UTC_CONF,
        _serialize_state_layout(order_skew, payment_skew),
    )


def unpaid_order_flow(
    order_journal: DataFrame,
    payment_journal: DataFrame,
    path: str,
    policy: ArrivalPolicy = ArrivalPolicy(),
    within: timedelta = PAYMENT_DEADLINE,
    check_every: timedelta = 10 * MINUTE,
    order_skew: SkewProfile = SkewProfile(),
) -> Flow:
    """Append a notification for each order event with no successful payment ``within`` after it.

    An order's events in the same ``check_every`` interval are evaluated together, once the
    watermark has passed all their deadlines. This needs only two timestamps: the last successful
    payment before the earliest possible deadline, and the first at or after it. Each event
    therefore joins to one aggregated row rather than to every payment.

    Successful payments are grouped by the exact join keys, including the salt, so the aggregation
    and the join share one shuffle.
    """
    if check_every > within:
        raise ValueError("check_every must not exceed within")
    window = F.window(
        "event_time",
        format_interval(check_every + within),
        format_interval(check_every),
    )
    join_keys = ["order_id", "period", SALT_COLUMN]

    def assign_windows(events: DataFrame, *columns: str) -> DataFrame:
        windowed = events.select(
            window, F.unix_micros("event_time").alias("at"), "order_id", *columns
        )
        return windowed.select(
            "*",
            F.window_time("window").alias("period"),
            (F.col("at") - F.unix_micros("window.start")).alias("since_start"),
        ).drop("window")

    orders = assign_windows(
        _deduplicate_journal(order_journal, policy), "event_id", "amount"
    ).filter(F.col("since_start") < to_micros(check_every))
    # Failed payments are only needed for event id deduplication. Nulling their order_id filters
    # them out after that step, which avoids shuffling the status column.
    masked_journal = payment_journal.withColumn(
        "order_id", F.when(is_payment_successful(), F.col("order_id"))
    )
    payments = assign_windows(_deduplicate_journal(masked_journal, policy))
    is_early = F.col("since_start") < to_micros(within)
    success_times = (
        order_skew.replicate(payments, _ORDER_JOIN_KEYS)
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(is_early, F.col("at"))).alias("last_early"),
            F.min(F.when(~is_early, F.col("at"))).alias("first_late"),
        )
    )
    joined = order_skew.scatter(orders, _ORDER_JOIN_KEYS, ["event_id"]).join(
        success_times, join_keys, "left"
    )
    deadline = F.col("at") + to_micros(within)
    is_paid = (F.col("last_early") >= F.col("at")) | (F.col("first_late") <= deadline)
    unpaid = joined.filter(~is_paid.eqNullSafe(True))
    notifications = undo_clock_shift(
        unpaid.withColumn("deadline", F.timestamp_micros(deadline)), "deadline"
    )
    writer = append_writer(notifications.select(*UNPAID_NOTIFICATIONS.columns), path)
    return Flow(
        UNPAID_FLOW,
        writer,
        SORTED_BATCHES_CONF | NO_DATA_BATCHES_CONF,
        _serialize_state_layout(order_skew),
    )
