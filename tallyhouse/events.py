"""Order and payment event definitions and their wire-format constants."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

# The schema version that producers write and consumers accept by default.
SCHEMA_VERSION = 1

# Topics for invalid messages and for messages that a redrive could not recover.
DEAD_LETTER_TOPIC = "market.dead-letter.v1"
QUARANTINE_TOPIC = "market.quarantine.v1"

# The outcomes of a payment attempt.
SUCCEEDED = "succeeded"
FAILED = "failed"
PAYMENT_STATUSES = (SUCCEEDED, FAILED)

# Amounts at or above this limit are corrupt; a single one would dominate any sum that includes it.
AMOUNT_LIMIT = 1e22

# Watermark delay: how far an event may lag the latest one and still be counted by a stream.
ALLOWED_LATENESS = timedelta(minutes=10)

# Sort keys that define record order in a topic and in a producer's journal.
ARRIVAL_ORDER = ("appended_at", "partition_id", "log_offset")
JOURNAL_ORDER = ("record_id",)


@dataclass(frozen=True, eq=False)
class EventKind:
    """An event type with its topic and the SQL types of its fields, in serialization order."""

    name: str
    topic: str
    fields: Mapping[str, str]


ORDER = EventKind(
    name="order",
    topic="market.orders.v1",
    fields={
        "event_id": "string",
        "order_id": "string",
        "user_id": "string",
        "product_id": "string",
        "amount": "double",
        "region": "string",
        "event_time": "timestamp",
    },
)

PAYMENT = EventKind(
    name="payment",
    topic="market.payments.v1",
    fields={
        "event_id": "string",
        "payment_id": "string",
        "order_id": "string",
        "status": "string",
        "amount": "double",
        "event_time": "timestamp",
    },
)

EVENT_KINDS = (ORDER, PAYMENT)
