"""Batch event deduplication. For streaming deduplication, see ``streaming.arrivals``.

Duplicates are reduced within each task before the shuffle, so retry storms do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import AMOUNT_LIMIT, JOURNAL_ORDER, PAYMENT_STATUSES
from tallyhouse.functions.predicates import has_text
from tallyhouse.operators.ranking import top_per_group


def filter_valid_events(journal: DataFrame) -> DataFrame:
    """Keep rows with an ID, an event time, an in-range amount and, for payments, a known status."""
    amount = F.col("amount")
    is_valid = has_text("event_id") & F.isnotnull("event_time")
    is_valid &= (amount > 0) & (amount < AMOUNT_LIMIT)
    if "status" in journal.columns:
        is_valid &= F.col("status").isin(*PAYMENT_STATUSES)
    return journal.filter(is_valid)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` must have no ties within a key."""
    return top_per_group(df, keys, order_by, 1, "_copy_no").drop("_copy_no")


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate`, but also add each key's row count as ``copies``."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    first_values = [
        F.min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values, F.count("*").alias("copies"))


def deduplicate_valid_events(journal: DataFrame) -> DataFrame:
    """Return the earliest valid record per ``event_id``, for use in reports."""
    return deduplicate(filter_valid_events(journal), ["event_id"], JOURNAL_ORDER)
