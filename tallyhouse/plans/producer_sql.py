"""DuckDB reference queries for the jobs in :mod:`.producer`."""

from tallyhouse.plans.common_sql import JOURNAL_EVENTS

REJECTED_RECORDS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_type, record_id,
    CASE
        WHEN coalesce(event_id, '') = '' THEN 'event_id is required'
        WHEN coalesce(amount, 0) <= 0 THEN 'amount must be positive'
        WHEN event_time IS NULL THEN 'event_time must be timezone-aware'
        ELSE 'status must be succeeded or failed'
    END AS error_reason
FROM journal ANTI JOIN sendable USING (event_type, record_id)
"""

PUBLISH_COUNTS = f"""
WITH {JOURNAL_EVENTS}
SELECT count(*) FILTER (event_type = 'order') AS orders,
    count(*) FILTER (event_type = 'payment') AS payments
FROM sendable
"""

EXPORTED_EVENTS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_type, 1 AS schema_version, event_id, order_id, payment_id, user_id, product_id,
    region, status, amount, event_time
FROM sendable WHERE isfinite(amount)
"""
