"""DuckDB reference queries for the jobs in :mod:`.ingest`."""

from tallyhouse.plans.common_sql import (
    VALIDATED_MESSAGES,
    JOURNAL_EVENTS,
    MESSAGE_TEXT,
    validation_cte,
    json_number,
    json_object,
    product_rows,
)

VALID_ORDERS = f"""
WITH {VALIDATED_MESSAGES}
SELECT partition_id, log_offset, schema_version, event_id, order_id, user_id, product_id, amount,
    region, event_time
FROM checked WHERE event_type = 'order' AND error_reason IS NULL
"""

VALID_PAYMENTS = f"""
WITH {VALIDATED_MESSAGES}
SELECT partition_id, log_offset, schema_version, event_id, payment_id, order_id, status, amount,
    event_time
FROM checked WHERE event_type = 'payment' AND error_reason IS NULL
"""

REJECTED_MESSAGES = f"""
WITH {VALIDATED_MESSAGES}
SELECT event_type, partition_id, log_offset, topic AS source_topic, error_reason
FROM checked WHERE error_reason IS NOT NULL
"""

SMALL_ORDER_VALIDATION_RESULTS = f"""
WITH fields AS (
    SELECT partition_id, log_offset,
        {json_number("schema_version", "INTEGER")} AS version, doc ->> 'event_id' AS id,
        {json_number("amount", "DOUBLE")} AS money, doc ->> 'currency' AS unit,
        CASE
            WHEN coalesce(version, 0) NOT IN (1, 2) THEN 'unsupported schema version'
            WHEN coalesce(id, '') = '' THEN 'missing event_id'
            WHEN NOT coalesce(money > 0 AND money <= 1000, false) THEN 'bad amount'
        END AS error_reason
    FROM (SELECT *, {json_object(MESSAGE_TEXT)} AS doc FROM order_messages)
)
SELECT partition_id, log_offset, error_reason,
    if(error_reason IS NULL, version, NULL) AS schema_version,
    if(error_reason IS NULL, id, NULL) AS event_id,
    if(error_reason IS NULL, money, NULL) AS amount,
    if(error_reason IS NULL, unit, NULL) AS currency
FROM fields
"""

DEDUPLICATED_EVENTS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_type, event_id, record_id, order_id, amount, event_time, copies FROM first_events
"""

ORDERS_PER_MINUTE = f"""
WITH {VALIDATED_MESSAGES}
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS orders, sum(amount) AS revenue
FROM first_messages WHERE event_type = 'order' GROUP BY ALL
"""

PAYMENTS_PER_MINUTE = f"""
WITH {VALIDATED_MESSAGES}
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS payments,
    count(*) FILTER (status = 'succeeded') / count(*) * 100 AS payment_success_rate
FROM first_messages WHERE event_type = 'payment' GROUP BY ALL
"""

PRODUCT_WINDOWS = f"""
WITH {VALIDATED_MESSAGES}
SELECT * FROM {product_rows("first_messages")}
"""

RECOVERED_EVENTS = f"""
WITH letters AS (
    SELECT appended_at, partition_id, log_offset,
        letter ->> 'source_topic' AS source_topic, letter ->> 'raw_payload' AS payload,
        CASE source_topic WHEN 'market.orders.v1' THEN 'order'
            WHEN 'market.payments.v1' THEN 'payment' END AS event_type
    FROM (SELECT *, {json_object(MESSAGE_TEXT)} AS letter FROM dead_letter_messages)
),{validation_cte("letters", versions="1, 2")}
SELECT source_topic, event_id, schema_version, order_id, amount, event_time,
    count(*) OVER (PARTITION BY source_topic, event_id) AS letters
FROM checked WHERE event_type IS NOT NULL AND error_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY source_topic, event_id ORDER BY appended_at, partition_id, log_offset) = 1
"""
