"""DuckDB reference queries for the jobs in :mod:`.application`."""

from tallyhouse.plans.common_sql import (
    VALIDATED_MESSAGES,
    JOURNAL_EVENTS,
    MESSAGE_TEXT,
    MINUTES_UPSERTED,
    PRODUCTS_UPSERTED,
    json_object,
    minute_rows,
    product_rows,
)

ALL_OUTPUTS = f"""
WITH {VALIDATED_MESSAGES}
SELECT 'minute_metrics' AS sink, window_start, metric_name AS item, NULL::BIGINT AS event_count,
    metric_value
FROM {minute_rows("first_messages")}
UNION ALL
SELECT 'product_window_metrics', window_start, product_id, order_count, revenue
FROM {product_rows("first_messages")}
UNION ALL
SELECT 'dead_letters', NULL, error_reason, count(*), NULL
FROM checked WHERE error_reason IS NOT NULL GROUP BY error_reason
"""

END_TO_END_RESULTS = f"""
WITH {JOURNAL_EVENTS},
survivors AS (
    SELECT * FROM usable
    WHERE order_id <> '' AND if(event_type = 'order',
        user_id <> '' AND product_id <> '' AND region <> '', payment_id <> '')
    QUALIFY row_number() OVER (PARTITION BY event_type, event_id ORDER BY record_id) = 1
)
SELECT 'summary' AS section, metric_name AS item, NULL::BIGINT AS order_count,
    coalesce(arg_max(metric_value, window_start), 0) AS metric_value
FROM (SELECT unnest(['orders', 'revenue', 'payment_success_rate']) AS metric_name)
LEFT JOIN {minute_rows("survivors")} USING (metric_name)
GROUP BY metric_name
UNION ALL (
    SELECT 'top_products', product_id, order_count, revenue FROM {product_rows("survivors")}
    QUALIFY rank() OVER (ORDER BY window_end DESC) = 1
    ORDER BY round(revenue, 6) DESC, product_id LIMIT 10
)
"""

MINUTES_AFTER_ORDERS = f"""
WITH {VALIDATED_MESSAGES},
updates AS {minute_rows("(SELECT * FROM first_messages WHERE event_type = 'order')")}
{MINUTES_UPSERTED}
"""

MINUTES_AFTER_PAYMENTS = f"""
WITH {VALIDATED_MESSAGES},
updates AS {minute_rows("(SELECT * FROM first_messages WHERE event_type = 'payment')")}
{MINUTES_UPSERTED}
"""

PRODUCTS_AFTER_ORDERS = f"""
WITH {VALIDATED_MESSAGES},
updates AS {product_rows("first_messages")}
{PRODUCTS_UPSERTED}
"""

LOGGED_ERRORS = f"""
SELECT appended_at AS event_time, letter ->> 'source_topic' AS source_topic,
    letter ->> 'error_reason' AS error_reason, coalesce(letter ->> 'raw_payload', '') AS raw_payload
FROM (SELECT *, {json_object(MESSAGE_TEXT)} AS letter FROM dead_letter_messages)
WHERE source_topic IS NOT NULL AND error_reason IS NOT NULL
"""

ARCHIVE_SUMMARY = f"""
WITH {VALIDATED_MESSAGES}
SELECT event_type, event_time::DATE AS event_date, count(*) AS messages,
    count(DISTINCT event_id) AS distinct_events, sum(amount) AS total_amount
FROM checked WHERE error_reason IS NULL GROUP BY ALL
"""
