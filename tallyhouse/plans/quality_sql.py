"""DuckDB SQL equivalents of the jobs in :mod:`.quality`."""

from tallyhouse.plans.common_sql import (
    VALIDATED_MESSAGES,
    DELIVERY_WATERMARKS,
    JOURNAL_EVENTS,
)

HOURLY_REJECTION_RATES = f"""
WITH {VALIDATED_MESSAGES}
SELECT hour_start, topic AS source_topic, error_reason, count(*) AS rejected, total AS messages,
    rejected / total AS error_share
FROM (
    SELECT topic, error_reason, date_trunc('hour', appended_at) AS hour_start,
        count(*) OVER (PARTITION BY topic, hour_start) AS total
    FROM checked
)
WHERE error_reason IS NOT NULL GROUP BY hour_start, topic, error_reason, total
"""

RULE_VIOLATION_COUNTS = f"""
WITH {VALIDATED_MESSAGES},
required AS (
    SELECT *, nullif(amount, 0)::VARCHAR AS money,
        CASE event_type
            WHEN 'order' THEN [('event_id', event_id), ('order_id', order_id),
                ('user_id', user_id), ('product_id', product_id), ('amount', money),
                ('region', region), ('event_time', time_text)]
            ELSE [('event_id', event_id), ('payment_id', payment_id), ('order_id', order_id),
                ('status', status), ('amount', money), ('event_time', time_text)]
        END AS needed
    FROM checked
),
ruled AS (
    SELECT event_type, error_reason AS reported,
        [('unsupported schema version', schema_version = 1)]
            || [('missing ' || field[1], field[2] <> '' OR doc IS NULL) FOR field IN needed]
            || [('amount must be positive', amount > 0 OR money IS NULL),
                ('invalid event_time', event_time IS NOT NULL OR coalesce(time_text, '') = '')]
            || if(event_type = 'payment',
                [('invalid payment status', coalesce(status, '') IN ('succeeded', 'failed', ''))],
                [])
            || [('amount out of range', amount < 1e22 OR money IS NULL)] AS rules
    FROM required
)
SELECT event_type, rule_no::INT AS rule_no, outcome[1] AS error_reason, count(*) AS broken_by,
    count(*) FILTER (reported = outcome[1]) AS reported_for,
    count(*) FILTER (faults = 1) AS only_fault_of
FROM (
    SELECT *, unnest(rules) AS outcome, generate_subscripts(rules, 1) AS rule_no,
        len([1 FOR r IN rules IF r[2] IS NOT TRUE]) AS faults
    FROM ruled
)
WHERE outcome[2] IS NOT TRUE GROUP BY ALL
"""

PAYLOAD_KEYS_AND_TYPES = f"""
WITH {VALIDATED_MESSAGES},
members AS (
    SELECT event_type, appended_at, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type
    FROM documents, json_each(doc) member
    QUALIFY row_number() OVER (
        PARTITION BY event_type, partition_id, log_offset, member.key ORDER BY member.id DESC) = 1
    UNION ALL
    SELECT event_type, appended_at, '', 'unreadable' FROM documents WHERE doc IS NULL
)
SELECT event_type, field_name, json_type, count(*) AS messages,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members GROUP BY ALL
"""

MINUTES_BEFORE_AND_AFTER_DEDUP = f"""
WITH {JOURNAL_EVENTS}
SELECT date_trunc('minute', event_time) AS window_start,
    count(*) AS orders_before, count(*) FILTER (original) AS orders_after,
    sum(amount) AS revenue_before, sum(if(original, amount, 0)) AS revenue_after
FROM (
    SELECT *, record_id = min(record_id) OVER (PARTITION BY event_id) AS original
    FROM usable WHERE event_type = 'order'
)
GROUP BY ALL
"""

CONFLICTING_IDS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_id,
    count(*) FILTER (event_type = 'order') AS order_rows,
    count(DISTINCT (order_id, user_id, product_id, amount, region, event_time))
        FILTER (event_type = 'order') AS order_versions,
    count(*) FILTER (event_type = 'payment') AS payment_rows,
    count(DISTINCT (payment_id, order_id, status, amount, event_time))
        FILTER (event_type = 'payment') AS payment_versions
FROM journal WHERE event_id <> '' GROUP BY event_id HAVING order_versions + payment_versions > 1
"""

LATE_MESSAGES = f"""
WITH {DELIVERY_WATERMARKS}
SELECT event_type, partition_id, log_offset, event_id, event_time,
    delivery_no::INT AS delivery_no, late_limit
FROM limited WHERE error_reason IS NULL AND event_time <= late_limit
"""

HOURLY_MESSAGE_OUTCOMES = f"""
WITH {DELIVERY_WATERMARKS},
judged AS (SELECT *, coalesce(event_time <= late_limit, false) AS late FROM limited),
fated AS (
    SELECT *,
        CASE WHEN error_reason IS NOT NULL THEN 'rejected'
            WHEN row_number() OVER copies > 1 THEN 'duplicate'
            WHEN late THEN 'lost' ELSE 'counted'
        END AS fate
    FROM judged
    WINDOW copies AS (
        PARTITION BY event_type, event_id, error_reason
        ORDER BY late, appended_at, partition_id, log_offset)
)
SELECT event_type, date_trunc('hour', appended_at) AS hour_start, fate, count(*) AS messages,
    sum(amount) FILTER (fate <> 'rejected') AS total_amount
FROM fated GROUP BY ALL
"""

RISK_PER_WATERMARK_DELAY = f"""
WITH {JOURNAL_EVENTS},
arrivals AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY event_type ORDER BY epoch_us(recorded_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM usable
),
candidates AS (SELECT *, unnest([1, 5, 10, 30, 60, 360]) AS allowance_minutes FROM arrivals)
SELECT event_type, allowance_minutes, count(*) FILTER (late) AS late_events,
    sum(if(late, amount, 0)) AS late_amount, late_events / count(*) AS late_share
FROM (SELECT *, event_time <= frontier - to_minutes(allowance_minutes) AS late FROM candidates)
GROUP BY event_type, allowance_minutes
"""

HOURLY_DELIVERY_DELAYS = f"""
WITH {VALIDATED_MESSAGES},
hours AS (
    SELECT event_type, date_trunc('hour', appended_at) AS hour_start, count(*) AS events,
        count(*) FILTER (delay < -60) AS from_the_future, list(delay ORDER BY delay) AS delays
    FROM (SELECT *, (epoch_us(appended_at) - epoch_us(event_time)) / 1e6 AS delay FROM checked)
    WHERE error_reason IS NULL GROUP BY event_type, hour_start
)
SELECT * EXCLUDE (delays), delays[(events * 50 + 99) // 100] AS p50_seconds,
    delays[(events * 95 + 99) // 100] AS p95_seconds,
    delays[(events * 99 + 99) // 100] AS p99_seconds
FROM hours
"""

SPLIT_OR_UNKEYED_ORDERS = f"""
WITH {VALIDATED_MESSAGES}
SELECT event_type, order_id,
    array_to_string(list_sort(list(DISTINCT partition_id)), ',') AS partitions,
    count(*) AS messages, count(*) - count(msg_key) AS unkeyed,
    CASE WHEN count(DISTINCT partition_id) FILTER (msg_key IS NOT NULL) > 1 THEN 'keyed apart'
        WHEN count(DISTINCT partition_id) > 1 THEN 'unkeyed apart' ELSE 'unkeyed together'
    END AS finding
FROM checked WHERE error_reason IS NULL
GROUP BY event_type, order_id HAVING count(DISTINCT partition_id) > 1 OR unkeyed > 0
"""

OFFSETS_PER_EVENT_HOUR = f"""
WITH {VALIDATED_MESSAGES}
SELECT topic AS source_topic, date_trunc('hour', event_time) AS period_start, partition_id,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS events
FROM checked WHERE error_reason IS NULL GROUP BY ALL
"""

PARTITION_HEALTH = """
WITH logs AS (
    SELECT 'orders' AS log_name, * FROM order_messages
    UNION ALL SELECT 'payments', * FROM payment_messages
    UNION ALL SELECT 'dead_letters', * FROM dead_letter_messages
),
gaps AS (
    SELECT *, log_offset - 1 - lag(log_offset, 1, log_offset - 1) OVER (
        PARTITION BY log_name, partition_id ORDER BY log_offset) AS gap
    FROM logs
)
SELECT log_name, partition_id, count(*) AS messages,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
    count(*) FILTER (msg_key IS NULL) AS unkeyed,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY log_name) AS load_ratio
FROM gaps GROUP BY log_name, partition_id
"""
