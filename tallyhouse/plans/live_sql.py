"""DuckDB reference queries for the jobs in :mod:`.live`."""

from tallyhouse.plans.common_sql import JOURNAL_EVENTS, LAG_READINGS

# The backlog runs as one micro-batch, so no ID is evicted from state before its last duplicate.
DEDUPLICATED_ORDERS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_id, first(record_id ORDER BY recorded_at, record_id) AS record_id,
    1::BIGINT AS passed_on
FROM usable WHERE event_type = 'order' GROUP BY event_id
"""

SLIDING_REGION_TOTALS = f"""
WITH {JOURNAL_EVENTS}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, coalesce(region, '') AS region,
    count(*) AS order_count, sum(amount) AS revenue
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM counted_orders) GROUP BY ALL
"""

BUYER_SESSIONS = f"""
WITH {JOURNAL_EVENTS},
marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS after_pause
    FROM counted_orders WHERE user_id <> ''
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS order_count, sum(amount) AS revenue
FROM (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM marked
)
GROUP BY user_id, n
"""

ORDER_PAYMENT_PAIRS = f"""
WITH {JOURNAL_EVENTS}
SELECT o.event_id AS order_event_id, p.event_id AS payment_event_id, order_id, o.product_id,
    p.status, (epoch_us(p.event_time) - epoch_us(o.event_time)) / 1e6 AS delay_seconds
FROM counted_orders o JOIN counted_payments p USING (order_id)
WHERE order_id <> '' AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 10 MINUTE
"""

UNPAID_ORDERS = f"""
WITH {JOURNAL_EVENTS}
SELECT event_id, order_id, amount, event_time + INTERVAL 30 MINUTE AS deadline
FROM counted_orders o
WHERE order_id <> '' AND NOT EXISTS (
    SELECT 1 FROM counted_payments p
    WHERE p.order_id = o.order_id AND p.status = 'succeeded'
        AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 30 MINUTE
)
"""

ORDER_STATUS = f"""
WITH {JOURNAL_EVENTS},
newest_first AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY event_time DESC, record_id DESC) AS n
    FROM counted_payments WHERE order_id <> ''
)
SELECT order_id, first(status ORDER BY n) AS status, first(payment_id ORDER BY n) AS payment_id,
    max(event_time) AS updated_at, count(*) AS attempts,
    coalesce(min(n - 1) FILTER (newest_first.status = 'succeeded'), count(*)) AS failure_streak
FROM newest_first GROUP BY order_id
"""

LAG_NOTIFICATIONS = f"""
WITH {LAG_READINGS},
group_lag AS (
    SELECT consumer_group, tick, sum(lag) AS lag,
        max(tick) OVER (PARTITION BY consumer_group) AS newest
    FROM lag_readings GROUP BY consumer_group, tick
),
fired AS (
    SELECT consumer_group, newest, min(tick) AS pending_at, max(tick) AS last_tick
    FROM (
        SELECT *, epoch(tick) - 15 * row_number() OVER (
            PARTITION BY consumer_group ORDER BY tick) AS run
        FROM group_lag WHERE lag > 10000
    )
    GROUP BY consumer_group, newest, run HAVING count(*) >= 21
)
SELECT consumer_group, pending_at, 'firing' AS notice, pending_at + INTERVAL 5 MINUTE AS notified_at
FROM fired
UNION ALL
SELECT consumer_group, pending_at, 'resolved', last_tick + INTERVAL 15 SECOND
FROM fired WHERE newest > last_tick
"""
