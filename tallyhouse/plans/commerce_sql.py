"""DuckDB reference queries for the jobs in :mod:`.commerce`."""

from tallyhouse.plans.common_sql import JOURNAL_EVENTS

RECONCILED_ORDERS = f"""
WITH {JOURNAL_EVENTS}
SELECT order_id, sum(amount) FILTER (event_type = 'order') AS ordered_amount,
    count(*) FILTER (event_type = 'payment') AS attempts,
    coalesce(sum(amount) FILTER (status = 'succeeded'), 0) AS paid_amount,
    CASE
        WHEN ordered_amount IS NULL THEN 'no_order'
        WHEN attempts = 0 THEN 'no_payment'
        WHEN count(*) FILTER (status = 'succeeded') = 0 THEN 'failed'
        WHEN round(ordered_amount - paid_amount, 6) > 0.005 THEN 'underpaid'
        WHEN round(paid_amount - ordered_amount, 6) > 0.005 THEN 'overpaid'
        ELSE 'paid'
    END AS outcome
FROM first_events WHERE order_id <> '' GROUP BY order_id
"""

DAILY_PAID_REVENUE = f"""
WITH {JOURNAL_EVENTS}
SELECT event_time::DATE AS event_date, product_id, count(*) AS order_count, sum(amount) AS revenue,
    count(*) FILTER (paid) AS paid_count, sum(if(paid, amount, 0)) AS paid_revenue
FROM (
    SELECT *, order_id IN (
        SELECT order_id FROM counted_payments WHERE status = 'succeeded' AND order_id <> '') AS paid
    FROM counted_orders WHERE product_id <> ''
)
GROUP BY ALL
"""

PAYMENT_DELAYS = f"""
WITH {JOURNAL_EVENTS},
placed AS (
    SELECT * FROM counted_orders WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, record_id) = 1
),
delays AS (
    SELECT placed.event_time::DATE AS event_date, coalesce(placed.region, '') AS region, order_id,
        min(epoch_us(paid.event_time) - epoch_us(placed.event_time)) / 1e6 AS delay
    FROM placed JOIN counted_payments paid USING (order_id)
    WHERE paid.status = 'succeeded' GROUP BY ALL
)
SELECT event_date, region, count(*) AS paid_orders,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM delays GROUP BY ALL
"""

OUTCOMES_PER_ATTEMPT = f"""
WITH {JOURNAL_EVENTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, record_id) AS n
    FROM counted_payments WHERE order_id <> ''
)
SELECT n::INT AS attempt_no, count(*) AS attempts,
    count(*) FILTER (status = 'succeeded') AS succeeded, succeeded / attempts * 100 AS success_rate,
    sum(if(status = 'succeeded', amount, 0)) AS collected_amount
FROM (
    SELECT * FROM numbered
    QUALIFY n <= coalesce(min(if(status = 'succeeded', n, NULL)) OVER (PARTITION BY order_id), n)
)
GROUP BY n
"""

SETTLEMENT_GROUPS = f"""
WITH RECURSIVE {JOURNAL_EVENTS},
attempts AS (SELECT * FROM counted_payments WHERE order_id <> ''),
links AS (
    SELECT DISTINCT order_id, min(order_id) OVER (PARTITION BY payment_id) AS other
    FROM attempts WHERE payment_id <> ''
),
reached(order_id, origin) AS (
    SELECT order_id, order_id FROM attempts
    WHERE order_id NOT IN (SELECT order_id FROM links WHERE other < order_id)
    UNION
    SELECT other, origin FROM reached
    JOIN (SELECT * FROM links UNION SELECT other, order_id FROM links) USING (order_id)
    WHERE other > origin
)
SELECT order_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_orders,
    sum(sum(if(status = 'succeeded', amount, 0))) OVER (PARTITION BY group_id) AS group_paid
FROM attempts
JOIN (SELECT order_id, min(origin) AS group_id FROM reached GROUP BY order_id) USING (order_id)
GROUP BY order_id, group_id
"""

ROLLING_TOP_PRODUCTS = f"""
WITH {JOURNAL_EVENTS},
totals AS (
    SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start, product_id,
        count(*) AS order_count, sum(amount) AS revenue
    FROM (SELECT *, unnest(range(5)) AS back FROM counted_orders WHERE product_id <> '')
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    row_number() OVER (
        PARTITION BY window_start ORDER BY round(revenue, 6) DESC, product_id)::INT AS revenue_rank,
    product_id, order_count, revenue
FROM totals QUALIFY revenue_rank <= 10
"""

HOURLY_RANK_CHANGES = """
WITH hourly AS (
    SELECT date_trunc('hour', window_start) AS hour_start, product_id, sum(revenue) AS revenue
    FROM product_window_metrics WHERE isfinite(revenue) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY hour_start ORDER BY round(revenue, 6) DESC, product_id)::INT AS revenue_rank
    FROM hourly
)
SELECT this.hour_start, this.revenue_rank, this.product_id, this.revenue,
    earlier.revenue_rank AS previous_rank, earlier.revenue AS previous_revenue
FROM ranked this
LEFT JOIN ranked earlier ON earlier.product_id = this.product_id
    AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.revenue_rank <= 10
"""

DEMAND_SPIKES = """
SELECT window_start, window_end, product_id, order_count, earlier / 12 AS baseline
FROM (
    SELECT *, coalesce(sum(order_count) OVER (
        PARTITION BY product_id ORDER BY epoch_us(window_start)
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM product_window_metrics
)
WHERE order_count >= 5 AND order_count::HUGEINT * 4 > earlier
"""

PRODUCT_PAIRS = f"""
WITH {JOURNAL_EVENTS},
items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM counted_orders WHERE order_id <> '' AND product_id <> '' GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""

REGIONAL_TOTALS = f"""
WITH {JOURNAL_EVENTS}
SELECT ['day_region', 'day', 'region', 'total'][grouping(event_date, area) + 1] AS grain,
    event_date, area AS region, count(*) AS order_count,
    count(DISTINCT nullif(order_id, '')) AS distinct_orders,
    count(DISTINCT nullif(user_id, '')) AS buyers, sum(amount) AS revenue
FROM (SELECT *, event_time::DATE AS event_date, coalesce(region, '') AS area FROM counted_orders)
GROUP BY CUBE (event_date, area) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH {JOURNAL_EVENTS},
dated AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_id)::DATE AS cohort_date
    FROM counted_orders WHERE user_id <> ''
)
SELECT cohort_date, (event_time::DATE - cohort_date)::INT AS days_since,
    count(DISTINCT user_id) AS active_buyers, sum(amount) AS revenue,
    active_buyers / any_value(members) AS retention
FROM dated
JOIN (SELECT cohort_date, count(DISTINCT user_id) AS members FROM dated GROUP BY ALL)
    USING (cohort_date)
GROUP BY cohort_date, days_since
"""
