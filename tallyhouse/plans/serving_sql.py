"""DuckDB SQL equivalents of the jobs in :mod:`.serving`."""

from tallyhouse.plans.common_sql import (
    JOURNAL_EVENTS,
    MINUTES_UPSERTED,
    PRODUCTS_UPSERTED,
    minute_rows,
    product_rows,
)

LATEST_METRICS = """
SELECT metric_name, window_start, metric_value,
    date_sub('second', window_start, max(window_start) OVER ()) AS seconds_behind
FROM minute_metrics WHERE metric_name IN ('orders', 'revenue', 'payment_success_rate')
QUALIFY row_number() OVER (PARTITION BY metric_name ORDER BY window_start DESC) = 1
"""

SUMMARY = f"""
SELECT coalesce(max(metric_value) FILTER (metric_name = 'orders'), 0) AS orders,
    coalesce(max(metric_value) FILTER (metric_name = 'revenue'), 0) AS revenue,
    coalesce(max(metric_value) FILTER (metric_name = 'payment_success_rate'), 0)
        AS payment_success_rate
FROM ({LATEST_METRICS})
"""

LATEST_PRODUCT_WINDOW = """
SELECT * FROM product_window_metrics QUALIFY rank() OVER (ORDER BY window_end DESC) = 1
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, product_id, window_start)::INT AS revenue_rank,
    product_id, order_count, revenue
FROM ({LATEST_PRODUCT_WINDOW}) QUALIFY revenue_rank <= 10
"""

HOURLY_METRICS = """
WITH finite AS (
    SELECT * FROM minute_metrics WHERE isfinite(metric_value)
        AND metric_name IN ('orders', 'revenue', 'payments', 'payment_success_rate')
)
SELECT date_trunc('hour', m.window_start) AS hour_start,
    sum(m.metric_value) FILTER (m.metric_name = 'orders') AS orders,
    sum(m.metric_value) FILTER (m.metric_name = 'revenue') AS revenue,
    sum(m.metric_value) FILTER (m.metric_name = 'payments') AS payments,
    sum(m.metric_value * weight.metric_value) / nullif(sum(weight.metric_value), 0)
        AS payment_success_rate,
    count(*) FILTER (m.metric_name = 'orders') AS order_minutes,
    count(*) FILTER (m.metric_name = 'payments') AS payment_minutes
FROM finite m
LEFT JOIN (
    SELECT window_start, 'payment_success_rate' AS weighs, metric_value
    FROM finite WHERE metric_name = 'payments'
) weight ON weight.window_start = m.window_start AND weight.weighs = m.metric_name
GROUP BY ALL
"""

BACKFILLED_MINUTES = f"""
WITH {JOURNAL_EVENTS},
updates AS {minute_rows("first_events")}
{MINUTES_UPSERTED}
"""

REBUILT_PRODUCT_WINDOWS = f"""
WITH {JOURNAL_EVENTS}
SELECT * FROM {product_rows("counted_orders")}
"""

PRODUCTS_AFTER_STAGED_BATCHES = f"""
WITH updates AS (
    SELECT * EXCLUDE (batch_id) FROM product_metric_batches WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY window_start, window_end, product_id
        ORDER BY batch_id DESC, order_count DESC, revenue DESC) = 1
)
{PRODUCTS_UPSERTED}
"""

BATCH_VIOLATIONS = """
WITH complete_keys AS (
    SELECT batch_id, count(*) AS n, count(DISTINCT (order_count, revenue)) AS versions
    FROM product_metric_batches WHERE COLUMNS(*) IS NOT NULL
    GROUP BY batch_id, window_start, window_end, product_id
)
SELECT batch_id, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_rows,
    count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
    null_rows = 0 AND repeated_keys = 0 AS passed
FROM (SELECT batch_id, count(*) AS row_count FROM product_metric_batches GROUP BY batch_id)
LEFT JOIN complete_keys USING (batch_id)
GROUP BY batch_id, row_count
"""

PRODUCT_DRIFT = f"""
WITH {JOURNAL_EVENTS},
compared AS (
    SELECT window_start, window_end,
        CASE
            WHEN fresh.order_count IS NULL THEN 'only_stored'
            WHEN kept.order_count IS NULL THEN 'only_recomputed'
            WHEN kept.order_count = fresh.order_count
                AND round(abs(kept.revenue - fresh.revenue), 6) <= 0.005 THEN 'matching'
            ELSE 'differing'
        END AS outcome
    FROM product_window_metrics kept
    FULL JOIN {product_rows("counted_orders")} fresh USING (window_start, window_end, product_id)
)
SELECT window_start, window_end,
    count(*) FILTER (outcome = 'matching') AS matching,
    count(*) FILTER (outcome = 'differing') AS differing,
    count(*) FILTER (outcome = 'only_stored') AS only_stored,
    count(*) FILTER (outcome = 'only_recomputed') AS only_recomputed
FROM compared GROUP BY ALL
"""

MINUTE_AND_PRODUCT_TOTALS = """
WITH minutes AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, window_start) AS window_start,
        sum(metric_value) FILTER (metric_name = 'orders') AS minute_orders,
        sum(metric_value) FILTER (metric_name = 'revenue') AS minute_revenue
    FROM paired_minute_metrics WHERE metric_name IN ('orders', 'revenue') GROUP BY 1
),
products AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, window_start) AS window_start,
        sum(order_count)::BIGINT AS product_orders, sum(revenue) AS product_revenue
    FROM paired_product_metrics GROUP BY 1
)
SELECT window_start, minute_orders, product_orders, minute_revenue, product_revenue,
    CASE WHEN products.window_start IS NULL THEN 'only_minutes'
        WHEN minutes.window_start IS NULL THEN 'only_products'
        WHEN (round(abs(minute_orders - product_orders), 6) <= 0.005) IS NOT TRUE
            THEN 'orders_differ'
        WHEN (round(abs(minute_revenue - product_revenue), 6) <= 0.005) IS NOT TRUE
            THEN 'revenue_differs'
        ELSE 'consistent'
    END AS outcome
FROM minutes FULL JOIN products USING (window_start)
"""

DATABASE_AFTER_STAGED_BATCHES = """
WITH versions AS (
    SELECT false AS staged, * FROM product_window_metrics
    UNION ALL BY NAME
    SELECT true AS staged, * FROM product_metric_batches WHERE COLUMNS(*) IS NOT NULL
)
SELECT 'product_window_metrics' AS table_name, window_start, window_end, product_id AS item,
    order_count, revenue AS metric_value
FROM versions WHERE isfinite(revenue)
QUALIFY row_number() OVER (
    PARTITION BY window_start, window_end, product_id
    ORDER BY staged DESC, batch_id DESC, order_count DESC, revenue DESC) = 1
UNION ALL
SELECT 'minute_metrics', window_start, NULL, metric_name, NULL, metric_value
FROM minute_metrics WHERE isfinite(metric_value)
"""
