"""DuckDB reference queries for the jobs in :mod:`.drills`.

After a crash and replay, the product table must match ``ingest_sql.PRODUCT_WINDOWS``.
"""

from tallyhouse.plans.common_sql import (
    VALIDATED_MESSAGES,
    DELIVERY_WATERMARKS,
    minute_rows,
)

_DEDUPLICATED_ON_TIME_EVENTS = """
timely AS (
    SELECT * FROM limited WHERE error_reason IS NULL AND (event_time <= late_limit) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_id ORDER BY appended_at, partition_id, log_offset) = 1
)"""

MINUTES_AFTER_RESTART = f"""
WITH {VALIDATED_MESSAGES},
limited AS (
    SELECT *, appended_at < TIMESTAMPTZ '2025-03-05 18:07:30+00' AS first_run,
        max(if(first_run AND error_reason IS NULL, event_time, NULL))
            OVER (PARTITION BY event_type) AS newest,
        if(first_run, NULL, date_trunc('millisecond', newest) - INTERVAL 10 MINUTE) AS late_limit
    FROM checked
),{_DEDUPLICATED_ON_TIME_EVENTS}
SELECT * FROM {minute_rows("timely")}
"""

MINUTES_WITHOUT_LATE_ORDERS = f"""
WITH {DELIVERY_WATERMARKS},{_DEDUPLICATED_ON_TIME_EVENTS}
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS orders, sum(amount) AS revenue
FROM timely WHERE event_type = 'order' GROUP BY ALL
"""
