"""DuckDB reference queries for the jobs in :mod:`.monitoring`."""

from tallyhouse.plans.common_sql import LAG_READINGS, ceil_to_tick

_BOUNDS = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]::DOUBLE[]"


def _alert_periods(
    series_sql: str, metric: str, threshold: float, peak_alias: str
) -> str:
    return f"""
SELECT min(tick) AS pending_at, min(tick) + INTERVAL 5 MINUTE AS fired_at, max(tick) AS last_tick,
    max({metric}) AS {peak_alias}, 'warning' AS severity
FROM (
    SELECT *, epoch(tick) - 15 * row_number() OVER (ORDER BY tick) AS run
    FROM ({series_sql}) WHERE {metric} > {threshold}
)
GROUP BY run HAVING count(*) >= 21
"""


def _alert_state(metric: str, threshold: float) -> str:
    return f"""CASE
        WHEN sum(({metric} > {threshold})::INT)
            OVER (ORDER BY tick RANGE INTERVAL 5 MINUTE PRECEDING) = 21 THEN 'firing'
        WHEN {metric} > {threshold} THEN 'pending' ELSE 'inactive' END"""


RESPONSE_COUNTS = """
SELECT path, status, count(*) AS responses FROM api_requests WHERE status IS NOT NULL GROUP BY ALL
"""

LATENCY_HISTOGRAM = f"""
SELECT path, bucket_no::INT AS bucket_no, ({_BOUNDS})[bucket_no] AS upper_bound,
    count(*) FILTER (bucket_no = 15 OR duration_s <= ({_BOUNDS})[bucket_no]) AS cumulative_count,
    sum(duration_s) AS duration_sum
FROM (SELECT *, unnest(range(1, 16)) AS bucket_no FROM api_requests WHERE isfinite(duration_s))
GROUP BY ALL
"""

COUNTER_SAMPLES = f"""
WITH answered AS (
    SELECT api_instance, path, status, {ceil_to_tick("finished_at")} AS tick, count(*) AS n
    FROM api_requests WHERE status IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT api_instance, path, status, min(tick) AS opens,
        max(max(tick)) OVER (PARTITION BY api_instance) AS closes
    FROM answered GROUP BY api_instance, path, status
)
SELECT api_instance, path, status, tick,
    sum(n) OVER (PARTITION BY api_instance, path, status ORDER BY tick)::BIGINT AS requests_total
FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 15 SECOND)) AS tick FROM spans)
LEFT JOIN answered USING (api_instance, path, status, tick)
"""

SERVICE_REPORT = """
SELECT time_bucket(INTERVAL 5 MINUTE, finished_at) AS window_start, path, count(*) AS requests,
    count(*) FILTER (status IS NULL OR status >= 500) AS server_errors,
    server_errors / requests AS error_share,
    count(*) FILTER (took > 0.5) AS slow_requests,
    list(took ORDER BY took NULLS LAST)[(count(took) * 95 + 99) // 100] AS p95_seconds
FROM (SELECT *, if(isfinite(duration_s), duration_s, NULL) AS took FROM api_requests)
GROUP BY window_start, path
"""

REQUEST_RATE = f"""
WITH samples AS (
    SELECT scraped_at, requests_total AS latest, lag(requests_total) OVER (
        PARTITION BY api_instance, path, status ORDER BY scraped_at) AS earlier
    FROM (SELECT DISTINCT * FROM counter_scrapes WHERE requests_total IS NOT NULL)
)
SELECT {ceil_to_tick("scraped_at")} + to_seconds(later) AS tick,
    sum(if(latest < earlier, latest, latest - earlier)) / 60 AS requests_per_second
FROM (SELECT *, unnest([0, 15, 30, 45]) AS later FROM samples WHERE earlier IS NOT NULL)
GROUP BY ALL
"""

LATENCY_P95 = f"""
WITH samples AS (
    SELECT scraped_at, bucket_counts AS latest,
        lag(bucket_counts) OVER (PARTITION BY api_instance, path ORDER BY scraped_at) AS earlier
    FROM (SELECT DISTINCT * FROM latency_scrapes)
    WHERE len(bucket_counts) = 15 AND len([n FOR n IN bucket_counts IF n >= 0]) = 15
),
increases AS (
    SELECT scraped_at, unnest(range(1, 16)) AS bucket,
        unnest(if(list_min(steps) < 0, latest, steps)) AS increase
    FROM (SELECT *, [latest[i] - earlier[i] FOR i IN range(1, 16)] AS steps FROM samples)
    WHERE earlier IS NOT NULL
),
sums AS (
    SELECT {ceil_to_tick("scraped_at")} + to_seconds(later) AS tick, bucket, sum(increase)::BIGINT AS n
    FROM (SELECT *, unnest(range(0, 300, 15)) AS later FROM increases) GROUP BY ALL
),
buckets AS (
    SELECT *, lag(n, 1, 0) OVER (PARTITION BY tick ORDER BY bucket) AS below,
        arg_max(n, bucket) OVER (PARTITION BY tick) AS requests,
        coalesce(({_BOUNDS})[bucket - 1], 0) AS low, ({_BOUNDS})[bucket] AS high
    FROM sums
)
SELECT tick, requests,
    CASE WHEN requests = 0 THEN NULL WHEN bucket = 15 THEN 10
        ELSE low + (high - low) * (0.95 * requests - below) / (n - below) END AS p95_seconds
FROM buckets WHERE n >= 0.95 * requests
QUALIFY row_number() OVER (PARTITION BY tick ORDER BY bucket) = 1
"""

LATENCY_ALERT_PERIODS = _alert_periods(
    LATENCY_P95, "p95_seconds", 0.5, "peak_p95_seconds"
)

CONSUMER_LAG = f"""
WITH {LAG_READINGS}
SELECT tick, sum(lag)::BIGINT AS total_lag, max(lag) AS max_lag, count(*) AS series_count
FROM lag_readings GROUP BY tick
"""

LAG_ALERT_PERIODS = _alert_periods(CONSUMER_LAG, "total_lag", 10000, "peak_lag")

HOURLY_THROUGHPUT = """
WITH readings AS (
    SELECT topic, partition_id, scraped_at, date_trunc('hour', scraped_at) AS hour_start,
        max(end_offset) AS reading
    FROM offset_snapshots WHERE end_offset IS NOT NULL GROUP BY ALL
)
SELECT topic, hour_start, sum(if(rise > 0, rise, 0))::BIGINT AS records,
    (epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 1e6 AS elapsed_seconds,
    records / nullif(elapsed_seconds, 0) AS records_per_second
FROM (
    SELECT *, reading - lag(reading) OVER (
        PARTITION BY topic, partition_id, hour_start ORDER BY scraped_at) AS rise
    FROM readings
)
GROUP BY topic, hour_start
"""

CONSUMER_STALLS = """
WITH samples AS (
    SELECT DISTINCT *, end_offset - committed_offset AS behind FROM offset_snapshots
    WHERE end_offset IS NOT NULL AND committed_offset IS NOT NULL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY scraped_at)
        - row_number() OVER (
            PARTITION BY consumer_group, topic, partition_id, committed_offset, behind > 0
            ORDER BY scraped_at) AS run
    FROM samples
),
stalls AS (
    SELECT consumer_group, topic, partition_id, min(scraped_at) AS stalled_from,
        max(scraped_at) AS stalled_until, max(behind) AS peak_lag,
        arg_max(end_offset, scraped_at) AS goal
    FROM numbered WHERE behind > 0
    GROUP BY consumer_group, topic, partition_id, committed_offset, run
    HAVING stalled_until >= stalled_from + INTERVAL 60 SECOND
)
SELECT * EXCLUDE (goal), (
    SELECT min(scraped_at) FROM samples s
    WHERE s.consumer_group = stalls.consumer_group AND s.topic = stalls.topic
        AND s.partition_id = stalls.partition_id
        AND s.scraped_at > stalled_until AND s.committed_offset >= goal
) AS recovered_at
FROM stalls
"""

OPERATIONS_TIMELINE = f"""
WITH rates AS ({REQUEST_RATE}), latencies AS ({LATENCY_P95}), lags AS ({CONSUMER_LAG})
SELECT tick, requests_per_second, p95_seconds, total_lag,
    {_alert_state("p95_seconds", 0.5)} AS latency_state,
    {_alert_state("total_lag", 10000)} AS lag_state
FROM rates FULL JOIN latencies USING (tick) FULL JOIN lags USING (tick)
"""

PAYMENT_OUTAGES = """
WITH minutes AS (
    SELECT *, lag(metric_value) OVER by_time < 10
        AND lag(window_start) OVER by_time = window_start - INTERVAL 1 MINUTE AS continues
    FROM minute_metrics WHERE metric_name = 'payment_success_rate'
    WINDOW by_time AS (ORDER BY window_start)
)
SELECT min(window_start) AS pending_at, min(window_start) + INTERVAL 5 MINUTE AS fired_at,
    max(window_start) AS last_minute, max(100 - metric_value) AS peak_failure_rate
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (ORDER BY window_start) AS run
    FROM minutes WHERE metric_value < 10
)
GROUP BY run HAVING count(*) >= 6
"""

INSTANCE_RESTARTS = """
WITH RECURSIVE samples AS (
    SELECT *, lag(requests_total) OVER series AS earlier, lag(scraped_at) OVER series AS earlier_at
    FROM (SELECT DISTINCT * FROM counter_scrapes WHERE requests_total IS NOT NULL)
    WINDOW series AS (PARTITION BY api_instance, path, status ORDER BY scraped_at)
),
falls AS (
    SELECT api_instance, max(earlier_at) AS last_seen_at, scraped_at AS back_at
    FROM samples WHERE requests_total < earlier GROUP BY api_instance, scraped_at
),
restarts AS (
    SELECT api_instance, arg_min(last_seen_at, back_at) AS last_seen_at, min(back_at) AS back_at
    FROM falls GROUP BY api_instance
    UNION ALL
    SELECT falls.api_instance, arg_min(falls.last_seen_at, falls.back_at), min(falls.back_at)
    FROM restarts JOIN falls
        ON falls.api_instance = restarts.api_instance AND falls.last_seen_at >= restarts.back_at
    GROUP BY falls.api_instance
)
SELECT *, (epoch_us(back_at) - epoch_us(last_seen_at)) / 1e6 AS silent_seconds FROM restarts
"""

CONSUMER_PACE = """
WITH samples AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS window_start
    FROM offset_snapshots WHERE end_offset IS NOT NULL AND committed_offset IS NOT NULL
),
steps AS (
    SELECT *, end_offset - lag(end_offset) OVER series AS written,
        committed_offset - lag(committed_offset) OVER series AS consumed,
        (epoch_us(scraped_at) - lag(epoch_us(scraped_at)) OVER series) / 1e6 AS took,
        written >= 0 AND consumed >= 0 AS rose
    FROM samples
    WINDOW series AS (PARTITION BY consumer_group, topic, partition_id ORDER BY scraped_at)
),
per_partition AS (
    SELECT consumer_group, topic, window_start,
        sum(written) FILTER (rose) / sum(took) FILTER (rose) AS writing,
        sum(consumed) FILTER (rose) / sum(took) FILTER (rose) AS consuming,
        arg_max(end_offset - committed_offset, scraped_at) AS behind
    FROM steps GROUP BY consumer_group, topic, partition_id, window_start
)
SELECT consumer_group, topic, window_start, sum(writing) AS written_per_second,
    sum(consuming) AS consumed_per_second, sum(behind)::BIGINT AS closing_lag,
    CASE WHEN closing_lag <= 0 THEN 0
        WHEN round(consumed_per_second - written_per_second, 6) > 0
            THEN closing_lag / round(consumed_per_second - written_per_second, 6)
    END AS seconds_to_catch_up
FROM per_partition GROUP BY consumer_group, topic, window_start
"""
