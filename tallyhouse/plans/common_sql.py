"""Common table expressions (CTEs) shared by the ``*_sql`` modules.

The SQL targets DuckDB in a UTC session, with each table registered as a view of the same name. It
favors readability over scalability and shares no constants with the Spark code that it verifies.
"""

# The message value decoded as text. Invalid UTF-8 bytes are replaced with question marks.
MESSAGE_TEXT = "decode(msg_value, 'replace')"


def json_object(text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as JSON, or yields null if it is not a valid object."""
    return f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN try_cast({text_expr} AS JSON) END"


def json_number(key: str, sql_type: str) -> str:
    """Return SQL that reads an unquoted number from ``doc``. INTEGER needs an integer literal."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    cast_expr = f"try_cast(doc ->> '{key}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{key}') IN ({json_types}) THEN {cast_expr} END"


def validation_cte(source: str, versions: str = "1") -> str:
    """Build the ``checked`` CTE: fields and ``error_reason`` for each ``payload`` in ``source``."""
    return rf"""
documents AS (SELECT *, {json_object("payload")} AS doc FROM {source}),
fields AS (
    SELECT *,
        {json_number("schema_version", "INTEGER")} AS schema_version,
        {json_number("amount", "DOUBLE")} AS amount,
        doc ->> 'event_id' AS event_id, doc ->> 'order_id' AS order_id,
        doc ->> 'user_id' AS user_id, doc ->> 'product_id' AS product_id,
        doc ->> 'region' AS region, doc ->> 'payment_id' AS payment_id,
        doc ->> 'status' AS status, doc ->> 'event_time' AS time_text,
        regexp_extract(
            doc ->> 'event_time',
            '^(\d\d\d\d-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)'
                || '(?:\.(\d+))?(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?)?)?$',
            ['d', 'h', 'm', 's', 'f', 'sign', 'zh', 'zm']
        ) AS t
    FROM documents
),
timed AS (
    SELECT *,
        try_cast(t.d AS DATE)::TIMESTAMPTZ
            + to_hours(('0' || t.h)::INT) + to_minutes(('0' || t.m)::INT)
            + to_seconds(('0' || t.s)::INT) + to_microseconds(rpad(t.f, 6, '0')::INT)
            - to_minutes((t.sign || '1')::INT * (('0' || t.zh)::INT * 60 + ('0' || t.zm)::INT))
            AS event_time
    FROM fields
),
checked AS (
    SELECT *,
        CASE
            WHEN coalesce(schema_version, 0) NOT IN ({versions}) THEN 'unsupported schema version'
            WHEN coalesce(event_id, '') = '' THEN 'missing event_id'
            WHEN event_type = 'payment' AND coalesce(payment_id, '') = '' THEN 'missing payment_id'
            WHEN coalesce(order_id, '') = '' THEN 'missing order_id'
            WHEN event_type = 'payment' AND coalesce(status, '') = '' THEN 'missing status'
            WHEN event_type = 'order' AND coalesce(user_id, '') = '' THEN 'missing user_id'
            WHEN event_type = 'order' AND coalesce(product_id, '') = '' THEN 'missing product_id'
            WHEN coalesce(amount, 0) = 0 THEN 'missing amount'
            WHEN event_type = 'order' AND coalesce(region, '') = '' THEN 'missing region'
            WHEN coalesce(time_text, '') = '' THEN 'missing event_time'
            WHEN amount < 0 THEN 'amount must be positive'
            WHEN event_time IS NULL THEN 'invalid event_time'
            WHEN event_type = 'payment' AND status NOT IN ('succeeded', 'failed')
                THEN 'invalid payment status'
            WHEN isnan(amount) OR amount >= 1e22 THEN 'amount out of range'
        END AS error_reason
    FROM timed
)"""


# Defines `checked` over both topics, and `first_messages`: the earliest valid message per event.
VALIDATED_MESSAGES = f"""
messages AS (
    SELECT 'order' AS event_type, *, {MESSAGE_TEXT} AS payload FROM order_messages
    UNION ALL
    SELECT 'payment', *, {MESSAGE_TEXT} FROM payment_messages
),{validation_cte("messages")},
first_messages AS (
    SELECT * FROM checked WHERE error_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_id ORDER BY appended_at, partition_id, log_offset) = 1
)"""

# Defines `journal` (both event types), its `sendable` and `usable` subsets, and `first_events`
# (the first usable row per event), which is split into `counted_orders` and `counted_payments`.
JOURNAL_EVENTS = """
journal AS (
    SELECT 'order' AS event_type, * FROM order_events
    UNION ALL BY NAME
    SELECT 'payment' AS event_type, * FROM payment_events
),
sendable AS (
    SELECT * FROM journal
    WHERE event_id <> '' AND event_time IS NOT NULL AND (isnan(amount) OR amount > 0)
        AND (event_type = 'order' OR status IN ('succeeded', 'failed'))
),
usable AS (SELECT * FROM sendable WHERE isfinite(amount) AND amount < 1e22),
first_events AS (
    SELECT *, count(*) OVER (PARTITION BY event_type, event_id) AS copies FROM usable
    QUALIFY row_number() OVER (PARTITION BY event_type, event_id ORDER BY record_id) = 1
),
counted_orders AS (SELECT * FROM first_events WHERE event_type = 'order'),
counted_payments AS (SELECT * FROM first_events WHERE event_type = 'payment')"""

# Defines `limited`: the `checked` messages with the number and watermark of their six-hour batch.
DELIVERY_WATERMARKS = f"""{VALIDATED_MESSAGES},
delivered AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY event_type ORDER BY time_bucket(INTERVAL 6 HOUR, appended_at)) AS delivery_no
    FROM checked
),
deliveries AS (
    SELECT event_type, delivery_no, max(event_time) FILTER (error_reason IS NULL) AS newest
    FROM delivered GROUP BY ALL
),
limits AS (
    SELECT event_type, delivery_no, (
        SELECT date_trunc('millisecond', max(newest)) - INTERVAL 10 MINUTE FROM deliveries earlier
        WHERE earlier.event_type = d.event_type AND earlier.delivery_no <= d.delivery_no - 2
    ) AS late_limit
    FROM deliveries d
),
limited AS (SELECT * FROM delivered JOIN limits USING (event_type, delivery_no))"""


def ceil_to_tick(time_expr: str) -> str:
    """Return SQL that rounds a timestamp up to a multiple of 15 seconds."""
    return (
        f"time_bucket(INTERVAL 15 SECOND, {time_expr} + INTERVAL 14999999 MICROSECOND)"
    )


# Defines `lag_readings`: the latest consumer lag per series and tick.
LAG_READINGS = f"""
lag_readings AS (
    SELECT consumer_group, {ceil_to_tick("scraped_at")} AS tick, end_offset - committed_offset AS lag
    FROM offset_snapshots WHERE end_offset IS NOT NULL AND committed_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, partition_id, tick ORDER BY scraped_at DESC) = 1
)"""


def minute_rows(events: str) -> str:
    """Return a subquery that aggregates deduplicated orders and payments into minute metrics."""
    return f"""(
    SELECT window_start, unnest(names) AS metric_name, unnest(figures) AS metric_value
    FROM (
        SELECT date_trunc('minute', event_time) AS window_start,
            CASE event_type WHEN 'order' THEN ['orders', 'revenue']
                ELSE ['payments', 'payment_success_rate'] END AS names,
            CASE event_type WHEN 'order' THEN [count(*), sum(amount)]
                ELSE [count(*), count(*) FILTER (status = 'succeeded') / count(*) * 100]
            END AS figures
        FROM {events} GROUP BY window_start, event_type
    )
)"""


def product_rows(events: str) -> str:
    """Return a subquery of product window metrics for the orders in deduplicated ``events``."""
    return f"""(
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        product_id, count(*) AS order_count, sum(amount) AS revenue
    FROM {events} WHERE event_type = 'order' AND product_id <> '' GROUP BY ALL
)"""


def upsert_sql(table: str, key: str) -> str:
    """Return a query for the contents of ``table`` after upserting ``updates`` on ``key``."""
    return f"SELECT * FROM updates UNION ALL SELECT * FROM {table} ANTI JOIN updates USING ({key})"


MINUTES_UPSERTED = upsert_sql("minute_metrics", "window_start, metric_name")
PRODUCTS_UPSERTED = upsert_sql(
    "product_window_metrics", "window_start, window_end, product_id"
)
