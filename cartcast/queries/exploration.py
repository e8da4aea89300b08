"""Exploratory queries over the event log: sessions, traffic and data quality."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.times import extract_time_parts
from cartcast.operators import profiling, sessions, sketches
from cartcast.operators.ordering import sort_rows
from cartcast.sources.tables import read_table

SPAN_PERCENTS = (25, 50, 75, 90, 95, 99)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


SESSION_TABLE_SQL = """
SELECT user_session, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS num_events,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS span_seconds,
       floor(span_seconds)::BIGINT % 86400 AS duration
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session"""


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, end time, event count and duration."""
    return sessions.session_table(_read_events(spark, data_dir))


SESSION_EVENT_COUNTS_SQL = (
    f"SELECT user_session, num_events FROM ({SESSION_TABLE_SQL}) WHERE num_events > 1"
)


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count of each multi-event session."""
    return sessions.multi_event_sessions(session_table(spark, data_dir)).select(
        "user_session", "num_events"
    )


LONG_SESSIONS_SQL = f"SELECT * FROM ({SESSION_TABLE_SQL}) WHERE span_seconds > 3600"


def long_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions longer than one hour."""
    return sessions.filter_by_span(session_table(spark, data_dir), ">")


LONG_SESSION_EVENTS_SQL = (
    f"SELECT * FROM shop_events SEMI JOIN ({LONG_SESSIONS_SQL}) USING (user_session)"
)


def long_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events from sessions longer than one hour."""
    return sessions.long_session_events(_read_events(spark, data_dir))


SESSION_SPAN_REPORT_SQL = f"""
SELECT count(*) AS num_sessions, count(span) AS multi_event_sessions, avg(span) AS mean_span_seconds,
       count(*) FILTER (span < 3600) AS under_hour, count(*) FILTER (span <= 3600) AS up_to_hour,
       count(*) FILTER (span > 3600) AS over_hour
FROM (SELECT if(num_events > 1, span_seconds, NULL) AS span FROM ({SESSION_TABLE_SQL}))"""


def session_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean duration of multi-event sessions and how many last under, at most and over one hour."""
    return sessions.session_span_report(session_table(spark, data_dir))


SESSION_SPAN_HISTOGRAM_SQL = f"""
WITH spans AS (
    SELECT epoch_us(end_time) - epoch_us(start_time) AS span FROM ({SESSION_TABLE_SQL})
    WHERE num_events > 1 AND span_seconds <= 3600),
bins AS (
    SELECT lo, hi, unnest(range(if(lo = hi, 1, 12))) AS bin
    FROM (SELECT min(span) AS lo, max(span) AS hi FROM spans) WHERE lo IS NOT NULL)
SELECT bin, (lo + bin * (hi - lo) / 12) / 6e7 AS from_minutes, (lo + (bin + 1) * (hi - lo) / 12) / 6e7 AS to_minutes,
       (SELECT count(*) FROM spans WHERE least(12 * (span - lo) // greatest(hi - lo, 1), 11) = bin) AS num_sessions
FROM bins"""


def session_span_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of session durations up to one hour, using 12 equal-width bins."""
    return sessions.session_span_histogram(session_table(spark, data_dir))


MULTI_EVENT_SESSION_EVENTS_SQL = f"""
SELECT *, day(event_time) AS event_day, hour(event_time) AS event_hour, minute(event_time) AS event_minute
FROM shop_events SEMI JOIN ({SESSION_EVENT_COUNTS_SQL}) USING (user_session)"""


def multi_event_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from multi-event sessions, sorted by session and time."""
    events = sort_rows(
        sessions.multi_event_session_events(_read_events(spark, data_dir)),
        ["user_session", "event_time"],
    )
    time_parts = extract_time_parts("event_time")
    return events.withColumns(
        {f"event_{name}": time_parts[name] for name in ("day", "hour", "minute")}
    )


EVENT_TYPE_SHARE_SQL = """
SELECT event_type, count(*) AS num_events, count(*) / sum(count(*)) OVER () AS share
FROM shop_events WHERE event_type IS NOT NULL GROUP BY event_type"""


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type distribution of the full log, largest share first."""
    return sessions.event_type_share(_read_events(spark, data_dir))


LONG_SESSION_EVENT_MIX_SQL = f"""
SELECT event_type, count(*) AS num_events, count(*) / sum(count(*)) OVER () AS share
FROM ({LONG_SESSION_EVENTS_SQL}) WHERE event_type IS NOT NULL GROUP BY event_type"""


def long_session_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type distribution of sessions longer than one hour, largest share first."""
    return sessions.long_session_event_mix(_read_events(spark, data_dir))


EVENT_MIX_BY_SPAN_CLASS_SQL = f"""
SELECT span_class, event_type, count(*) AS num_events, count(*) / sum(count(*)) OVER (PARTITION BY span_class) AS share
FROM (
    SELECT event_type, unnest(['all', CASE WHEN user_session IS NULL THEN 'none' WHEN num_events = 1 THEN 'single'
                                           WHEN span_seconds <= 3600 THEN 'short' ELSE 'long' END]) AS span_class
    FROM shop_events LEFT JOIN ({SESSION_TABLE_SQL}) USING (user_session) WHERE event_type IS NOT NULL)
GROUP BY span_class, event_type"""


def event_mix_by_span_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type distribution for single-event, short and long sessions, and for the full log."""
    return sessions.event_mix_by_span_class(_read_events(spark, data_dir))


EVENT_SHARE_BY_DAY_HOUR_SQL = """
SELECT *, num_events / sum(num_events) OVER (PARTITION BY event_date, event_hour) AS share
FROM (
    SELECT event_time::DATE AS event_date, hour(event_time) AS event_hour, event_type,
           isodow(event_time) - 1 AS weekday, count(*) AS num_events
    FROM shop_events WHERE event_type IS NOT NULL GROUP BY ALL)"""


def event_share_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each event type by date and hour."""
    return profiling.event_share_by_day_hour(_read_events(spark, data_dir))


CONVERSION_BY_CATEGORY_SQL = """
SELECT category, sub_category, count(*) FILTER (v) AS viewed, count(*) FILTER (c) AS carted,
       count(*) FILTER (p) AS bought, count(*) FILTER (c AND p) AS carted_and_bought,
       carted_and_bought / nullif(carted, 0) AS cart_conversion
FROM (
    SELECT coalesce(split(category_code, '.')[1], 'unknown') AS category,
           coalesce(split(category_code, '.')[2], 'unknown') AS sub_category, user_session, product_id,
           bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS p
    FROM shop_events
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
    GROUP BY ALL)
GROUP BY category, sub_category"""


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-purchase funnel for each sub-category."""
    return profiling.conversion_by_category(_read_events(spark, data_dir))


EVENT_LOG_CHECKS_SQL = f"""
WITH pairs AS (
    SELECT min(event_time) FILTER (event_type = 'purchase') AS bought_at,
           max(event_time) FILTER (event_type = 'view') AS viewed_at, count(*) FILTER (event_type = 'cart') AS carts
    FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL GROUP BY user_session, product_id)
SELECT 'rows' AS check_name, count(*) AS num_found FROM shop_events
UNION ALL SELECT 'null_session', count(*) - count(user_session) FROM shop_events
UNION ALL SELECT 'null_user', count(*) - count(user_id) FROM shop_events
UNION ALL SELECT 'null_product', count(*) - count(product_id) FROM shop_events
UNION ALL SELECT 'null_type', count(*) - count(event_type) FROM shop_events
UNION ALL SELECT 'other_type', count(*) FROM shop_events WHERE event_type NOT IN ('view', 'cart', 'purchase')
UNION ALL SELECT 'repeats', count(*) - count(DISTINCT event_id) FROM shop_events
UNION ALL SELECT 'shared_sessions', count(user_session)
    FROM (SELECT user_session FROM shop_events GROUP BY user_session HAVING count(DISTINCT user_id) > 1)
UNION ALL SELECT 'day_long_sessions', count(*) FROM ({SESSION_TABLE_SQL}) WHERE span_seconds >= 86400
UNION ALL SELECT 'purchase_without_cart', count(bought_at) FROM pairs WHERE carts = 0
UNION ALL SELECT 'view_after_purchase', count(*) FROM pairs WHERE viewed_at > bought_at"""


def event_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues and anomalies in the log that affect training."""
    return profiling.event_log_checks(_read_events(spark, data_dir))


def approx_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles of multi-event sessions, to help choose the long-session threshold."""
    sessions_df = sessions.multi_event_sessions(session_table(spark, data_dir))
    return sketches.approx_quantiles(
        sessions_df, "span_seconds", SPAN_PERCENTS
    ).withColumnRenamed("num_rows", "num_sessions")


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of users, sessions and products for view, cart and purchase events."""
    return sketches.approx_daily_reach(_read_events(spark, data_dir))


HEAVY_KEYS_SQL = """
SELECT key_name, key_value, count(*) AS num_events, (SELECT count(*) FROM shop_events) AS total_events
FROM (SELECT unnest(['user_session', 'user_id', 'product_id']) AS key_name,
             unnest([user_session, user_id::VARCHAR, product_id::VARCHAR]) AS key_value FROM shop_events)
WHERE key_value IS NOT NULL GROUP BY key_name, key_value
HAVING 200 * count(*) >= (SELECT count(*) FROM shop_events)"""


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sessions, users and products that account for at least 0.5% of events."""
    return sketches.heavy_keys(_read_events(spark, data_dir))
