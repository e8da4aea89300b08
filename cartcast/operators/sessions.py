"""Session duration metrics and event type distributions.

A session is all events with the same ``user_session``, regardless of user or type. There is no inactivity timeout.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from cartcast.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    elapsed_micros,
    session_duration,
    elapsed_seconds,
)
from cartcast.operators.events import SESSION_KEY, drop_null_sessions
from cartcast.operators.skew import HotKeys, salted_join
from cartcast.runtime import materialize

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def session_bounds(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``start_time``, ``end_time`` and ``num_events`` per session and ``by`` group. Supports streaming."""
    return drop_null_sessions(events).groupBy("user_session", *by).agg(*_bounds())


def session_table(events: DataFrame) -> DataFrame:
    """Return each session's bounds, event count, full ``span_seconds`` and ``duration`` model feature."""
    return session_bounds(events).withColumns(
        {"span_seconds": elapsed_seconds(), "duration": session_duration()}
    )


def multi_event_sessions(sessions: DataFrame, min_events: int = 2) -> DataFrame:
    return sessions.where(col("num_events") >= min_events)


def filter_by_span(
    sessions: DataFrame, comparison: str, limit_seconds: float = HOUR_SECONDS
) -> DataFrame:
    """Return the sessions whose span is ``<``, ``<=``, ``>`` or ``>=`` ``limit_seconds``."""
    return sessions.where(_COMPARISONS[comparison](col("span_seconds"), limit_seconds))


def attach_duration(
    df: DataFrame, sessions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    return salted_join(
        df, sessions.select("user_session", "duration"), SESSION_KEY, hot=hot
    )


def events_of_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all events in the given sessions, including duplicates."""
    return salted_join(
        drop_null_sessions(events),
        sessions.select("user_session"),
        SESSION_KEY,
        "left_semi",
    )


def multi_event_session_events(events: DataFrame) -> DataFrame:
    return events_of_sessions(events, multi_event_sessions(session_bounds(events)))


def long_session_events(
    events: DataFrame, limit_seconds: float = HOUR_SECONDS
) -> DataFrame:
    return events_of_sessions(
        events, filter_by_span(session_table(events), ">", limit_seconds)
    )


def session_span_report(sessions: DataFrame) -> DataFrame:
    """Return one summary row with the mean span of multi-event sessions and counts under, up to and over an hour."""
    span = when(col("num_events") > 1, col("span_seconds"))
    return sessions.agg(
        count("*").alias("num_sessions"),
        count(span).alias("multi_event_sessions"),
        avg(span).alias("mean_span_seconds"),
        count_if(span < HOUR_SECONDS).alias("under_hour"),
        count_if(span <= HOUR_SECONDS).alias("up_to_hour"),
        count_if(span > HOUR_SECONDS).alias("over_hour"),
    )


def session_span_histogram(
    sessions: DataFrame, bins: int = 12, limit_seconds: float = HOUR_SECONDS
) -> DataFrame:
    """Count multi-event sessions of at most ``limit_seconds`` in equal-width bins from the minimum to the maximum span.

    Empty bins are included. Spans are binned as integer microseconds to avoid rounding errors at bin edges.
    """
    short_sessions = filter_by_span(multi_event_sessions(sessions), "<=", limit_seconds)
    span_counts = materialize(
        short_sessions.groupBy(
            elapsed_micros("start_time", "end_time").alias("span")
        ).count()
    )
    low, high = span_counts.agg(F.min("span"), F.max("span")).first()
    if low is None:
        low = high = bins = 0
    elif low == high:
        bins = 1
    bin_index = call_function(
        "div", (col("span") - low) * bins, lit(max(high - low, 1))
    )
    counts = span_counts.select(least(bin_index, lit(bins - 1)).alias("bin"), "count")
    all_bins = sessions.sparkSession.range(0, bins, 1, 1).select(
        col("id").alias("bin"), lit(0).alias("count")
    )

    def bin_edge_minutes(index: Column) -> Column:
        return (low + try_divide(index * (high - low), lit(bins))) / (
            MINUTE_SECONDS * MICROS_PER_SECOND
        )

    return (
        counts.unionByName(all_bins)
        .groupBy("bin")
        .agg(
            bin_edge_minutes(col("bin")).alias("from_minutes"),
            bin_edge_minutes(col("bin") + 1).alias("to_minutes"),
            F.sum("count").alias("num_sessions"),
        )
    )


def type_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``num_events`` per non-null event type and add its ``share`` of the group total, largest first."""
    totals = (
        counts.where(col("event_type").isNotNull())
        .groupBy(*by, "event_type")
        .agg(F.sum("num_events").alias("num_events"))
    )
    # Each window has only one row per event type. It also co-locates each group, so a per-partition sort is enough.
    share = col("num_events") / F.sum("num_events").over(Window.partitionBy(*by))
    return totals.withColumn("share", share).sortWithinPartitions(
        *by, desc("share"), "event_type"
    )


def event_type_share(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return type_shares(events.withColumn("num_events", lit(1)), by)


def with_span_class(
    type_bounds: DataFrame, limit_seconds: float = HOUR_SECONDS, by: Sequence[str] = ()
) -> DataFrame:
    """Add the session-level ``span_class`` (none, single, short or long) to bounds per session and event type.

    The input has one row per session and event type, so even crawler sessions cannot skew the window.
    """
    session_window = Window.partitionBy("user_session", *by)
    span = elapsed_seconds(
        F.min("start_time").over(session_window), F.max("end_time").over(session_window)
    )
    return type_bounds.withColumn(
        "span_class",
        when(col("user_session").isNull(), "none")
        .when(span > limit_seconds, "long")
        .when(F.sum("num_events").over(session_window) == 1, "single")
        .otherwise("short"),
    )


def filter_long_session_bounds(
    type_bounds: DataFrame, limit_seconds: float = HOUR_SECONDS, by: Sequence[str] = ()
) -> DataFrame:
    """Filter bounds per session and event type to sessions longer than ``limit_seconds``."""
    return with_span_class(type_bounds, limit_seconds, by).where(
        col("span_class") == "long"
    )


def long_session_event_mix(
    events: DataFrame, limit_seconds: float = HOUR_SECONDS
) -> DataFrame:
    """Return the event type distribution of sessions longer than ``limit_seconds``."""
    return type_shares(
        filter_long_session_bounds(
            session_bounds(events, ["event_type"]), limit_seconds
        )
    )


def event_mix_by_span_class(
    events: DataFrame, limit_seconds: float = HOUR_SECONDS
) -> DataFrame:
    """Return the event type distribution per span class, plus the overall distribution as class ``all``."""
    classified = with_span_class(
        events.groupBy("user_session", "event_type").agg(*_bounds()), limit_seconds
    )
    exploded = classified.withColumn(
        "span_class", explode(array("span_class", lit("all")))
    )
    return type_shares(exploded, ["span_class"])


def _bounds() -> list[Column]:
    return [
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("num_events"),
    ]
