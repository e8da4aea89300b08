"""Build the labelled dataset for predicting whether a product added to the cart is purchased in that session.

A *pair* is a (session, product) combination with a cart or purchase event. Most events are views, so they
are pre-aggregated to counts before any shuffle. Only carts and purchases are shuffled as full rows.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from cartcast.functions.metrics import flag
from cartcast.functions.times import session_duration, elapsed_whole_seconds
from cartcast.operators.events import (
    CART,
    PURCHASE,
    SESSION_KEY,
    VIEW,
    any_purchase,
    dedup_first_event,
    with_event_features,
    drop_null_sessions,
    event_order_columns,
    filter_intent_events,
    is_event_type,
    event_time_if_type,
    view_count,
)
from cartcast.operators.history import USER_KEY, with_history
from cartcast.operators.ordering import get_first_row_per_group, with_running_totals
from cartcast.operators.sessions import attach_duration, session_bounds, session_table
from cartcast.operators.skew import (
    HotKeys,
    find_hot_keys,
    resolve_hot_keys,
    salted_join,
)
from cartcast.runtime import materialize
from cartcast.schemas import DATASET, EVENTS, PAIR_KEY

_CART_COLUMNS = (
    *PAIR_KEY,
    "event_time",
    "num_views_session",
    "num_views_product",
    "start_time",
    "last_purchase",
)


def build_session_product_dataset(events: DataFrame) -> DataFrame:
    """Build one labelled row per pair, with features from its earliest cart or purchase, its session and its user.

    Events with a null product form one pair per session, with a null label. Columns that are not part
    of the event schema are carried over from the earliest event.

    View counts and duration cover the whole session, including events after the purchase;
    use :func:`features_at_cart_time` for point-in-time versions without label leakage.
    """
    first_intents_df = materialize(
        get_first_intents(events.drop("category_id")).drop("event_type")
    )
    hot_sessions, hot_users = find_hot_keys(first_intents_df, SESSION_KEY, USER_KEY)
    pairs_df = build_pair_features(with_history(first_intents_df, hot_users), events)
    joined_df = salted_join(
        pairs_df, build_session_features(events), SESSION_KEY, hot=hot_sessions
    )
    return joined_df.select(
        *DATASET.names, *(name for name in events.columns if name not in EVENTS.names)
    )


def get_first_intents(events: DataFrame) -> DataFrame:
    """Return the earliest cart or purchase per pair and user, flagging whether that user purchased the product."""
    return get_first_row_per_group(
        filter_intent_events(events),
        [*PAIR_KEY, *USER_KEY],
        event_order_columns(events),
        purchased=any_purchase(),
    )


def dedup_session_product(first_intents_df: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_first_intents` to the earliest row per pair, marked purchased if any user purchased."""
    return get_first_row_per_group(
        first_intents_df,
        PAIR_KEY,
        event_order_columns(first_intents_df),
        purchased=F.max("purchased"),
    )


def build_pair_features(first_intents_df: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each pair's label and the features that depend only on its own events."""
    view_counts_df = (
        events.where(is_event_type(VIEW))
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("num_views_product"))
    )
    return with_pair_features(
        dedup_session_product(first_intents_df).join(
            view_counts_df, list(PAIR_KEY), "left"
        )
    )


def with_pair_features(pairs_df: DataFrame) -> DataFrame:
    """Add features from each pair's earliest event. The label and product view count are null for null products."""
    has_product = col("product_id").isNotNull()
    return with_event_features(pairs_df).withColumns(
        {
            "purchased": when(has_product, col("purchased")),
            "num_views_product": when(
                has_product, coalesce("num_views_product", lit(0))
            ),
        }
    )


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute the session-level features: view count and duration."""
    return (
        drop_null_sessions(events)
        .groupBy("user_session")
        .agg(
            view_count().alias("num_views_session"),
            session_duration(F.min("event_time"), F.max("event_time")).alias(
                "duration"
            ),
        )
    )


def get_first_intent_events(events: DataFrame) -> DataFrame:
    """Return the first cart and first purchase per session, user and product, with the session duration."""
    intents_df = filter_intent_events(events)
    return attach_duration(
        dedup_first_event(intents_df),
        session_table(events),
        resolve_hot_keys(intents_df, SESSION_KEY),
    )


def features_at_cart_time(events: DataFrame) -> DataFrame:
    """Compute point-in-time view counts and elapsed time as of each pair's first cart event.

    Only ``purchased`` uses future events: it indicates a purchase at or after the cart time.
    """
    events = drop_null_sessions(events).select(*PAIR_KEY, "event_time", "event_type")
    hot_sessions, hot_pairs = find_hot_keys(events, SESSION_KEY, PAIR_KEY)
    by_timeline = partial(
        _carts_by_timeline, hot_sessions=hot_sessions, hot_pairs=hot_pairs
    )
    carts_df = hot_sessions.route(events, _carts_by_window, by_timeline, rereads=True)
    return carts_df.where(isnotnull("product_id")).select(
        *PAIR_KEY,
        col("event_time").alias("cart_time"),
        "num_views_session",
        "num_views_product",
        elapsed_whole_seconds("start_time", "event_time").alias("elapsed_seconds"),
        flag(col("last_purchase") >= col("event_time")).alias("purchased"),
    )


def _carts_by_window(events: DataFrame) -> DataFrame:
    """Compute features as of each pair's first cart in a single shuffle. Each session must fit in one task."""
    # Sort carts first on timestamp ties so that simultaneous views are not counted as earlier.
    running_window = Window.orderBy("event_time", desc("is_cart")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_window = running_window.partitionBy(*SESSION_KEY)
    pair_window = running_window.partitionBy(*PAIR_KEY)
    full_pair_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_cols = {
        "num_views_session": view_count().over(session_window),
        "start_time": F.min("event_time").over(session_window),
    }
    pair_cols = {
        "num_views_product": view_count().over(pair_window),
        "carts": count_if("is_cart").over(pair_window),
        "last_purchase": F.max(event_time_if_type(PURCHASE)).over(full_pair_window),
    }
    windowed_df = (
        events.withColumn("is_cart", is_event_type(CART))
        .withColumns(session_cols)
        .withColumns(pair_cols)
    )
    return windowed_df.where(col("is_cart") & (col("carts") == 1)).select(
        *_CART_COLUMNS
    )


def _carts_by_timeline(
    events: DataFrame, hot_sessions: HotKeys, hot_pairs: HotKeys
) -> DataFrame:
    """Skew-safe version of :func:`_carts_by_window`, using running totals over the union of carts and view counts."""
    carts_df = (
        filter_intent_events(events)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min(event_time_if_type(CART)).alias("event_time"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .where(isnotnull("event_time"))
        .withColumn("views", lit(0))
    )
    view_counts_df = (
        events.where(is_event_type(VIEW))
        .groupBy(*PAIR_KEY, "event_time")
        .agg(count("*").alias("views"))
    )
    timeline_df = carts_df.unionByName(view_counts_df, allowMissingColumns=True)

    # Cart rows have views = 0, so they sort before view rows with the same timestamp.
    order_cols = ["event_time", "views"]
    timeline_df = with_running_totals(
        timeline_df, SESSION_KEY, [*order_cols, "product_id"], ["views"], hot_sessions
    ).select(*timeline_df.columns, col("views_running").alias("num_views_session"))
    carts_df = with_running_totals(
        timeline_df, PAIR_KEY, order_cols, ["views"], hot_pairs
    ).where(col("views") == 0)
    joined_df = salted_join(
        carts_df, session_bounds(events), SESSION_KEY, hot=hot_sessions
    )
    return joined_df.withColumnRenamed("views_running", "num_views_product").select(
        *_CART_COLUMNS
    )
