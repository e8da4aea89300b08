"""History features: counts of prior sessions with a cart or purchase, per user and per user and product.

Sessions are ordered by the user's first cart or purchase in them, then by session ID. View-only
sessions are excluded; despite its name, ``num_prev_product_views`` does not count views. If two
users share a session, their histories are computed separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, row_number, when

from cartcast.operators.ordering import with_row_index
from cartcast.operators.skew import (
    HotKeys,
    all_not_null,
    find_hot_keys,
    resolve_hot_keys,
    salted_join,
)

USER_KEY = ("user_id",)
USER_SESSION_KEY = ("user_id", "user_session")
USER_PRODUCT_KEY = ("user_id", "product_id")
USER_PRODUCT_SESSION_KEY = ("user_id", "product_id", "user_session")

_HISTORY_ORDER_COLUMNS = ("first_intent_time", "user_session")


def first_intent_per_session(intents: DataFrame) -> DataFrame:
    return _aggregate_first_intent_times(intents, USER_SESSION_KEY)


def first_intent_per_product(intents: DataFrame) -> DataFrame:
    return _aggregate_first_intent_times(intents, USER_PRODUCT_SESSION_KEY)


def user_session_history(
    intents: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute ``num_prev_sessions``, the zero-based session index per user."""
    first_intents = first_intent_per_session(intents)
    return with_row_index(
        first_intents,
        USER_KEY,
        _HISTORY_ORDER_COLUMNS,
        "num_prev_sessions",
        resolve_hot_keys(intents, USER_KEY, hot_keys),
    )


def user_product_history(
    intents: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute ``num_prev_product_views``, the zero-based session index per user and product."""
    first_intents = first_intent_per_product(intents)
    hot_keys = resolve_hot_keys(intents, USER_PRODUCT_KEY, hot_keys)
    return with_row_index(
        first_intents,
        USER_PRODUCT_KEY,
        _HISTORY_ORDER_COLUMNS,
        "num_prev_product_views",
        hot_keys,
    )


def attach_session_history(
    df: DataFrame, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    return salted_join(
        df, history.drop("first_intent_time"), USER_SESSION_KEY, hot=hot_keys
    )


def attach_product_history(
    df: DataFrame, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    return salted_join(
        df, history.drop("first_intent_time"), USER_PRODUCT_SESSION_KEY, hot=hot_keys
    )


def attach_history(df: DataFrame, intents: DataFrame) -> DataFrame:
    """Join both history counts to rows derived from ``intents``, which must contain each user's full history."""
    hot_users, hot_user_products, hot_user_sessions, hot_user_product_sessions = (
        find_hot_keys(
            intents,
            USER_KEY,
            USER_PRODUCT_KEY,
            USER_SESSION_KEY,
            USER_PRODUCT_SESSION_KEY,
        )
    )
    df = attach_session_history(
        df, user_session_history(intents, hot_users), hot_user_sessions
    )
    return attach_product_history(
        df, user_product_history(intents, hot_user_products), hot_user_product_sessions
    )


def with_history(
    first_intents: DataFrame, hot_users: HotKeys | None = None
) -> DataFrame:
    """Add both history counts to the earliest intent event per user, product and session.

    For non-skewed users, both counts share one shuffle and need no join. A hot user, such as
    a shared guest account, is too large for one task and is handled by :func:`attach_history`.
    """
    hot_users = resolve_hot_keys(first_intents, USER_KEY, hot_users)
    return hot_users.route(
        first_intents, _history_by_window, lambda hot_df: attach_history(hot_df, hot_df)
    )


def _history_by_window(first_intents: DataFrame) -> DataFrame:
    first_intent_time = F.min("event_time").over(Window.partitionBy(*USER_SESSION_KEY))
    session_rank = dense_rank().over(
        Window.partitionBy(*USER_KEY).orderBy(*_HISTORY_ORDER_COLUMNS)
    )
    product_session_rank = row_number().over(
        Window.partitionBy(*USER_PRODUCT_KEY).orderBy("event_time", "user_session")
    )
    return (
        first_intents.repartition(*USER_KEY)
        .withColumn("first_intent_time", first_intent_time)
        .withColumn(
            "num_prev_sessions",
            when(all_not_null(USER_KEY), session_rank.cast("long") - 1),
        )
        .withColumn(
            "num_prev_product_views",
            when(all_not_null(USER_PRODUCT_KEY), product_session_rank.cast("long") - 1),
        )
        .drop("first_intent_time")
    )


def _aggregate_first_intent_times(intents: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        intents.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min("event_time").alias("first_intent_time"))
    )
