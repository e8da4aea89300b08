"""Event-level filters, flags and labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from cartcast.functions.metrics import flag
from cartcast.functions.text import split_category
from cartcast.functions.times import extract_time_parts
from cartcast.operators.ordering import get_first_row_per_group
from cartcast.operators.skew import with_group_totals
from cartcast.schemas import PAIR_KEY

VIEW, CART, PURCHASE = "view", "cart", "purchase"
INTENT_TYPES = (CART, PURCHASE)
FUNNEL_TYPES = (VIEW, CART, PURCHASE)
SESSION_KEY = ("user_session",)


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types. Matching is case- and whitespace-sensitive."""
    return col("event_type").isin(*event_types)


def event_time_if_type(event_type: str) -> Column:
    """Return ``event_time`` for events of the given type, otherwise null."""
    return when(is_event_type(event_type), col("event_time"))


def view_count() -> Column:
    return count_if(is_event_type(VIEW))


def any_purchase() -> Column:
    return F.max(flag(is_event_type(PURCHASE)))


def event_order_columns(events: DataFrame) -> list[str]:
    """Return the columns that sort events chronologically, with ``event_id`` as a tiebreaker if present."""
    return [name for name in ("event_time", "event_id") if name in events.columns]


def drop_null_sessions(events: DataFrame) -> DataFrame:
    return events.where(col("user_session").isNotNull())


def filter_intent_events(
    events: DataFrame, event_types: Sequence[str] = INTENT_TYPES
) -> DataFrame:
    """Keep purchase-intent events (carts and purchases by default) with a non-null session."""
    return drop_null_sessions(events).where(is_event_type(*event_types))


def with_event_flags(
    events: DataFrame, event_types: Sequence[str] = (VIEW, PURCHASE)
) -> DataFrame:
    """Add a 0/1 column ``is_<type>`` for each type."""
    return events.withColumns(
        {
            f"is_{event_type}": flag(is_event_type(event_type))
            for event_type in event_types
        }
    )


def with_event_features(events: DataFrame) -> DataFrame:
    """Add event-level features: category levels, hour, minute and weekday."""
    time_parts = extract_time_parts("event_time")
    return events.withColumns(
        {
            **split_category(),
            **{name: time_parts[name] for name in ("hour", "minute", "weekday")},
        }
    )


def labelled_events(events: DataFrame) -> DataFrame:
    """Add features and whole-session aggregates, which include later events, to each event with a session.

    ``num_views_session`` counts all views in the session. ``num_views_product`` and ``purchased``
    are computed per session and product, and are null if ``product_id`` is null.
    """
    labelled_df = with_group_totals(
        drop_null_sessions(events),
        {
            SESSION_KEY: {"num_views_session": view_count()},
            PAIR_KEY: {"purchased": any_purchase(), "num_views_product": view_count()},
        },
    )
    return with_event_features(with_event_flags(labelled_df))


def dedup_first_event(events: DataFrame) -> DataFrame:
    """Deduplicate to the earliest event per session, user, product and type. Null keys are treated as equal."""
    return get_first_row_per_group(
        events,
        ["user_session", "user_id", "product_id", "event_type"],
        event_order_columns(events),
    )
