"""Queries that build the labelled dataset and its intermediate tables from the event log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import dataset, events, history
from cartcast.operators.ordering import sort_rows
from cartcast.plans import features, updates
from cartcast.queries.exploration import SESSION_TABLE_SQL
from cartcast.queries.ingest import (
    INGEST_EVENT_CSV_SQL,
    MERGE_LATE_EVENTS_SQL,
    restore_exports,
)
from cartcast.runtime import new_scratch_path
from cartcast.sources.tables import read_table

_IS_INTENT = "user_session IS NOT NULL AND event_type IN ('cart', 'purchase')"
_EVENT_FEATURES = """
    split(category_code, '.')[1] AS category, split(category_code, '.')[2] AS sub_category,
    hour(event_time) AS hour, minute(event_time) AS minute, isodow(event_time) - 1 AS weekday"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


INTENT_EVENTS_SQL = f"SELECT * FROM shop_events WHERE {_IS_INTENT}"


def intent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and purchase events with a non-null session."""
    return events.filter_intent_events(_read_events(spark, data_dir))


SORT_EVENTS_SQL = "SELECT * FROM shop_events ORDER BY event_time, event_id"


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the event log by event time rather than arrival order."""
    events_df = _read_events(spark, data_dir)
    return sort_rows(events_df, events.event_order_columns(events_df))


LABELLED_EVENTS_SQL = f"""
SELECT event_id, user_session, product_id, event_type, is_view, is_purchase,
       if(product_id IS NULL, NULL, max(is_purchase) OVER pair) AS purchased,
       (sum(is_view) OVER (PARTITION BY user_session))::BIGINT AS num_views_session,
       if(product_id IS NULL, NULL, sum(is_view) OVER pair)::BIGINT AS num_views_product, {_EVENT_FEATURES}
FROM (SELECT *, if(event_type = 'view', 1, 0)::BIGINT AS is_view,
             if(event_type = 'purchase', 1, 0)::BIGINT AS is_purchase
      FROM shop_events WHERE user_session IS NOT NULL)
WINDOW pair AS (PARTITION BY user_session, product_id)"""


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session event with its purchase label, view counts, category levels and time features."""
    return events.labelled_events(_read_events(spark, data_dir)).select(
        *(
            "event_id",
            "user_session",
            "product_id",
            "event_type",
            "is_view",
            "is_purchase",
            "purchased",
        ),
        *(
            "num_views_session",
            "num_views_product",
            "category",
            "sub_category",
            "hour",
            "minute",
            "weekday",
        ),
    )


FIRST_INTENT_EVENTS_SQL = f"""
SELECT user_session, user_id, product_id, event_type, event_id, event_time, brand, price, duration
FROM ({INTENT_EVENTS_SQL}) JOIN ({SESSION_TABLE_SQL}) USING (user_session)
QUALIFY row_number() OVER (
    PARTITION BY user_session, user_id, product_id, event_type ORDER BY event_time, event_id) = 1"""


def first_intent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cart and purchase events, keeping the earliest of each, and add the session duration."""
    return dataset.get_first_intent_events(
        _read_events(spark, data_dir).drop("category_id", "category_code")
    ).select(
        "user_session",
        "user_id",
        "product_id",
        "event_type",
        "event_id",
        "event_time",
        "brand",
        "price",
        "duration",
    )


USER_SESSION_HISTORY_SQL = f"""
SELECT user_id, user_session, min(event_time) AS first_intent_time,
       row_number() OVER (PARTITION BY user_id ORDER BY min(event_time), user_session) - 1 AS num_prev_sessions
FROM shop_events WHERE {_IS_INTENT} AND user_id IS NOT NULL GROUP BY user_id, user_session"""


def user_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with a cart or purchase event, numbered chronologically."""
    return history.user_session_history(intent_events(spark, data_dir))


USER_PRODUCT_HISTORY_SQL = f"""
SELECT user_id, product_id, user_session, min(event_time) AS first_intent_time,
       row_number() OVER (PARTITION BY user_id, product_id ORDER BY min(event_time), user_session) - 1
           AS num_prev_product_views
FROM shop_events WHERE {_IS_INTENT} AND user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id, user_session"""


def user_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with a cart or purchase event, numbered chronologically per user and product."""
    return history.user_product_history(intent_events(spark, data_dir))


FEATURES_AT_CART_TIME_SQL = """
WITH carts AS (
    SELECT user_session, product_id AS carted, min(event_time) AS cart_time FROM shop_events
    WHERE event_type = 'cart' AND product_id IS NOT NULL GROUP BY ALL)
SELECT user_session, carted AS product_id, cart_time,
       count(*) FILTER (event_type = 'view' AND event_time < cart_time) AS num_views_session,
       count(*) FILTER (event_type = 'view' AND event_time < cart_time AND e.product_id = carted) AS num_views_product,
       (epoch_us(cart_time) - epoch_us(min(event_time))) // 1000000 AS elapsed_seconds,
       max(if(event_type = 'purchase' AND event_time >= cart_time AND e.product_id = carted, 1, 0))::BIGINT AS purchased
FROM carts JOIN shop_events e USING (user_session) GROUP BY user_session, carted, cart_time"""


def features_at_cart_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each cart to avoid label leakage."""
    return dataset.features_at_cart_time(_read_events(spark, data_dir))


SESSION_PRODUCT_DATASET_SQL = f"""
WITH firsts AS (
    SELECT user_session, product_id, user_id, event_id, brand, price FROM shop_events WHERE {_IS_INTENT}
    QUALIFY row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time, event_id) = 1)
SELECT user_session, product_id, user_id, purchased, brand, price, num_views_session, num_views_product,
       category, sub_category, hour, minute, weekday, duration, num_prev_sessions, num_prev_product_views
FROM firsts
JOIN (SELECT DISTINCT * EXCLUDE (product_id) FROM ({LABELLED_EVENTS_SQL})) USING (user_session, event_id)
JOIN ({SESSION_TABLE_SQL}) USING (user_session)
LEFT JOIN ({USER_SESSION_HISTORY_SQL}) USING (user_id, user_session)
LEFT JOIN ({USER_PRODUCT_HISTORY_SQL}) USING (user_id, user_session, product_id)"""


def session_product_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled dataset from the event log, write it as CSV and read it back."""
    return features.export_dataset(
        _read_events(spark, data_dir), new_scratch_path(spark, "dataset")
    )


_DATASET_OF_LOG = SESSION_PRODUCT_DATASET_SQL.replace("shop_events", "log")

CSV_TO_DATASET_SQL = f"WITH log AS MATERIALIZED ({INGEST_EVENT_CSV_SQL}) SELECT * FROM ({_DATASET_OF_LOG})"


def csv_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the labelled dataset from the CSV event exports."""
    return features.csv_to_dataset(
        spark, restore_exports(spark, data_dir), new_scratch_path(spark, "dataset")
    )


UPSERT_DATASET_SQL = f"""
WITH log AS MATERIALIZED ({MERGE_LATE_EVENTS_SQL})
SELECT newer.*, CASE WHEN older.user_session IS NULL THEN 'inserted'
                     WHEN older IS DISTINCT FROM newer THEN 'updated' ELSE 'unchanged' END AS row_state
FROM ({_DATASET_OF_LOG}) newer LEFT JOIN ({SESSION_PRODUCT_DATASET_SQL}) older
  ON older.user_session = newer.user_session AND older.product_id IS NOT DISTINCT FROM newer.product_id"""


def upsert_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dataset from late-arriving events, marking each row as inserted, updated or unchanged."""
    work_dir = new_scratch_path(spark, "upsert")
    updates.store_event_log(_read_events(spark, data_dir), f"{work_dir}/log")
    return updates.upsert_dataset(
        read_table(spark, data_dir, "late_events"),
        f"{work_dir}/log",
        f"{work_dir}/dataset",
    )
