"""Individual steps of the dataset and feature jobs, for tracing a feature value back to its source events."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions import text, times
from cartcast.models import learners
from cartcast.operators import dataset, encoding, events, history, sessions, splitting
from cartcast.queries import labelling
from cartcast.queries.exploration import SESSION_TABLE_SQL
from cartcast.queries.features import FEATURE_MATRIX_SQL, category_vocabulary
from cartcast.runtime import new_scratch_path
from cartcast.schemas import (
    CATEGORICAL,
    DATASET,
    FEATURE_ROWS,
    FEATURES,
    LABEL,
    PAIR_KEY,
)
from cartcast.sources import stages, tables


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "shop_events")


def _read_cart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cart_rows")


DROP_NULL_SESSIONS_SQL = "SELECT * FROM shop_events WHERE user_session IS NOT NULL"


def drop_null_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with a null session, which are excluded from the dataset."""
    return events.drop_null_sessions(_read_events(spark, data_dir))


EVENT_FLAGS_SQL = """
SELECT event_id, event_type, if(event_type = 'view', 1, 0)::BIGINT AS is_view,
       if(event_type = 'cart', 1, 0)::BIGINT AS is_cart, if(event_type = 'purchase', 1, 0)::BIGINT AS is_purchase
FROM shop_events"""


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, cart and purchase flags for each event."""
    return events.with_event_flags(
        _read_events(spark, data_dir).select("event_id", "event_type"),
        events.FUNNEL_TYPES,
    )


SPLIT_CATEGORY_SQL = """
SELECT event_id, category_code, split(category_code, '.')[1] AS category, split(category_code, '.')[2] AS sub_category
FROM shop_events"""


def split_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two levels of each event's category path."""
    return (
        _read_events(spark, data_dir)
        .select("event_id", "category_code")
        .withColumns(text.split_category())
    )


TIME_PARTS_SQL = """
SELECT event_id, event_time, day(event_time) AS day, hour(event_time) AS hour, minute(event_time) AS minute,
       isodow(event_time) - 1 AS weekday
FROM shop_events"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC day, hour, minute and weekday of each event."""
    return (
        _read_events(spark, data_dir)
        .select("event_id", "event_time")
        .withColumns(times.extract_time_parts("event_time"))
    )


SESSION_BOUNDS_SQL = (
    f"SELECT user_session, start_time, end_time, num_events FROM ({SESSION_TABLE_SQL})"
)


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, end time and event count."""
    return sessions.session_bounds(_read_events(spark, data_dir))


DEDUP_FIRST_EVENT_SQL = """
SELECT * FROM shop_events WHERE user_session IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_session, user_id, product_id, event_type ORDER BY event_time, event_id) = 1"""


def dedup_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest event per session, user, product and event type, including views."""
    events_df = drop_null_sessions(spark, data_dir)
    return events.dedup_first_event(events_df).select(*events_df.columns)


ATTACH_DURATION_SQL = f"""
SELECT i.*, duration FROM ({labelling.INTENT_EVENTS_SQL}) i LEFT JOIN ({SESSION_TABLE_SQL}) USING (user_session)"""


def attach_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the session duration to each cart and purchase event."""
    events_df = _read_events(spark, data_dir)
    return sessions.attach_duration(
        events.filter_intent_events(events_df), sessions.session_table(events_df)
    )


FIRST_INTENT_PER_SESSION_SQL = (
    f"SELECT * EXCLUDE (num_prev_sessions) FROM ({labelling.USER_SESSION_HISTORY_SQL})"
)


def first_intent_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest cart or purchase time per user and session."""
    return history.first_intent_per_session(labelling.intent_events(spark, data_dir))


FIRST_INTENT_PER_PRODUCT_SQL = f"SELECT * EXCLUDE (num_prev_product_views) FROM ({labelling.USER_PRODUCT_HISTORY_SQL})"


def first_intent_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest cart or purchase time per user, product and session."""
    return history.first_intent_per_product(labelling.intent_events(spark, data_dir))


ATTACH_SESSION_HISTORY_SQL = f"""
SELECT i.*, num_prev_sessions
FROM ({labelling.INTENT_EVENTS_SQL}) i LEFT JOIN ({labelling.USER_SESSION_HISTORY_SQL}) USING (user_id, user_session)"""


def attach_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each intent event with the user's count of prior sessions with a cart or purchase."""
    intents_df = labelling.intent_events(spark, data_dir)
    return history.attach_session_history(
        intents_df, history.user_session_history(intents_df)
    )


ATTACH_PRODUCT_HISTORY_SQL = f"""
SELECT i.*, num_prev_product_views
FROM ({labelling.INTENT_EVENTS_SQL}) i
LEFT JOIN ({labelling.USER_PRODUCT_HISTORY_SQL}) USING (user_id, user_session, product_id)"""


def attach_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each intent event with the user's count of prior sessions with a cart or purchase of that product."""
    intents_df = labelling.intent_events(spark, data_dir)
    return history.attach_product_history(
        intents_df, history.user_product_history(intents_df)
    )


DEDUP_SESSION_PRODUCT_SQL = f"""
SELECT *, (max((event_type = 'purchase')::BIGINT) OVER (PARTITION BY user_session, product_id)) AS purchased
FROM ({labelling.INTENT_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time, event_id) = 1"""


def dedup_session_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest intent event and the purchase label for each session-product pair."""
    events_df = _read_events(spark, data_dir)
    return dataset.dedup_session_product(dataset.get_first_intents(events_df)).select(
        *events_df.columns, LABEL
    )


LOAD_OR_BUILD_SQL = labelling.SESSION_PRODUCT_DATASET_SQL


def load_or_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dataset as Parquet so a later job can reuse it instead of reading the event log."""
    stage_path = new_scratch_path(spark, "dataset")
    return stages.load_or_build(
        spark,
        stage_path,
        DATASET,
        lambda: dataset.build_session_product_dataset(_read_events(spark, data_dir)),
    )


SELECT_FEATURES_SQL = f"SELECT {', '.join(FEATURES)}, purchased FROM cart_rows"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature and label columns, excluding user and session IDs."""
    dataset_df = _read_cart_rows(spark, data_dir)
    return dataset_df.select(*learners.select_features(dataset_df), LABEL)


LABEL_ENCODE_SQL = f"SELECT user_session, product_id, brand, category, sub_category FROM ({FEATURE_MATRIX_SQL})"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical features using an encoder fitted on the same dataset."""
    encoded_df = encoding.label_encode(
        _read_cart_rows(spark, data_dir), category_vocabulary(spark, data_dir)
    )
    return encoded_df.select(*PAIR_KEY, *CATEGORICAL)


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT user_session, product_id, split FROM ({FEATURE_MATRIX_SQL})"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dataset row to the training or test split."""
    return splitting.train_test_split(
        _read_cart_rows(spark, data_dir).select(*PAIR_KEY), PAIR_KEY
    )


READ_SPLITS_SQL = "SELECT * FROM feature_rows"


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature rows as separate training and test splits and read them back as one DataFrame."""
    splits_dir = new_scratch_path(spark, "sets")
    tables.write_splits(tables.read_table(spark, data_dir, "feature_rows"), splits_dir)
    return tables.read_splits(spark, splits_dir, schema=FEATURE_ROWS)
