"""Queries that replay stored tables through the streaming jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries.evaluation import CALIBRATION_CURVE_SQL
from cartcast.queries.exploration import LONG_SESSION_EVENT_MIX_SQL, SESSION_TABLE_SQL
from cartcast.queries.ingest import INGEST_EVENT_CSV_SQL
from cartcast.queries.labelling import SESSION_PRODUCT_DATASET_SQL
from cartcast.queries.scoring import SCORED_ROWS_SQL
from cartcast.runtime import new_scratch_path
from cartcast.sources.saved_models import load_model
from cartcast.sources.tables import read_table
from cartcast.streaming.backfill import replay, replay_exports
from cartcast.streaming.carts import CartLabels, LiveDataset
from cartcast.streaming.events import HourlyEventCounts, IngestEvents
from cartcast.streaming.scores import Calibration, ScoreRows
from cartcast.streaming.sessions import LongSessionMix, SessionTable

STREAM_INGEST_EVENTS_SQL = f"SELECT DISTINCT * FROM ({INGEST_EVENT_CSV_SQL})"


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate valid events from the CSV exports as files arrive."""
    return replay_exports(
        IngestEvents(new_scratch_path(spark, "ingest")),
        read_table(spark, data_dir, "event_lines"),
    )


STREAM_SESSION_TABLE_SQL = f"SELECT * EXCLUDE (duration), span_seconds > 3600 AS is_long FROM ({SESSION_TABLE_SQL})"


def stream_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the session table as events arrive."""
    return replay(
        SessionTable(new_scratch_path(spark, "sessions")),
        read_table(spark, data_dir, "shop_events"),
    )


STREAM_CART_LABELS_SQL = """
SELECT user_session, product_id, user_id, price, event_time AS cart_time, purchase_time,
       (purchase_time IS NOT NULL)::BIGINT AS purchased
FROM shop_events LEFT JOIN (
    SELECT user_session, product_id, min(event_time) AS purchase_time
    FROM shop_events WHERE event_type = 'purchase' GROUP BY ALL
) USING (user_session, product_id)
WHERE event_type = 'cart' AND user_session IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time, event_id) = 1"""


def stream_cart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the purchase label of each carted product as events arrive."""
    return replay(
        CartLabels(new_scratch_path(spark, "carts")),
        read_table(spark, data_dir, "shop_events"),
    )


STREAM_DATASET_SQL = SESSION_PRODUCT_DATASET_SQL


def stream_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the labelled dataset, including user history features, as events arrive."""
    return replay(
        LiveDataset(new_scratch_path(spark, "dataset")),
        read_table(spark, data_dir, "shop_events"),
    )


STREAM_LONG_SESSION_MIX_SQL = LONG_SESSION_EVENT_MIX_SQL


def stream_long_session_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the event type distribution of sessions longer than an hour as events arrive."""
    return replay(
        LongSessionMix(new_scratch_path(spark, "mix")),
        read_table(spark, data_dir, "shop_events"),
    )


STREAM_HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, coalesce(split(category_code, '.')[1], 'unknown') AS category,
       count(*) AS num_events, count(*) FILTER (event_type = 'view') AS num_views,
       count(*) FILTER (event_type = 'cart') AS num_carts, count(*) FILTER (event_type = 'purchase') AS num_purchases
FROM shop_events GROUP BY ALL"""


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update view, cart and purchase counts per hour and category as events arrive."""
    return replay(
        HourlyEventCounts(new_scratch_path(spark, "hours")),
        read_table(spark, data_dir, "shop_events"),
    )


STREAM_SCORE_ROWS_SQL = f"SELECT row_id, score, predicted FROM ({SCORED_ROWS_SQL})"


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming feature rows with the saved model and append the results."""
    job = ScoreRows(new_scratch_path(spark, "scores"), load_model(spark, data_dir))
    return replay(job, read_table(spark, data_dir, "feature_rows"))


STREAM_CALIBRATION_SQL = f"""
WITH sent_once AS (SELECT DISTINCT * FROM score_log)
SELECT * RENAME (num_rows AS num_carts) FROM ({CALIBRATION_CURVE_SQL.replace("score_log", "sent_once")})"""


def stream_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's calibration curve as labelled scores arrive."""
    return replay(
        Calibration(new_scratch_path(spark, "calibration")),
        read_table(spark, data_dir, "score_log"),
    )
