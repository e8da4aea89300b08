"""Streaming jobs that label carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from cartcast.functions.metrics import flag
from cartcast.operators.events import (
    CART,
    PURCHASE,
    SESSION_KEY,
    drop_null_sessions,
    filter_intent_events,
    is_event_type,
    event_time_if_type,
)
from cartcast.plans.updates import add_facts, apply_facts, fact_table, intent_table
from cartcast.schemas import DATASET, DOUBLE, LONG, PAIR_KEY, TEXT, TIME, schema
from cartcast.streaming.base import UpsertJob


class CartLabels(UpsertJob):
    """Tracks each carted product and labels it purchased, whether the purchase comes before or after the cart event."""

    keys = divided_by = PAIR_KEY
    columns = schema(
        user_session=TEXT,
        product_id=LONG,
        user_id=LONG,
        price=DOUBLE,
        cart_time=TIME,
        purchase_time=TIME,
        purchased=LONG,
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        cart = struct(
            col("event_time").alias("cart_time"), "event_id", "user_id", "price"
        )
        return (
            filter_intent_events(stream)
            .where(isnotnull("product_id"))
            .groupBy(*PAIR_KEY)
            .agg(
                F.min(when(is_event_type(CART), cart)).alias("cart"),
                F.min(event_time_if_type(PURCHASE)).alias("purchase_time"),
            )
            .where(isnotnull("cart"))
            .select(
                *PAIR_KEY,
                "cart.*",
                "purchase_time",
                flag(isnotnull("purchase_time")).alias("purchased"),
            )
        )


class LiveDataset(UpsertJob):
    """Incrementally maintains the labelled dataset to match a full recompute over all events read so far.

    Each micro-batch is aggregated into facts at three grains: session, session-product pair, and user within a pair,
    so view events are never reread. Facts are nearly as numerous as events and never expire, so they are stored as
    Parquet rather than in Spark's state store. Each batch recomputes only the rows of the sessions it touched and
    of the users whose history it may have changed, reading only the buckets that contain them.
    """

    keys = PAIR_KEY
    columns = DATASET
    divided_by = SESSION_KEY

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return drop_null_sessions(stream).drop("category_id")

    def apply(self, spark: SparkSession, events: DataFrame, batch_id: int) -> None:
        facts = fact_table(spark, self.folder, batch_id)
        intents = intent_table(f"{self.folder}/intents")
        apply_facts(
            add_facts(spark, events, facts, batch_id), self.table, intents, batch_id
        )
