"""Streaming jobs that maintain session aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from cartcast.functions.times import HOUR_SECONDS
from cartcast.operators.events import SESSION_KEY
from cartcast.operators.sessions import (
    filter_long_session_bounds,
    session_bounds,
    session_table,
    type_shares,
)
from cartcast.operators.skew import semi_join
from cartcast.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, schema
from cartcast.sources.keyed_table import KeyedTable
from cartcast.streaming.base import UpsertJob, materialize_batch

_BOUNDS_SCHEMA = schema(
    user_session=TEXT, start_time=TIME, end_time=TIME, num_events=LONG
)


class SessionTable(UpsertJob):
    """Maintains each session's start, end, event count and duration, and flags sessions longer than an hour."""

    keys = divided_by = SESSION_KEY
    columns = schema(*_BOUNDS_SCHEMA, span_seconds=DOUBLE, is_long=BOOLEAN)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return session_table(stream).withColumn(
            "is_long", col("span_seconds") > HOUR_SECONDS
        )


class LongSessionMix(UpsertJob):
    """Maintains the event type distribution of sessions longer than an hour.

    Each micro-batch adds its sessions' current contributions and retracts their previous ones. When a
    session crosses the threshold, all of its earlier events are therefore counted too.
    """

    keys = ("event_type",)
    columns = schema(event_type=TEXT, num_events=LONG, share=DOUBLE)

    def __init__(self, folder: str):
        super().__init__(folder)
        columns = schema(*_BOUNDS_SCHEMA, event_type=TEXT)
        self.bounds = KeyedTable(
            f"{folder}/bounds",
            (*SESSION_KEY, "event_type"),
            columns,
            divided_by=SESSION_KEY,
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return session_bounds(stream, ["event_type"])

    def apply(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> None:
        updates = materialize_batch(spark, updates)
        existing = semi_join(
            self.bounds.read(spark, before=batch_id, around=updates),
            updates,
            "user_session",
        )
        # Sign -1 marks a session's previous state and sign 1 its current state. Bounds only widen.
        signed_bounds = (
            existing.withColumn("sign", explode(lit([-1, 1])))
            .unionByName(updates.withColumn("sign", lit(1)))
            .repartition("user_session")
            .groupBy(*self.bounds.keys, "sign")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.max("num_events").alias("num_events"),
            )
        )
        deltas = filter_long_session_bounds(signed_bounds, by=["sign"]).select(
            "event_type", col("sign") * col("num_events")
        )
        totals = self.table.read(spark, before=batch_id).select(
            "event_type", "num_events"
        )
        self.bounds.upsert(updates, batch_id)
        self.table.upsert(type_shares(totals.union(deltas)), batch_id)
