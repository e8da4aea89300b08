"""Streaming jobs that ingest raw events and count them by hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cartcast.operators.profiling import hourly_event_counts
from cartcast.operators.skew import semi_join, anti_join
from cartcast.schemas import EVENTS, LONG, TEXT, TIME, schema
from cartcast.sources.event_csv import (
    QUARANTINE,
    validate_files,
    invalid_lines,
    valid_events,
)
from cartcast.sources.stages import (
    ensure_folder,
    find_latest_finished_attempt,
    list_folder_numbers,
    numbered_folder,
    publish,
)
from cartcast.sources.tables import read_parquet
from cartcast.streaming.base import StreamJob, UpsertJob


class IngestEvents(StreamJob):
    """Ingests a stream of CSV lines (see ``read_lines``) into a deduplicated event table.

    Each micro-batch is deduplicated against the table itself, so there is no separate state and replays
    are idempotent. Only existing rows whose event ID appears in the batch are compared.
    Each file is parsed using its own header, but only the standard columns are kept.
    """

    def __init__(self, folder: str):
        super().__init__(folder)
        self.events_path = f"{folder}/events"
        self.quarantine_path = f"{folder}/quarantine"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ensure_folder(stream.sparkSession, self.events_path)
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        validated = validate_files(lines).persist()
        try:
            events = valid_events(validated).select(*EVENTS.names)
            min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
            in_range = self.result(spark).where(col("event_id").between(min_id, max_id))
            existing = semi_join(in_range, events, "event_id")
            anti_join(events.distinct(), existing, EVENTS.names).write.mode(
                "append"
            ).parquet(self.events_path)
            stage = numbered_folder(self.quarantine_path, "batch", batch_id)
            publish(spark, stage, invalid_lines(validated).write.parquet)
        finally:
            validated.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, EVENTS, self.events_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the quarantined lines from all batches."""
        batch_ids = list_folder_numbers(spark, self.quarantine_path, "batch")
        attempt_paths = (
            find_latest_finished_attempt(
                spark, numbered_folder(self.quarantine_path, "batch", n)
            )
            for n in batch_ids
        )
        return read_parquet(spark, QUARANTINE, *filter(None, attempt_paths))


class HourlyEventCounts(UpsertJob):
    """Counts events, views, carts and purchases per hour and product category."""

    keys = ("window_start", "category")
    columns = schema(
        window_start=TIME,
        category=TEXT,
        num_events=LONG,
        num_views=LONG,
        num_carts=LONG,
        num_purchases=LONG,
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return hourly_event_counts(stream)
