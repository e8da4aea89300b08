"""Base classes and helpers for streaming jobs.

No job sets a watermark: events arrive days late and sessions never end, so any threshold would drop
rows. State is therefore unbounded, so use the RocksDB state store on a cluster.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartcast.runtime import materialize
from cartcast.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder.

    Restarting a job on the same folder resumes it without data loss or double counting.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class UpsertJob(StreamJob):
    """A streaming aggregation whose updated groups are upserted into a table after each micro-batch."""

    keys: ClassVar[Sequence[str]]
    columns: ClassVar[StructType]
    divided_by: ClassVar[Sequence[str]] = ()

    def __init__(self, folder: str):
        super().__init__(folder)
        self.table = KeyedTable(
            f"{folder}/table", self.keys, self.columns, self.divided_by
        )

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Define the aggregation that Spark maintains in its state store."""

    def apply(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch's updated groups. Implementations must be idempotent."""
        self.table.upsert(updates, batch_id)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        apply_batch = partial(self.apply, stream.sparkSession)
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(apply_batch)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def materialize_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Materialize a micro-batch and rebind it to the SparkSession that started the job.

    Joins on the batch need adaptive query execution, which is disabled in a stateful stream's own session.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    materialize(batch).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
