"""Streaming jobs for model scoring and monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, rint
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField

from cartcast.models.ensemble import TreeEnsemble
from cartcast.models.scoring import score_rows
from cartcast.operators.calibration import calibration_curve
from cartcast.operators.evaluation import filter_valid_scores
from cartcast.schemas import DOUBLE, FEATURE_ROWS, LONG, TEXT, schema
from cartcast.sources.tables import read_parquet
from cartcast.streaming.base import StreamJob, UpsertJob


class ScoreRows(StreamJob):
    """Scores feature rows as they arrive. The job is stateless; the file sink's log ensures exactly-once output."""

    def __init__(
        self,
        folder: str,
        model: TreeEnsemble,
        keys: Sequence[StructField] = (FEATURE_ROWS["row_id"],),
    ):
        super().__init__(folder)
        self.model, self.path = model, f"{folder}/scores"
        self.columns = schema(*keys, score=DOUBLE, predicted=LONG)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scores = score_rows(self.model, stream).select(*self.columns.names)
        return scores.writeStream.format("parquet").option("path", self.path)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.columns, self.path)


class Calibration(UpsertJob):
    """Maintains each model's calibration curve, ignoring redelivered scores."""

    keys = ("model_name", "bin")
    columns = schema(
        model_name=TEXT,
        bin=LONG,
        num_carts=LONG,
        mean_score=DOUBLE,
        positive_rate=DOUBLE,
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Deduplicate valid scores by cart and model, keeping the first to arrive."""
        return filter_valid_scores(stream).dropDuplicates(["cart_id", "model_name"])

    def apply(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> None:
        batch_curve = calibration_curve(updates, ["model_name"]).withColumnRenamed(
            "num_rows", "num_carts"
        )
        existing_curve = self.table.read(spark, before=batch_id)
        num_carts = col("num_carts")
        merged = (
            batch_curve.withColumn("is_changed", lit(True))
            .unionByName(existing_curve, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                F.sum(num_carts).alias("num_carts"),
                (F.sum(num_carts * col("mean_score")) / F.sum(num_carts)).alias(
                    "mean_score"
                ),
                (
                    F.sum(rint(num_carts * col("positive_rate"))) / F.sum(num_carts)
                ).alias("positive_rate"),
                bool_or("is_changed").alias("is_changed"),
            )
        )
        self.table.upsert(merged.where("is_changed"), batch_id)
