"""Read and write Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartcast.schemas import FEATURE_MATRIX, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the given paths with columns in schema order. Return an empty DataFrame if no paths are given."""
    if not paths:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``TABLES``."""
    return read_parquet(spark, TABLES[name], table_path(data_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


def write_splits(df: DataFrame, path: str) -> None:
    """Write features and labels, partitioned by ``split``."""
    df.write.partitionBy("split").parquet(path)


def read_splits(
    spark: SparkSession,
    path: str,
    split: str | None = None,
    schema: StructType = FEATURE_MATRIX,
) -> DataFrame:
    """Read the ``train`` or ``test`` split, or both. Partition pruning skips the files of an unselected split."""
    df = read_parquet(spark, schema, path)
    return df if split is None else df.where(col("split") == split)
