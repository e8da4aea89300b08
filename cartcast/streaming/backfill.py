"""Backfill a streaming job by replaying historical data in chunks.

The job processes each chunk and stops, then resumes from its checkpoint for the next.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, width_bucket

from cartcast.sources.event_csv import read_lines, restore_csv_files
from cartcast.sources.stages import numbered_folder
from cartcast.streaming.base import StreamJob


def replay(job: StreamJob, df: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Replay all rows of ``df`` through the job, in no particular order, and return its result."""
    spark = df.sparkSession
    input_path = f"{job.folder}/inbox"
    for chunk in _split_by_hash(df, df.columns, num_chunks):
        chunk.write.mode("append").parquet(input_path)
        job.catch_up(spark.readStream.schema(df.schema).parquet(input_path))
    return job.result(spark)


def replay_exports(
    job: StreamJob, archive: DataFrame, num_chunks: int = 3
) -> DataFrame:
    """Replay all exports in a line-numbered archive as CSV files and return the job's result."""
    spark = archive.sparkSession
    input_path = f"{job.folder}/inbox"
    for index, chunk in enumerate(_split_by_hash(archive, ["file_name"], num_chunks)):
        restore_csv_files(chunk, numbered_folder(input_path, "delivery", index))
        job.catch_up(read_lines(spark.readStream, input_path))
    return job.result(spark)


def _split_by_hash(
    df: DataFrame, hash_cols: Sequence[str], num_chunks: int
) -> Iterator[DataFrame]:
    """Split ``df`` by equal-width ranges of a 32-bit hash, so that every row is in exactly one chunk."""
    bucket = width_bucket(F.hash(*hash_cols), lit(-(2.0**31)), lit(2.0**31), num_chunks)
    return (df.where(bucket == bucket_id) for bucket_id in range(1, num_chunks + 1))
