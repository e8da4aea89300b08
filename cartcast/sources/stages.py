"""Stage outputs that a restarted job can safely reuse.

A stage is a folder of numbered attempts. An attempt is committed by its marker file, which is written
last. Interrupted attempts are left in place and ignored, so no job ever deletes or overwrites files.
"""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.sources.tables import read_parquet

FINISHED_MARKER = "_FINISHED"


def numbered_folder(parent: str, kind: str, number: int) -> str:
    return f"{parent}/{kind}-{number:06d}"


def list_folder_numbers(
    spark: SparkSession, parent: str, kind: str, separator: str = "-"
) -> list[int]:
    """Return the numbers of the ``<kind>-<number>`` folders in ``parent``, in descending order."""
    fs, path = resolve_hadoop_path(spark, parent)
    if not fs.exists(path):
        return []
    names = (
        entry.getPath().getName().rpartition(separator) for entry in fs.listStatus(path)
    )
    return sorted(
        (
            int(number)
            for prefix, _, number in names
            if prefix == kind and number.isdigit()
        ),
        reverse=True,
    )


def find_latest_finished_attempt(spark: SparkSession, stage: str) -> str | None:
    """Return the path of the stage's latest finished attempt, or None if there is none."""
    for number in list_folder_numbers(spark, stage, "attempt"):
        attempt_path = numbered_folder(stage, "attempt", number)
        if exists(spark, f"{attempt_path}/{FINISHED_MARKER}"):
            return attempt_path
    return None


def publish(spark: SparkSession, stage: str, write: Callable[[str], object]) -> str:
    """Call ``write`` with a new attempt path, mark the attempt as finished and return the path."""
    attempt_path = numbered_folder(
        stage,
        "attempt",
        max(list_folder_numbers(spark, stage, "attempt"), default=0) + 1,
    )
    write(attempt_path)
    fs, marker_path = resolve_hadoop_path(spark, f"{attempt_path}/{FINISHED_MARKER}")
    fs.create(marker_path, False).close()
    return attempt_path


def ensure_stage(
    spark: SparkSession, stage: str, write: Callable[[str], object]
) -> str:
    """Return the path of the latest finished attempt, calling ``write`` only if there is none yet."""
    return find_latest_finished_attempt(spark, stage) or publish(spark, stage, write)


def load_or_build(
    spark: SparkSession, stage: str, schema: StructType, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the stage's table, building and writing it first if it is missing or incomplete."""
    return read_parquet(
        spark,
        schema,
        ensure_stage(spark, stage, lambda path: build().write.parquet(path)),
    )


def ensure_folder(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file without running a Spark job."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
