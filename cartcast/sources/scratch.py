"""Intermediate Parquet tables on shared storage, where they survive executor loss.

Unlike checkpoints, these tables are compressed, give Spark size statistics and support column pruning.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartcast.runtime import new_scratch_path
from cartcast.sources.stages import resolve_hadoop_path
from cartcast.sources.tables import read_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a temporary table that is deleted when the application exits."""
    folder = new_scratch_path(rows.sparkSession, purpose)
    table = write_table(rows, folder)
    fs, path = resolve_hadoop_path(rows.sparkSession, folder)
    fs.deleteOnExit(path)
    return table


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table, clean up the shuffle files used to compute it and read it back."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return read_parquet(rows.sparkSession, rows.schema, path)


class Scratch:
    """Context manager for a temporary folder of intermediate tables, which is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/table-{next(self._numbers)}"

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows``, then delete ``replacing`` if it was stored by this instance."""
        path = self.new_path()
        table = write_table(rows, path)
        self._paths[table] = path
        if replacing in self._paths:
            self._remove(self._paths.pop(replacing))
        return table

    def _remove(self, folder: str) -> None:
        fs, path = resolve_hadoop_path(self._spark, folder)
        fs.delete(path, True)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup unless explicitly configured. By default, Spark waits for a GC."""
    with _SETTING_LOCK:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)
