"""Upserts on plain Parquet."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from cartcast.operators.skew import hash_bucket, anti_join
from cartcast.runtime import shuffle_partitions
from cartcast.schemas import LONG, schema
from cartcast.sources.stages import (
    find_latest_finished_attempt,
    list_folder_numbers,
    numbered_folder,
    publish,
    read_text_file,
    write_text_file,
)
from cartcast.sources.tables import read_parquet

# The layer folders of one part (hash bucket), oldest first and relative to the table path.
LayerPaths = list[str]

# With only one shuffle partition per part, hash collisions leave up to half of the tasks idle.
_PARTITIONS_PER_PART = 16


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer, merge-on-read table with one row per key.

    Rows are hashed on the key columns ``divided_by`` into buckets (parts), one per shuffle partition at the first
    write. Each version adds a layer of changed rows to the parts it touches, and reads return the latest row per
    key. A part with more than ``most_layers`` layers is compacted independently, without rewriting the others.
    Rewriting a version supersedes it, so replaying a streaming batch is idempotent. Folders not referenced by the
    ``_parts.json`` manifests of the last two versions can be expired.
    """

    path: str
    keys: Sequence[str]
    columns: StructType
    divided_by: Sequence[str] = ()
    most_layers: int = 16

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``.

        If ``around`` is given, prune the scan to the parts containing its ``divided_by`` values.
        """
        return self._rows(spark, self._parts_around(spark, before, around)).drop(
            "_version"
        )

    def read_versions(
        self, spark: SparkSession, before: int | None, around: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return every stored ``_version`` without a shuffle. The highest per key is current."""
        layers = [
            self.path + layer
            for layers in self._parts_around(spark, before, around)
            for layer in layers
        ]
        return read_parquet(spark, schema(*self.columns, _version=LONG), *layers)

    def upsert(
        self, changes: DataFrame, version: int | None = None, slotted: bool = False
    ) -> list[str]:
        """Upsert rows as ``version`` (default: the next) and return the folders containing only those rows.

        Set ``slotted`` to skip the shuffle when the rows are already co-located by their ``divided_by`` bucket.
        """
        spark = changes.sparkSession
        if version is None:
            version = self.next_version(spark)
        parts = self._parts(spark, version)
        written_paths = []

        def add_layers(rows: DataFrame, folder: str, shuffle: bool = True) -> list[str]:
            metadata_cols = {
                "_version": lit(version).cast(LONG),
                "part": self._part(len(parts)),
            }
            bucketed = rows.select(*self.columns.names).withColumns(metadata_cols)
            if shuffle:
                bucketed = _gathered(bucketed, "part", len(parts))
            bucketed.write.partitionBy("part").parquet(folder, compression="zstd")
            layers = {
                part_id: f"{folder}/part={part_id}"
                for part_id in list_folder_numbers(spark, folder, "part", "=")
            }
            for part_id, layer in layers.items():
                parts[part_id].append(layer.removeprefix(self.path))
            return list(layers.values())

        def write_version(attempt_path: str) -> None:
            written_paths.extend(add_layers(changes, attempt_path, shuffle=not slotted))
            if parts_to_compact := [
                layers for layers in parts if len(layers) > self.most_layers
            ]:
                compacted = self._merged(spark, parts_to_compact)
                for layers in parts_to_compact:
                    layers.clear()
                add_layers(compacted, f"{attempt_path}/merged")
            write_text_file(spark, f"{attempt_path}/_parts.json", json.dumps(parts))

        publish(spark, self._stage(version), write_version)
        return written_paths

    def next_version(self, spark: SparkSession) -> int:
        """Return the latest finished version plus one, or 0 if the table does not exist yet."""
        versions = list_folder_numbers(spark, self.path, "version")
        return next(
            (
                version + 1
                for version in versions
                if find_latest_finished_attempt(spark, self._stage(version))
            ),
            0,
        )

    def _stage(self, version: int) -> str:
        return numbered_folder(self.path, "version", version)

    def _part(self, count: int) -> Column:
        return hash_bucket(self.divided_by, count)

    def _parts(self, spark: SparkSession, before: int | None) -> list[LayerPaths]:
        for version in list_folder_numbers(spark, self.path, "version"):
            if (before is None or version < before) and (
                attempt_path := find_latest_finished_attempt(
                    spark, self._stage(version)
                )
            ):
                return json.loads(read_text_file(spark, f"{attempt_path}/_parts.json"))
        return [[] for _ in range(shuffle_partitions(spark) if self.divided_by else 1)]

    def _parts_around(
        self, spark: SparkSession, before: int | None, around: DataFrame | None
    ) -> list[LayerPaths]:
        parts = self._parts(spark, before)
        if around is None or not any(parts):
            return parts
        return [
            parts[part_id]
            for (part_id,) in around.select(self._part(len(parts))).distinct().collect()
        ]

    def _rows(self, spark: SparkSession, parts: Sequence[LayerPaths]) -> DataFrame:
        versioned_schema = schema(*self.columns, _version=LONG)
        base_rows = read_parquet(
            spark,
            versioned_schema,
            *(self.path + layers[0] for layers in parts if layers),
        )
        if not (
            delta_paths := [
                self.path + layer for layers in parts for layer in layers[1:]
            ]
        ):
            return base_rows
        changes = read_parquet(spark, versioned_schema, *delta_paths)
        # Keys are unique within a layer, so a sort-based partial aggregation before the shuffle would gain nothing.
        by_key = changes.repartition(*self.keys).groupBy(*self.keys)
        latest_changes = by_key.agg(
            max_by(struct(*versioned_schema.names), "_version").alias("_row")
        )
        return anti_join(base_rows, changes, self.keys).union(
            latest_changes.select("_row.*")
        )

    def _merged(self, spark: SparkSession, parts: Sequence[LayerPaths]) -> DataFrame:
        return self._rows(spark, parts)


@dataclass(frozen=True)
class SubtotalTable(KeyedTable):
    """A table in which each version appends partial aggregates for a key instead of replacing its earlier rows.

    Reads return all subtotals without a shuffle. ``total`` aggregates them when a part is compacted.
    """

    total: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def _rows(self, spark: SparkSession, parts: Sequence[LayerPaths]) -> DataFrame:
        return read_parquet(
            spark,
            self.columns,
            *(self.path + layer for layers in parts for layer in layers),
        )

    def _merged(self, spark: SparkSession, parts: Sequence[LayerPaths]) -> DataFrame:
        return self.total(self._rows(spark, parts))


def _gathered(rows: DataFrame, column: str, values: int) -> DataFrame:
    """Repartition by ``column``. Adaptive query execution, unavailable in streams, also splits skewed partitions."""
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        rows.hint("rebalance", values * _PARTITIONS_PER_PART, column)
        if aqe_enabled
        else rows.repartition(column)
    )
