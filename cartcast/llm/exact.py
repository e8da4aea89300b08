"""Exact deduplication using an extendible hash index (Fagin et al., 1979) stored in shared Parquet files.

The leading bits of a text's hash key select a directory slot, which points to a bucket covering a key range.
Overflowing buckets are split, and the directory doubles when such a bucket is already at the global depth. Each
bucket is processed by a single task, which compares texts with the same key byte for byte and chains those that
differ, so hash collisions never affect the result. Everything runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cartcast.llm.documents import (
    select_document_texts,
    deduplicate_by_doc_id,
    exclude_documents,
)
from cartcast.llm.words import WHITESPACE
from cartcast.operators.skew import lookup_join, salted_join
from cartcast.runtime import shuffle_partitions
from cartcast.sources.scratch import Scratch, stored, write_table

KEY_BITS = 62

_FEWEST_BUCKET_KEYS = 16
_MOST_BUCKET_KEYS = 65_536
_BUCKETS_PER_TASK = 4
_GROUP_STATS_COLUMNS = ("keep_id", "keep_chars", "group_size")


@dataclass(frozen=True)
class BucketDirectory:
    """Hash directory with ``2 ** global_depth`` rows of ``slot`` and ``depth``, the bucket's key prefix length."""

    slots: DataFrame
    global_depth: int
    key_bits: int

    def buckets(self) -> DataFrame:
        """Return the slots with a ``bucket`` column that identifies each bucket by its lowest key."""
        min_key = F.expr(
            f"shiftleft(shiftright(slot, {self.global_depth} - depth), {self.key_bits} - depth)"
        )
        return self.slots.withColumn("bucket", min_key)

    def route(self, df: DataFrame) -> DataFrame:
        """Look up each row's ``key`` in the directory and add its ``bucket`` and ``depth``."""
        with_slot = df.withColumn(
            "slot", shiftright("key", self.key_bits - self.global_depth)
        )
        return lookup_join(with_slot, self.buckets(), ["slot"], "inner").drop("slot")

    def doubled(self) -> Self:
        new_slot = explode(array(2 * col("slot"), 2 * col("slot") + 1))
        return BucketDirectory(
            self.slots.select(new_slot.alias("slot"), "depth"),
            self.global_depth + 1,
            self.key_bits,
        )

    def grown(self, keys: DataFrame, bucket_keys: int, scratch: Scratch) -> Self:
        """Return the directory with buckets split until each holds at most ``bucket_keys`` of the distinct ``keys``."""
        bucket_sizes = self.route(keys).groupBy("bucket", "depth").count()
        overflowing = scratch.store(bucket_sizes.where(col("count") > bucket_keys))
        max_depth = overflowing.agg(F.max("depth")).first()[0]
        if max_depth is None:
            return self
        resized = self.doubled() if max_depth == self.global_depth else self
        flagged = resized.buckets().join(overflowing, ["bucket", "depth"], "left")
        slots = flagged.select(
            "slot", (col("depth") + col("count").isNotNull().cast("int")).alias("depth")
        )
        return BucketDirectory(
            scratch.store(slots), resized.global_depth, self.key_bits
        ).grown(keys, bucket_keys, scratch)


@dataclass(frozen=True)
class HashIndex:
    """A bucket directory plus one entry per distinct text, sorted by ``bucket``, ``key`` and ``link``.

    Each entry holds the ``content``, its ``group_size``, the retained document's ``keep_id`` and ``keep_chars``,
    and the ``chain_length`` of its key's collision chain.
    """

    directory: BucketDirectory
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        slots = spark.read.parquet(f"{folder}/directory")
        global_depth, key_bits = slots.agg(F.max("depth"), F.max("key_bits")).first()
        directory = BucketDirectory(
            slots.select("slot", "depth"), global_depth, key_bits
        )
        return cls(directory, spark.read.parquet(f"{folder}/entries"))

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up ``keep_id`` and ``group_size`` by text for each row with a ``doc_id``; both are null if unmatched."""
        joined = salted_join(
            _with_hash_key(docs, self.directory.key_bits),
            self.entries,
            ["key", "content"],
        )
        return joined.select("doc_id", "keep_id", "group_size")

    def extended(
        self, docs: DataFrame, folder: str, bucket_keys: int | None = None
    ) -> Self:
        """Write a copy of this index with ``docs`` added to a new folder. Only buckets that overflow are split."""
        with Scratch(docs.sparkSession, "exact") as scratch:
            new_entries = _to_index_entries(
                scratch.store(_with_hash_key(docs, self.directory.key_bits))
            )
            entries = new_entries.unionByName(self.entries.select(*new_entries.columns))
            return _write_index(
                entries,
                folder,
                self.directory.key_bits,
                bucket_keys,
                scratch,
                self.directory,
            )


def exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    bucket_keys: int | None = None,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group documents whose texts are identical after removing whitespace. Null text is treated as empty.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalized text) per row.
    The document with the most characters is kept, with ties broken by smallest id. Rows with a null id are
    dropped. Every occurrence of a duplicate row is returned and counted.

    Pass a new ``index_folder`` to persist the index. ``bucket_keys`` (derived from the number of texts by
    default) and ``key_bits`` affect only the index layout.
    """
    with Scratch(docs.sparkSession, "exact") as scratch:
        hashed = scratch.store(
            _with_hash_key(docs, key_bits).withColumn(
                "text_sha256", sha2("content", 256)
            )
        )
        index = _write_index(
            _to_index_entries(hashed),
            index_folder or scratch.new_path(),
            key_bits,
            bucket_keys,
            scratch,
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        result = _join_group_stats(hashed, index.entries).select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )
        return stored(result, "exact-duplicates")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per :func:`exact_duplicates` group, even if the retained row occurs more than once."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), exact_duplicates(docs).where(~col("kept"))
    )


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char), lit("")), WHITESPACE, text)


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    content = remove_whitespace(col("text")).cast("binary")
    df = select_document_texts(docs).select(
        "doc_id", length("text").alias("n_chars"), content.alias("content")
    )
    return df.withColumn("key", shiftrightunsigned(xxhash64("content"), 64 - key_bits))


def _to_index_entries(df: DataFrame) -> DataFrame:
    return df.select("key", "content", "doc_id", "n_chars", lit(1).cast("long")).toDF(
        "key", "content", *_GROUP_STATS_COLUMNS
    )


def _write_index(
    entries: DataFrame,
    folder: str,
    key_bits: int,
    bucket_keys: int | None,
    scratch: Scratch,
    directory: BucketDirectory | None = None,
) -> HashIndex:
    spark = entries.sparkSession
    key_counts = scratch.store(entries.groupBy("key").agg(count("*").alias("copies")))
    num_keys = key_counts.count()
    if bucket_keys is None:
        keys_per_bucket = num_keys // (_BUCKETS_PER_TASK * shuffle_partitions(spark))
        bucket_keys = min(max(keys_per_bucket, _FEWEST_BUCKET_KEYS), _MOST_BUCKET_KEYS)
    if directory is None:
        # Pre-split to the depth implied by the total key count, without computing bucket sizes.
        depth = max((num_keys // bucket_keys).bit_length() - 1, 0)
        directory = BucketDirectory(
            spark.range(2**depth).toDF("slot").withColumn("depth", lit(depth)),
            depth,
            key_bits,
        )
    directory = directory.grown(key_counts.select("key"), bucket_keys, scratch)

    hot_keys = key_counts.where(col("copies") > bucket_keys).select("key")
    if not hot_keys.isEmpty():
        # Pre-aggregate hot keys map-side so that very common texts do not skew the repartition by bucket.
        cold_entries, hot_entries = (
            lookup_join(entries, hot_keys, ["key"], how)
            for how in ("left_anti", "left_semi")
        )
        entries = cold_entries.unionByName(_merge_duplicate_entries(hot_entries, "key"))

    merged = _merge_duplicate_entries(
        directory.route(entries).repartition("bucket"), "bucket", "key"
    )
    chained = merged.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY bucket, key ORDER BY content) - 1 AS link",
        "count(*) OVER (PARTITION BY bucket, key) AS chain_length",
    )
    write_table(chained, f"{folder}/entries")
    # Write the directory last so that its presence marks the index as complete.
    write_table(
        directory.slots.withColumn("key_bits", lit(key_bits)), f"{folder}/directory"
    )
    return HashIndex.open(spark, folder)


def _merge_duplicate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Merge entries with byte-identical content into a single entry."""
    best = F.min(struct((-col("keep_chars")).alias("shortness"), "keep_id"))
    aggs = [best["keep_id"], -best["shortness"], F.sum("group_size")]
    return entries.groupBy(*keys, "content").agg(
        *(expr.alias(name) for name, expr in zip(_GROUP_STATS_COLUMNS, aggs))
    )


def _join_group_stats(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each indexed row to the group statistics of its entry.

    A chain length of 1 means all texts with that key already compared equal, so they need not be shuffled again.
    """
    collision_free = entries.where(col("chain_length") == 1).select(
        "key", *_GROUP_STATS_COLUMNS
    )
    joined = salted_join(df.drop("content"), collision_free, ["key"], "inner")
    collisions = entries.where(col("chain_length") > 1).select(
        "key", "content", *_GROUP_STATS_COLUMNS
    )
    if collisions.isEmpty():
        return joined
    return joined.unionByName(
        lookup_join(df, collisions, ["key", "content"], "inner").drop("content")
    )
