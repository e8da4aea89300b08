"""Benchmark contamination detection using size-partitioned MinHash (based on Zhu et al., 2016).

Containment is the fraction of an item's shingles that appear in a document. A short item and a long document
have low Jaccard similarity, so their MinHash values would rarely match. Items are therefore partitioned by
size, and each partition is matched against document windows of about that size. Each partition uses enough hash
functions to detect its smallest item with high probability. Every candidate is then verified against the full
document's shingles. Tokens are lowercase alphanumeric sequences, so matching ignores case and punctuation.

Many benchmarks repeat a template in every item, which would make all items candidates for any document containing
it. Template shingles are excluded from the signatures, and additional hash functions preserve recall.

The index is sent to the executors to avoid shuffling the documents. Large benchmarks are searched block by block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
)

from cartcast.functions.draws import DEFAULT_SEED
from cartcast.llm.documents import (
    Columns,
    map_texts,
    select_document_texts,
    sanitize_text,
    exclude_documents,
)
from cartcast.llm.ragged import counts_to_offsets, parent_indices, concat_ranges, runs
from cartcast.llm.words import Words
from cartcast.operators.ordering import with_running_totals
from cartcast.schemas import DOUBLE, LONG, schema
from cartcast.sources.scratch import Scratch, stored
from cartcast.sources.tables import read_parquet

_MATCHES_SCHEMA = schema(doc_id=LONG, item_id=LONG, containment=DOUBLE)
_MIN_WINDOW_SIZE = 8
# Shingles that appear in more than this many items are treated as template text.
_TEMPLATE_ITEM_THRESHOLD = 16


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles.

    The false negative probability per pair is at most ``miss_chance``, regardless of where the shingles occur.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def hash_functions(
        self, item_sizes: pd.Series, indexed_counts: pd.Series, window_sizes: pd.Series
    ) -> pd.Series:
        """Return the number of hash functions needed for items whose signatures cover ``indexed_counts`` shingles.

        A hash function detects an item if a shared shingle has the minimum hash in both the signature and the window.
        """
        collision_prob = (
            self.threshold * item_sizes - (item_sizes - indexed_counts)
        ) / (indexed_counts + window_sizes)
        return np.ceil(math.log(self.miss_chance) / np.log1p(-collision_prob)).astype(
            np.int64
        )


@dataclass(frozen=True)
class SizePartition:
    """An inverted MinHash index of items with at most ``window`` indexed shingles.

    ``items[bounds[i]:bounds[i + 1]]`` have MinHash ``minima[i]`` under one of the first ``functions`` hash functions.
    """

    window: int
    functions: int
    minima: pd.Index
    bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, window: int, multipliers: np.ndarray, shingles: pd.DataFrame) -> Self:
        """Build a partition from shingle ``hash`` values, which must be sorted by ``item``."""
        item_indices = shingles["item"].to_numpy(np.int32)
        hashes = shingles["hash"].to_numpy()
        item_starts, _ = runs(item_indices)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, item_starts)
                for multiplier in multipliers
            ]
        )
        unique_minhashes, counts = np.unique(minhashes, return_counts=True)
        postings = np.tile(item_indices[item_starts], len(multipliers))[
            np.argsort(minhashes)
        ]
        return cls(
            window,
            len(multipliers),
            pd.Index(unique_minhashes),
            counts_to_offsets(counts),
            postings,
        )


@dataclass(frozen=True)
class ItemIndex:
    """A MinHash index over one block of benchmark items.

    Hash function ``j`` multiplies a shingle's hash by the odd integer ``multipliers[j]``.
    """

    items: pa.Table
    rule: ContainmentRule
    multipliers: np.ndarray
    partitions: list[SizePartition]

    @classmethod
    def of(cls, items: pa.Table, rule: ContainmentRule) -> Self:
        words = Words.folded(items["text"])
        shingle_starts, item_indices = words.grams(rule.shingle_words)
        shingles = pd.DataFrame(
            {
                "item": item_indices,
                "hash": words.hashes(rule.shingle_words)[shingle_starts],
            }
        ).drop_duplicates()
        shingles = _drop_template_shingles(
            shingles.assign(size=_count_occurrences(shingles["item"])), rule.threshold
        )
        indexed_counts = _count_occurrences(shingles["item"])
        window_sizes = np.maximum(
            2 ** np.ceil(np.log2(indexed_counts)).astype(np.int64), _MIN_WINDOW_SIZE
        )
        num_hashes_by_window = (
            rule.hash_functions(shingles["size"], indexed_counts, window_sizes)
            .groupby(window_sizes)
            .max()
            .to_dict()
        )
        rng = np.random.default_rng(DEFAULT_SEED)
        multipliers = (
            rng.integers(
                2**64,
                size=max(num_hashes_by_window.values(), default=0),
                dtype=np.uint64,
            )
            | 1
        )
        partitions = [
            SizePartition.of(
                size,
                multipliers[: num_hashes_by_window[size]],
                shingles[window_sizes == size],
            )
            for size in num_hashes_by_window
        ]
        return cls(items, rule, multipliers, partitions)

    def search(self, docs: pa.RecordBatch) -> Columns:
        """Return the verified matches for a batch of documents."""
        words = Words.folded(docs["text"])
        doc_indices, item_indices = np.divmod(
            self.candidates(words), max(len(self.items), 1)
        )
        candidate_items, inverse_indices = np.unique(item_indices, return_inverse=True)
        item_shingle_sets = list(
            self._shingle_sets(self.items["text"].take(candidate_items))
        )
        starts, counts = runs(doc_indices)
        containment = np.empty(len(doc_indices))
        for doc_shingles, start, count in zip(
            self._shingle_sets(docs["text"].take(doc_indices[starts])), starts, counts
        ):
            candidate_sets = (
                item_shingle_sets[index]
                for index in inverse_indices[start : start + count]
            )
            containment[start : start + count] = [
                len(item_shingles & doc_shingles) / len(item_shingles)
                for item_shingles in candidate_sets
            ]
        is_match = containment >= self.rule.threshold
        item_ids = self.items["item_id"].combine_chunks().take(item_indices[is_match])
        return {
            "doc_id": docs["doc_id"].take(doc_indices[is_match]),
            "item_id": item_ids,
            "containment": containment[is_match],
        }

    def candidates(self, words: Words) -> np.ndarray:
        """Return candidate pairs where a document window shares a MinHash value with an item.

        Pairs are encoded as ``doc_index * len(items) + item_index`` and sorted in ascending order.
        """
        shingle_starts, _ = words.grams(self.rule.shingle_words)
        hashes = words.hashes(self.rule.shingle_words)[shingle_starts]
        prev_window_counts = words.gram_counts(self.rule.shingle_words)
        minhashes, prev_window_size, candidate_pairs = (
            (hashes * multiplier for multiplier in self.multipliers),
            1,
            [np.empty(0, np.int64)],
        )
        for partition in self.partitions:
            # Each window merges whole windows from the previous partition, so their MinHash values can be reused.
            stride = partition.window // prev_window_size
            window_counts = -(-prev_window_counts // stride)
            doc_indices = parent_indices(window_counts)
            window_starts = counts_to_offsets(prev_window_counts)[
                doc_indices
            ] + stride * concat_ranges(0, window_counts)
            minhashes = np.array(
                [np.minimum.reduceat(values, window_starts) for values in minhashes]
            )
            bucket_indices = partition.minima.get_indexer(
                minhashes[: partition.functions].ravel()
            )
            hit_indices = np.flatnonzero(bucket_indices >= 0)
            bucket_starts = partition.bounds[bucket_indices[hit_indices]]
            bucket_sizes = (
                partition.bounds[bucket_indices[hit_indices] + 1] - bucket_starts
            )
            candidate_docs = np.repeat(
                doc_indices[hit_indices % max(len(doc_indices), 1)], bucket_sizes
            )
            candidate_pairs.append(
                np.unique(
                    candidate_docs * len(self.items)
                    + partition.items[concat_ranges(bucket_starts, bucket_sizes)]
                )
            )
            prev_window_counts = window_counts
            prev_window_size = partition.window
        return np.unique(np.concatenate(candidate_pairs))

    def _shingle_sets(self, texts: pa.Array) -> Iterator[set[bytes]]:
        words = Words.folded(texts)
        shingle_size = self.rule.shingle_words
        shingles = words.phrases(words.grams(shingle_size)[0], shingle_size)
        offsets = counts_to_offsets(words.gram_counts(shingle_size))
        return (set(shingles[start:stop]) for start, stop in zip(offsets, offsets[1:]))


def contained_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the exact ``containment`` for every document that contains an item.

    ``items_df`` has ``item_id`` and ``text`` columns. Null texts and texts shorter than one shingle never match.
    Documents with a null ID are dropped; items with a null ID are reported with a null ``item_id``. Matches are
    deduplicated. Each pass over the documents processes ``block_bytes`` of items, plus at most one extra item.
    """
    spark = docs_df.sparkSession
    item_texts_df = items_df.select(
        col("item_id").cast(LONG), sanitize_text()
    ).distinct()
    with Scratch(spark, "benchmark") as scratch:
        sized_items_df = scratch.store(
            item_texts_df.where(col("text") != "").withColumn(
                "bytes", octet_length("text")
            )
        )
        block_col = floor((col("bytes_running") - col("bytes")) / block_bytes).alias(
            "block"
        )
        blocks_df = scratch.store(
            with_running_totals(
                sized_items_df, [], item_texts_df.columns, ["bytes"]
            ).select(*item_texts_df.columns, block_col)
        )
        match_dfs = [read_parquet(spark, _MATCHES_SCHEMA)]
        for block_idx in range(
            blocks_df.agg(coalesce(F.max("block") + 1, lit(0))).first()[0]
        ):
            index = ItemIndex.of(
                blocks_df.where(col("block") == block_idx).toArrow(), rule
            )
            if index.partitions:
                match_dfs.append(
                    scratch.store(
                        map_texts(
                            select_document_texts(docs_df),
                            index.search,
                            _MATCHES_SCHEMA,
                        )
                    )
                )
        max_containment_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc_id", "item_id")
            .agg(F.max("containment"))
        )
        return stored(
            max_containment_df.toDF(*_MATCHES_SCHEMA.names), "contained-items"
        )


def contamination_report(
    docs_df: DataFrame, items_df: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """For each row with a non-null ``doc_id``, return a ``contaminated`` flag, the matching ``item_ids`` and
    their maximum ``containment``, which is 0 for a clean document."""
    matches_by_doc = contained_items(docs_df, items_df, rule).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        sort_array(collect_list("item_id")).alias("ids"),
        F.max("containment").alias("highest"),
    )
    return (
        select_document_texts(docs_df)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("highest").isNotNull().alias("contaminated"),
            coalesce("ids", array()).alias("item_ids"),
            coalesce("highest", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows with a non-null ``doc_id`` that contain no benchmark items."""
    return exclude_documents(
        docs_df, contained_items(docs_df, items_df, rule).select("doc_id").distinct()
    )


def _drop_template_shingles(shingles: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Drop each item's template shingles, most frequent first, up to half the overlap required for a match."""
    shingle_frequencies = _count_occurrences(shingles["hash"])
    is_droppable = (
        shingle_frequencies.groupby(shingles["item"]).rank("first", ascending=False)
        <= threshold * shingles["size"] / 2
    )
    return shingles[~(is_droppable & (shingle_frequencies > _TEMPLATE_ITEM_THRESHOLD))]


def _count_occurrences(values: pd.Series) -> pd.Series:
    return values.groupby(values).transform("size").astype(np.int64)
