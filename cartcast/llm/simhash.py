"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), compared 64 at a time using bit planes.

By the pigeonhole principle, fingerprints within Hamming distance ``radius`` match on at least one of any
``radius + 1`` disjoint bands of bits, so only fingerprints in the same bucket (band value) are compared.
Oversized buckets are split recursively on their remaining bits, which bounds bucket size without missing a match.
"""

import json
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartcast.llm.components import find_connected_components
from cartcast.llm.documents import (
    Columns,
    map_groups,
    select_document_texts,
    text_column,
    exclude_documents,
)
from cartcast.llm.ragged import parent_indices, concat_ranges, runs
from cartcast.llm.words import Words
from cartcast.operators.skew import fits_broadcast, lookup_join, salted_join
from cartcast.runtime import shuffle_partitions
from cartcast.schemas import LONG, schema
from cartcast.sources.scratch import Scratch, stored

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_SHARD_ROWS = 50_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = 2_048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Texts with no words, including nulls, get fingerprint 0 and are matched as usual. Rows with a null id are
    dropped and duplicate rows are preserved. ``bucket_rows`` only affects the execution plan.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        doc_fingerprints = scratch.store(
            fingerprints(select_document_texts(docs), shingle_words)
        )
        nodes = scratch.store(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = find_connected_components(
            _find_spanning_edges(nodes, radius, bucket_rows, scratch), scratch
        )
        component_id = coalesce("root", "node").alias("component_id")
        components = scratch.store(
            nodes.join(roots, "node", "left").select("fingerprint", component_id)
        )
        return stored(
            salted_join(doc_fingerprints, components, ["fingerprint"]),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each component of :func:`near_duplicates`."""
    components = near_duplicates(docs, shingle_words, radius)
    return exclude_documents(
        docs, components.where(col("doc_id") != col("component_id"))
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each row's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes, counting repeats.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    result = text_column(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        schema(fingerprint=LONG),
    )
    return docs.select("doc_id", result["fingerprint"].alias("fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.split(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.gram_counts(shingle_words), words.counts > 0)
    text_idx = parent_indices(shingle_counts)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.minimum(words.counts, shingle_words)[text_idx],
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return {
        "fingerprint": _pack_bits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None]
        ).view(np.int64)
    }


def _find_spanning_edges(
    nodes: DataFrame, radius: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within Hamming distance ``radius`` of each other."""
    members = _build_bounded_buckets(
        nodes, radius, max(bucket_rows, 2**radius), scratch
    )
    num_shards = max(
        math.ceil(members.count() / _SHARD_ROWS),
        4 * shuffle_partitions(nodes.sparkSession),
    )
    sharded = members.select(
        "node", "fingerprint", xxhash64("mask", "bits").alias("bucket")
    )
    sharded = sharded.withColumn("shard", pmod("bucket", lit(num_shards)))
    return map_groups(
        sharded,
        "shard",
        partial(_find_shard_edges, radius=radius),
        schema(node=LONG, neighbour=LONG),
    )


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_rows`` rows, keyed by ``mask`` and the masked ``bits``."""
    pending, masks, completed = nodes.withColumn("mask", lit(0).cast(LONG)), [0], []
    while masks:
        child_masks_json = json.dumps(
            {mask: _extend_mask(mask, radius + 1) for mask in masks}
        )
        child_masks = from_json(lit(child_masks_json), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        members = pending.withColumn("mask", explode(child_masks)).withColumn(
            "bits", expr("fingerprint & mask")
        )
        bucket_sizes = members.groupBy("mask", "bits").count()
        oversized = scratch.store(
            bucket_sizes.where(col("count") > bucket_rows).drop("count")
        )
        can_broadcast = fits_broadcast(oversized)
        completed.append(
            lookup_join(
                members, oversized, oversized.columns, "left_anti", can_broadcast
            )
        )
        # Safe to collect: the number of masks depends on the radius and split depth, not the row count.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = scratch.store(
                lookup_join(
                    members, oversized, oversized.columns, "left_semi", can_broadcast
                ).distinct()
            )
    return reduce(DataFrame.union, completed)


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unmasked bits into ``num_bands`` disjoint bands and return each ``mask | band`` as a signed integer."""
    bit_values = np.int64(1) << np.arange(_BITS)
    return sorted(
        {
            mask | int(band.sum())
            for band in np.array_split(bit_values[bit_values & mask == 0], num_bands)
        }
    )


def _find_shard_edges(members: pa.Table, radius: int) -> Columns:
    """Compare fingerprints pairwise within each bucket and return edges from nodes to their component's root."""
    members = members.sort_by("bucket")
    hashes = members["fingerprint"].to_numpy().view(np.uint64)
    nodes = members["node"].to_numpy()
    planes = to_bit_planes(hashes)
    bucket_starts, bucket_sizes = runs(members["bucket"].to_numpy())
    bucket_ends = np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
    roots = np.arange(len(hashes))
    row_idx = np.flatnonzero(roots + 1 < bucket_ends)
    blocks = (row_idx + 1) // _LANES
    while len(row_idx):
        block_starts = blocks * _LANES
        lanes = _low_lanes_mask(bucket_ends[row_idx] - block_starts) & ~_low_lanes_mask(
            row_idx + 1 - block_starts
        )
        matching_lanes = lanes_within_radius(
            planes, blocks, hashes[row_idx], lanes, radius
        )
        match_idx = np.flatnonzero(matching_lanes)
        pair_idx, lane_idx = np.nonzero(_unpack_bits(matching_lanes[match_idx]))
        _union_components(
            roots,
            row_idx[match_idx[pair_idx]],
            block_starts[match_idx[pair_idx]] + lane_idx,
        )
        has_next_block = block_starts + _LANES < bucket_ends[row_idx]
        row_idx = row_idx[has_next_block]
        blocks = blocks[has_next_block] + 1
    is_non_root = nodes != nodes[roots]
    return {"node": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}


def to_bit_planes(hashes: np.ndarray) -> np.ndarray:
    """Transpose fingerprints to bit planes: bit ``i`` of ``planes[p, b]`` is bit ``p`` of ``hashes[64 * b + i]``."""
    padded = np.concatenate([hashes, np.zeros(-len(hashes) % _LANES, np.uint64)])
    return _pack_bits(_unpack_bits(padded).T.reshape(-1, _LANES)).reshape(_BITS, -1)


def lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each query, return a bitmask of the given ``lanes`` in its block within Hamming distance ``radius``.

    All 64 distances in a block are computed in parallel with bit-sliced counters, one word per binary digit. A
    carry-save adder consumes two planes per step. The counters are biased to overflow as soon as the distance
    exceeds ``radius``, and a block is pruned once all of its lanes have overflowed.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES * (bias >> digit & 1))
        for digit in range(num_digits)
    ]
    result = np.zeros(len(blocks), np.uint64)
    active_idx = np.arange(len(blocks))
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep_idx = np.flatnonzero(lanes)
            active_idx, blocks, queries, lanes = (
                active_idx[keep_idx],
                blocks[keep_idx],
                queries[keep_idx],
                lanes[keep_idx],
            )
            counters = [counter[keep_idx] for counter in counters]
    result[active_idx] = lanes
    return result


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the edges in place, so that ``roots`` maps each index to the smallest in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count > 0, _ALL_LANES >> (_LANES - count.clip(1, _LANES)).astype(np.uint64), 0
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")
