"""Exact nearest-neighbour search by cosine similarity using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cartcast.llm.ragged import counts_to_offsets, parent_indices, concat_ranges, runs

NO_NEIGHBOUR = -1

# Weights are quantised to this step so dot products are exact and no score can exceed its upper bound.
_RESOLUTION = 2.0**-25
_QUERY_BATCH_SIZE = 256
_MAX_BLOCKS_PER_BATCH = 32


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored contiguously. Vector ``i`` spans ``sizes[i]`` of the ``terms`` and positive ``weights``."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, row_indices: np.ndarray) -> Self:
        entry_indices = concat_ranges(
            counts_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseVectors(
            self.sizes[row_indices],
            self.terms[entry_indices],
            self.weights[entry_indices],
        )

    def normalised(self) -> Self:
        row_indices = parent_indices(self.sizes)
        unit_weights = (
            self.weights
            / np.sqrt(np.bincount(row_indices, self.weights**2))[row_indices]
        )
        return SparseVectors(
            self.sizes, self.terms, np.rint(unit_weights / _RESOLUTION) * _RESOLUTION
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index over blocks of vectors.

    Postings for term ``t`` in block ``b`` start at ``starts[t * num_blocks + b]``, and their maximum weight is
    ``maxima[t, b]``. Each posting holds a weight and the vector's offset within its block (``lanes``).
    """

    block_size: int
    maxima: np.ndarray
    starts: np.ndarray
    lanes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseVectors, num_terms: int, block_size: int = 128) -> Self:
        """Index normalised vectors. Searches prune more blocks when similar vectors are adjacent."""
        num_blocks = -(-len(vectors) // block_size)
        block_indices, offsets_in_block = np.divmod(
            parent_indices(vectors.sizes), block_size
        )
        cell_indices = vectors.terms.astype(np.int64) * num_blocks + block_indices
        maxima = np.zeros(num_terms * num_blocks)
        np.maximum.at(maxima, cell_indices, vectors.weights)
        order = np.argsort(cell_indices, kind="stable")
        starts = counts_to_offsets(np.bincount(cell_indices, minlength=len(maxima)))
        return cls(
            block_size,
            maxima.reshape(num_terms, num_blocks),
            starts,
            offsets_in_block[order],
            vectors.weights[order],
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and cosine similarities of each normalised query's top ``k`` neighbours, nearest first.

        Ties go to the lower position. Vectors that share no term with the query are excluded, and results with
        fewer than ``k`` neighbours are padded with ``NO_NEIGHBOUR`` and 0.
        """
        positions = np.full((len(queries), k), NO_NEIGHBOUR)
        similarities = np.zeros((len(queries), k))
        nonempty_indices = np.flatnonzero(queries.sizes)
        for start in range(0, len(nonempty_indices), _QUERY_BATCH_SIZE):
            batch_indices = nonempty_indices[start : start + _QUERY_BATCH_SIZE]
            positions[batch_indices], similarities[batch_indices] = self._search(
                queries.take(batch_indices), k
            )
        return positions, similarities

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's blocks by descending upper bound until no remaining block can improve its top ``k``."""
        positions = np.full((len(queries), k), NO_NEIGHBOUR)
        similarities = np.zeros((len(queries), k))
        offsets = counts_to_offsets(queries.sizes)
        query_slices = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
        upper_bounds = np.array(
            [
                queries.weights[query_slice] @ self.maxima[queries.terms[query_slice]]
                for query_slice in query_slices
            ]
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        num_scanned = 0

        def improves_top_k(
            query_indices: np.ndarray, similarity: np.ndarray, position: np.ndarray
        ) -> np.ndarray:
            kth_similarity = similarities[query_indices, -1:]
            return (similarity > kth_similarity) | (similarity == kth_similarity) & (
                position < positions[query_indices, -1:]
            )

        while True:
            block_batch = block_order[
                :,
                num_scanned : num_scanned + min(num_scanned + 1, _MAX_BLOCKS_PER_BATCH),
            ]
            is_candidate = improves_top_k(
                np.arange(len(queries)),
                np.take_along_axis(upper_bounds, block_batch, 1),
                block_batch * self.block_size,
            )
            query_indices, block_indices = (
                np.nonzero(is_candidate)[0],
                block_batch[is_candidate],
            )
            if not len(query_indices):
                return positions, similarities
            scores = self.block_scores(queries.take(query_indices), block_indices)
            candidate_positions = block_indices[:, None] * self.block_size + np.arange(
                self.block_size
            )
            hit_indices = np.nonzero(
                improves_top_k(query_indices, scores, candidate_positions)
            )
            _merge_top_k(
                positions,
                similarities,
                query_indices[hit_indices[0]],
                candidate_positions[hit_indices],
                scores[hit_indices],
            )
            num_scanned += block_batch.shape[1]

    def block_scores(
        self, queries: SparseVectors, block_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity between each query and every vector in its corresponding block."""
        query_indices = parent_indices(queries.sizes)
        cell_indices = (
            queries.terms.astype(np.int64) * self.maxima.shape[1]
            + block_indices[query_indices]
        )
        lengths = self.starts[cell_indices + 1] - self.starts[cell_indices]
        postings = concat_ranges(self.starts[cell_indices], lengths)
        score_indices = (
            np.repeat(query_indices * self.block_size, lengths) + self.lanes[postings]
        )
        products = np.repeat(queries.weights, lengths) * self.weights[postings]
        return np.bincount(
            score_indices, products, len(block_indices) * self.block_size
        ).reshape(len(block_indices), -1)


def _merge_top_k(
    positions: np.ndarray,
    similarities: np.ndarray,
    query_indices: np.ndarray,
    candidate_positions: np.ndarray,
    candidate_scores: np.ndarray,
) -> None:
    """Merge candidates into each query's top-k neighbours in place."""
    affected_queries = np.unique(query_indices)
    k = positions.shape[1]
    query_indices = np.concatenate([np.repeat(affected_queries, k), query_indices])
    candidate_positions = np.concatenate(
        [positions[affected_queries].ravel(), candidate_positions]
    )
    candidate_scores = np.concatenate(
        [similarities[affected_queries].ravel(), candidate_scores]
    )
    order = np.lexsort((candidate_positions, -candidate_scores, query_indices))
    top_k_indices = order[runs(query_indices[order])[0][:, None] + np.arange(k)]
    positions[affected_queries], similarities[affected_queries] = (
        candidate_positions[top_k_indices],
        candidate_scores[top_k_indices],
    )
