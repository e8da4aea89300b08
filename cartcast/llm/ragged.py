"""Helpers for ragged arrays: variable-length sequences stored as one flat array plus offsets."""

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets, so that sequence ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
