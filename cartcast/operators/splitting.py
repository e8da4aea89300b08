"""Exact-size holdouts, folds and samples, without sorting or shuffling the rows.

Each row gets a seeded hash of its key (``ticket``). The first ``k`` rows in hash order are those whose
hash is below some boundary, so once that boundary is found, assigning a row takes one comparison. The
result is independent of input order and partitioning. Sizes are exact if the keys are unique.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    posexplode,
    posexplode_outer,
    substring,
    when,
)

from cartcast.functions.draws import DEFAULT_SEED, HASH_HEX_DIGITS, ticket

TRAIN, TEST = "train", "test"

_DIGITS_PER_PASS = 3
_ABOVE_EVERY_DIGIT = "g"


def train_test_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_size: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for a ``test_size`` fraction of the rows, rounded up, and ``train`` for the rest."""
    row_hash = ticket(keys, seed, "split")
    [[boundary]] = _find_split_boundaries(
        rows, [row_hash], lambda total: [math.ceil(total * test_size)]
    )
    return rows.withColumn("split", when(row_hash < boundary, TEST).otherwise(TRAIN))


def with_folds(
    rows: DataFrame,
    keys: Sequence[str],
    folds: int = 4,
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``folds``, an array of the row's fold index per repeat. The first ``n % folds`` folds are one row larger."""
    if folds < 2 or repeats < 1:
        raise ValueError("Cross-validation needs at least two folds and one repeat.")

    def get_fold_offsets(total: int) -> list[int]:
        return [
            fold * (total // folds) + min(fold, total % folds)
            for fold in range(1, folds)
        ]

    hashes = [ticket(keys, seed, f"fold {repeat}") for repeat in range(repeats)]
    boundaries = _find_split_boundaries(rows, hashes, get_fold_offsets)
    fold_ids = [
        sum((row_hash >= b).cast("long") for b in bounds)
        for row_hash, bounds in zip(hashes, boundaries)
    ]
    return rows.withColumn("folds", array(*fold_ids))


def repeated_kfold(
    rows: DataFrame,
    keys: Sequence[str],
    folds: int = 4,
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the fold assignments as a table of key columns, ``repeat_no`` and ``fold``."""
    assignments = with_folds(rows, keys, folds, repeats, seed).select(
        *keys, posexplode_outer("folds")
    )
    return assignments.select(
        *keys, col("pos").cast("long").alias("repeat_no"), col("col").alias("fold")
    )


def sample_rows(
    rows: DataFrame,
    keys: Sequence[str],
    fraction: float,
    at_least: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample uniformly without replacement: ``fraction`` of the rows, rounded up, or ``at_least`` rows if larger."""
    row_hash = ticket(keys, seed, "sample")
    [[boundary]] = _find_split_boundaries(
        rows,
        [row_hash],
        lambda total: [max(math.ceil(round(total * fraction, 6)), at_least)],
    )
    return rows.where(row_hash < boundary)


@dataclass
class _SplitBoundary:
    """Search state for a boundary starting with ``prefix``: ``near`` hashes share it, ``below`` of them rank lower."""

    draw: int
    below: int
    prefix: str = ""
    near: int = 0

    def is_open(self) -> bool:
        return self.below > 0 and len(self.prefix) < HASH_HEX_DIGITS

    def narrow(self, counts: Sequence[tuple[str, int]]) -> None:
        for prefix, count in counts:
            if prefix.startswith(self.prefix):
                if self.below < count:
                    self.prefix, self.near = prefix, count
                    return
                self.below -= count
        self.prefix, self.below = self.prefix + _ABOVE_EVERY_DIGIT, 0


def _find_split_boundaries(
    rows: DataFrame, hashes: Sequence[Column], get_sizes: Callable[[int], Sequence[int]]
) -> list[list[str]]:
    """For each hash column, find the boundary strings with exactly ``get_sizes(row count)`` hashes below them.

    Each pass counts hashes by their next three hex digits, only for unresolved boundaries, or by the full hash once
    few remain. A pass collects at most 4,096 counts per boundary. Ten million rows take two passes, a trillion four.
    """
    hashes_df = rows.select(posexplode(array(*hashes)).alias("draw", "ticket"))
    digits = _DIGITS_PER_PASS
    counts = _count_prefixes(hashes_df, digits)
    total = sum(count for _, count in counts[0])
    boundaries = [
        _SplitBoundary(hash_index, size)
        for hash_index in range(len(hashes))
        for size in get_sizes(total)
    ]
    unresolved = boundaries
    while True:
        for boundary in unresolved:
            boundary.narrow(counts[boundary.draw])
        unresolved = [b for b in unresolved if b.is_open()]
        if not unresolved:
            return [
                [b.prefix for b in boundaries if b.draw == hash_index]
                for hash_index in range(len(hashes))
            ]
        prefix_key = concat_ws(":", "draw", substring("ticket", 1, digits))
        candidates = hashes_df.where(
            prefix_key.isin([f"{b.draw}:{b.prefix}" for b in unresolved])
        )
        use_full_hash = all(b.near <= 16**_DIGITS_PER_PASS for b in unresolved)
        digits = HASH_HEX_DIGITS if use_full_hash else digits + _DIGITS_PER_PASS
        counts = _count_prefixes(candidates, digits)


def _count_prefixes(
    tickets: DataFrame, digits: int
) -> dict[int, list[tuple[str, int]]]:
    counts = defaultdict(list)
    for hash_index, prefix, count in sorted(
        tickets.groupBy("draw", substring("ticket", 1, digits)).count().collect()
    ):
        counts[hash_index].append((prefix, count))
    return counts
