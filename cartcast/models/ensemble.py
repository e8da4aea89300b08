"""Gradient-boosted tree ensemble with vectorized scoring and SHAP computation for batches of rows.

Batches are arrays of shape (n_features, n_rows), with nulls represented as NaN.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT, NO_CHILD = 0, -1


class Split(NamedTuple):
    """A row goes left if its feature is at most the threshold, or is null and ``null_left`` is set."""

    feature: int
    threshold: float
    null_left: bool


class Node(NamedTuple):
    split: Split | None
    left: int
    right: int
    value: float
    cover: int


Tree = dict[int, Node]
SplitEvaluator = Callable[[Split], np.ndarray]


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees keyed by ID in ascending order. A row's margin (log-odds) is the sum of its leaf values."""

    features: tuple[str, ...]
    trees: dict[int, Tree]

    @classmethod
    def from_rows(cls, nodes: Iterable[Row], features: Sequence[str]) -> "TreeEnsemble":
        trees = defaultdict(dict)
        for (
            tree_id,
            node_id,
            feature,
            threshold,
            null_left,
            left,
            right,
            value,
            cover,
        ) in sorted(nodes):
            if left != NO_CHILD and feature not in features:
                raise ValueError(
                    f"Tree {tree_id} splits on {feature!r}, which is not one of the features."
                )
            split = (
                None
                if left == NO_CHILD
                else Split(features.index(feature), threshold, null_left)
            )
            trees[tree_id][node_id] = Node(split, left, right, value, cover)
        return cls(tuple(features), dict(trees))

    def to_rows(self, features: Sequence[str]) -> Iterator[tuple]:
        """Yield one tuple per node in the format expected by :meth:`from_rows`."""
        for tree_id, tree in self.trees.items():
            for node_id, (split, *rest) in tree.items():
                split_fields = (
                    (features[split.feature], split.threshold, split.null_left)
                    if split
                    else ("", 0.0, False)
                )
                yield tree_id, node_id, *split_fields, *rest

    def num_leaves(self) -> int:
        return sum(len(get_leaves(tree)) for tree in self.trees.values())

    def base_value(self) -> float:
        """Return the SHAP base value: the mean margin over the rows the model was trained on."""
        return float(
            sum(
                sum(tree[leaf].value * tree[leaf].cover for leaf in get_leaves(tree))
                / tree[ROOT].cover
                for tree in self.trees.values()
            )
        )

    def subset(self, tree_ids: Iterable[int]) -> "TreeEnsemble":
        return TreeEnsemble(
            self.features, {tree_id: self.trees[tree_id] for tree_id in tree_ids}
        )

    def reached(self, batch: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in :func:`get_leaves` order, with shape (n_trees, n_rows)."""
        return np.array(list(self._places(batch)), np.int32).reshape(
            len(self.trees), batch.shape[1]
        )

    def margins(self, batch: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(self._leaf_values(batch), np.zeros(batch.shape[1]))

    def staged_margins(self, batch: np.ndarray) -> np.ndarray:
        """Return each row's cumulative margin after 0, 1, 2, ... trees."""
        return np.cumsum([np.zeros(batch.shape[1]), *self._leaf_values(batch)], axis=0)

    def _places(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        eval_split = _make_split_evaluator(batch)
        for tree in self.trees.values():
            index_type = np.min_scalar_type(-len(tree)).type
            leaf_indices = _traverse_tree(
                tree,
                ROOT,
                eval_split,
                {leaf: index_type(i) for i, leaf in enumerate(get_leaves(tree))},
            )
            yield np.broadcast_to(leaf_indices, batch.shape[1])

    def _leaf_values(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        for tree, leaf_indices in zip(self.trees.values(), self._places(batch)):
            yield np.take([tree[leaf].value for leaf in get_leaves(tree)], leaf_indices)

    def contributions(self, batch: np.ndarray) -> np.ndarray:
        """Return exact SHAP values of shape (n_features, n_rows), marginalizing absent features by node cover.

        SHAP values are additive over leaves. A leaf's contribution depends only on which features satisfy
        the split conditions on its path, so each such agreement pattern is evaluated once per batch.
        """
        eval_split = _make_split_evaluator(batch)
        quadrature = lru_cache(None)(np.polynomial.legendre.leggauss)
        shap_values = np.zeros(batch.shape)
        for tree in self.trees.values():
            for leaf_value, path in _iter_leaf_paths(tree, ROOT, eval_split, {}):
                patterns, pattern_indices = _encode_agreement_patterns(
                    [mask for mask, _ in path.values()]
                )
                cover_fractions = np.array([fraction for _, fraction in path.values()])
                for feature, pattern_shap in zip(
                    path,
                    leaf_value
                    * _leaf_shap_values(patterns, cover_fractions, quadrature),
                ):
                    shap_values[feature] += pattern_shap.take(pattern_indices)
        return shap_values


def get_leaves(tree: Tree, node_id: int = ROOT) -> list[int]:
    """Return the leaf IDs of the subtree rooted at ``node_id``, from left to right."""
    node = tree[node_id]
    return (
        [node_id]
        if node.split is None
        else get_leaves(tree, node.left) + get_leaves(tree, node.right)
    )


def _make_split_evaluator(batch: np.ndarray) -> SplitEvaluator:
    """Build a function that returns a split's left-branch row mask, cached because trees share most splits."""

    @lru_cache(maxsize=4_096)
    def eval_split(split: Split) -> np.ndarray:
        values = batch[split.feature]
        return (
            ~(values > split.threshold)
            if split.null_left
            else values <= split.threshold
        )

    return eval_split


def _traverse_tree(
    tree: Tree,
    node_id: int,
    eval_split: SplitEvaluator,
    index_by_leaf: dict[int, np.integer],
) -> np.ndarray:
    node = tree[node_id]
    if node.split is None:
        return index_by_leaf[node_id]
    left = _traverse_tree(tree, node.left, eval_split, index_by_leaf)
    right = _traverse_tree(tree, node.right, eval_split, index_by_leaf)
    return right + eval_split(node.split).view(np.int8) * (left - right)


def _iter_leaf_paths(
    tree: Tree, node_id: int, eval_split: SplitEvaluator, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each non-root leaf's value and path, where the path maps features to (row mask, cover fraction)."""
    node = tree[node_id]
    if node.split is None:
        if path:
            yield node.value, path
        return
    feature = node.split.feature
    left_mask = eval_split(node.split)
    mask, cover_fraction = path.get(feature, (True, 1.0))
    for child, branch_mask in ((node.left, left_mask), (node.right, ~left_mask)):
        path_entry = (
            mask & branch_mask,
            cover_fraction * tree[child].cover / node.cover,
        )
        yield from _iter_leaf_paths(
            tree, child, eval_split, {**path, feature: path_entry}
        )


def _encode_agreement_patterns(
    masks: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary matrix with one column per agreement pattern, and each input row's pattern index."""
    depth = len(masks)
    codes = np.zeros(len(masks[0]), np.min_scalar_type(2**depth - 1))
    for mask in reversed(masks):
        codes += codes + mask
    pattern_codes, pattern_indices = (
        (np.arange(2**depth), codes)
        if depth <= 8
        else np.unique(codes, return_inverse=True)
    )
    return (
        pattern_codes >> np.arange(depth, dtype=pattern_codes.dtype)[:, None]
    ) & 1, pattern_indices.astype(np.intp)


def _leaf_shap_values(
    patterns: np.ndarray, cover_fractions: np.ndarray, quadrature: Callable
) -> np.ndarray:
    """Return SHAP values for a leaf with value 1, with shape (n_path_features, n_patterns).

    Let ``delta = pattern - cover_fraction``. By Owen's multilinear extension, a feature's SHAP value is its
    ``delta`` times the integral over t in [0, 1] of the product of the other features' ``cover_fraction + t * delta``.
    The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    points, weights = quadrature((len(cover_fractions) + 1) // 2)
    deltas = patterns - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    return deltas * ((factors.prod(axis=0) / factors) @ weights) / 2
