"""Brute-force reference implementation of tree models, evaluated per row and feature subset."""

import math
from collections.abc import Collection, Iterable, Mapping
from itertools import combinations

from cartcast.schemas import FEATURES


class BruteForceEnsemble:
    def __init__(self, nodes: Iterable[tuple]):
        self.nodes = {(tree, node): rest for tree, node, *rest in nodes}
        self.numbers = sorted({tree for tree, _ in self.nodes})
        self.used = sorted({feature for feature, *_ in self.nodes.values()} - {""})

    def child(self, tree: int, node: int, row: Mapping) -> int:
        feature, threshold, null_left, left, right, _, _ = self.nodes[tree, node]
        value = row[feature]
        return (
            left
            if (null_left if value is None or math.isnan(value) else value <= threshold)
            else right
        )

    def leaf(self, tree: int, row: Mapping) -> int:
        node = 0
        while self.nodes[tree, node][0]:
            node = self.child(tree, node, row)
        return node

    def worth(self, row: Mapping, known_features: Collection[str]) -> float:
        """Return the expected margin, following the row at splits on known features and averaging by cover otherwise."""

        def expected_value(tree: int, node: int) -> float:
            feature, _, _, left, right, value, cover = self.nodes[tree, node]
            if not feature:
                return value
            if feature in known_features:
                return expected_value(tree, self.child(tree, node, row))
            return (
                sum(
                    self.nodes[tree, child][-1] * expected_value(tree, child)
                    for child in (left, right)
                )
                / cover
            )

        return sum(expected_value(tree, 0) for tree in self.numbers)

    def shapley(self, row: Mapping) -> dict[str, float]:
        num_features = len(self.used)
        subsets = [
            frozenset(subset)
            for size in range(num_features + 1)
            for subset in combinations(self.used, size)
        ]
        margins = {subset: self.worth(row, subset) for subset in subsets}
        values = dict.fromkeys(FEATURES, 0.0)
        for subset in subsets:
            for feature in subset:
                weight = 1 / (
                    num_features * math.comb(num_features - 1, len(subset) - 1)
                )
                values[feature] += weight * (
                    margins[subset] - margins[subset - {feature}]
                )
        return values


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))
