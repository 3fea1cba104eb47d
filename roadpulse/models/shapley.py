"""Exact Shapley values of a tree's prediction (Lundberg, Erion and Lee, 2018).

A leaf's weight in the expected prediction is a product with one factor per feature on its path.
For a known feature, the factor indicates whether the row satisfies that feature's splits; for an
unknown one, it is the fraction of background rows that do. The sum over all feature subsets then
reduces to a polynomial integral, which Gauss-Legendre quadrature evaluates exactly with a few
points, so subsets are never enumerated.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadpulse.models.deployed_tree import ROOT, DeployedTree
from roadpulse.models.features import FEATURES

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEGLIGIBLE = 1e-9


@dataclass(frozen=True)
class _LeafPath:
    """A leaf's ``value`` with its path's (split, goes left) pairs and cover fraction per feature."""

    value: float
    turns: dict[int, list[tuple[int, bool]]]
    shares: dict[int, float]

    def contributions(self, goes_left: np.ndarray) -> np.ndarray:
        """Return contributions by path feature and row, computed once per distinct match pattern."""
        patterns = np.zeros(goes_left.shape[1], np.int32)
        for bit, decisions in enumerate(self.turns.values()):
            follows_path = np.all(
                [goes_left[split] == left for split, left in decisions], axis=0
            )
            patterns |= follows_path.astype(np.int32) << bit
        unique_patterns, inverse = np.unique(patterns, return_inverse=True)
        fractions = np.array(list(self.shares.values()))[:, None]
        deltas = (unique_patterns >> np.arange(len(fractions))[:, None] & 1) - fractions
        points, weights = np.polynomial.legendre.leggauss(len(fractions) // 2 + 1)
        factors = fractions[..., None] + deltas[..., None] * (points + 1) / 2
        leave_one_out = factors.prod(axis=0) / np.where(factors > 0, factors, 1)
        return (self.value * deltas * (leave_one_out @ weights) / 2).take(
            inverse, axis=1
        )


class TreeShapExplainer:
    """TreeSHAP explainer. ``leaf_counts`` is the number of background rows ending at each node."""

    def __init__(self, tree: DeployedTree, leaf_counts: Mapping[str, int]):
        self._tree, self._paths = tree, []
        splits = tree.splits()
        values = tree.p_severe()
        node_counts = Counter()
        split_indices = {name: index for index, name in enumerate(splits)}
        for leaf, count in leaf_counts.items():
            node_counts.update({leaf[: end + 1]: count for end in range(len(leaf))})

        stack = [(ROOT, {}, {})]
        while stack:
            name, decisions, fractions = stack.pop()
            if name not in splits:
                # A row routed to a missing child gets the parent's prediction.
                self._paths.append(
                    _LeafPath(
                        values.get(name, values.get(name[:-1])), decisions, fractions
                    )
                )
                continue
            feature = FEATURES.index(splits[name])
            for child in (f"{name}L", f"{name}R"):
                child_count = (
                    node_counts[child] if child in values else leaf_counts.get(name, 0)
                )
                fraction = fractions.get(feature, 1.0) * (
                    child_count / node_counts[name] if node_counts[name] else 0.5
                )
                feature_decisions = [
                    *decisions.get(feature, []),
                    (split_indices[name], child.endswith("L")),
                ]
                stack.append(
                    (
                        child,
                        decisions | {feature: feature_decisions},
                        fractions | {feature: fraction},
                    )
                )

    def base_value(self) -> float:
        """Return the expected prediction when no feature is known."""
        return float(
            sum(path.value * np.prod([*path.shares.values()]) for path in self._paths)
        )

    def shapley_values(self) -> Column:
        """Return an array column of each row's Shapley values, in ``FEATURES`` order."""
        paths = [path for path in self._paths if path.turns]

        @arrow_udf("array<double>")
        def shapley(decisions: pa.Array) -> pa.Array:
            flat = decisions.flatten().to_numpy(zero_copy_only=False)
            goes_left = flat.reshape(len(decisions), -1).T.copy()
            values = np.zeros((len(FEATURES), len(decisions)))
            for path in paths:
                values[list(path.turns)] += path.contributions(goes_left)
            values[np.abs(values) < NEGLIGIBLE] = 0
            offsets = np.arange(len(decisions) + 1) * len(FEATURES)
            return pa.ListArray.from_arrays(offsets, values.T.ravel())

        return shapley(self._tree.turns_left())
