"""Gradient-boosted trees with monotonic constraints, stored as flat arrays of nodes.

Trees are grown on histograms by Newton steps on the logistic loss, as in Chen and Guestrin,
"XGBoost" (2016). A split on a constrained feature must order its child values as required, and their
midpoint then bounds every descendant leaf. So each tree, and thus the ensemble, is monotonic everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    min_gain: float = 1.0
    ridge: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees. A row goes to ``child`` if its ``feature`` is at most ``threshold``, else to
    ``child + 1``. A leaf is its own child, with an infinite threshold."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal, vectorized over all rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: half at quantiles, half in the widest gaps."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    quantile_indices = np.searchsorted(
        distinct, sorted_values[:: 2 * len(sorted_values) // n_bins + 1]
    )
    edge_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1],
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


class _TreeBuilder:
    """Appends trees to a list of (feature, threshold, child, value) nodes and tracks each row's margin."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: Sequence[int],
        params: BoostingParams,
        bias: float,
    ):
        self.settings = params
        self.directions = np.asarray(monotone_constraints)
        self.cuts = [_compute_bin_edges(values, params.bins) for values in features.T]
        self.binned = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.cuts, features.T)
            ]
        )
        self.margins = np.full(len(features), bias)
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probs = _logistic(self.margins)
        root = len(self.nodes)
        self.nodes.append(None)
        stats = np.stack([labels - probs, probs * (1 - probs), np.ones(len(labels))])
        self._grow(
            root, np.arange(len(labels)), stats, (-np.inf, np.inf), self.settings.depth
        )
        return root

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its loss reduction, given summed residuals and Hessians."""
        hessian = sums[1] + self.settings.ridge
        step = np.clip(sums[0] / hessian, *bounds)
        return step, step * sums[0] - hessian * step**2 / 2

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ):
        """Return (feature, last left bin, midpoint of the child values), or None if no split exceeds ``min_gain``."""
        binned = self.binned[:, rows]
        n_bins = self.settings.bins
        left = np.array(
            [
                [np.bincount(codes, weights, n_bins) for codes in binned]
                for weights in stats
            ]
        ).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_step, left_gain), (right_step, right_gain) = self._step(
            left, bounds
        ), self._step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._step(stats.sum(axis=1), bounds)[1],
            -np.inf,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gains[best] > self.settings.min_gain
            else None
        )

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        stats: np.ndarray,
        bounds: tuple[float, float],
        depth: int,
    ) -> None:
        split = self._best_split(rows, stats, bounds) if depth else None
        if split is None:
            value = self.settings.learning_rate * float(
                self._step(stats.sum(axis=1), bounds)[0]
            )
            self.nodes[node] = (0, np.inf, node, value)
            self.margins[rows] += value
            return
        feature, last_bin, midpoint = split
        child = len(self.nodes)
        left_mask = self.binned[feature, rows] <= last_bin
        self.nodes[node] = (feature, self.cuts[feature][last_bin], child, 0.0)
        self.nodes += [None, None]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        left, right = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            self.directions[feature]
        ]
        self._grow(child, rows[left_mask], stats[:, left_mask], left, depth - 1)
        self._grow(child + 1, rows[~left_mask], stats[:, ~left_mask], right, depth - 1)


def fit_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a classifier to 0/1 labels. The probability is non-decreasing in features with constraint 1 and
    non-increasing in those with constraint -1. With no training rows, it is always 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, monotone_constraints, params, bias)
    roots = np.array([builder.add_tree(labels) for _ in range(params.trees)])
    return TreeEnsemble(roots, *map(np.array, zip(*builder.nodes)), params.depth, bias)
