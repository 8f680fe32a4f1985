"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from penprint.llm.fitting import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 100
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class FlatForest:
    """Complete binary trees, one per row, in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees together one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between adjacent values: half at quantiles, half in the widest gaps, then inf."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, n_bins // 2), method="lower")
    )
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1]
    edge_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return np.append(
        (distinct[edge_idx] + distinct[edge_idx + 1]) / 2,
        np.full(n_bins - len(edge_idx), np.inf),
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    weights: list[np.ndarray | None],
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split as (feature, last left bin), using gradient, Hessian and row count histograms."""
    flat_bins = nodes * settings.n_bins + bins
    histograms = [
        [np.bincount(idx, weight, n_nodes * settings.n_bins) for idx in flat_bins]
        for weight in weights
    ]
    left = (
        np.reshape(histograms, (3, len(bins), n_nodes, settings.n_bins))
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left
    left_gain, right_gain, parent_gain = (
        sums[0] ** 2 / (sums[1] + settings.ridge) for sums in (left, right, parent)
    )
    gains = (left_gain + right_gain - parent_gain) * (
        np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    )
    features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), features]
    # Bins that are empty in a node have equal gains. Pick the middle one to maximise the margin on both sides.
    middle = (
        gains.argmax(axis=1) + settings.n_bins - 1 - gains[:, ::-1].argmax(axis=1)
    ) // 2
    split_bins = np.where(
        gains[np.arange(n_nodes), middle] == gains.max(axis=1),
        middle,
        gains.argmax(axis=1),
    )
    return features, np.where(gains.max(axis=1) > 0, split_bins, settings.n_bins - 1)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> FlatForest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, the model always predicts 0.5."""
    n_internal = 2**settings.depth - 1
    n_trees = settings.n_trees if len(rows) else 0
    base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    shape = (n_trees, n_internal)
    forest = FlatForest(
        base_margin,
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return forest
    edges = np.array([_compute_bin_edges(values, settings.n_bins) for values in rows.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    margins = np.full(len(rows), base_margin)
    rng = np.random.default_rng(settings.seed)
    for tree in range(n_trees):
        predicted = sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        sampled = rng.permutation(len(bins))[
            : max(1, round(settings.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(settings.depth):
            best, split_bins = _find_best_splits(
                bins[sampled], nodes, n_nodes, [gradients, hessians, None], settings
            )
            features = sampled[best]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weight, n_internal + 1)
            for weight in (gradients, hessians)
        )
        forest.leaves[tree] = (
            settings.learning_rate * gradient_sums / (hessian_sums + settings.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest
