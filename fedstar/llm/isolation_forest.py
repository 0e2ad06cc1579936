"""An isolation forest, based on Liu, Ting and Zhou (2008): outliers take fewer random splits to isolate."""

import math

import numpy as np

# A split may fall outside a node's range by this fraction of the range. Without the margin, a point far outside
# the sample would follow the same path as the sample's most extreme point and get the same anomaly score.
_MARGIN = 0.5


def expected_path_length(size: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of `size` points."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


class IsolationForest:
    """An ensemble of random trees, each fitted on its own subsample. Node n has children 2n and 2n + 1."""

    def __init__(
        self, points: np.ndarray, trees: int = 100, subsample: int = 256, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self._subsample = min(subsample, len(points))
        self._height = math.ceil(math.log2(subsample))
        self._feature = np.zeros((trees, 1 << self._height), np.intp)
        self._split = np.full((trees, 1 << self._height), np.inf)
        self._path_length = np.zeros((trees, 2 << self._height))
        for tree in range(trees):
            self._grow(tree, 1, rng.choice(points, self._subsample, replace=False), rng)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        if depth == self._height or len(points) <= 1:
            # Split thresholds below a leaf are infinite, so its points always reach its leftmost descendant.
            self._path_length[tree, node << self._height - depth] = (
                depth + expected_path_length(len(points))
            )
            return
        feature = rng.integers(points.shape[1])
        low = points[:, feature].min()
        high = points[:, feature].max()
        margin = _MARGIN * max(high - low, 1e-3)
        threshold = rng.uniform(low - margin, high + margin)
        self._feature[tree, node], self._split[tree, node] = feature, threshold
        is_above = points[:, feature] > threshold
        self._grow(tree, 2 * node, points[~is_above], rng)
        self._grow(tree, 2 * node + 1, points[is_above], rng)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per point: 0.5 for an average path length, higher for shorter paths."""
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self._feature, self._split, self._path_length, strict=True
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(self._height):
                node = 2 * node + (points[rows, feature[node]] > threshold[node])
            total_path_length += path_length[node]
        return 2 ** (
            -total_path_length
            / len(self._feature)
            / max(expected_path_length(self._subsample), 1)
        )
