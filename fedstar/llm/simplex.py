"""The n-simplex projection of Connor, Vadicamo and Rabitti (2017), used to prune nearest-centroid search.

The pairwise distances of n pivots define a simplex in n - 1 dimensions, and a vector's distances to those pivots define
an apex above it. The distance between two apexes is a lower bound on the distance between their vectors; reflecting
one apex across the base gives an upper bound. Centroids not pruned by these bounds are compared in exact integer
arithmetic.
"""

import numpy as np

# A more ill-conditioned simplex would amplify rounding errors beyond the tolerance that widens both bounds.
_MAX_CONDITION_NUMBER = 1e6
_TOLERANCE = 1e-3


def upcast_points(*points: np.ndarray) -> list[np.ndarray]:
    """Cast integer points to int64, or to Python integers if their squared distances could overflow it."""
    max_abs = max(
        max(-int(array.min(initial=0)), int(array.max(initial=0))) for array in points
    )
    fits_int64 = 8 * max_abs**2 * points[0].shape[1] < 2**63
    return [
        array.astype(np.int64 if fits_int64 else object, copy=False) for array in points
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)


class Simplex:
    """A simplex spanned by integer pivots. Candidates that would make it degenerate, such as duplicates, are skipped."""

    def __init__(self, candidates: np.ndarray):
        self._pivots = candidates[:1]
        self._base = np.zeros((0, 0))
        for candidate in candidates[1:]:
            (trial_pivots,) = upcast_points(np.vstack([self._pivots, candidate]))
            edges = trial_pivots[1:] - trial_pivots[0]
            gram_matrix = (edges @ edges.T).astype(float)
            min_eigenvalue, *_, max_eigenvalue = np.linalg.eigvalsh(gram_matrix).repeat(
                2
            )
            if min_eigenvalue * _MAX_CONDITION_NUMBER > max_eigenvalue:
                self._pivots = trial_pivots
                self._base = np.linalg.cholesky(gram_matrix)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's apex from its distances to the pivots: base coordinates followed by the altitude."""
        points, pivots = upcast_points(points, self._pivots)
        squared_distances = np.stack(
            [_squared_norms(points - pivot) for pivot in pivots], axis=1
        )
        edge_dot_products = (
            squared_distances[:, :1]
            + _squared_norms(pivots[1:] - pivots[0])
            - squared_distances[:, 1:]
        ).astype(float) / 2
        base_coords = np.linalg.solve(self._base, edge_dot_products.T).T
        altitude = np.sqrt(
            np.maximum(
                squared_distances[:, 0].astype(float) - _squared_norms(base_coords), 0
            )
        )
        return np.column_stack([base_coords, altitude])


def compute_distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances between two point sets, given their apexes."""
    norm_sums = _squared_norms(apexes)[:, None] + _squared_norms(other_apexes)
    midpoint = norm_sums - 2 * np.einsum(
        "id,jd->ij", apexes[:, :-1], other_apexes[:, :-1]
    )
    margin = 2 * np.outer(apexes[:, -1], other_apexes[:, -1]) + _TOLERANCE * norm_sums
    return midpoint - margin, midpoint + margin


def find_nearest_centroids(
    points: np.ndarray,
    apexes: np.ndarray,
    centroids: np.ndarray,
    centroid_apexes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties), squared distance and candidate count after pruning."""
    points, centroids = upcast_points(points, centroids)
    lower, upper = compute_distance_bounds(apexes, centroid_apexes)
    is_candidate = lower <= upper.min(axis=1, keepdims=True)
    assignments = np.full(len(points), -1, np.int32)
    min_distances = np.zeros(len(points), points.dtype)
    for cluster, centroid in enumerate(centroids):
        rows = np.flatnonzero(is_candidate[:, cluster])
        distances = _squared_norms(points[rows] - centroid)
        is_closer = (assignments[rows] < 0) | (distances < min_distances[rows])
        assignments[rows[is_closer]], min_distances[rows[is_closer]] = (
            cluster,
            distances[is_closer],
        )
    return assignments, min_distances, is_candidate.sum(axis=1, dtype=np.int32)
