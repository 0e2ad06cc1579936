"""Exact k-means over embeddings, using integer arithmetic so results are independent of partitioning and hardware.

Each vector is materialised once with its apex over a simplex of pivots (see `simplex`). Each iteration scans that
table once: tasks assign their vectors and emit one partial sum per cluster and component, regardless of cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fedstar.llm.simplex import Simplex, find_nearest_centroids, upcast_points
from fedstar.operators.grouping import aggregate_by
from fedstar.sources.scratch import pin, temporary_pins


@dataclass(frozen=True)
class ClusteringConfig:
    """Configuration for k-means clustering.

    Attributes:
        dimensions: Required number of components per vector.
        clusters: Number of centroids.
        rounds: Maximum number of assignment and centroid update iterations before the final assignment.
        scale: Quantisation factor. A component x becomes the integer floor(scale * x).
        seed: The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`.
        pivots: Maximum number of simplex vertices. More give tighter bounds and a wider table, but the same result.
    """

    dimensions: int = 64
    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 3
    pivots: int = 16


class ClusteringResult(NamedTuple):
    """The result of `cluster_vectors`.

    Attributes:
        assignments: One row per vector with `vec_id`, `cluster`, the squared `distance` to its centroid, and
            `compared`, the number of centroids that needed an exact comparison after pruning by distance bounds.
        clusters: One row per `cluster` with its `centroid`, `size` and `inertia` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors_df: DataFrame, rules: ClusteringConfig = ClusteringConfig()
) -> ClusteringResult:
    """Cluster rows of `vec_id` and `embedding`; any other column is ignored.

    Distance ties are broken by the lowest cluster id. Each centroid is updated to the floor of its cluster's mean, or
    left unchanged if the cluster is empty. With fewer vectors than clusters, each vector initialises one cluster.
    Empty input produces two empty DataFrames. Duplicate rows and rows with null ids are counted and preserved; null
    ids are sampled last for the initial centroids.

    A vector is dropped if it is null, has the wrong length, or has a component that is null, non-finite, or overflows
    64 bits after scaling. A distance or inertia that overflows 64 bits is compared exactly but reported as null.
    """
    with temporary_pins(vectors_df.sparkSession) as temp_pin:
        points_df = _quantise_vectors(vectors_df, rules)
        sample = _sample_points(points_df, max(rules.clusters, rules.pivots), rules)
        centroids, simplex = sample[: rules.clusters], Simplex(sample[: rules.pivots])
        projected_df = temp_pin(_project_points(points_df, simplex))
        for _ in range(rules.rounds):
            prev_centroids, centroids = centroids, _update_centroids(
                projected_df, centroids, simplex
            )
            if np.array_equal(prev_centroids, centroids):
                break
        assignments_df = pin(_assign_clusters(projected_df, centroids, simplex))
    return ClusteringResult(
        assignments_df, _summarise_clusters(assignments_df, centroids)
    )


def _quantise_vectors(vectors_df: DataFrame, rules: ClusteringConfig) -> DataFrame:
    # Spark orders NaN above every number, so this comparison rejects both NaN and infinities.
    is_valid = f"coalesce(abs({rules.scale}D * x) < {2**63}D, false)"
    valid_df = vectors_df.where(
        f"size(embedding) = {rules.dimensions} AND forall(embedding, x -> {is_valid})"
    )
    point_expr = f"transform(embedding, x -> floor({rules.scale}D * x))"
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", f"{point_expr} AS point")


def _sample_points(
    points_df: DataFrame, sample_size: int, rules: ClusteringConfig
) -> np.ndarray:
    hashed_df = points_df.selectExpr(
        "vec_id IS NULL AS is_last",
        f"sha2('{rules.seed}:' || vec_id, 256) AS lot",
        "point",
    )
    sampled_rows = hashed_df.orderBy(*hashed_df.columns).take(sample_size)
    return np.array([row.point for row in sampled_rows], np.int64).reshape(
        -1, rules.dimensions
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _project_points(points_df: DataFrame, simplex: Simplex) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            apexes = simplex.apexes(_to_matrix(batch["point"]))
            offsets = np.arange(len(batch) + 1) * apexes.shape[1]
            yield batch.append_column(
                "apex", pa.ListArray.from_arrays(offsets, apexes.ravel())
            )

    return points_df.mapInArrow(
        project, "vec_id bigint, point array<bigint>, apex array<double>"
    )


def _iter_nearest_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex
) -> Iterator[tuple]:
    """Yield each non-empty batch with its points and their `find_nearest_centroids` results."""
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"])
        yield batch, points, *find_nearest_centroids(
            points, _to_matrix(batch["apex"]), centroids, simplex.apexes(centroids)
        )


def _update_centroids(
    projected_df: DataFrame, centroids: np.ndarray, simplex: Simplex
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(centroids.shape, np.int64)
        for _, points, cluster, *_ in _iter_nearest_centroids(
            batches, centroids, simplex
        ):
            order = np.argsort(cluster, kind="stable")
            cluster_ids, group_starts, counts = np.unique(
                cluster[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.add.reduceat(
                *upcast_points(points[order]), group_starts
            ).astype(object)
            sizes[cluster_ids] += counts[:, None]
        cells = np.flatnonzero(sizes)
        totals = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"cell": cells, "total": totals, "size": sizes.ravel()[cells]}
        )

    partial_sums_df = projected_df.select("point", "apex").mapInArrow(
        compute_partial_sums, "cell bigint, total decimal(38, 0), size bigint"
    )
    new_centroids = centroids.copy()
    for cell, total, size in aggregate_by(
        partial_sums_df, ["cell"], total="sum(total)", size="sum(size)"
    ).collect():
        new_centroids.flat[cell] = int(total) // size
    return new_centroids


def _assign_clusters(
    projected_df: DataFrame, centroids: np.ndarray, simplex: Simplex
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance, compared in _iter_nearest_centroids(
            batches, centroids, simplex
        ):
            is_overflow = distance >= 2**63
            distance = pa.array(
                np.where(is_overflow, 0, distance).astype(np.int64), mask=is_overflow
            )
            yield pa.record_batch(
                dict(
                    vec_id=batch["vec_id"],
                    cluster=cluster,
                    distance=distance,
                    compared=compared,
                )
            )

    return projected_df.mapInArrow(
        assign, "vec_id bigint, cluster int, distance bigint, compared int"
    )


def _summarise_clusters(assignments_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_array = pa.array(centroids.tolist(), pa.list_(pa.int64()))
    centroids_df = assignments_df.sparkSession.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": centroid_array})
    )
    totals_df = aggregate_by(
        assignments_df,
        ["cluster"],
        size="count(*)",
        inertia=overflow_safe_sum("distance"),
    )
    summary_df = centroids_df.join(totals_df, "cluster", "left")
    return pin(
        summary_df.selectExpr(
            *centroids_df.columns,
            "coalesce(size, 0) AS size",
            "nvl2(size, inertia, 0) AS inertia",
        )
    )


def overflow_safe_sum(column: str) -> str:
    """Return a SQL sum expression that is null if the sum overflows 64 bits or any term is null (overflowed)."""
    return f"IF(count({column}) = count(*), try_sum({column}), NULL)"
