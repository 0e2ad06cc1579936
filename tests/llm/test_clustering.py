import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fedstar.llm.clustering import ClusteringConfig, cluster_vectors
from fedstar.llm.queries import embedding_clusters
from fedstar.llm.simplex import Simplex, compute_distance_bounds, find_nearest_centroids
from tests.support import to_multiset


def squared_distance(a: list[int], b: list[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def reference_k_means(
    rows: list[tuple], rules: ClusteringConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Run brute-force k-means in arbitrary-precision integers, returning (id, cluster, distance) rows and centroids."""
    points = [
        (vec_id, [math.floor(rules.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == rules.dimensions
        and all(x is not None and abs(rules.scale * x) < 2**63 for x in vector)
    ]

    def get_sampling_key(vec_id: int | None) -> str:
        return (
            "last"
            if vec_id is None
            else sha256(f"{rules.seed}:{vec_id}".encode()).hexdigest()
        )

    def assign_clusters() -> list[tuple]:
        return [
            (
                vec_id,
                *min(
                    (squared_distance(point, centroid), k)
                    for k, centroid in enumerate(centroids)
                )[::-1],
            )
            for vec_id, point in points
        ]

    centroids = [
        point
        for _, point in sorted(
            (get_sampling_key(vec_id), point) for vec_id, point in points
        )[: rules.clusters]
    ]
    for _ in range(rules.rounds):
        labels = [cluster for _, cluster, _ in assign_clusters()]
        for k in set(labels):
            members = [
                point
                for (_, point), cluster in zip(points, labels, strict=True)
                if cluster == k
            ]
            centroids[k] = [
                sum(values) // len(members) for values in zip(*members, strict=True)
            ]
    return assign_clusters(), centroids


def make_vectors_df(spark, rows: list[tuple]):
    """Create a DataFrame of (id, vector) rows, with extra columns whose names clash with the operator's own."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
        **{
            name: pa.nulls(len(rows), pa.string())
            for name in ("point", "apex", "cluster", "distance", "x", "a.b")
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def assert_matches_reference(spark, rows: list[tuple], rules: ClusteringConfig):
    actual = cluster_vectors(make_vectors_df(spark, rows), rules)
    expected, centroids = reference_k_means(rows, rules)
    assert to_multiset(actual.assignments.drop("compared")) == to_multiset(
        (vec_id, k, d if d < 2**63 else None) for vec_id, k, d in expected
    )
    cluster_rows = actual.clusters.orderBy("cluster").collect()
    assert [row.centroid for row in cluster_rows] == centroids
    for row in cluster_rows:
        distances = [
            distance for _, cluster, distance in expected if cluster == row.cluster
        ]
        assert (row.size, row.inertia) == (
            len(distances),
            sum(distances) if sum(distances) < 2**63 else None,
        )
    return actual


COMPONENT_STRATEGY = (
    st.integers(-3, 3) | st.integers(-1000, 1000) | st.integers(-(2**63), 2**63 - 1)
)
POINTS_STRATEGY = st.lists(
    st.lists(COMPONENT_STRATEGY, min_size=4, max_size=4), min_size=1, max_size=7
)


@given(POINTS_STRATEGY, POINTS_STRATEGY, POINTS_STRATEGY)
def test_distance_bounds_hold_and_never_prune_nearest_centroid(
    pivots, points, centroids
):
    simplex, points = Simplex(np.array(pivots)), points + pivots + centroids
    apexes = simplex.apexes(np.array(points))
    centroid_apexes = simplex.apexes(np.array(centroids))
    distances = np.array(
        [
            [squared_distance(point, centroid) for centroid in centroids]
            for point in points
        ],
        object,
    )
    lower, upper = compute_distance_bounds(apexes, centroid_apexes)
    assert (lower <= distances).all() and (distances <= upper).all()
    cluster, distance, _ = find_nearest_centroids(
        np.array(points), apexes, np.array(centroids), centroid_apexes
    )
    assert (
        cluster.tolist() == distances.argmin(axis=1).tolist()
        and distance.tolist() == distances.min(axis=1).tolist()
    )


def test_clusters_match_reference_k_means_and_bounds_prune_most_comparisons(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    blobs = (
        rng.normal(size=(8, 64))[rng.integers(8, size=300)]
        + rng.normal(size=(300, 64)) / 20
    )
    vector = blobs[0].tolist()
    invalid_vectors = [
        None,
        [],
        vector[:63],
        [*vector, 0.0],
        *([x, *vector[1:]] for x in (None, math.nan, math.inf, -math.inf, 1e30)),
    ]
    rows = [
        *enumerate([*blobs.tolist(), *invalid_vectors, *[vector] * 150]),
        (None, vector),
        (None, vector),
        (0, vector),
    ]
    actual = assert_matches_reference(spark, rows, ClusteringConfig())
    assert actual.assignments.selectExpr("avg(compared)").first()[0] < 4


@pytest.mark.parametrize(
    "points",
    [
        [],
        [None],
        [[0.5, -0.5]],
        [[1.0, 1.0]] * 5,
        [[x / 1024, y / 1024] for x in range(-3, 3) for y in range(-2, 3)],
        [[x * 1e15, 1.0] for x in range(-8, 9)] + [[1e15, 2.0], [3e6, 0.0], [0.0, 0.0]],
    ],
    ids=[
        "no rows",
        "no usable row",
        "fewer than clusters",
        "copies",
        "ties and negative means",
        "huge components",
    ],
)
def test_edge_cases_match_reference_k_means(spark, points):
    assert_matches_reference(
        spark,
        list(enumerate(points)),
        ClusteringConfig(dimensions=2, clusters=3, rounds=3),
    )


def test_query_reports_inertias_and_centroid_digests(spark, tables):
    rows = pq.read_table(tables / "sf0.001" / "embeddings.parquet").to_pylist()
    assignments, centroids = reference_k_means(
        [(row["vec_id"], row["embedding"]) for row in rows], ClusteringConfig()
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == k)
        for k in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    actual_df = embedding_clusters(spark, str(tables / "sf0.001")).drop("compared")
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert to_multiset(actual_df) == to_multiset(
        (vec_id, k, distance, inertias[k], sum(inertias), digests[k])
        for vec_id, k, distance in assignments
    )
