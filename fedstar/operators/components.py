"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor (2020), "In-database connected component analysis". Each iteration merges
every node into the connected node with the lowest random priority. This removes a constant fraction of the
nodes on average, so even a long chain needs only a logarithmic number of iterations. Each task first contracts
its local edges. Edges are never grouped by node, so nodes can have any degree.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join, broadcast_if_small, lookup
from fedstar.sources.scratch import pin

# Number of edges a task buffers at a time, exceeded by at most one Arrow batch.
_LINKS_PER_BLOCK = 1_000_000


def _find_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """Map each node in `links` to the `root` it merges into in this iteration."""
    node_type = links.dtypes[0][1]

    def iter_blocks(batches):
        block = []
        for batch in batches:
            block.append(batch.to_numpy())
            if sum(map(len, block)) >= _LINKS_PER_BLOCK:
                yield np.concatenate(block)
                block = []
        if block:
            yield np.concatenate(block)

    def find_local_roots(batches):
        for block in iter_blocks(batches):
            endpoints, nodes = pd.factorize(block.ravel())
            priority = pd.util.hash_array(
                pd.util.hash_array(nodes, categorize=False) + seed
            ).view(np.int64)
            order = np.argsort(priority)
            edges = np.argsort(order)[endpoints].reshape(-1, 2)
            root = np.arange(len(nodes))
            while len(edges := edges[edges[:, 0] != edges[:, 1]]):
                np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                edges = root[edges]
            root_indices = order[root]
            yield pd.DataFrame(
                {
                    "node": nodes[order],
                    "root": nodes[root_indices],
                    "priority": priority[root_indices],
                }
            )

    candidate_roots = links.mapInPandas(
        find_local_roots, f"node {node_type}, root {node_type}, priority long"
    )
    return aggregate_by(candidate_roots, ["node"], root="min_by(root, priority)")


def _replace_with_root(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_aware_join(rows, roots.toDF(column, "_root"), [column])
    return joined.selectExpr(
        *(f"coalesce(_root, {c}) AS {c}" if c == column else c for c in rows.columns)
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with the `root` that identifies its connected component.

    `links` is an edge list with two columns of non-null strings or integers.
    """
    links = pin(links.toDF("source", "target").where("source != target"))
    root_mappings = []
    while num_blocks := math.ceil(links.count() / _LINKS_PER_BLOCK):
        roots = pin(
            _find_merge_targets(links.coalesce(num_blocks), seed=len(root_mappings))
        )
        root_mappings.append(roots)
        if num_blocks == 1:
            break
        contracted = _replace_with_root(
            _replace_with_root(links, "source", roots), "target", roots
        )
        links = pin(contracted.where("source != target").distinct())

    components = root_mappings.pop() if root_mappings else links.toDF("node", "root")
    while root_mappings:
        components = pin(_replace_with_root(root_mappings.pop(), "root", components))
    return components


def clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label each member with `cluster_id` (the smallest member of its component) and `cluster_size`.

    `members` has one column of distinct strings and `links` has two columns of non-null strings. Edges may
    pass through non-member nodes, which connect members but are neither counted nor returned.
    """
    (member_col,) = members.columns
    with_roots = members.join(
        broadcast_if_small(find_connected_components(links).toDF(member_col, "root")),
        member_col,
        "left",
    )
    with_roots = with_roots.selectExpr(
        member_col, f"coalesce(root, {member_col}) AS root"
    )
    labels = aggregate_by(
        with_roots, ["root"], cluster_id=f"min({member_col})", cluster_size="count(*)"
    )
    return lookup(with_roots, labels, ["root"], "inner").drop("root")
