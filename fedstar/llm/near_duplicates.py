"""Near-duplicate document detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every text and collapse texts with identical shingle sets into one node.
2. Bucket nodes by each band of registers. Merge overlapping buckets into neighbourhoods, so that a text is
   shuffled about once rather than once per band.
3. Split each neighbourhood into blocks of bounded size, replicating a few hub members to every block. Within a
   block, verify pairs that share a band and have a high enough estimated similarity against their full shingle
   sets, unless they are already connected.
4. In multi-block neighbourhoods, only members outside the largest component need comparing with the other blocks.
   An exact bound on their overlap prunes most of them first, such as pages that only share boilerplate.

Candidate pairs are never materialised: a task returns at most one link per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.llm import hyperminhash
from fedstar.llm.corpus import (
    ROW_KEY,
    join_annotations,
    prefilter_by_keys,
    get_texts_by_key,
)
from fedstar.llm.texts import (
    to_binary_array,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    expand_ranges,
    split_words,
    struct_array,
)
from fedstar.operators.components import find_connected_components
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join, broadcast_if_small
from fedstar.sources.scratch import Materialiser, pin, temporary_pins

# A band of four 16-bit registers fits in one 64-bit word.
_REGISTERS_PER_BAND = 4
# Skip verification when a pair's estimated similarity is more than this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 5
_HUBS = 8


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle, after ASCII lower-casing. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to be linked.
        bands: Number of LSH bands. A pair with similarity s shares no band with probability (1 - s^4)^bands,
            3 in 10 million by default.
        block_shingles: Approximate number of shingles a task compares at a time, doubled when comparing two blocks.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    block_shingles: int = 200_000

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * _REGISTERS_PER_BAND

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified."""
        threshold = self.percent / 100
        return threshold - _ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )


def find_near_duplicate_groups(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Null, empty and blank texts have no shingles and are never linked. Duplicate input rows each produce an output
    row. A null id is used as `component_id` only if the group has no other id. Texts are never truncated, and empty
    input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, likeness)
    return groups.selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "row_key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group and preserving all columns.

    Duplicate rows are reduced to one. Rows without words belong to no group and are always kept.
    """
    row_counts = aggregate_by(
        _assign_duplicate_groups(docs, likeness).where("n_shingles > 0"),
        ["row_key", "leader"],
        copies="count(*)",
    )
    leader_flags = row_counts.where("row_key != leader OR copies > 1").selectExpr(
        "row_key", "row_key = leader AS leads"
    )
    annotated = join_annotations(docs, pin(leader_flags))
    deduplicated_leaders = annotated.where("leads").dropDuplicates(["row_key"])
    return (
        annotated.where("leads IS NULL")
        .unionByName(deduplicated_leaders)
        .select("doc.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return `row_key`, `n_shingles` and `leader` (the key of the group's first row) for each row."""
    sketch_type = "struct<n_shingles: bigint, digest: binary, registers: binary>"
    sketch = apply_text_udf(
        partial(_compute_sketches, likeness=likeness), sketch_type, "text"
    )
    first_key_expr = "min_by(row_key, struct(row_key.doc_id IS NULL, row_key))"
    with temporary_pins(docs.sparkSession) as materialise:
        sketches = materialise(
            docs.select(F.expr(ROW_KEY), sketch.alias("sketch")).select(
                "row_key", "sketch.*"
            )
        )
        dedup_keys = ["digest", "n_shingles", "registers"]
        distinct_sketches = aggregate_by(
            sketches.where("n_shingles > 0"),
            dedup_keys,
            row_key=first_key_expr,
            copies="count(*)",
        )
        nodes = materialise(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        duplicate_nodes = _join_component_roots(
            nodes, _find_component_roots(docs, nodes, likeness, materialise)
        ).where("is_linked OR copies > 1")
        duplicate_nodes = materialise(
            duplicate_nodes.select("digest", "row_key", "root")
        )
        with_leaders = skew_aware_join(
            duplicate_nodes,
            materialise(aggregate_by(duplicate_nodes, ["root"], leader=first_key_expr)),
            ["root"],
        )
        grouped = skew_aware_join(
            sketches.drop("registers"),
            materialise(with_leaders.select("digest", "leader")),
            ["digest"],
        )
        return pin(
            grouped.selectExpr(
                "row_key", "n_shingles", "coalesce(leader, row_key) AS leader"
            )
        )


def _join_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.selectExpr(
        *nodes.columns, "root IS NOT NULL AS is_linked", "coalesce(root, node) AS root"
    )


def _find_component_roots(
    docs: DataFrame,
    nodes: DataFrame,
    likeness: NearDuplicateConfig,
    materialise: Materialiser,
) -> DataFrame:
    """Return the connected component `root` of every `node` that has a near duplicate."""
    members = materialise(_build_lsh_neighbourhoods(nodes, likeness, materialise))
    candidate_nodes = materialise(
        nodes.join(members.select("node").distinct(), "node").select(
            "row_key", "node", "registers"
        )
    )
    shingles = apply_text_udf(
        partial(_build_shingle_lists, size=likeness.shingle_words),
        "array<bigint>",
        "text",
    )
    shingle_sets = (
        get_texts_by_key(docs, candidate_nodes)
        .join(candidate_nodes, "row_key")
        .select("node", "registers", shingles.alias("shingles"))
    )
    shingle_sets = materialise(shingle_sets)

    # Counting registers as shingles also limits the number of members per block when texts are very short.
    block_count_expr = f"int(ceil(sum(IF({{}}, n_shingles + {likeness.registers}, 0)) / {likeness.block_shingles}))".format
    neighbourhood_sizes = aggregate_by(
        members, ["hood"], blocks=block_count_expr("true"), members="count(*)"
    )
    large_neighbourhoods = materialise(
        neighbourhood_sizes.where(f"blocks > 1 AND members > {_HUBS}")
    )
    members_with_sizes = skew_aware_join(members, large_neighbourhoods, ["hood"])
    block_assignments = members_with_sizes.selectExpr(
        "hood",
        "node",
        "node AS root",
        "node AS side",
        f"""explode(CASE WHEN blocks IS NULL THEN array(0)
                         WHEN pmod(xxhash64(node, hood), members) < {_HUBS} THEN sequence(0, blocks - 1)
                         ELSE array(pmod(hash(node), blocks)) END) AS tile""",
    )
    roots = find_connected_components(
        _verify_candidate_links(block_assignments, shingle_sets, likeness)
    )
    if large_neighbourhoods.isEmpty():
        return roots

    multi_block_members = materialise(
        _join_component_roots(
            members_with_sizes.where("blocks IS NOT NULL").select(*members.columns),
            roots,
        )
    )
    linkable_members = _filter_linkable_members(
        multi_block_members, shingle_sets, likeness, materialise
    )
    component_weights = aggregate_by(
        linkable_members, ["hood", "root"], weight="sum(n_shingles)"
    )
    largest_components = aggregate_by(
        component_weights,
        ["hood"],
        main="max_by(root, struct(weight, root))",
        groups="count(*)",
    )
    cross_block_members = materialise(
        skew_aware_join(
            linkable_members,
            materialise(largest_components.where("groups > 1")),
            ["hood"],
            "inner",
        )
    )
    if cross_block_members.isEmpty():
        return roots
    block_counts = aggregate_by(
        cross_block_members,
        ["hood"],
        outer_blocks=block_count_expr("root != main"),
        main_blocks=block_count_expr("root = main"),
    )
    cross_block_links = _verify_candidate_links(
        _assign_tiles(
            skew_aware_join(cross_block_members, materialise(block_counts), ["hood"])
        ),
        shingle_sets,
        likeness,
    )
    return find_connected_components(roots.union(cross_block_links))


def _build_lsh_neighbourhoods(
    nodes: DataFrame, likeness: NearDuplicateConfig, materialise: Materialiser
) -> DataFrame:
    """Map each `node` to its neighbourhoods (`hood`). Nodes that match in a band share at least one neighbourhood.

    A bucket's leader is its smallest node. The bucket is assigned to the neighbourhood identified by the smallest
    leader among all buckets containing that node.
    """
    band_bytes = 2 * _REGISTERS_PER_BAND
    node_bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {likeness.bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    node_buckets = node_bands.selectExpr("node", "n_shingles", bucket_expr)
    buckets = aggregate_by(
        node_buckets, ["bucket"], leader="min(node)", members="count(*)"
    )
    buckets = materialise(buckets.where("members > 1").drop("members"))
    collisions = skew_aware_join(
        materialise(prefilter_by_keys(node_buckets, buckets, "bucket")),
        buckets,
        ["bucket"],
        "inner",
    )
    node_leaders = materialise(collisions.drop("bucket").distinct())
    neighbourhoods = materialise(
        aggregate_by(node_leaders, ["node"], hood="min(leader)").toDF("leader", "hood")
    )
    return (
        skew_aware_join(node_leaders, neighbourhoods, ["leader"])
        .drop("leader")
        .distinct()
    )


def _filter_linkable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    likeness: NearDuplicateConfig,
    materialise: Materialiser,
) -> DataFrame:
    """Keep members whose shingle overlap with all other components combined could meet the similarity threshold."""
    member_sets = members.select("node", "root").distinct().join(shingle_sets, "node")
    shingles = materialise(
        member_sets.selectExpr("node", "root", "explode(shingles) AS shingle")
    )
    shared_shingles = aggregate_by(
        shingles, ["shingle"], is_common="min(root) != max(root)"
    ).where("is_common")
    overlap_counts = aggregate_by(
        skew_aware_join(
            shingles, materialise(shared_shingles), ["shingle"], "left_semi"
        ),
        ["node"],
        shared="count(*)",
    )
    candidates = materialise(
        members.join(overlap_counts, "node").where(
            f"100 * shared >= {likeness.percent} * n_shingles"
        )
    )
    min_set_sizes = materialise(
        aggregate_by(candidates, ["hood"], smallest="min(n_shingles)")
    )
    can_meet_threshold = (
        f"100 * shared >= {likeness.percent} * (n_shingles + smallest - shared)"
    )
    return skew_aware_join(candidates, min_set_sizes, ["hood"]).where(
        can_meet_threshold
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each block outside the largest component with itself and every other block."""
    block_expr = "IF(root = main, outer_blocks + pmod(hash(node), main_blocks), pmod(hash(node), outer_blocks))"
    other_blocks_expr = (
        "explode(sequence(0, outer_blocks - 1 + IF(root = main, 0, main_blocks)))"
    )
    return members.selectExpr(
        "hood",
        "node",
        "root",
        f"{block_expr} AS block",
        f"{other_blocks_expr} AS other",
    ).selectExpr(
        "hood",
        "node",
        "root",
        "IF(block = other, node, block) AS side",
        "shiftleft(bigint(least(block, other)), 32) + greatest(block, other) AS tile",
    )


def _verify_candidate_links(
    tile_assignments: DataFrame, shingle_sets: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return links connecting all near duplicates that share a tile and differ in both `side` and `root`."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for tile in batch["members"]
                for link in _iter_spanning_links(tile.values, likeness)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

    member_expr = "struct(node, root, side, registers, shingles)"
    tiles = aggregate_by(
        tile_assignments.join(shingle_sets.hint("merge"), "node"),
        ["hood", "tile"],
        members=f"collect_list({member_expr})",
    )
    return tiles.select("members").mapInArrow(link_tiles, "source long, target long")


def _iter_spanning_links(
    members: pa.StructArray, likeness: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    node, root, side = (
        members.field(name).to_numpy().copy() for name in ("node", "root", "side")
    )
    registers = np.frombuffer(
        b"".join(members.field("registers").to_pylist()), "<u2"
    ).reshape(len(node), -1)
    bands = registers.view(np.uint64)
    shingle_sets = [
        shingles.values.to_numpy() for shingles in members.field("shingles")
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for a in range(1, len(node)):
        unconnected = np.flatnonzero((root[:a] != root[a]) & (side[:a] != side[a]))
        band_matches = unconnected[(bands[unconnected] == bands[a]).any(axis=1)]
        match_rates = (registers[band_matches] == registers[a]).sum(
            axis=1
        ) / likeness.registers
        estimates = hyperminhash.estimate_jaccard(
            match_rates, sizes[a], sizes[band_matches]
        )
        candidates = band_matches[
            np.argsort(-estimates)[
                : np.count_nonzero(estimates >= likeness.lowest_estimate)
            ]
        ]
        # The top candidate usually connects a whole component, so verify the rest in batches of increasing size.
        batch_size = 1
        while len(candidates := candidates[root[candidates] != root[a]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                8 * batch_size,
            )
            batch_shingles = np.concatenate([shingle_sets[b] for b in batch])
            is_shared = (
                shingle_sets[a].take(
                    np.searchsorted(shingle_sets[a], batch_shingles), mode="clip"
                )
                == batch_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            for b in batch[
                100 * intersection_sizes
                >= likeness.percent * (sizes[a] + sizes[batch] - intersection_sizes)
            ]:
                if root[b] != root[a]:
                    root[root == root[a]] = root[b]
                    yield node[a], node[b]


def compute_shingle_sets(
    texts: pa.LargeBinaryArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, along with per-text offsets."""
    words = split_words(pc.ascii_lower(texts.view(pa.large_string())))
    counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + size * len(texts), np.uint64)
    padded[expand_ranges(starts, counts)] = words.hashes()
    counts = np.maximum(counts - size + 1, counts > 0)
    shingles = hash_ngrams(padded, size)[expand_ranges(starts, counts)].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.diff(offsets_to_parent_indices(offsets), prepend=-1) > 0
    is_new[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_new], sizes_to_offsets(is_new)[offsets]


def _build_shingle_lists(texts: pa.LargeBinaryArray, size: int) -> pa.ListArray:
    shingles, offsets = compute_shingle_sets(texts, size)
    return pa.ListArray.from_arrays(offsets, shingles)


def _compute_sketches(
    texts: pa.LargeBinaryArray, likeness: NearDuplicateConfig
) -> pa.StructArray:
    shingles, offsets = compute_shingle_sets(texts, likeness.shingle_words)
    registers = hyperminhash.sketch(
        shingles.view(np.uint64), offsets, likeness.registers
    )
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        ),
        registers=to_binary_array(
            registers.ravel(), np.arange(len(texts) + 1) * likeness.registers
        ).cast(pa.binary()),
    )
