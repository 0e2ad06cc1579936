"""Join the seeds in a corpus to their earlier occurrences without shuffling one row per seed.

Seeds are shuffled as packed arrays from blocks of texts to hash buckets, and the resulting links are shuffled back to
each block. A rare seed is linked to all its earlier occurrences. A common seed is linked only to its first occurrence,
and each block shuffles one occurrence (the leader) on behalf of the rest (its followers). This keeps the link count
linear in the seed count and avoids bucket skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fedstar.llm.spool import batch_by_size
from fedstar.llm.texts import splitmix64, sizes_to_offsets, expand_ranges, struct_array
from fedstar.operators.joins import get_shuffle_partitions

# A seed with more occurrences than this is common.
MAX_RARE_SEED_OCCURRENCES = 8

# Maps a batch of texts to chunks of seeds in text order: (row indices, start positions, hashes, shared span length).
Seeder = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, int]]
]

# Each seed is packed into 64 bits: a hash prefix, a flag set if it is common in its block, and its start within its
# holder (a text, or a segment of a very long one). Bucketing uses additional hash bits, and a collision only costs an
# extra alignment. A `place` packs the holder's index within its block (high bits) with that start (low bits).
_START_BITS = 23
_START_MASK = (1 << _START_BITS) - 1
_RECORD_DTYPES = {
    "holders": np.dtype(
        [
            ("doc_id", "<i8"),
            ("version", "<i8"),
            ("row", "<i4"),
            ("offset", "<i4"),
            ("span", "<i4"),
        ]
    ),
    "seeds": np.dtype(
        [("doc_id", "<i8"), ("offset", "<i4"), ("holder", "<i4"), ("count", "<i4")]
    ),
    "followers": np.dtype([("place", "<i8"), ("leader", "<i8"), ("count", "<i4")]),
    "links": np.dtype(
        [
            ("place", "<i8"),
            ("source_id", "<i8"),
            ("source_start", "<i4"),
            ("is_common", "?"),
        ]
    ),
}
_PACKET_SCHEMA = pa.struct(
    dict(
        route=pa.int64(),
        block=pa.int64(),
        kind=pa.string(),
        records=pa.binary(),
        seeds=pa.binary(),
    )
)
_RUN_SCHEMA = "struct<start: int, length: int, source_id: bigint, source_start: int, is_common: boolean>"

_ROWS_PER_BATCH = 256
_SEEDS_PER_BATCH = 1 << 19
_MIN_BUCKETS = 64


def find_link_runs(texts: DataFrame, seeder: Seeder, seed_count: int) -> DataFrame:
    """Return seed links merged into `runs` per `doc_id` and `version`. `seed_count` estimates the total seed count.

    A run aligns `length` positions from `start` with those from `source_start` in document `source_id`. The source is
    an earlier document, except that the first holder of a common seed (`is_common`) is linked to itself.
    """
    num_buckets = max(seed_count // _SEEDS_PER_BATCH, _MIN_BUCKETS)
    num_partitions = get_shuffle_partitions(texts)
    packet_schema = (
        "route bigint, block bigint, kind string, records binary, seeds binary"
    )

    def shuffle_by_route(packets: DataFrame) -> DataFrame:
        return packets.repartition(
            max(num_partitions, num_buckets // 8), "route"
        ).sortWithinPartitions("route")

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        seed_batches = (
            (batch.select(["doc_id", "version"]), list(seeder(batch)))
            for batch in sub_batches
        )
        blocks = batch_by_size(
            seed_batches,
            _SEEDS_PER_BATCH,
            lambda batch: len(batch[0]) + sum(len(chunk[0]) for chunk in batch[1]),
        )
        for block_index, block in enumerate(blocks):
            yield _to_record_batch(
                _route_seeds(
                    block,
                    ~(TaskContext.get().partitionId() << 32 | block_index),
                    num_buckets,
                )
            )

    def link_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in _group_by_route(batches):
            yield _to_record_batch(
                _link_bucket_seeds(packets)
                if packets[0]["kind"] == "seeds"
                else packets
            )

    def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_merge_links_into_runs, _group_by_route(batches))

    # Sort so that blocks are deterministic across task retries.
    seeds_df = texts.sortWithinPartitions("doc_id", "version").mapInArrow(
        emit_seeds, packet_schema
    )
    links_df = shuffle_by_route(seeds_df).mapInArrow(link_seeds, packet_schema)
    return shuffle_by_route(links_df).mapInArrow(
        merge_links, f"doc_id bigint, version bigint, runs array<{_RUN_SCHEMA}>"
    )


def _to_record_batch(packets: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(packets), _PACKET_SCHEMA))


def _group_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    packets = (packet for batch in batches for packet in batch.to_pylist())
    return (list(group) for _, group in groupby(packets, itemgetter("route")))


def _build_records(kind: str, *columns: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(columns, _RECORD_DTYPES[kind]).view(np.ndarray)


def _serialize_records(
    records: np.ndarray, offsets: Iterable[int] | None = None
) -> Iterator[bytes]:
    """Serialize the records between consecutive offsets, transposed into byte planes for better compression."""
    planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize).T
    )
    return (
        planes[:, start:end].tobytes()
        for start, end in pairwise((0, None) if offsets is None else offsets)
    )


def _deserialize_records(packets: list[dict], kind: str) -> np.ndarray:
    record_size = _RECORD_DTYPES[kind].itemsize
    planes = [
        np.frombuffer(packet["records"], np.uint8).reshape(record_size, -1)
        for packet in packets
        if packet["kind"] == kind
    ]
    return (
        np.hstack([np.zeros((record_size, 0), np.uint8), *planes])
        .T.ravel()
        .view(_RECORD_DTYPES[kind])
    )


def _run_length_encode(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def _sort_by_high_bits(
    values: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `values` by their high bits, along with the sorted high bits."""
    shift = np.uint64(max(64 - num_bits, len(values).bit_length()))
    sorted_keys = np.sort(
        values >> shift << shift | np.arange(len(values), dtype=np.uint64)
    )
    return (sorted_keys & (np.uint64(1) << shift) - np.uint64(1)).view(
        np.int64
    ), sorted_keys >> shift


def _route_seeds(
    seed_batches: list[tuple], block_id: int, num_buckets: int
) -> Iterator[tuple]:
    """Yield packets that route a block's seeds to hash buckets, and its holders and followers back to the block."""
    holders, chunks, row_offset = [], [], 0
    for keys, seed_chunks in seed_batches:
        for row_indices, positions, hashes, span in seed_chunks:
            run_starts, counts = _run_length_encode(
                row_indices, positions >> _START_BITS
            )
            row_indices, offsets = (
                row_indices[run_starts],
                positions[run_starts] & ~_START_MASK,
            )
            key_columns = (column.to_numpy()[row_indices] for column in keys.columns)
            holders.append(
                _build_records(
                    "holders",
                    *key_columns,
                    row_offset + row_indices,
                    offsets,
                    np.full(len(row_indices), span),
                )
            )
            chunks.append((counts, positions & _START_MASK, hashes))
        row_offset += len(keys)
    holders, (counts, positions, hashes) = np.concatenate(holders), map(
        np.concatenate, zip(*chunks, strict=True)
    )
    holder_ids = np.arange(len(holders)).repeat(counts)
    yield block_id, block_id, "holders", *_serialize_records(holders), None

    order, hash_prefixes = _sort_by_high_bits(hashes, 64)
    run_starts, sizes = _run_length_encode(hash_prefixes)
    common_candidates = np.sort(
        order[
            expand_ranges(
                run_starts[sizes > MAX_RARE_SEED_OCCURRENCES],
                sizes[sizes > MAX_RARE_SEED_OCCURRENCES],
            )
        ]
    )
    _, leaders, group_ids, sizes = np.unique_all(hashes[common_candidates])
    is_follower = (sizes[group_ids] > MAX_RARE_SEED_OCCURRENCES) & (
        leaders[group_ids] != np.arange(len(group_ids))
    )
    followers, leaders = (
        common_candidates[is_follower],
        common_candidates[leaders[group_ids[is_follower]]],
    )
    follower_positions, leader_positions = (
        holder_ids[indices] << _START_BITS | positions[indices]
        for indices in (followers, leaders)
    )
    run_starts, sizes = _run_length_encode(
        follower_positions - np.arange(len(follower_positions)),
        follower_positions - leader_positions,
    )
    yield block_id, block_id, "followers", *_serialize_records(
        _build_records(
            "followers",
            follower_positions[run_starts],
            leader_positions[run_starts],
            sizes,
        )
    ), None

    seeds = hashes & ~np.uint64(2 * _START_MASK + 1) | positions.view(np.uint64)
    seeds[leaders] |= np.uint64(1 << _START_BITS)
    bucket_ids = (hashes.astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_ids[followers] = num_buckets
    order = np.argsort(bucket_ids, kind="stable")[: len(bucket_ids) - len(followers)]
    seeds, bucket_ids, holder_ids = (
        seeds.take(order),
        bucket_ids.take(order),
        holder_ids.take(order),
    )
    run_starts, sizes = _run_length_encode(bucket_ids, holder_ids)
    run_holders = holders.take(holder_ids[run_starts])
    bucket_offsets = sizes_to_offsets(
        _run_length_encode(bucket_ids[run_starts])[1]
    ).astype(int)
    payloads = _serialize_records(
        _build_records(
            "seeds",
            run_holders["doc_id"],
            run_holders["offset"],
            holder_ids[run_starts],
            sizes,
        ),
        bucket_offsets,
    )
    for payload, (start, end) in zip(
        payloads,
        pairwise(np.append(run_starts, len(seeds))[bucket_offsets]),
        strict=True,
    ):
        yield int(bucket_ids[start]), block_id, "seeds", payload, seeds[
            start:end
        ].tobytes()


def _link_bucket_seeds(packets: list[dict]) -> Iterator[tuple]:
    """Link matching seeds within one bucket and yield packets routed back to the originating blocks."""
    seeds = np.frombuffer(b"".join(packet["seeds"] for packet in packets), np.uint64)
    records = _deserialize_records(packets, "seeds")
    order, hashes = _sort_by_high_bits(seeds, 63 - _START_BITS)
    is_shared = seeds & np.uint64(1 << _START_BITS) > 0
    match_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    is_shared[order[match_indices]] = is_shared[order[match_indices + 1]] = True
    shared_indices = np.flatnonzero(is_shared)
    seeds = seeds[shared_indices].view(np.int64)
    metadata = records.take(
        np.arange(len(records)).repeat(records["count"])[shared_indices]
    )
    doc_ids = metadata["doc_id"]
    positions = seeds & _START_MASK
    hashes = seeds >> _START_BITS + 1

    order = np.argsort(doc_ids, kind="stable")
    order = order[_sort_by_high_bits(seeds[order].view(np.uint64), 63 - _START_BITS)[0]]
    run_starts, sizes = _run_length_encode(hashes[order])
    first_ranks, ranks, is_common = *np.empty((2, len(order)), int), np.empty(
        len(order), bool
    )
    has_common_flag = np.logical_or.reduceat(
        seeds[order] >> _START_BITS & 1, run_starts
    )
    first_ranks[order], ranks[order] = run_starts.repeat(sizes), np.arange(len(order))
    is_common[order] = ((sizes > MAX_RARE_SEED_OCCURRENCES) | has_common_flag).repeat(
        sizes
    )
    link_counts = np.where(is_common, 1, ranks - first_ranks)
    targets = np.arange(len(order)).repeat(link_counts)
    sources = order[expand_ranges(first_ranks, link_counts)]
    valid_indices = np.flatnonzero(
        is_common[targets] | (doc_ids[sources] < doc_ids[targets])
    )
    targets = targets[valid_indices]
    sources = sources[valid_indices]
    packed_positions = metadata["holder"].astype(int) << _START_BITS | positions
    links = _build_records(
        "links",
        packed_positions[targets],
        doc_ids[sources],
        (metadata["offset"] + positions)[sources],
        is_common[targets],
    )
    packet_offsets = np.searchsorted(
        shared_indices[targets],
        sizes_to_offsets([len(packet["seeds"]) // 8 for packet in packets]),
    )
    for packet, payload in zip(
        packets, _serialize_records(links, packet_offsets), strict=True
    ):
        if payload:
            yield packet["block"], packet["block"], "links", payload, None


def _merge_links_into_runs(packets: list[dict]) -> pa.RecordBatch:
    """Merge one block's links into runs, returning a row for each text that has links."""
    holders, links, followers = (
        _deserialize_records(packets, kind)
        for kind in ("holders", "links", "followers")
    )
    common_indices = np.flatnonzero(links["is_common"])
    common_indices = common_indices[np.argsort(links["place"][common_indices])]
    leader_indices = common_indices[
        np.searchsorted(
            links["place"][common_indices],
            expand_ranges(followers["leader"], followers["count"]),
        )
    ]
    packed_positions = np.append(
        links["place"], expand_ranges(followers["place"], followers["count"])
    )
    source_id, source_start, is_common = (
        np.append(links[name], links[name][leader_indices])
        for name in links.dtype.names[1:]
    )
    row, offset, span = (
        holders[name].take(packed_positions >> _START_BITS)
        for name in ("row", "offset", "span")
    )
    start = offset + np.int32(packed_positions & _START_MASK)
    first_indices, length = merge_overlapping_ranges(
        start, span, row, source_id, source_start - start, is_common
    )
    fields = dict(
        source_id=source_id[first_indices],
        source_start=source_start[first_indices],
        is_common=is_common[first_indices],
    )
    text_starts, run_counts = _run_length_encode(row[first_indices])
    runs = pa.ListArray.from_arrays(
        sizes_to_offsets(run_counts),
        struct_array(start=start[first_indices], length=length, **fields),
    )
    keys = holders.take(packed_positions[first_indices[text_starts]] >> _START_BITS)
    return pa.record_batch(
        {
            "doc_id": keys["doc_id"].copy(),
            "version": keys["version"].copy(),
            "runs": runs,
        }
    )


def merge_overlapping_ranges(
    start: np.ndarray, length: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per group, returning each merged range's first input index and its length.

    Results are sorted by `group_keys`, then start. Only merged ranges need that sort; inputs are grouped by hash.
    """
    group_hash = np.zeros(len(start), np.uint64)
    for key in group_keys:
        group_hash = group_hash * np.uint64(0xD6E8FEB86659FD93) + key.astype(np.uint64)
    order = np.argsort(
        (splitmix64(group_hash) >> np.uint64(1)) + start.astype(np.uint64)
    )
    group_starts, sizes = _run_length_encode(group_hash.take(order))
    shifted_starts = np.repeat(group_starts << 32, sizes) + start.take(order)
    running_max_ends = np.maximum.accumulate(shifted_starts + length.take(order))
    first_indices = np.flatnonzero(
        shifted_starts > np.append(-1, running_max_ends)[:-1]
    )
    first_indices, length = order[first_indices], np.int32(
        running_max_ends[np.append(first_indices, len(running_max_ends))[1:] - 1]
        - shifted_starts[first_indices]
    )
    order = np.lexsort([column[first_indices] for column in (start, *group_keys[::-1])])
    return first_indices[order], length[order]
