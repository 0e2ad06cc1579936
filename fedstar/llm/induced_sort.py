"""Suffix and LCP arrays by induced sorting in external memory, based on Bingmann, Fischer and Osipov (2013).

An LMS (leftmost S-type) position is one where the symbols stop decreasing and start to increase. Once the LMS suffixes
are sorted, an ascending and a descending sweep induce the order of all others: each suffix popped from the priority
queue pushes the one that starts a symbol earlier. Its longest common prefix (LCP) length is induced with it, as one
more than the minimum LCP between two such parents. The LMS suffixes are sorted by using the same two sweeps to name
the LMS substrings, then recursing on the names.

No text or array has to fit in memory. Texts are paged, and queues and sweeps are buffered in a `Spool`.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from fedstar.llm.spool import Block, PagedArray, Spool, batch_by_size

# A symbol is either 0, the string terminator, or has its bucket (band) in the high bits.
# A bucket either covers a single symbol or fits in two batches.
_BAND_SHIFT = 16


class _Text(NamedTuple):
    symbols: PagedArray
    is_single: np.ndarray
    is_mirrored: bool = False

    def take(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.symbols.take(positions)
        max_symbol = np.uint32((len(self.is_single) + 1 << _BAND_SHIFT) - 1)
        return (max_symbol - symbols) * (symbols > 0) if self.is_mirrored else symbols

    def mirrored(self) -> "_Text":
        """Return a view with the alphabet reversed, which turns the descending sweep into an ascending one."""
        return _Text(self.symbols, np.append(True, self.is_single[:0:-1]), True)


class _BucketQueue:
    """A monotone priority queue of tuples, stored as one FIFO queue of blocks per bucket."""

    def __init__(self, spool: Spool, num_buckets: int):
        self._spool = spool
        self._blocks = defaultdict(deque)
        self._least_since = np.full(num_buckets, -1, np.int16)

    def push(self, buckets: np.ndarray, *columns: np.ndarray) -> None:
        """Enqueue tuples that are already sorted by bucket."""
        for start, end in pairwise(
            [0, *np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets)]
            if len(buckets)
            else ()
        ):
            self._blocks[int(buckets[start])].append(
                self._spool.keep(*(column[start:end] for column in columns))
            )

    def push_induced(
        self,
        pos: np.ndarray,
        prev_symbols: np.ndarray,
        lcp: np.ndarray,
        selected: np.ndarray,
    ) -> None:
        """Enqueue each selected suffix's predecessor, with the minimum `lcp` since its bucket's previous entry."""
        order, buckets, min_lcp = _regroup_by_key(
            _symbols_to_bands(prev_symbols), lcp, selected, self._least_since
        )
        self.push(buckets, pos.take(order) - 1, prev_symbols.take(order), min_lcp)

    def pop(self, bucket: int, batch_size: float) -> Iterator[list[np.ndarray]]:
        """Drain a bucket in batches of about `batch_size` tuples, including any pushed during iteration."""
        blocks = self._blocks[bucket]
        while blocks:
            loaded = (blocks.popleft().load() for _ in range(len(blocks)))
            yield next(_rebatch(loaded, batch_size))


def _symbols_to_bands(symbols: np.ndarray) -> np.ndarray:
    return (symbols >> _BAND_SHIFT).astype(np.uint16)


def _rebatch(
    batches: Iterable[Sequence[np.ndarray]], batch_size: float
) -> Iterator[list[np.ndarray]]:
    """Concatenate columnar batches until each reaches `batch_size` rows."""
    for group in batch_by_size(
        (batch for batch in batches if len(batch[0])),
        batch_size,
        lambda batch: len(batch[0]),
    ):
        yield list(map(np.concatenate, zip(*group, strict=True)))


def _regroup_by_key(
    keys: np.ndarray, lcp: np.ndarray, selected: np.ndarray, running_min: np.ndarray
) -> tuple:
    """Return the selected indices stably sorted by key, their keys, and the minimum `lcp` since each key last occurred.

    `running_min` is updated in place to carry those minima across batches, and is -1 before a key's first row.
    """
    order = selected.take(np.argsort(keys.take(selected), kind="stable"))
    keys = keys.take(order)
    is_first = np.ones(len(order) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first[:-1])
    last_rows = order[is_first[1:]]
    range_starts = np.append(0, order + 1)[:-1]
    range_starts[group_starts] = 0
    # Sparse table for range minimum queries: row n holds the minima of windows of 2 ** n values.
    # A trailing sentinel represents an empty range.
    table = np.empty(((len(lcp) + 1).bit_length(), len(lcp) + 1), np.int16)
    table[0, :-1], table[0, -1] = lcp, np.iinfo(np.int16).max
    for n in range(len(table) - 1):
        np.minimum(
            table[n, : -(1 << n)], table[n, 1 << n :], out=table[n + 1, : -(1 << n)]
        )
    min_lcp = _range_minimum(table, range_starts, order)
    min_lcp[group_starts] = np.minimum(
        min_lcp[group_starts], running_min[keys[group_starts]]
    )
    np.minimum(running_min, lcp.min(), out=running_min)
    running_min[keys[group_starts]] = _range_minimum(table, last_rows + 1, len(lcp))
    return order, keys, min_lcp


def _range_minimum(
    table: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    first = first.astype(np.int32)
    end = np.int32(last + 1)
    # The float32 exponent gives floor(log2) of the range length.
    level = ((end - first).astype(np.float32).view(np.int32) >> 23) - 127
    row_offset = level * table.shape[1]
    return np.minimum(
        table.take(row_offset + first), table.take(row_offset + end - (1 << level))
    )


def _can_induce(
    prev_symbols: np.ndarray, symbols: np.ndarray, is_seed: np.ndarray
) -> np.ndarray:
    return (prev_symbols > symbols) | (prev_symbols == symbols) & ~is_seed


class SuffixSorter:
    """Sorts the suffixes of a collection of strings by their first `depth` bytes.

    Texts and queues each keep at most `memory_bytes` in memory and spill the rest to `spill_dir`. Working arrays take
    a few hundred times `batch`, the number of suffixes processed at once.
    """

    def __init__(
        self, depth: int, spill_dir: str, memory_bytes: int, batch: int = 1 << 15
    ):
        self.depth, self.batch = depth, batch
        self.pages = Spool(spill_dir, memory_bytes)
        self.queues = Spool(spill_dir, memory_bytes)

    def sort(self, strings: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all suffixes in descending order, as batches of positions and LCP lengths with the previous suffix.

        Positions index the concatenated strings, with one separator before each. No LCP extends past a string's end.
        """

        def encode_strings(chunk: list[bytes]) -> np.ndarray:
            symbols = (
                np.frombuffer(b"\0".join([*chunk, b""]), np.uint8).astype(np.uint32) + 1
                << _BAND_SHIFT
            )
            symbols[np.cumsum([len(string) + 1 for string in chunk]) - 1] = 0
            return symbols

        paged_symbols = PagedArray(
            chain([[0]], map(encode_strings, batch_by_size(strings, self.batch))),
            np.uint32,
            self.pages,
        )
        return self._sorted(_Text(paged_symbols, np.ones(257, bool)))

    def in_text_order(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple]:
        """Sort batches of positions and values by position. Positions must be unique and values non-negative."""
        queue = _BucketQueue(self.queues, 0)
        page_size = 16 * self.batch
        num_pages = 0
        for pos, values in batches:
            page = (pos // page_size).astype(np.uint16)
            order = np.argsort(page, kind="stable")
            num_pages = max(num_pages, int(page.max(initial=0)) + 1)
            queue.push(page[order], pos[order], values[order])
        for page in range(num_pages):
            dense = np.full(page_size, -1)
            for pos, values in queue.pop(page, self.batch):
                dense[pos - page * page_size] = values
            pos = np.flatnonzero(dense >= 0)
            yield pos + page * page_size, dense[pos]

    def _sorted(self, text: _Text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lms_blocks = [
            self.queues.keep(pos, pos[text.take(pos) == 0])
            for pos in self._valleys(text)
        ]
        reduced_text, lms_positions = self._reduced(text, lms_blocks)
        terminators = (
            (pos, np.zeros(len(pos), np.int16))
            for _, pos in map(Block.load, lms_blocks)
        )
        reduced_suffixes = (
            self._reversed(self._sorted(reduced_text))
            if len(reduced_text.is_single) > 1
            else ()
        )
        for pos, lcp, _ in self._both_sweeps(
            text,
            chain(terminators, self._expanded(text, lms_positions, reduced_suffixes)),
            self.depth,
        ):
            yield pos, lcp

    def _valleys(self, text: _Text) -> Iterator[np.ndarray]:
        run_starts = np.zeros(1, np.int64)
        is_descent = np.ones(1, bool)
        for start in range(0, len(text.symbols), 2 * self.batch):
            symbols = text.take(np.arange(start, start + 2 * self.batch + 1))
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            run_starts = np.append(run_starts[-1], start + changes + 1)
            is_descent = np.append(
                is_descent[-1], (symbols[1:] < symbols[:-1]).take(changes)
            )
            yield run_starts.take(np.flatnonzero(is_descent[:-1] > is_descent[1:]))
        yield run_starts[-1:]

    def _reduced(
        self, text: _Text, lms_blocks: list[Block]
    ) -> tuple[_Text, PagedArray]:
        """Return the reduced text, which has an order-preserving name for each LMS substring, and the LMS positions.

        Each of `lms_blocks` holds LMS positions and the subset of them that are string terminators.
        """
        samples, num_names = [], 0

        def assign_names() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal num_names
            num_seen, group_ids, lms_group_ids = 0, [0], [0]
            bucketed = (
                pos.take(np.argsort(_symbols_to_bands(text.take(pos)), kind="stable"))
                for pos, _ in map(Block.load, lms_blocks)
            )
            seeds = ((pos, np.ones(len(pos), np.int16)) for pos in bucketed)
            for pos, equals_prev, is_lms in self._both_sweeps(text, seeds, None):
                lms_indices, group_ids = np.flatnonzero(is_lms), group_ids[
                    -1
                ] + np.cumsum(equals_prev == 0)
                lms_group_ids = np.append(
                    lms_group_ids[-1], group_ids.take(lms_indices)
                )
                names = num_names + np.cumsum(lms_group_ids[1:] != lms_group_ids[:-1])
                samples.extend(names[-num_seen % self.batch :: self.batch])
                num_names, num_seen = names.max(initial=num_names), num_seen + len(
                    names
                )
                yield pos[lms_indices], names

        terminators = (
            (pos, np.zeros_like(pos)) for _, pos in map(Block.load, lms_blocks)
        )
        blocks = [
            self.queues.keep(*batch)
            for batch in self.in_text_order(chain(assign_names(), terminators))
        ]
        splitters, counts = np.unique(
            num_names - np.array(samples, np.int64), return_counts=True
        )
        bucket_edges = np.unique([0, *splitters, *splitters[counts > 1] + 1, num_names])

        def encode_names(names: np.ndarray) -> np.ndarray:
            buckets = np.searchsorted(bucket_edges, num_names - names, "right")
            return (
                buckets << _BAND_SHIFT | num_names - names - bucket_edges[buckets - 1]
            ) * (names > 0)

        paged_symbols = PagedArray(
            (encode_names(block.load()[1]) for block in blocks), np.uint32, self.pages
        )
        lms_positions = PagedArray(
            (block.load()[0] for block in blocks), np.int64, self.pages
        )
        return (
            _Text(paged_symbols, np.append(True, np.diff(bucket_edges) == 1)),
            lms_positions,
        )

    def _expanded(
        self, text: _Text, lms_positions: PagedArray, reduced_suffixes: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Map suffixes of the reduced text back to `text`. Matching names give a lower bound on each LCP."""
        last_pos = 0
        for reduced_pos, reduced_lcp in reduced_suffixes:
            pos = lms_positions.take(reduced_pos)
            yield pos, self._common(
                text,
                pos,
                np.append(last_pos, pos[:-1]),
                lms_positions.take(reduced_pos + reduced_lcp) - pos,
            )
            last_pos = pos[-1]

    def _common(
        self, text: _Text, pos: np.ndarray, other_pos: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP lengths of suffix pairs, comparing from the known lower bounds in `lcp`."""
        rows, known_lcp = np.arange(len(pos)), lcp
        while len(rows):
            offsets = known_lcp + np.arange(min(4096 // len(rows) + 1, 64))[:, None]
            symbols = text.symbols.take(pos.take(rows) + offsets)
            matches = (symbols == text.symbols.take(other_pos.take(rows) + offsets)) & (
                symbols > 0
            )
            matches = (
                np.logical_and.accumulate(matches) if len(matches) > 1 else matches
            )
            lcp[rows] = known_lcp = known_lcp + matches.sum(axis=0, dtype=np.int8)
            active = np.flatnonzero(matches[-1] & (known_lcp < self.depth))
            rows = rows.take(active)
            known_lcp = known_lcp.take(active)
        return np.minimum(lcp, self.depth).astype(np.int16)

    def _reversed(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple]:
        blocks = [self.queues.keep(*batch) for batch in _rebatch(batches, self.batch)]
        boundary_lcp = 0
        while blocks:
            pos, lcp = blocks.pop().load()
            yield pos[::-1], np.append(np.int16(boundary_lcp), lcp[:0:-1])
            boundary_lcp = lcp[0]

    def _both_sweeps(
        self, text: _Text, lms_batches: Iterable[tuple], depth: int | None
    ) -> Iterator[tuple]:
        """Yield all suffixes in descending order, with their LCP lengths and whether they are LMS suffixes.

        Without a `depth`, suffixes are compared only up to the next LMS position, and the LCP is replaced by a flag:
        1 if a suffix equals the previous one, otherwise 0.
        """
        ascending = self._sweep(text, lms_batches, depth)
        l_type_suffixes = self._reversed(
            (pos[~is_seed], lcp[~is_seed]) for pos, lcp, is_seed, _ in ascending
        )
        for pos, lcp, is_seed, is_type_boundary in self._sweep(
            text.mirrored(), l_type_suffixes, depth
        ):
            yield pos, lcp, is_type_boundary & ~is_seed

    def _sweep(
        self, text: _Text, seed_batches: Iterable[tuple], depth: int | None
    ) -> Iterator[tuple]:
        """Yield the seeds and all suffixes they induce in ascending order. Each seed batch must be sorted by bucket."""
        seeds, induced = (
            _BucketQueue(self.queues, len(text.is_single)) for _ in range(2)
        )
        for pos, lcp in seed_batches:
            seeds.push(_symbols_to_bands(symbols := text.take(pos)), pos, symbols, lcp)
        last_pos = last_symbol = 0
        for bucket in range(len(text.is_single)):
            for pos, symbols, lcp, is_seed in self._band(
                text, bucket, induced, seeds, depth
            ):
                if depth:
                    boundaries = np.flatnonzero(
                        (lcp == 0) & (symbols == np.append(last_symbol, symbols[:-1]))
                    )
                    other_pos = np.where(boundaries > 0, pos[boundaries - 1], last_pos)
                    lcp[boundaries] = self._common(
                        text, pos[boundaries], other_pos, np.zeros_like(boundaries)
                    )
                prev_symbols = text.take(pos - 1)
                last_pos = pos[-1]
                last_symbol = symbols[-1]
                can_induce = _can_induce(prev_symbols, symbols, is_seed)
                induced.push_induced(pos, prev_symbols, lcp, np.flatnonzero(can_induce))
                yield pos, lcp, is_seed, ~can_induce & (prev_symbols > 0)

    def _band(
        self,
        text: _Text,
        bucket: int,
        induced: _BucketQueue,
        seeds: _BucketQueue,
        depth: int | None,
    ) -> Iterator[tuple]:
        """Yield one bucket of a sweep. Single-symbol buckets are streamed; others are small and sorted in memory."""
        is_single_symbol = text.is_single[bucket]
        batches = []
        for queue in (induced, seeds):
            for i, (pos, symbols, lcp) in enumerate(
                queue.pop(bucket, self.batch if is_single_symbol else np.inf)
            ):
                if not is_single_symbol and (symbols[1:] < symbols[:-1]).any():
                    running_min = np.full(1 << _BAND_SHIFT, -1, np.int16)
                    order, _, lcp = _regroup_by_key(
                        symbols.astype(np.uint16), lcp, np.arange(len(pos)), running_min
                    )
                    pos = pos.take(order)
                    symbols = symbols.take(order)
                if depth and queue is induced:
                    lcp += lcp < depth
                lcp *= np.append(i > 0, symbols[1:] == symbols[:-1])
                batches.append((pos, symbols, lcp, np.full(len(pos), queue is seeds)))
                if is_single_symbol:
                    yield batches.pop()
        if batches:
            yield _induce_within_band(
                text, depth or 1, *map(np.concatenate, zip(*batches, strict=True))
            )


def _induce_within_band(
    text: _Text,
    max_lcp: int,
    pos: np.ndarray,
    symbols: np.ndarray,
    lcp: np.ndarray,
    is_seed: np.ndarray,
) -> tuple:
    """Sort a bucket's suffixes with all those they induce within it, ranked by prefix doubling along parent links."""
    bucket = symbols[0] >> _BAND_SHIFT
    num_initial = len(pos)
    levels = [(pos, symbols, np.arange(num_initial))]
    frontier = np.arange(num_initial)
    frontier_is_seed = is_seed
    while len(frontier):
        prev_symbols = text.take(levels[-1][0] - 1)
        in_bucket = np.flatnonzero(
            _can_induce(prev_symbols, levels[-1][1], frontier_is_seed)
            & (prev_symbols >> _BAND_SHIFT == bucket)
        )
        levels.append(
            (levels[-1][0][in_bucket] - 1, prev_symbols[in_bucket], frontier[in_bucket])
        )
        frontier = frontier[-1] + 1 + np.arange(len(in_bucket))
        frontier_is_seed = np.False_
    pos, symbols, parent = map(np.concatenate, zip(*levels, strict=True))
    num_induced = len(pos) - num_initial
    # For equal symbols, queued suffixes sort first, then newly induced ones, then seeds.
    tiebreaker = np.append(
        np.cumsum(lcp < max_lcp) + (is_seed.astype(np.int64) << 31),
        np.full(num_induced, 1 << 30),
    )
    sort_key = (symbols & (1 << _BAND_SHIFT) - 1).astype(np.int64) << 32 | tiebreaker
    chain_rows = np.append(
        parent[num_initial:][: len(levels[1][0])], np.arange(num_initial, len(pos))
    )
    rank = np.unique_inverse(sort_key[chain_rows])[1]
    parent = np.searchsorted(chain_rows, parent[chain_rows])
    for _ in range((len(levels) - 2).bit_length()):
        rank = np.unique_inverse(rank << 32 | rank[parent])[1]
        parent = parent[parent]
    sort_key[num_initial:] += rank[chain_rows >= num_initial]
    order = np.argsort(sort_key, kind="stable")
    sort_key = sort_key.take(order)
    lcp = np.append(lcp, np.zeros(num_induced, np.int16)).take(order)
    np.putmask(lcp[1:], sort_key[1:] == sort_key[:-1], max_lcp)
    return pos.take(order), symbols.take(order), lcp, sort_key & 1 << 31 > 0
