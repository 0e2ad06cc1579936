"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al. (2024), "Fewer truncations improve language modeling". Documents longer than the context window
are first split into full windows and a remainder. Pieces are then processed from longest to shortest. Each is
assigned to the open window with the smallest remaining capacity that fits it, found with a segment tree.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. The packing plan for the
whole corpus can therefore be computed from a histogram of piece lengths, which is no larger than the window size.
This avoids leaving partially filled windows in every shard. Spark ranks the pieces of each length to map them to
their positions in the plan.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.llm.texts import (
    to_binary_array,
    flat,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    expand_ranges,
    struct_array,
)
from fedstar.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from fedstar.operators.grouping import aggregate_by
from fedstar.sources.scratch import pin


class CapacitySegmentTree:
    """Segment tree indexed by remaining capacity. Each node stores the largest open-window capacity in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        """Record whether any window has exactly this remaining capacity."""
        node = self._leaves + capacity
        self._most[node] = capacity if is_open else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity of an open window that fits `length`, or 0 if there is none."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return self._most[node] if self._most[node] >= length else 0


class Run(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned `per_sequence` at a time to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_runs(length_counts: Mapping[int, int], window: int) -> list[Run]:
    """Build a best-fit decreasing plan from piece counts by length. Cost depends on the window size, not the counts."""
    tree = CapacitySegmentTree(window)
    open_windows = defaultdict(list)
    runs, n_windows = [], 0
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            capacity = tree.tightest(length) or window
            # A window that has just received a piece remains the best fit as long as another piece fits.
            per_sequence = min(capacity // length, remaining)
            available = (
                open_windows[capacity].pop()
                if capacity < window
                else range(n_windows, n_windows + remaining // per_sequence)
            )
            used = available[: remaining // per_sequence]
            unused = available[remaining // per_sequence :]
            runs.append(
                Run(
                    length,
                    rank,
                    per_sequence * len(used),
                    used.start,
                    per_sequence,
                    window - capacity,
                )
            )
            rank = rank + per_sequence * len(used)
            n_windows = max(n_windows, used.stop)
            for windows, new_capacity in (
                (unused, capacity),
                (used, capacity - per_sequence * length),
            ):
                if windows:
                    open_windows[new_capacity].append(windows)
                tree.mark(new_capacity, bool(open_windows[new_capacity]))
    return runs


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the result into pieces of at most `window` tokens.

    Output columns are `doc_id`, `start` (token offset in the document), `length`, `ids_crc32`, `doc_tokens` and `ids`.
    A null or empty text produces only `end_id`. Duplicate rows and rows with null ids are each treated as a separate
    document. Empty input produces no pieces.
    """
    piece_type = "array<struct<start: bigint, doc_tokens: bigint, ids: binary>>"
    pieces = apply_text_udf(
        partial(
            _tokenize_and_split, vocabulary=vocabulary, window=window, end_id=end_id
        ),
        piece_type,
        "text",
    )
    exploded = docs.select("doc_id", pieces.alias("pieces")).selectExpr(
        "doc_id", "inline(pieces)"
    )
    return exploded.selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ids",
    )


def _tokenize_and_split(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary, window: int, end_id: int
) -> pa.ListArray:
    encoded, offsets = flat(vocabulary.encode(texts))
    ids = np.insert(
        encoded.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, end_id
    )
    token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
    piece_counts = -(-token_counts // window)
    doc_index = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
    start = window * expand_ranges(np.zeros_like(piece_counts), piece_counts)
    pieces = to_binary_array(
        ids, np.append(sizes_to_offsets(token_counts)[doc_index] + start, len(ids))
    ).cast(pa.binary())
    return pa.ListArray.from_arrays(
        sizes_to_offsets(piece_counts),
        struct_array(start=start, doc_tokens=token_counts[doc_index], ids=pieces),
    )


def pack_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and an `offset` in it, both contiguous from 0.

    Drop `ids` first to get the same layout without shuffling any tokens. Pieces of equal length are ranked by a
    hash, which randomises the corpus order and is independent of partitioning.
    """
    columns, pieces = pieces.columns, pin(pieces)
    length_counts = dict(pieces.groupBy("length").count().collect())
    if max(length_counts, default=0) > window:
        raise ValueError(
            f"A piece of {max(length_counts)} tokens does not fit a window of {window}."
        )
    runs = np.array(best_fit_runs(length_counts, window), np.int64).reshape(
        -1, len(Run._fields)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(runs.T), Run._fields))
    pieces_with_runs = (
        _ranked(pieces, length_counts)
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
    )
    return pieces_with_runs.where("nth >= 0 AND nth < pieces").selectExpr(
        *columns,
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def _ranked(pieces: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Rank the n pieces of each length from 0, using sqrt(n) hash buckets to limit each task to about sqrt(n) rows."""
    bucket_counts_sql = ", ".join(
        str(math.isqrt(length_counts.get(length, 1)))
        for length in range(max(length_counts, default=0) + 1)
    )
    hashed = pieces.selectExpr(
        "*", "xxhash64(doc_id, start, doc_tokens, ids_crc32) AS draw"
    )
    bucketed = hashed.selectExpr(
        "*", f"pmod(draw, array({bucket_counts_sql})[int(length)]) AS lane"
    )
    bucket_offsets = aggregate_by(
        bucketed, ["length", "lane"], size="count(*)"
    ).selectExpr(
        "length",
        "lane",
        "sum(size) OVER (PARTITION BY length ORDER BY lane) - size AS before",
    )
    return bucketed.join(bucket_offsets.hint("merge"), ["length", "lane"]).selectExpr(
        "*",
        "before + row_number() OVER (PARTITION BY length, lane ORDER BY draw) - 1 AS rank",
    )


def assemble_sequences(
    packed: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to `window`, and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (before, next) -> concat(before, next))"
    )
    return aggregate_by(packed, ["sequence_id"], pieces=sorted_pieces_expr).selectExpr(
        "sequence_id",
        f"rpad({concat_ids_expr}, {window * TOKEN_ID_DTYPE.itemsize}, X'{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}') AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
