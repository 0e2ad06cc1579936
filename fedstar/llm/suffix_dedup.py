"""Exact substring deduplication (Lee et al., 2022) with suffix arrays over shards of the corpus.

A window is a substring of `min_bytes` bytes. The corpus is sharded so that identical windows are always co-located:

1. A window's seed is its minimizer (Roberts et al., 2004), so identical windows have identical seeds. A seed that
   occurs only once in the corpus cannot be part of a duplicate, so its windows are pruned.
2. The windows of a rare seed go to the home shard of one text that contains it. Adjacent seeds usually have the same
   home shard, so a copied passage is shuffled as a single piece. A frequent seed gets its own shard.
3. Identical pieces are deduplicated and counted. Shards that are still oversized are resharded with longer seeds, and
   finally with whole windows, so no repeated line, passage or near-duplicate cluster can skew a single task.

Each shard's suffixes are then sorted by `induced_sort`. A window is a duplicate if its suffix shares a `min_bytes`
prefix with a neighbour or its piece has multiple copies. Removals always rely on byte comparisons; hashes are only
used for partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.arrays import let, record
from fedstar.llm.corpus import ROW_KEY, join_annotations
from fedstar.llm.induced_sort import SuffixSorter
from fedstar.llm.texts import (
    flat,
    sizes_to_offsets,
    rolling_reduce,
    offsets_to_parent_indices,
    apply_text_udf,
    expand_ranges,
    struct_array,
)
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import skew_aware_join, get_shuffle_partitions
from fedstar.sources.scratch import (
    Materialiser,
    new_scratch_path,
    pin,
    qualify_path,
    temporary_pins,
)

_MAX_RARE_SEED_OCCURRENCES = 32
# A long text has a separate home shard for each block of this many bytes.
_HOME_BYTES = 1 << 14
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. Only `min_bytes` affects the result; the other fields tune execution.

    Attributes:
        min_bytes: Minimum length of a duplicate substring.
        most_pieces: Maximum number of distinct pieces in a shard before it is resharded.
        sort_bytes: Target size of a sort batch. Smaller shards are sorted together until they reach it.
        memory_bytes: Memory budget of a task's sorter, applied separately to texts and queues. The rest spills to
            the shared scratch directory, which must then be accessible to PyArrow.
    """

    min_bytes: int = 400
    most_pieces: int = 2000
    sort_bytes: int = 1 << 20
    memory_bytes: int = 48 << 20

    def __post_init__(self):
        if not 0 < self.min_bytes < _HASH_BATCH_SIZE - 1:
            raise ValueError(
                f"A repeat must have between 1 and {_HASH_BATCH_SIZE - 2} bytes."
            )


def remove_repeated_substrings(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Each output row has `doc_id`, the UTF-8 length `n_bytes`, the maximal `removed` spans (zero-based `start`,
    exclusive `end`) and the `kept` bytes, which may begin or end mid-character. All occurrences are removed, including
    the first. They may overlap or be in the same document, but never cross documents. Duplicates are detected in the
    original input only.

    Null text is treated as empty. Duplicate rows match each other, and rows with null ids are preserved. Texts are
    searched in full, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
    with temporary_pins(docs.sparkSession) as pin_temp:
        duplicate_spans = _find_repeated_spans(
            texts, rules, rules.min_bytes * 2 // 3 + 1, pin_temp
        )
        spans = aggregate_by(
            duplicate_spans, ["row_key"], spans="collect_set(struct(start, end))"
        )
        annotations = pin(
            spans.select("row_key", _union_spans(F.col("spans")).alias("removed"))
        )
    annotated = join_annotations(texts, annotations).selectExpr(
        "doc.*", "coalesce(removed, array()) AS removed"
    )
    starts = "array(0) || removed.end"
    ends = "removed.start || array(length(text))"
    kept_expr = f"binary(array_join(zip_with({starts}, {ends}, (a, b) -> string(substr(text, a + 1, b - a))), ''))"
    return annotated.selectExpr(
        "doc_id", "bigint(length(text)) AS n_bytes", "removed", f"{kept_expr} AS kept"
    )


def _union_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Sorting starts and ends independently preserves their coverage."""
    sorted_spans = F.zip_with(
        F.sort_array(spans["start"]),
        F.sort_array(spans["end"]),
        lambda a, b: record(start=a, end=b),
    )
    return _merge_consecutive_spans(
        sorted_spans, lambda span, next_span: next_span["start"] <= span["end"]
    )


def _merge_consecutive_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans of a sorted array wherever `should_merge` is true."""

    def merge(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: ~should_merge(F.get(sorted_spans, i - 1), span).eqNullSafe(
                True
            ),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda span, i: ~should_merge(span, F.get(sorted_spans, i + 1)).eqNullSafe(
                True
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(spans, merge)


def _find_repeated_spans(
    texts: DataFrame,
    rules: SubstringDedupConfig,
    choices: int,
    materialise: Materialiser,
) -> DataFrame:
    """Return the spans (`row_key`, `start`, `end`) that cover exactly the duplicate windows.

    `choices` is the initial number of candidate seeds per window.
    """
    levels = [_shard_texts(texts, rules, choices, materialise)]
    shards = []
    while True:
        distinct = materialise(
            aggregate_by(
                levels[-1],
                ["shard", "doc_id", "text", "is_periodic"],
                copies="sum(copies)",
            )
        )
        oversized_shards = aggregate_by(distinct, ["shard"], pieces="count(*)").where(
            f"pieces > {rules.most_pieces}"
        )
        if (
            choices == 1
            or (oversized_shards := materialise(oversized_shards)).isEmpty()
        ):
            break
        to_reshard, to_sort = (
            skew_aware_join(distinct, oversized_shards, ["shard"], how)
            for how in ("left_semi", "left_anti")
        )
        shards.append(to_sort)
        choices = max(choices // 16, 1)
        seed_runs = to_reshard.select(
            F.expr(ROW_KEY),
            "text",
            "copies",
            F.inline(_seed_runs_column(rules, choices)),
        )
        levels.append(
            materialise(
                _extract_span_pieces(
                    seed_runs.withColumnRenamed("seed", "shard"), rules
                )
            )
        )
    duplicate_spans = materialise(_sorted_out(union_all([*shards, distinct]), rules))
    for pieces in levels[:0:-1]:
        duplicate_spans = duplicate_spans.union(
            materialise(_map_spans_to_source(pieces, duplicate_spans))
        )
    return _map_spans_to_source(levels[0], duplicate_spans)


def _map_spans_to_source(pieces: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Convert piece-relative spans to spans in the pieces' source texts."""
    piece_offsets = pieces.selectExpr("owner", "offset", "row_key")
    joined = skew_aware_join(piece_offsets, duplicate_spans, ["row_key"], "inner")
    return joined.selectExpr(
        "owner AS row_key", "offset + start AS start", "offset + end AS end"
    )


def _seed_runs_column(rules: SubstringDedupConfig, choices: int) -> Column:
    run_schema = "struct<seed: bigint, start: int, end: int, is_periodic: boolean>"
    return apply_text_udf(
        partial(_find_seed_runs, size=rules.min_bytes, choices=choices),
        f"array<{run_schema}>",
        "text",
    )


def _extract_span_pieces(spans: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Extract the piece covering each span's windows as a new document, whose id is a second hash of its text."""
    piece_expr = f"substr(text, start + 1, end - start + {rules.min_bytes - 1}) AS text"
    pieces = spans.selectExpr(
        "row_key AS owner",
        "start AS offset",
        "shard",
        "copies",
        "is_periodic",
        piece_expr,
    )
    return pieces.selectExpr("*", "xxhash64(1, text) AS doc_id").selectExpr(
        "*", ROW_KEY
    )


def _shard_texts(
    texts: DataFrame,
    rules: SubstringDedupConfig,
    choices: int,
    materialise: Materialiser,
) -> DataFrame:
    """Split texts into pieces and assign each a `shard`. A window belongs to at most one piece."""
    seed_runs_col = _seed_runs_column(rules, choices)
    with temporary_pins(texts.sparkSession) as pin_temp:
        seed_runs = pin_temp(
            texts.select(F.expr(ROW_KEY), seed_runs_col.alias("all"))
        ).selectExpr("row_key", "inline(all)")
        seeds = aggregate_by(
            seed_runs,
            ["seed"],
            uses=f"sum(IF(is_periodic, {_MAX_RARE_SEED_OCCURRENCES + 1}, 1))",
            home=f"min(xxhash64(row_key, start DIV {_HOME_BYTES}))",
        )
        # Home shards have even ids, and the shards of frequent seeds have odd ids.
        shards = seeds.where("uses > 1").selectExpr(
            "seed",
            f"IF(uses > {_MAX_RARE_SEED_OCCURRENCES}, seed | 1, home & ~1) AS shard",
        )
        sharded_runs = skew_aware_join(seed_runs, pin_temp(shards), ["seed"], "inner")
        spans_by_row = aggregate_by(
            sharded_runs,
            ["row_key"],
            spans="sort_array(collect_set(struct(start, end, shard)))",
        )
        spans = _merge_consecutive_spans(
            F.col("spans"),
            lambda a, b: (a.end == b.start) & (a.shard == b.shard) & (a.shard % 2 == 0),
        )
        candidate_docs = join_annotations(
            texts, pin_temp(spans_by_row.withColumn("spans", spans))
        ).where("spans IS NOT NULL")
        # Merged runs may duplicate each other, so any piece may be periodic.
        merged = candidate_docs.selectExpr(
            "row_key", "doc.text", "inline(spans)", "1 AS copies", "true AS is_periodic"
        )
        return materialise(_extract_span_pieces(merged, rules))


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first * np.uint64(0x9E3779B97F4A7C15)
    combined ^= second
    return combined.byteswap(inplace=True)


def _iter_minimizers(
    data: np.ndarray, size: int, choices: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window starts where the minimizer changes, with its position and hash. Ties go to the leftmost."""
    for start in range(0, len(data) - size + 1, _HASH_BATCH_SIZE):
        block = data[start : start + _HASH_BATCH_SIZE + size - 1].astype(np.uint64)
        hashes = rolling_reduce(block, size - choices + 1, _combine_hashes)
        rank_keys = hashes * np.uint64(0xD6E8FEB86659FD93) & ~np.uint64(
            0xFFFF
        ) | np.arange(len(hashes), dtype=np.uint64)
        min_positions = rolling_reduce(rank_keys, choices, np.minimum).astype(np.uint16)
        windows = np.flatnonzero(
            np.append(True, min_positions[1:] != min_positions[:-1])
        )
        yield start + windows, start + min_positions[windows].astype(np.int64), hashes[
            min_positions[windows]
        ].view(np.int64)


def _find_seed_runs(
    texts: pa.LargeBinaryArray, size: int, choices: int
) -> pa.ListArray:
    """Return each text's runs of up to `choices` windows sharing a seed. `is_periodic` marks a seed that recurs."""
    data, offsets = flat(texts)
    windows, positions, seeds = np.hstack(
        [np.zeros((3, 1), np.int64), *_iter_minimizers(data, size, choices)]
    )
    window_limits = np.maximum(offsets[1:] - size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([windows, offsets, window_limits]))
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_in_bounds = boundaries[:-1] < window_limits[doc_idx]
    starts = boundaries[:-1][is_in_bounds]
    ends = boundaries[1:][is_in_bounds]
    doc_idx = doc_idx[is_in_bounds]
    seed_idx = np.searchsorted(windows, starts, "right") - 1
    is_run_start = (np.diff(seeds[seed_idx], prepend=0) != 0) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    chunk_counts = -((starts[first] - ends[last]) // choices)
    first = first.repeat(chunk_counts)
    last = last.repeat(chunk_counts)
    start = starts[first] + choices * expand_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    seed_runs = struct_array(
        seed=seeds[seed_idx[first]],
        start=(start - offsets[doc_idx[first]]).astype(np.int32),
        end=(np.minimum(start + choices, ends[last]) - offsets[doc_idx[first]]).astype(
            np.int32
        ),
        is_periodic=positions[seed_idx[first]] != positions[seed_idx[last]],
    )
    return pa.ListArray.from_arrays(np.searchsorted(start, offsets), seed_runs)


def _sorted_out(distinct: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Suffix-sort the shards and return the spans of each piece whose windows are duplicated in its shard."""
    spill_dir = qualify_path(
        distinct.sparkSession, new_scratch_path(distinct.sparkSession)
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        row = next(rows, None)

        def iter_shard_texts(keys: list[tuple]) -> Iterator[bytes]:
            nonlocal row
            size, shard = 0, None
            while row and (size < rules.sort_bytes or row["shard"] == shard):
                keys.append(
                    (row["doc_id"], row["version"], row["copies"], len(row["text"]))
                )
                yield row["text"]
                size, shard, row = (
                    size + len(row["text"]),
                    row["shard"],
                    next(rows, None),
                )

        while row:
            sorter = SuffixSorter(rules.min_bytes, spill_dir, rules.memory_bytes)
            suffixes = sorter.sort(iter_shard_texts(keys := []))
            yield from _iter_duplicate_spans(sorter, suffixes, keys)

    # Pieces are small but expensive to process, so the partition count must not depend on data size.
    partitioned = distinct.repartition(get_shuffle_partitions(distinct), "shard")
    with_counts = partitioned.selectExpr(
        "*",
        "xxhash64(text) AS version",
        "sum(copies) OVER (PARTITION BY shard) AS uses",
    )
    candidates = with_counts.where("uses > 1 OR is_periodic").sortWithinPartitions(
        "shard"
    )
    duplicate_spans = candidates.mapInArrow(
        find_duplicates, "doc_id bigint, version bigint, start int, end int"
    )
    return duplicate_spans.selectExpr(
        "struct(doc_id, version) AS row_key", "start", "end"
    )


def _iter_duplicate_spans(
    sorter: SuffixSorter, suffixes: Iterator[tuple], keys: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield piece-relative spans for runs of suffixes whose first window occurs more than once."""
    ids, versions, copies, sizes = np.array(keys).T
    offsets = sizes_to_offsets(sizes + 1) + 1

    def iter_prefix_matches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        carry = np.zeros(0, np.int64), np.zeros(0, bool)
        for positions, lcp in chain(suffixes, [(0, 0)]):
            positions = np.append(carry[0], positions)
            has_match = np.append(carry[1], lcp >= sorter.depth)
            carry = positions[-1], has_match[-1]
            yield positions[:-1], has_match[:-1] | has_match[1:]

    for positions, has_match in sorter.in_text_order(iter_prefix_matches()):
        piece_idx = offsets_to_parent_indices(np.searchsorted(positions, offsets))
        has_window = positions + sorter.depth <= (offsets[:-1] + sizes)[piece_idx]
        duplicates = np.flatnonzero(has_window & (has_match + copies[piece_idx] > 1))
        is_run_start = np.diff(positions[duplicates], prepend=-1) != 1
        piece_idx = piece_idx[duplicates[is_run_start]]
        first = positions[duplicates[is_run_start]]
        last = positions[duplicates[np.roll(is_run_start, -1)]]
        start = np.int32(first - offsets[piece_idx])
        end = np.int32(last - offsets[piece_idx] + sorter.depth)
        yield pa.record_batch(
            dict(
                doc_id=ids[piece_idx], version=versions[piece_idx], start=start, end=end
            )
        )
