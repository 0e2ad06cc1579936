"""Detect exact and approximate repeated passages across documents using seed-chain-align.

1. Use word n-grams as seeds, with n small enough that the allowed edits cannot break them all. `seed_links` links a
   rare seed to all its earlier occurrences, and a common seed to its first occurrence.
2. The first document containing a common seed may have only a fragment of what later documents share. Common seeds
   are therefore combined into longer seeds and linked in the same way: contiguous spans of the minimum passage
   length, which catch every exact repeat, and pairs spaced most of that length apart (Sahlin, 2021), which tolerate
   edits between them.
3. Compare a text with a source only if they could share enough seeds, then chain their links. Keep a minimum cover
   of the chains guaranteed to contain a passage, plus any other chain near a shared word that remains uncovered.
4. Align the chains word by word and extend them at both ends, using excerpts of the two texts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fedstar.llm import chaining
from fedstar.llm.arrays import remove_positions
from fedstar.llm.chaining import (
    Alignment,
    Match,
    find_minimum_cover,
    find_maximal_alignments,
)
from fedstar.llm.corpus import (
    ROW_KEY,
    join_annotations,
    frugal_jobs,
    prefilter_by_keys,
    replace_text,
)
from fedstar.llm.seed_links import find_link_runs, merge_overlapping_ranges
from fedstar.llm.texts import (
    to_binary_array,
    flat,
    hash_ngrams,
    splitmix64,
    sizes_to_offsets,
    rolling_reduce,
    apply_text_udf,
    expand_ranges,
    iter_text_slices,
)
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join, get_shuffle_partitions
from fedstar.sources.scratch import Materialiser, pin, temporary_pins

# Words are aligned as 32-bit hashes.
_WORD_HASH_DTYPE = np.dtype("<u4")
_BYTES_PER_WORD = 6
_ROWS_PER_BATCH = 4096
# Bucket width, in words, for seed pair distances. Pairs usually match if their distances differ by much less than this.
_DISTANCE_STEP = 8


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds for repeated passage detection.

    Attributes:
        min_words: Minimum passage length. Words are delimited by ASCII whitespace and must match exactly.
        max_edit_share: Maximum number of edits per word of a passage.
        max_gap: Maximum number of words between consecutive matches in a chain.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    max_gap: int = 48

    def __post_init__(self):
        if not 1 < self.seed_words <= self.min_words < 2**15:
            raise ValueError(
                "The shortest passage must keep two words in a row, and have fewer than 32,768."
            )

    @property
    def seed_words(self) -> int:
        """Seed length: the number of consecutive words guaranteed to match wherever a passage's edits occur."""
        max_edits = self.min_words * self.max_edit_share
        return math.ceil((self.min_words - max_edits) / (max_edits + 1))

    @property
    def whole_seeds(self) -> int:
        """Number of seeds in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def fewest_seeds(self) -> int:
        """Minimum number of seeds left intact in a minimum-length passage after the allowed edits."""
        return math.ceil(
            self.whole_seeds
            - self.seed_words * self.min_words * self.max_edit_share
            - 1e-6
        )


def find_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row for each passage that also occurs in a document with a smaller id.

    Output columns are `doc_id`, `start_word` and `end_word` (zero-based, end exclusive), their three `source_`
    counterparts, and the number of `edits` between the two. Passages may overlap but are never nested; ties between
    sources are broken by the smallest id. Every word of every exact repeat of at least `min_words` is covered.
    Approximate matches are searched for in every earlier document that shares two rare seeds or a rare seed pair, and
    in the first document containing each common pair. They may begin or end with mismatched words, but only if they
    also have interior edits.

    Null texts, short texts and empty input produce no passages, and repeats within one document are ignored. Rows
    with a null id are excluded because they cannot be referenced. Duplicate rows count once. Texts are never
    truncated, and other columns are ignored.
    """
    return _find_passages(docs, rules).selectExpr(
        "doc_id",
        "start AS start_word",
        "end AS end_word",
        "source_id AS source_doc_id",
        "source_start AS source_start_word",
        "source_end AS source_end_word",
        "edits",
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages` from each text, keeping the first occurrence.

    All rows and columns are preserved. If present, `n_chars` is updated to the new length.
    """
    passages = _find_passages(docs, rules).selectExpr(
        "struct(doc_id, version) AS row_key", "start", "end"
    )
    ranges_to_drop = pin(
        aggregate_by(passages, ["row_key"], cuts="collect_list(struct(start, end))")
    )
    positions_to_drop = F.expr(
        "flatten(transform(cuts, cut -> sequence(cut.start, cut.end - 1)))"
    )
    words = remove_positions(
        F.regexp_extract_all("doc.text", F.lit(r"\S+\s*"), 0), positions_to_drop
    )
    cleaned_text = F.concat(
        F.regexp_extract("doc.text", r"^\s*", 0), F.array_join(words, "")
    )
    return replace_text(
        join_annotations(docs, ranges_to_drop),
        F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(cleaned_text),
    )


def _find_passages(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    texts = (
        docs.where("doc_id IS NOT NULL")
        .selectExpr(ROW_KEY, "text")
        .select("row_key.*", "text")
    )
    with frugal_jobs(docs.sparkSession), temporary_pins(
        docs.sparkSession
    ) as materialise:
        alignments = _align_candidates(
            _with_excerpts(
                _find_alignment_candidates(texts, rules, materialise),
                texts,
                materialise,
            ),
            rules,
        )
        window_spec = "PARTITION BY doc_id, version ORDER BY start, end DESC, edits, source_id, source_start, source_end"
        prev_max_end_expr = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
        return pin(
            alignments.selectExpr("*", prev_max_end_expr)
            .where("end > coalesce(reached, 0)")
            .drop("reached")
        )


def _find_alignment_candidates(
    texts: DataFrame, rules: PassageConfig, materialise_result: Materialiser
) -> DataFrame:
    """Return candidate text and source ranges to align, with `chain` set if it is guaranteed to contain a passage."""
    with temporary_pins(texts.sparkSession) as materialise:
        total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
        seed_runs = materialise(
            find_link_runs(
                texts,
                partial(_iter_word_seeds, size=rules.seed_words),
                total_bytes // _BYTES_PER_WORD,
            )
        )
        common_count_expr = "aggregate(runs, 0L, (total, run) -> total + IF(run.is_common, run.length, 0))"
        with_common_seeds = seed_runs.where(
            f"{common_count_expr} >= {rules.fewest_seeds}"
        )
        n_common_seeds = (
            with_common_seeds.selectExpr(f"sum({common_count_expr})").first()[0] or 0
        )
        combined_seed_runs = find_link_runs(
            with_common_seeds,
            partial(_iter_combined_seeds, rules=rules),
            2 * n_common_seeds,
        )
        all_runs = _add_combined_flag(seed_runs, False).union(
            _add_combined_flag(combined_seed_runs, True)
        )
        repartitioned = all_runs.repartition(
            get_shuffle_partitions(texts), "doc_id", "version"
        )
        runs_by_doc = aggregate_by(
            repartitioned.distinct(),
            ["doc_id", "version"],
            runs="flatten(collect_list(runs))",
        )
        chain_ddl = "chain array<struct<start: int, source_start: int, length: int>>"
        return materialise_result(
            _map_batches_to_ranges(
                runs_by_doc, partial(_chain_link_runs, rules=rules), chain_ddl
            )
        )


def _add_combined_flag(link_runs: DataFrame, is_combined: bool) -> DataFrame:
    return link_runs.withColumn(
        "runs",
        F.transform(
            "runs", lambda run: run.withField("is_combined", F.lit(is_combined))
        ),
    )


def _hash_words(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks and return the hashes along with per-text offsets."""
    data, offsets = flat(texts)
    padded = np.concatenate(
        [np.insert(data, offsets, ord(" ")), np.full(8, ord(" "), np.uint8)]
    )
    is_word_byte = (padded != ord(" ")) & (
        padded - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    start, end = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T + 1
    )
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = np.zeros(len(start), np.uint64)
    word_indices = np.arange(len(start))
    position = start
    while len(word_indices):
        excess_bytes = np.maximum(position + 8 - end, 0).view(np.uint64)
        hashes[word_indices] = splitmix64(
            hashes.take(word_indices)
            + (chunks[position] << np.uint64(8) * excess_bytes)
            + excess_bytes
        )
        unfinished = np.flatnonzero(position + 8 < end)
        word_indices = word_indices.take(unfinished)
        position = position.take(unfinished) + 8
        end = end.take(unfinished)
    return hashes, np.searchsorted(start, offsets + np.arange(len(offsets)))


def _iter_word_seeds(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    row_offset = 0
    for texts in iter_text_slices(batch["text"]):
        hashes, offsets = _hash_words(texts)
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        starts = expand_ranges(offsets[:-1], counts)
        row = np.arange(row_offset, row_offset + len(texts)).repeat(counts)
        position = starts - offsets[:-1].repeat(counts)
        yield row, position, hash_ngrams(hashes, size).take(starts), 1
        row_offset += len(texts)


def _laid_out(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten a batch's runs into one array per field, with the row index in each start's high bits to separate texts."""
    start, *other_fields = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["runs"].flatten().flatten()
    )
    return (
        batch["runs"].value_parent_indices().to_numpy().astype(np.int64) << 32 | start,
        *other_fields,
    )


def _iter_combined_seeds(
    batch: pa.RecordBatch, rules: PassageConfig
) -> Iterator[tuple]:
    """Yield contiguous spans and pairs of common seeds, identifying each seed by the position of its first occurrence."""
    *fields, is_common = _laid_out(batch)
    start, length, source_id, source_start = (field[is_common] for field in fields)
    position = expand_ranges(start, length)
    passage_seeds = rules.whole_seeds
    order = np.argsort(position, kind="stable")
    position = position[order]
    seed = _hash_columns(source_id.repeat(length), expand_ranges(source_start, length))[
        order
    ]

    span_starts = np.flatnonzero(
        position[passage_seeds - 1 :]
        - position[: max(len(position) - passage_seeds + 1, 0)]
        == passage_seeds - 1
    )
    yield position[span_starts] >> 32, position[
        span_starts
    ] & 0xFFFFFFFF, rolling_reduce(seed, passage_seeds, _hash_columns)[
        span_starts
    ], passage_seeds

    # Pair each seed with the minimum-hash seed in the second half of a passage that starts with it.
    min_distance = passage_seeds // 2
    compact_position = np.cumsum(
        np.minimum(np.diff(position, prepend=-passage_seeds), passage_seeds)
    )
    sort_keys = np.full(compact_position.max(initial=0) + passage_seeds, 2**63 - 1)
    sort_keys[compact_position] = (seed >> np.uint64(34)).view(
        np.int64
    ) << 32 | np.arange(len(compact_position))
    partner = (
        rolling_reduce(sort_keys, passage_seeds - min_distance, np.minimum)[
            compact_position + min_distance
        ]
        & 0xFFFFFFFF
    )
    is_dense = (
        np.searchsorted(position, position + passage_seeds) - np.arange(len(position))
        >= rules.fewest_seeds
    )
    pair_starts = np.flatnonzero((partner < len(position)) & is_dense)
    distance = (
        position[partner[pair_starts]]
        - position[pair_starts]
        + (seed[pair_starts] % np.uint64(_DISTANCE_STEP)).view(np.int64)
    )
    pair_hashes = _hash_columns(
        seed[pair_starts], seed[partner[pair_starts]], distance // _DISTANCE_STEP
    )
    yield position[pair_starts] >> 32, position[
        pair_starts
    ] & 0xFFFFFFFF, pair_hashes, 1


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    hashes = splitmix64(columns[0])
    for column in columns[1:]:
        hashes = splitmix64(hashes + column.view(np.uint64))
    return hashes


def _chain_link_runs(batch: pa.RecordBatch, rules: PassageConfig) -> Iterator[tuple]:
    """Yield alignment candidates for a batch of texts by filtering and chaining their link runs."""
    start, length, source_id, source_start, is_common, is_combined = _laid_out(batch)
    doc_ids, row, passage_seeds = (
        batch["doc_id"].to_numpy(),
        start >> 32,
        rules.whole_seeds,
    )
    common_ranges = _RangeUnion(start[is_common], length[is_common])
    combined_keys = _hash_columns(row, source_id)[is_combined]
    first_indices, length = merge_overlapping_ranges(
        start & 0xFFFFFFFF, length, row, source_id, source_start - start
    )
    order = np.lexsort(
        (start[first_indices], source_id[first_indices], row[first_indices])
    )
    start, source_id, source_start, row = (
        field[first_indices[order]] for field in (start, source_id, source_start, row)
    )
    length = length[order]
    is_earlier = source_id < doc_ids[row]
    end = start + length
    doc_pair_key = _hash_columns(row, source_id)

    # Cluster runs that have the same source and are close enough to be chained.
    global_start = (
        np.cumsum(np.append(True, np.diff(doc_pair_key) != 0)) << 32
        | start & 0xFFFFFFFF
    )
    is_cluster_start = (
        global_start - np.append(0, np.maximum.accumulate(global_start + length))[:-1]
        > rules.max_gap
    )

    def sum_over_cluster(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.flatnonzero(is_cluster_start), dtype=int)[
            np.cumsum(is_cluster_start) - 1
        ]

    # A source may also contain the nearby common seeds. A single rare seed next to them is usually a chance match, and
    # the first document with a short boilerplate phrase is no likelier a source than any other. However, a contiguous
    # span of seeds may be an exact repeat.
    n_linked = sum_over_cluster(length)
    n_rare = sum_over_cluster(length - common_ranges.within(start, end))
    n_nearby = (
        n_linked
        + common_ranges.within(start - passage_seeds, start)
        + common_ranges.within(end, end + passage_seeds)
    )
    is_significant = (
        (n_rare > 1)
        | (n_linked > passage_seeds // 2)
        | np.isin(doc_pair_key, combined_keys)
    )
    is_contiguous = (
        common_ranges.around(end)[1] - common_ranges.around(start)[0] >= passage_seeds
    )
    is_candidate = is_earlier & (
        sum_over_cluster(
            is_significant & (n_nearby >= rules.fewest_seeds) | is_contiguous
        )
        > 0
    )
    # A tandem repeat matches the same source position many times. A few of those matches are enough to find the rest.
    is_repeat = (
        ~is_cluster_start[1:] & (np.diff(source_start) == 0) & (np.diff(length) == 0)
    )
    is_candidate[1:-1] &= ~(
        is_repeat[:-1]
        & is_repeat[1:]
        & (np.diff(start[:-1] // (passage_seeds // 2 + 1)) == 0)
    )

    runs = np.column_stack([source_id, start & 0xFFFFFFFF, source_start, length])
    offsets = np.searchsorted(row, np.arange(len(batch) + 1))
    for i in np.unique(row[is_candidate]).tolist():
        doc_slice = slice(offsets[i], offsets[i + 1])
        for candidate in _select_candidate_ranges(
            runs[doc_slice][is_candidate[doc_slice]],
            runs[doc_slice][is_earlier[doc_slice]],
            rules,
        ):
            yield doc_ids[i], batch["version"][i].as_py(), *candidate


class _RangeUnion:
    """Union of ranges, using the row-prefixed positions returned by `_laid_out`."""

    def __init__(self, start: np.ndarray, length: np.ndarray):
        first_indices, length = merge_overlapping_ranges(
            start & 0xFFFFFFFF, length, start >> 32
        )
        self._start = np.append(-(2**32), start[first_indices])
        self._length = np.append(0, length)

    def within(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Count the covered positions between each start and end."""
        range_index = np.searchsorted(self._start, [start, end]) - 1
        prefix_counts = sizes_to_offsets(self._length)[range_index] + np.minimum(
            [start, end] - self._start[range_index], self._length[range_index]
        )
        return prefix_counts[1] - prefix_counts[0]

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return the bounds of the range that contains or ends at each position, or (position, position) if none."""
        range_index = np.searchsorted(self._start, positions, "right") - 1
        start = self._start[range_index]
        end = self._start[range_index] + self._length[range_index]
        return np.where(end >= positions, [start, end], positions)


def _select_candidate_ranges(
    candidate_runs: np.ndarray, shared: np.ndarray, rules: PassageConfig
) -> Iterator[tuple]:
    """Yield a text's chains guaranteed to contain a passage, then search ranges for its uncovered `shared` words."""
    seed_words = rules.seed_words
    margin = rules.min_words
    source_chains = [
        (source_id, chain)
        for source_id, runs in groupby(candidate_runs.tolist(), itemgetter(0))
        for chain in _build_chains(sorted(Match(*run[1:]) for run in runs), rules)
    ]
    guaranteed = {}
    for source_id, chain in source_chains:
        if _get_chain_extent(chain, seed_words)[1] - chain[0].start >= margin:
            for alignment in find_maximal_alignments(
                chain,
                chaining.max_gap_edits(chain, seed_words),
                seed_words,
                rules.max_edit_share,
            ):
                if alignment.end - alignment.start >= margin:
                    guaranteed.setdefault(alignment, (source_id, chain))

    ends = np.bincount(shared[:, 1] + shared[:, 3] + seed_words - 1)
    is_uncovered = np.cumsum(np.bincount(shared[:, 1], minlength=len(ends)) - ends) > 0
    for alignment in find_minimum_cover(guaranteed):
        is_uncovered[alignment.start : alignment.end] = False
        source_id, chain = guaranteed[alignment]
        subchain = [
            match
            for match in chain
            if alignment.start <= match.start <= alignment.end - seed_words
        ]
        yield source_id, *_pad_extent(alignment, margin), subchain

    search_ranges = []
    for source_id, extent in sorted(
        (source_id, _get_chain_extent(chain, seed_words))
        for source_id, chain in source_chains
    ):
        start, end, source_start, source_end = _pad_extent(extent, margin)
        if is_uncovered[start:end].any():
            previous = search_ranges[-1] if search_ranges else (None,)
            if (
                previous[0] == source_id
                and start <= previous[2]
                and source_start <= previous[4]
                and previous[3] <= source_end
            ):
                _, start, *ends = search_ranges.pop()
                end = max(ends[0], end)
                source_start = min(ends[1], source_start)
                source_end = max(ends[2], source_end)
            search_ranges.append((source_id, start, end, source_start, source_end))
    yield from ((*search_range, None) for search_range in search_ranges)


def _build_chains(matches: list[Match], rules: PassageConfig) -> Iterator[list[Match]]:
    # Double the seed weight so that a single seed still offsets the maximum gap penalty.
    return chaining.build_chains(matches, 2 * rules.seed_words, rules.max_gap)


def _get_chain_extent(chain: list[Match], size: int) -> tuple[int, int, int, int]:
    (start, source_start, _), (last_start, last_source_start, length) = (
        chain[0],
        chain[-1],
    )
    return (
        start,
        last_start + length + size - 1,
        source_start,
        last_source_start + length + size - 1,
    )


def _pad_extent(extent: tuple, margin: int) -> tuple[int, int, int, int]:
    """Pad an extent by `margin`. The source gets a wider margin because it may contain words deleted from the text."""
    start, end, source_start, source_end, *_ = extent
    return (
        max(start - margin, 0),
        end + margin,
        max(source_start - margin * 5 // 4, 0),
        source_end + margin * 5 // 4,
    )


def _with_excerpts(
    comparisons: DataFrame, texts: DataFrame, hold: Materialiser
) -> DataFrame:
    def build_excerpt_expr(prefix: str) -> str:
        start_expr = f"{prefix}start * {_WORD_HASH_DTYPE.itemsize} + 1"
        length_expr = f"({prefix}end - {prefix}start) * {_WORD_HASH_DTYPE.itemsize}"
        return f"substring(words, {start_expr}, {length_expr}) AS {prefix}excerpt"

    candidate_texts = prefilter_by_keys(
        texts,
        comparisons.selectExpr("explode(array(doc_id, source_id)) AS doc_id"),
        "doc_id",
    )
    hashed = candidate_texts.select(
        "doc_id",
        "version",
        apply_text_udf(_serialize_word_hashes, "binary", "text").alias("words"),
    )
    word_hashes = hold(hashed.distinct())
    with_doc_excerpts = skew_aware_join(
        comparisons, word_hashes, ["doc_id", "version"]
    ).selectExpr(*comparisons.columns, build_excerpt_expr(""))
    with_source_words = skew_aware_join(
        hold(with_doc_excerpts),
        word_hashes.selectExpr("doc_id AS source_id", "words"),
        ["source_id"],
    )
    return with_source_words.selectExpr(
        *with_doc_excerpts.columns, build_excerpt_expr("source_")
    )


def _serialize_word_hashes(texts: pa.LargeBinaryArray) -> pa.BinaryArray:
    hashes, offsets = _hash_words(texts)
    return to_binary_array(hashes.astype(_WORD_HASH_DTYPE), offsets).cast(pa.binary())


def _align_candidates(comparisons: DataFrame, rules: PassageConfig) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            words = np.frombuffer(row["excerpt"], _WORD_HASH_DTYPE)
            source = np.frombuffer(row["source_excerpt"], _WORD_HASH_DTYPE)
            keys, offset, source_offset = (
                (row["doc_id"], row["version"], row["source_id"]),
                row["start"],
                row["source_start"],
            )
            chain = [
                Match(
                    m["start"] - offset, m["source_start"] - source_offset, m["length"]
                )
                for m in row["chain"] or ()
            ]
            for alignment in find_minimum_cover(
                _iter_alignments(words, source, chain, rules)
            ):
                yield *keys, *map(
                    add, alignment, (offset, offset, source_offset, source_offset, 0)
                )

    return _map_batches_to_ranges(comparisons, align_batch, "edits int")


def _iter_alignments(
    words: np.ndarray, source: np.ndarray, chain: list[Match], rules: PassageConfig
) -> Iterator[Alignment]:
    """Yield passage alignments along a chain. Reseed the excerpts if the chain is empty or has a hash collision."""
    seed_words = rules.seed_words
    min_words = rules.min_words
    max_edit_share = rules.max_edit_share
    if chain and all(
        np.array_equal(
            words[start:][: length + seed_words - 1],
            source[source_start:][: length + seed_words - 1],
        )
        for start, source_start, length in chain
    ):
        chains = [chain]
    elif chaining.may_contain_passage(words, source, min_words, max_edit_share):
        chains = list(
            _build_chains(chaining.find_exact_matches(words, source, seed_words), rules)
        )
    else:
        return
    is_visited = np.zeros(len(words), bool)
    for chain in chains:
        if (
            len(span := is_visited[slice(*_get_chain_extent(chain, seed_words)[:2])])
            >= min_words
            and not span.all()
        ):
            for alignment in find_maximal_alignments(
                chain,
                chaining.count_gap_edits(words, source, chain),
                seed_words,
                max_edit_share,
            ):
                if alignment.end - alignment.start >= min_words:
                    alignment = chaining.extend_alignment(
                        words, source, alignment, min_words, max_edit_share
                    )
                    is_visited[alignment.start : alignment.end] = True
                    yield alignment
    # Extend the remaining matches, longest first. Try each span only once, however often it repeats in the source.
    matches = (
        match
        for chain in chains
        if sum(length for *_, length in chain) >= rules.fewest_seeds
        for match in chain
    )
    for match in sorted(matches, key=lambda match: -match.length):
        anchor = Alignment(*_get_chain_extent([match], seed_words), 0)
        if 2 * is_visited[anchor.start : anchor.end].sum() <= anchor.end - anchor.start:
            is_visited[anchor.start : anchor.end] = True
            if alignment := chaining.extend_to_min_length(
                words, source, anchor, min_words, max_edit_share
            ):
                is_visited[alignment.start : alignment.end] = True
                yield alignment


def _map_batches_to_ranges(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterator[tuple]],
    extra_column_ddl: str,
) -> DataFrame:
    """Apply `batch_fn` to each batch. Output rows hold text and source keys, a range in each, and one extra column."""
    schema = StructType.fromDDL(
        f"doc_id bigint, version bigint, source_id bigint, start int, end int, source_start int, source_end int, {extra_column_ddl}"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(
            (row for batch in batches if len(batch) for row in batch_fn(batch)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return rows.mapInArrow(map_batches, schema)
