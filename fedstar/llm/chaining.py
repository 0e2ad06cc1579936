"""Collinear chaining of seed matches between two texts, and word-level alignment along a chain.

Chaining follows Abouelhoda and Ohlebusch (2005). Alignment uses the furthest-reaching diagonals of Ukkonen (1985).
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, pairwise, product
from typing import NamedTuple

import numpy as np

from fedstar.llm.texts import hash_ngrams, sizes_to_offsets

# Chain score penalty, in words, for each word skipped between two matches in either text.
_GAP_COST = 0.05
# Stop extending an end after this many consecutive edits without enough matching words to offset them.
_MAX_STALLED_STEPS = 5
# Multiplier on the edit budget of a minimum-length passage, since the extended alignment may be longer.
_EDIT_SLACK = 1.3
_UNREACHABLE = -(1 << 29)


class Match(NamedTuple):
    """A span of `length` words matched to a span of the same length in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A word range, its matching source range, and the count of insertions, deletions and substitutions needed."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def may_contain_passage(
    words: np.ndarray, source: np.ndarray, min_words: int, max_edit_ratio: float
) -> bool:
    """Check whether any span of at least `min_words` could match, counting one edit per word absent from the source."""
    in_source = np.fromiter(
        map(set(source.tolist()).__contains__, words.tolist()), bool, len(words)
    )
    prefix_scores = max_edit_ratio * np.arange(len(words) + 1) - sizes_to_offsets(
        ~in_source
    )
    return bool(
        (
            prefix_scores[min_words:] + 1e-6
            >= np.minimum.accumulate(prefix_scores[:-min_words])
        ).any()
    )


def find_exact_matches(words: np.ndarray, source: np.ndarray, size: int) -> list[Match]:
    """Find maximal runs of matching `size`-word seeds between a text and a source.

    A run ends one word into its last seed, so that runs on either side of an edit never overlap.
    Only seeds preceded by different words are paired, since the others continue an existing run. This avoids a
    quadratic number of matches on repetitive text.
    """
    text_hashes = hash_ngrams(words, size)
    source_hashes = hash_ngrams(source, size)
    seed_index = defaultdict(lambda: defaultdict(list))
    matches = []
    text_seeds = text_hashes.tolist()
    source_seeds = source_hashes.tolist()
    shared_seeds = set(text_seeds).intersection(source_seeds)
    for source_start, (seed, prev_source_word) in enumerate(
        zip(source_seeds, [-1, *source.tolist()], strict=False)
    ):
        if seed in shared_seeds:
            seed_index[seed][prev_source_word].append(source_start)
    for start, (seed, prev_word) in enumerate(
        zip(text_seeds, [-2, *words.tolist()], strict=False)
    ):
        for prev_source_word, source_starts in (
            seed_index[seed].items() if seed in shared_seeds else ()
        ):
            for source_start in source_starts if prev_source_word != prev_word else ():
                max_length = min(
                    len(text_hashes) - start, len(source_hashes) - source_start
                )
                matches.append(
                    Match(
                        start,
                        source_start,
                        int(
                            (
                                text_hashes[start : start + max_length]
                                != source_hashes[
                                    source_start : source_start + max_length
                                ]
                            ).argmax()
                        )
                        or max_length,
                    )
                )
    return sorted(matches)


def build_chains(
    matches: Sequence[Match], seed_words: int, max_gap: int
) -> Iterator[list[Match]]:
    """Group matches, sorted by start, into collinear chains, yielding the highest-scoring first.

    A sweep line over the text activates each match once it has ended. A Fenwick tree over source end positions then
    finds the best predecessor in logarithmic time, because a linear gap cost decomposes into one term per match.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    source_ends = sorted({match.source_start + match.length for match in matches})
    tree = [(0.0, -1)] * (len(source_ends) + 1)
    pending = sorted(
        range(len(matches)), key=lambda i: -matches[i].start - matches[i].length
    )
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while pending and (ended := matches[pending[-1]]).start + ended.length <= start:
            i = pending.pop()
            candidate = (
                scores[i]
                + _GAP_COST * (ended.start + ended.source_start + 2 * ended.length),
                i,
            )
            node = bisect_right(source_ends, ended.source_start + ended.length)
            while node < len(tree):
                tree[node] = max(tree[node], candidate)
                node += node & -node
        gap_penalty = _GAP_COST * (start + source_start)
        best = (gap_penalty, -1)
        node = bisect_right(source_ends, source_start)
        while node:
            best = max(best, tree[node])
            node -= node & -node
        scores.append(best[0] - gap_penalty + length + seed_words - 1)
        predecessors.append(best[1])

    used = {-1}
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i not in used and (
            not chain or _gap_length(matches[i], chain[-1]) <= max_gap
        ):
            used.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _gap_length(prev_match: Match, next_match: Match) -> int:
    return (
        max(
            next_match.start - prev_match.start,
            next_match.source_start - prev_match.source_start,
        )
        - prev_match.length
    )


def edit_distance(a: list[int], b: list[int]) -> int:
    """Return the Levenshtein distance between two lists.

    Stores each DP column's vertical deltas as bit vectors (Myers, 1999), so it is also fast for dissimilar lists.
    """
    word_masks, full_mask = {}, (1 << len(a)) - 1
    for pos, word in enumerate(a):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    vert_plus, vert_minus = full_mask, 0
    for word in b:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (vert_plus & diag_zero) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & full_mask
        vert_minus = horiz_plus & diag_zero & full_mask
    return len(b) + vert_plus.bit_count() - vert_minus.bit_count()


def _iter_extensions(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the longest prefix alignment ending in a match for each edit budget from 0, as (a_end, b_end, edits)."""
    best = (0, 0, 0)
    frontier = [0]
    len_a = len(a)
    len_b = len(b)
    for edits in count():
        # The frontier holds the furthest position reached in `a` on each diagonal.
        for i, pos in enumerate(frontier):
            diagonal = i - edits
            end = len_a if len_a + diagonal < len_b else len_b - diagonal
            if pos > end:
                frontier[i] = end if end >= 0 <= end + diagonal else _UNREACHABLE
            elif 0 <= pos < end and a[pos] == b[pos + diagonal]:
                while pos < end and a[pos] == b[pos + diagonal]:
                    pos += 1
                frontier[i] = pos
                if pos > best[0]:
                    best = pos, pos + diagonal, edits
        yield best
        padded = [_UNREACHABLE, _UNREACHABLE, *frontier, _UNREACHABLE, _UNREACHABLE]
        frontier = [
            max(lower, same + 1, upper + 1)
            for lower, same, upper in zip(padded, padded[1:], padded[2:], strict=False)
        ]


def _get_bidirectional_extensions(
    words: np.ndarray, source: np.ndarray, core: Alignment, max_extension: int
) -> list[Iterator[tuple]]:
    """Return the `_iter_extensions` iterators for the left and right ends of an alignment."""
    before = words[: core.start][::-1], source[: core.source_start][::-1]
    after = words[core.end :], source[core.source_end :]
    return [
        _iter_extensions(a[:max_extension].tolist(), b[: 2 * max_extension].tolist())
        for a, b in (before, after)
    ]


def _apply_extensions(
    core: Alignment, left: tuple[int, int, int], right: tuple[int, int, int]
) -> Alignment:
    text_span = (core.start - left[0], core.end + right[0])
    source_span = (core.source_start - left[1], core.source_end + right[1])
    return Alignment(*text_span, *source_span, core.edits + left[2] + right[2])


def extend_alignment(
    words: np.ndarray,
    source: np.ndarray,
    core: Alignment,
    max_extension: int,
    max_edit_ratio: float,
) -> Alignment:
    """Extend both ends of an alignment, accepting each added span whose edits stay within `max_edit_ratio`."""

    def select_best_extension(extensions: Iterator[tuple]) -> tuple[int, int, int]:
        best = next(extensions)
        for edits, candidate in enumerate(extensions, 1):
            if max_edit_ratio * (candidate[0] - best[0]) >= candidate[2] - best[2]:
                best = candidate
            if edits >= best[2] + _MAX_STALLED_STEPS:
                return best

    return _apply_extensions(
        core,
        *map(
            select_best_extension,
            _get_bidirectional_extensions(words, source, core, max_extension),
        ),
    )


def extend_to_min_length(
    words: np.ndarray,
    source: np.ndarray,
    core: Alignment,
    min_words: int,
    max_edit_ratio: float,
) -> Alignment | None:
    """Extend a short alignment to `min_words` with the fewest edits, or return None if it needs too many.

    The edit ratio applies to the whole alignment rather than to each added span. The high-confidence region extends
    as far as matching words outnumber edits. The ends beyond it may add up to twice that region's edits, so a chance
    word match cannot turn a shorter exact quotation into a passage.
    """
    text_window = words[max(core.end - min_words, 0) : core.start + min_words]
    source_window = source[
        max(core.source_start - min_words, 0) : core.source_end + min_words
    ]
    if not may_contain_passage(
        text_window, source_window, min_words, _EDIT_SLACK * max_edit_ratio
    ):
        return None
    max_steps = int(_EDIT_SLACK * min_words * max_edit_ratio) + 1
    extensions_by_side = [
        sorted(set(islice(side, max_steps)))
        for side in _get_bidirectional_extensions(words, source, core, 2 * min_words)
    ]
    high_confidence_edits = sum(
        max(side, key=lambda extension: min(extension[:2]) - 2 * extension[2])[2]
        for side in extensions_by_side
    )
    candidates = []
    for ends in product(*extensions_by_side) if high_confidence_edits else ():
        alignment = _apply_extensions(core, *ends)
        missing_words = max(min_words - (alignment.end - alignment.start), 0)
        if alignment.edits + missing_words <= min(
            max_edit_ratio * (alignment.end - alignment.start + missing_words),
            3 * high_confidence_edits,
        ):
            candidates.append((missing_words, alignment.edits, alignment))
    if not candidates:
        return None
    missing_words, _, alignment = min(candidates)
    right_padding = min(
        max(missing_words - alignment.start, missing_words // 2),
        len(words) - alignment.end,
    )
    ends = (missing_words - right_padding, alignment.source_start), (
        right_padding,
        len(source) - alignment.source_end,
    )
    return _apply_extensions(
        alignment, *((added, min(added, available), added) for added, available in ends)
    )


def count_gap_edits(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match]
) -> list[int]:
    """Return the edit distance of each gap between consecutive matches in a chain."""
    return [
        edit_distance(
            words[start + length : next_match.start].tolist(),
            source[source_start + length : next_match.source_start].tolist(),
        )
        for (start, source_start, length), next_match in pairwise(chain)
    ]


def max_gap_edits(chain: Sequence[Match], size: int) -> list[int]:
    """Return upper bounds on `count_gap_edits` without the texts, counting every word outside the seeds as an edit."""
    gaps = (
        (
            next_match.start - start - length,
            next_match.source_start - source_start - length,
        )
        for (start, source_start, length), next_match in pairwise(chain)
    )
    return [max(gap) - min(*gap, size - 1) for gap in gaps]


def find_maximal_alignments(
    chain: Sequence[Match], gap_edits: list[int], size: int, max_edit_ratio: float
) -> Iterator[Alignment]:
    """Yield the maximal spans of a chain from `find_exact_matches` whose `gap_edits` stay within `max_edit_ratio`."""
    cumulative_edits = sizes_to_offsets(gap_edits)
    ends = np.array([start + length + size - 1 for start, _, length in chain])
    covered_end = 0
    for first, (start, source_start, _) in enumerate(chain):
        last = (
            first
            + np.flatnonzero(
                cumulative_edits[first:] - cumulative_edits[first]
                <= max_edit_ratio * (ends[first:] - start)
            )[-1]
        )
        if ends[last] > covered_end:
            covered_end = int(ends[last])
            diagonal = chain[last].source_start - chain[last].start
            yield Alignment(
                start,
                covered_end,
                source_start,
                covered_end + diagonal,
                int(cumulative_edits[last] - cumulative_edits[first]),
            )
        if last == len(gap_edits):
            return


def find_minimum_cover(alignments: Iterable[Alignment]) -> list[Alignment]:
    """Return the fewest alignments covering the same words. Repetitive text aligns redundantly at every repeat."""
    cover = []
    for alignment in sorted(
        alignments,
        key=lambda alignment: (alignment.start, -alignment.end, alignment.edits),
    ):
        if not cover or alignment.end > cover[-1].end:
            if len(cover) > 1 and alignment.start <= cover[-2].end:
                cover.pop()
            cover.append(alignment)
    return cover
