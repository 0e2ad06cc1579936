"""Vectorized Jaro-Winkler scores and bounds for an Arrow batch of strings; Spark has no built-in equivalent.

The score follows Winkler (1990), "String Comparator Metrics and Enhanced Decision Rules in the
Fellegi-Sunter Model of Record Linkage", and is floored to an integer from 0 to 100.
"""

import numpy as np

# Winkler prefix bonus: 0.1 per common leading character, up to four, applied only above a Jaro score of 0.7.
PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
PREFIX_BOOST_THRESHOLD = 0.7

_WORD_BITS = 62
_MAX_COUNTED_REPEATS = 4
_INITIAL_CANDIDATES = 8
_PAIRS_PER_BATCH = 200_000


def _lengths(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def jaro_winkler(
    left: list[str], right: list[str], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the Jaro-Winkler score of `left[left_idx[n]]` and `right[right_idx[n]]` for every n."""
    scores = np.zeros(len(left_idx), np.int32)
    longest_first = np.argsort(-_lengths(left)[left_idx], kind="stable")
    fits_word = _lengths(right)[right_idx[longest_first]] <= _WORD_BITS
    for pairs, mask_dtype in (
        (longest_first[fits_word], np.int64),
        (longest_first[~fits_word], object),
    ):
        if len(pairs):
            unique_idx, inverse_idx = np.unique(right_idx[pairs], return_inverse=True)
            scores[pairs] = _score_pairs(
                left,
                [right[n] for n in unique_idx],
                left_idx[pairs],
                inverse_idx,
                mask_dtype,
            )
    return scores


def _score_pairs(left, right, left_idx, right_idx, mask_dtype) -> np.ndarray:
    """Score pairs by scanning the left strings (sorted longest first) in lockstep, with right positions as bitmasks."""
    left_lengths = _lengths(left)
    right_lengths = _lengths(right)
    alphabet, symbols = np.unique(code_points(left + right), return_inverse=True)
    text_idx = np.repeat(np.arange(len(right)), right_lengths)
    position = (
        np.arange(len(text_idx)) - (right_lengths.cumsum() - right_lengths)[text_idx]
    )
    char_masks = np.zeros(len(right) * len(alphabet), mask_dtype)
    np.add.at(
        char_masks,
        text_idx * len(alphabet) + symbols[left_lengths.sum() :],
        1 << position.astype(mask_dtype),
    )

    a = left_lengths[left_idx]
    b = right_lengths[right_idx]
    symbol_offsets = (left_lengths.cumsum() - left_lengths)[left_idx]
    mask_offsets = right_idx * len(alphabet)
    match_distance = np.maximum(np.maximum(a, b) // 2 - 1, 0)
    window_mask = (1 << np.minimum(match_distance + 1, b).astype(mask_dtype)) - 1
    matched_mask = np.zeros(len(a), mask_dtype)
    prefix, matches, out_of_order = np.zeros((3, len(a)), np.int64)
    matches_by_position = []
    for i, n in enumerate(np.searchsorted(-a, -np.arange(a[0]))):
        equal_mask = char_masks[mask_offsets[:n] + symbols[symbol_offsets[:n] + i]]
        available_mask = equal_mask & window_mask[:n] & ~matched_mask[:n]
        matched_mask[:n] |= available_mask & -available_mask
        window_mask = (window_mask[:n] << 1) | (i < match_distance[:n])
        if i < MAX_PREFIX:
            prefix[:n] += (prefix[:n] == i) & (equal_mask & (1 << i) != 0)
        matched_idx = np.flatnonzero(available_mask != 0)
        matches_by_position.append((matched_idx, equal_mask[matched_idx]))
    for matched_idx, equal_mask in matches_by_position:
        remaining_mask = matched_mask[matched_idx]
        lowest_bit = remaining_mask & -remaining_mask
        matched_mask[matched_idx] = remaining_mask ^ lowest_bit
        matches[matched_idx] += 1
        out_of_order[matched_idx] += equal_mask & lowest_bit == 0

    in_order_ratio = (matches - out_of_order // 2) / np.maximum(matches, 1)
    jaro = (
        matches / np.maximum(a, 1) + matches / np.maximum(b, 1) + in_order_ratio
    ) / 3
    bonus = np.where(
        jaro > PREFIX_BOOST_THRESHOLD, prefix * PREFIX_WEIGHT * (1 - jaro), 0
    )
    return np.floor(100 * (jaro + bonus) + 1e-9)


def min_required_overlap(threshold: int, prefix: int = MAX_PREFIX) -> float:
    """Return the minimum m/a + m/b for strings of lengths a and b with m matching characters to reach `threshold`."""
    bonus = PREFIX_WEIGHT * prefix
    return (
        3 * max((threshold / 100 - bonus) / (1 - bonus), PREFIX_BOOST_THRESHOLD)
        - 1
        - 1e-6
    )


def compute_char_bitsets(texts: list[str]) -> np.ndarray:
    """Encode equal-length strings as 64-bit masks of the characters that occur at least once and at least twice."""
    chars = np.sort(code_points(texts).reshape(len(texts), -1).astype(np.int64))
    is_repeat = np.diff(chars, prepend=-1) == 0
    return np.bitwise_or.reduce(1 << (chars + 32 * is_repeat) % 64, axis=1)


def count_char_classes(texts: list[str], num_classes: int) -> np.ndarray:
    """Count each text's characters per class. The counts bound the number of matches between two texts."""
    buckets = (
        np.repeat(np.arange(len(texts)) * num_classes, _lengths(texts))
        + code_points(texts) % num_classes
    )
    return np.bincount(buckets, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def compute_score_upper_bounds(left: list[str], right: list[str]) -> np.ndarray:
    """Compute an upper bound on the score of every left/right pair from its character counts and common prefix."""
    a, b = _lengths(left)[:, None], _lengths(right)
    counts = [count_char_classes(texts, 64) for texts in (left, right)]
    unmatched = np.zeros((2, len(left), len(right)), int)
    for repeats in range(_MAX_COUNTED_REPEATS):
        left_bits, right_bits = (
            np.packbits(count > repeats, axis=1).view(np.uint64) for count in counts
        )
        unmatched += np.bitwise_count(
            [left_bits & ~right_bits.T, right_bits.T & ~left_bits]
        )
    matches = np.minimum(a - unmatched[0], b - unmatched[1])
    jaro = (matches / np.maximum(a, 1) + matches / np.maximum(b, 1) + (matches > 0)) / 3
    prefix_matches = (
        np.array(left, f"U{n}")[:, None] == np.array(right, f"U{n}")
        for n in range(1, MAX_PREFIX + 1)
    )
    return np.floor(
        100 * (jaro + sum(prefix_matches) * PREFIX_WEIGHT * (1 - jaro)) + 1e-6
    ).astype(np.int32)


def find_top_matches(
    texts: list[str],
    names: list[str],
    entry_offsets: np.ndarray,
    count: int,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each text's top `count` entries, whose names start at `entry_offsets`.

    Entries with the highest upper bounds are scored first to set a cutoff. Remaining names are scored only if their
    upper bound reaches it. Scores below a text's value in `min_scores` may be underestimated.
    """
    best = np.zeros((2, len(texts), count), np.int32)
    batch_size = max(_PAIRS_PER_BATCH // max(len(names), 1), 1)
    name_to_entry = np.searchsorted(entry_offsets, np.arange(len(names)), "right") - 1

    def get_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        entry_scores = np.maximum.reduceat(scores, entry_offsets, axis=1)
        top_idx = np.argsort(-entry_scores.astype(np.int8), axis=1, kind="stable")[
            :, :k
        ]
        return top_idx, np.take_along_axis(entry_scores, top_idx, axis=1)

    for start in range(0, len(texts) if count else 0, batch_size):
        batch = slice(start, start + batch_size)
        bounds = compute_score_upper_bounds(texts[batch], names)
        scores = np.full_like(bounds, -1)
        pairs = np.nonzero(
            (
                get_top_k(bounds, _INITIAL_CANDIDATES * count)[0][:, :, None]
                == name_to_entry
            ).any(axis=1)
        )
        scores[pairs] = jaro_winkler(texts[batch], names, *pairs)
        cutoff = np.maximum(get_top_k(scores, count)[1][:, -1], min_scores[batch])
        pairs = np.nonzero((scores < 0) & (bounds >= cutoff[:, None]))
        scores[pairs] = jaro_winkler(texts[batch], names, *pairs)
        best[:, batch] = get_top_k(scores, count)
    return best[0], best[1]
