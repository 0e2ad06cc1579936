"""Generate blocking keys for equi-joining similar strings, one Arrow batch of equal-length strings at a time.

For a given common prefix, which sets the Winkler bonus, matching strings have a bounded number of unmatched
characters. A signature hashes that prefix and the multiset of remaining characters after some deletions.

Longer strings have too many deletion variants. They are represented by features such as "contains at least three e's",
using only the rare values: the presence of an uncommon feature or the absence of a common one. Features are assigned
to groups round-robin by rarity, so that all groups are equally selective. By the pigeonhole principle, two matching
strings then differ by at most two or three features in at least one group.

This finds every match, but a fixed fraction of unrelated long strings still become candidates. Approximate mode may
miss a few matches: it joins on MinHash bands of n-grams (Broder, 1997), which unrelated strings almost never share.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from fedstar.functions.similarity import (
    MAX_PREFIX,
    code_points,
    count_char_classes,
    min_required_overlap,
)

# Each feature indicates that a string has more than N characters of a given class.
NUM_CHAR_CLASSES = 128
MAX_CHAR_REPEATS = 32

_MAX_SUBSETS = 150
# Above this limit, groups are too small to be selective, so features are omitted and all such strings are candidates.
_MAX_GROUPS = 14
_NUM_BANDS = 64
# Number of n-grams per band, keyed by n-gram size.
_BAND_ROWS = {2: 4, 3: 3}
# Bands that include the prefix use one fewer row, to catch the weaker matches that the prefix bonus allows.
_PREFIXED_BANDS = 24
# At or above this length, most strings share the most common features, and many bigrams match by chance.
_LONG_STRING_LENGTH = 20


def signatures(
    texts: list[str],
    threshold: int,
    is_left: bool,
    feature_freqs: np.ndarray | None = None,
    is_exact: bool = True,
) -> list[np.ndarray]:
    """Return signature hashes per string. Matching left and right strings share one (almost always if not exact).

    `feature_freqs` is the fraction of the corpus with each feature. Any values work if both sides use the same ones.
    """
    chars = code_points(texts).reshape(len(texts), -1).astype(np.uint64)
    prefix_hashes = _splitmix64(
        _splitmix64(chars[:, :MAX_PREFIX])
        + np.arange(min(MAX_PREFIX, chars.shape[1]), dtype=np.uint64)
    )
    deletion_plan, ngram_sizes = _plan_signatures(
        chars.shape[1], threshold, is_left, is_exact
    )
    parts = [
        _compute_minhash_bands(chars, size, prefix_hashes.sum(axis=1))
        for size in ngram_sizes
    ]
    for (prefix, num_groups, both_long), specs in deletion_plan.items():
        base_hash = prefix_hashes[:, :prefix].sum(axis=1) + _splitmix64(
            np.array([2 * num_groups + both_long], np.uint64)
        )
        if num_groups:
            items = _partition_features(
                [text[prefix:] for text in texts], num_groups, feature_freqs, both_long
            )
        else:
            items = (
                np.arange(len(texts)).repeat(chars.shape[1] - prefix),
                np.sort(chars[:, prefix:]).ravel(),
            )
        for count, (text_idx, sums) in enumerate(
            _hash_deletion_variants(*items, len(texts), num_groups or 1, max(specs)[0])
        ):
            tags = np.array(
                [tag for num_deletions, tag in specs if num_deletions == count],
                np.uint64,
            )
            parts.append(
                (
                    np.tile(text_idx, len(tags)),
                    (
                        sums + _splitmix64(base_hash + tags[:, None])[:, text_idx]
                    ).ravel(),
                )
            )
    text_idx, hashes = map(np.concatenate, zip(*parts, strict=True))
    return np.split(
        hashes.view(np.int64)[np.argsort(text_idx, kind="stable")],
        np.cumsum(np.bincount(text_idx))[:-1],
    )


def _plan_signatures(
    length: int, threshold: int, is_left: bool, is_exact: bool
) -> tuple[dict, set[int]]:
    """Plan the signatures needed to match a string against candidates of every feasible length.

    Returns a mapping from (prefix length, group count, whether both strings are long) to (deletion count, tag) pairs,
    and the n-gram sizes for MinHash. A group count of 0 means raw characters. Both join sides derive the same tag.
    """
    deletion_plan = defaultdict(set)
    ngram_sizes = set()
    min_length_ratio = min_required_overlap(threshold) - 1
    for other_len in range(
        math.ceil(length * min_length_ratio), int(length / min_length_ratio) + 1
    ):
        max_len = max(length, other_len)
        min_planned_matches = min(length, other_len) + 1
        for prefix in range(min(MAX_PREFIX, length, other_len) + 1):
            matches = max(
                math.ceil(
                    min_required_overlap(threshold, prefix)
                    * length
                    * other_len
                    / (length + other_len)
                ),
                prefix,
            )
            if matches >= min_planned_matches:
                continue
            min_planned_matches = matches
            unmatched = length - matches
            other_unmatched = other_len - matches
            both_long = min(length, other_len) >= _LONG_STRING_LENGTH
            if _within_subset_limit(max_len - prefix, max_len - matches):
                num_groups = 0
                deletion_pairs = [(unmatched, other_unmatched)]
            elif is_exact:
                num_groups, max_diff = _choose_grouping(unmatched + other_unmatched)
                # A character present in only one long string may appear as a rare feature of the other.
                limits = (
                    (max_diff, max_diff) if both_long else (unmatched, other_unmatched)
                )
                deletion_pairs = [
                    (i, j)
                    for i in range(limits[0] + 1)
                    for j in range(min(limits[1], max_diff - i) + 1)
                ]
            else:
                ngram_sizes.add(
                    2 if min(length, other_len) < _LONG_STRING_LENGTH else 3
                )
                continue
            # Encode which side is longer so that two strings don't collide on a signature meant for longer candidates.
            left_is_longer = length > other_len if is_left else other_len > length
            for deletions, other_deletions in deletion_pairs:
                left, right = (
                    (deletions, other_deletions)
                    if is_left
                    else (other_deletions, deletions)
                )
                deletion_plan[prefix, num_groups, both_long].add(
                    (deletions, (left << 16 | right) << 1 | left_is_longer)
                )
    return deletion_plan, ngram_sizes


def _within_subset_limit(num_chars: int, max_deletions: int) -> bool:
    return all(
        math.comb(num_chars, num_deletions) <= _MAX_SUBSETS
        for num_deletions in range(max_deletions + 1)
    )


def _choose_grouping(unmatched: int) -> tuple[int, int]:
    """Return the group count and a bound on feature differences that holds for at least one group."""
    max_diff = 2 if unmatched < 12 else 3
    num_groups = unmatched // (max_diff + 1) + 1
    return (num_groups, max_diff) if num_groups <= _MAX_GROUPS else (_MAX_GROUPS + 1, 0)


def _partition_features(
    texts: list[str], num_groups: int, feature_freqs: np.ndarray | None, only_rare: bool
) -> tuple:
    """Bucket features by (text, group). With `only_rare`, use those where the text differs from the majority."""
    if num_groups > _MAX_GROUPS:
        return np.zeros(0, np.intp), np.zeros(0, np.uint64)
    feature_freqs = (
        np.zeros(NUM_CHAR_CLASSES * MAX_CHAR_REPEATS)
        if feature_freqs is None
        else feature_freqs
    )
    rank = np.argsort(np.argsort(abs(feature_freqs - 0.5), kind="stable"))
    has_feature = (
        count_char_classes(texts, NUM_CHAR_CLASSES)[:, None, :]
        > np.arange(MAX_CHAR_REPEATS)[:, None]
    )
    text_idx, feature_idx = np.nonzero(
        has_feature.reshape(len(texts), -1) != (feature_freqs > 0.5) & only_rare
    )
    buckets = text_idx * num_groups + rank[feature_idx] % num_groups
    order = np.argsort(buckets, kind="stable")
    return buckets[order], feature_idx[order].astype(np.uint64)


def _hash_deletion_variants(
    item_buckets: np.ndarray,
    items: np.ndarray,
    num_texts: int,
    num_groups: int,
    max_deletions: int,
) -> Iterator[tuple]:
    """Yield text indices and hashes of each bucket's remaining items after 0 to `max_deletions` deletions."""
    buckets = np.arange(num_texts * num_groups)
    hashes = _splitmix64(items + 1)
    offsets = np.searchsorted(item_buckets, np.arange(len(buckets) + 1))
    starts = offsets[:-1]
    sums = (buckets % num_groups).astype(np.uint64)
    np.add.at(sums, item_buckets, hashes)
    yield buckets // num_groups, sums
    for _ in range(max_deletions):
        num_choices = offsets[buckets + 1] - starts
        parent_idx = np.repeat(np.arange(len(buckets)), num_choices)
        delete_idx = (
            np.arange(len(parent_idx))
            + (starts - num_choices.cumsum() + num_choices)[parent_idx]
        )
        is_first_occurrence = (delete_idx == starts[parent_idx]) | (
            hashes[delete_idx] != hashes[delete_idx - 1]
        )
        parent_idx = parent_idx[is_first_occurrence]
        delete_idx = delete_idx[is_first_occurrence]
        buckets = buckets[parent_idx]
        starts = delete_idx + 1
        sums = sums[parent_idx] - hashes[delete_idx]
        yield buckets // num_groups, sums


def _compute_minhash_bands(
    chars: np.ndarray, size: int, prefix_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and MinHash bands over n-grams of length `size`, padding each end by one character."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(chars, ((0, 0), (1, 1))), size, axis=1
    )
    ngram_hashes = _splitmix64(
        (windows << 21 * np.arange(size, dtype=np.uint64)).sum(axis=2)
    )
    rows = _BAND_ROWS[size]

    def hash_band(hashes: np.ndarray, seed: int, rows: int) -> np.ndarray:
        return np.sort(_splitmix64(hashes + seed))[:, :rows].sum(axis=1)

    bands = [hash_band(ngram_hashes, seed, rows) for seed in range(_NUM_BANDS)]
    bands += [
        prefix_hashes + hash_band(ngram_hashes[:, MAX_PREFIX:], seed, rows - 1)
        for seed in range(_PREFIXED_BANDS)
    ]
    return np.tile(np.arange(len(chars)), len(bands)), np.concatenate(bands)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
