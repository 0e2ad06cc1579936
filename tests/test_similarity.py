import random
from collections import Counter, defaultdict
from itertools import groupby, product
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fedstar.functions import similarity
from fedstar.functions.signatures import NUM_CHAR_CLASSES, MAX_CHAR_REPEATS, signatures
from fedstar.functions.similarity import (
    find_top_matches,
    jaro_winkler,
    compute_char_bitsets,
    min_required_overlap,
    compute_score_upper_bounds,
)
from fedstar.operators import fuzzy
from tests.support import make_df, reference_jaro_winkler


def compute_score_matrix(left: list[str], right: list[str]) -> np.ndarray:
    left_indices, right_indices = np.divmod(
        np.arange(len(left) * len(right)), len(right)
    )
    return jaro_winkler(left, right, left_indices, right_indices).reshape(
        len(left), len(right)
    )


def misspell(text: str, alphabet: str, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(rng.randint(0, 1 + len(text) // 3)):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 2)] = rng.choices(
            alphabet, k=rng.randint(0, 2)
        )
        chars = chars or [alphabet[0]]
    return "".join(chars)


@pytest.mark.parametrize(
    ("a", "b", "score"),
    [
        ("martha", "marhta", 96),
        ("dixon", "dicksonx", 81),
        ("fpan", "fpanx", 96),
        ("fpan", "fpai", 88),
        ("austria", "australia", 92),
        ("sél", "sel", 80),
        ("a", "a", 100),
        ("ab", "ba", 0),
        ("", "", 0),
    ],
)
def test_known_scores(a, b, score):
    assert (
        compute_score_matrix([a], [b]).item()
        == compute_score_matrix([b], [a]).item()
        == score
    )


TEXT_LIST_STRATEGY = st.lists(
    st.text("abcé𝄞 ", max_size=9) | st.text("abcd", min_size=58, max_size=140),
    min_size=1,
    max_size=5,
)


@given(TEXT_LIST_STRATEGY, TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None)
def test_batch_scores_match_reference_implementation(left, right):
    assert compute_score_matrix(left, right).tolist() == [
        [reference_jaro_winkler(a, b) for b in right] for a in left
    ]


@given(TEXT_LIST_STRATEGY, TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None)
def test_scores_do_not_exceed_upper_bounds(left, right):
    assert (
        compute_score_matrix(left, right) <= compute_score_upper_bounds(left, right)
    ).all()


@pytest.mark.parametrize(("count", "most_scored"), [(1, 0.03), (3, 0.2)])
def test_top_matches_equal_brute_force_with_fewer_comparisons(
    monkeypatch, count, most_scored
):
    rng, scored_indices = random.Random(1), []
    names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 20))) for _ in range(1000)
    ]
    texts = [misspell(name, ascii_lowercase, rng) for name in names[:300]]
    entry_scores = compute_score_matrix(texts, names).reshape(300, 500, 2).max(axis=2)
    monkeypatch.setattr(
        similarity,
        "jaro_winkler",
        lambda *args: scored_indices.extend(args[2]) or jaro_winkler(*args),
    )
    top_indices, top_scores = find_top_matches(
        texts, names, np.arange(0, 1000, 2), count, np.zeros(300)
    )
    assert (top_indices == np.argsort(-entry_scores, kind="stable")[:, :count]).all()
    assert (top_scores == -np.sort(-entry_scores)[:, :count]).all()
    assert len(scored_indices) < 300 * 1000 * most_scored


def trait_shares(texts: list[str]) -> np.ndarray:
    feature_counts = np.zeros((MAX_CHAR_REPEATS, NUM_CHAR_CLASSES))
    for text in texts:
        for char_class, count in Counter(
            ord(char) % NUM_CHAR_CLASSES for char in text
        ).items():
            feature_counts[:count, char_class] += 1
    return feature_counts.ravel() / len(texts)


def compute_signature_sets(texts: list[str], *args) -> list[set[int]]:
    return [
        set(sigs.tolist())
        for _, group in groupby(texts, len)
        for sigs in signatures(list(group), *args)
    ]


def find_candidate_pairs(
    left: list[str], right: list[str], *args
) -> set[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for j, sigs in enumerate(compute_signature_sets(right, 90, False, *args)):
        for sig in sigs:
            inverted_index[sig].append(j)
    return {
        (i, j)
        for i, sigs in enumerate(compute_signature_sets(left, 90, True, *args))
        for sig in sigs
        for j in inverted_index.get(sig, ())
    }


def assert_no_match_is_filtered_out(texts: list[str], threshold: int) -> None:
    texts = sorted(texts, key=len)
    left_sigs, right_sigs = (
        compute_signature_sets(texts, threshold, is_left, trait_shares(texts))
        for is_left in (True, False)
    )
    bitsets = [int(compute_char_bitsets([text])[0]) % 2**64 for text in texts]
    matches = np.argwhere(compute_score_matrix(texts, texts) >= threshold)
    assert len(matches) >= len(texts)
    for i, j in matches:
        len_a, len_b = len(texts[i]), len(texts[j])
        overlap = min(
            len_a - (bitsets[i] & ~bitsets[j]).bit_count(),
            len_b - (bitsets[j] & ~bitsets[i]).bit_count(),
        )
        assert not left_sigs[i].isdisjoint(right_sigs[j]), (texts[i], texts[j])
        assert (
            overlap * (len_a + len_b) >= min_required_overlap(threshold) * len_a * len_b
        )


@pytest.mark.parametrize("threshold", [80, 90, 100])
def test_all_matching_short_strings_share_a_signature(threshold):
    texts = [
        "".join(chars) for size in range(1, 7) for chars in product("abc", repeat=size)
    ]
    assert_no_match_is_filtered_out(texts, threshold)


@pytest.mark.parametrize("threshold", [80, 85, 90, 95])
@pytest.mark.parametrize("size", [5, 8, 13, 24, 33, 70, 300])
def test_matching_misspellings_share_a_signature(threshold, size):
    rng = random.Random(size)
    alphabet = "abcdefghijklmnopqrstuvwxyz0é字 "
    originals = [
        "".join(rng.choices(alphabet, k=size)) for _ in range(max(1, 100 // size))
    ]
    assert_no_match_is_filtered_out(
        [misspell(text, alphabet, rng) for text in originals * 30], threshold
    )


@pytest.mark.parametrize(
    ("opening", "size", "most_meeting"),
    [
        ("", 8, 0.001),
        ("fpa", 5, 0.01),
        ("fpan", 8, 0.05),
        ("", 30, 0.06),
        ("", 48, 0.05),
        ("", 60, 0.1),
    ],
)
def test_unrelated_texts_rarely_share_a_signature(opening, size, most_meeting):
    rng = random.Random(1)
    texts = [
        opening + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        for _ in range(300)
    ]
    candidate_pairs = find_candidate_pairs(
        texts[:150], texts[150:], trait_shares(texts)
    )
    assert (
        set(
            map(
                tuple, np.argwhere(compute_score_matrix(texts[:150], texts[150:]) >= 90)
            )
        )
        <= candidate_pairs
    )
    assert len(candidate_pairs) < most_meeting * 150 * 150


@pytest.mark.parametrize("size", [14, 24, 40])
def test_candidates_include_all_matches_regardless_of_feature_frequencies(size):
    rng = random.Random(size)
    original = "".join(rng.choices(ascii_lowercase, k=size))
    texts = [misspell(original, ascii_lowercase, rng) for _ in range(15)]
    for frequencies in (
        None,
        np.random.default_rng(size).random(NUM_CHAR_CLASSES * MAX_CHAR_REPEATS) ** 100,
    ):
        assert set(
            map(tuple, np.argwhere(compute_score_matrix(texts, texts) >= 90))
        ) <= find_candidate_pairs(texts, texts, frequencies)


def test_spark_computes_feature_frequencies_from_long_texts(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "_SMALL_INPUT_BYTES", 0)
    texts = ["Velmora Family League", "e" * 50 + "é𝄞", "Aruvan Care Circle"]
    config = fuzzy._build_signature_config(
        90, make_df(spark, a=[*texts[:2], "short", None]), make_df(spark, b=texts[2:])
    )
    assert (config.trait_shares == trait_shares([text.lower() for text in texts])).all()


@pytest.mark.parametrize("size", [8, 16, 30, 130])
def test_banding_has_high_recall_and_near_linear_candidate_growth(size):
    rng, candidate_counts = random.Random(size), []
    for count in (250, 1000):
        right = ["".join(rng.choices(ascii_lowercase, k=size)) for _ in range(count)]
        pairs = sorted(
            ((misspell(text, ascii_lowercase, rng), text) for text in right),
            key=lambda pair: len(pair[0]),
        )
        left, right = map(list, zip(*pairs, strict=True))
        match_indices = np.flatnonzero(
            jaro_winkler(left, right, np.arange(count), np.arange(count)) >= 90
        )
        candidate_pairs = find_candidate_pairs(left, right, None, False)
        assert np.mean([(i, i) in candidate_pairs for i in match_indices]) > 0.95
        candidate_counts.append(len(candidate_pairs))
    assert candidate_counts[1] < 5 * candidate_counts[0]
