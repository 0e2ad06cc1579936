import random
from collections import Counter
from collections.abc import Container

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fedstar.llm import chaining
from fedstar.llm import passages as operator
from fedstar.llm.chaining import Match
from fedstar.llm.passages import (
    PassageConfig,
    drop_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def reference_edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_repeated_word_positions(
    texts: list[str | None], size: int
) -> set[tuple[int, int]]:
    """Return (doc ID, position) for each word in an n-gram of `size` words that also occurs in an earlier document."""
    first_doc_by_hash, positions = {}, set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + size])), doc_id
                )
                < doc_id
            ):
                positions.update((doc_id, pos) for pos in range(start, start + size))
    return positions


def assert_passages_match_reference(
    matches: list, texts: list[str | None], size: int = 50
) -> set[int]:
    """Validate passages against a brute-force reference and return the IDs of documents with an exact repeat."""
    repeated = find_repeated_word_positions(texts, size)
    assert not repeated - {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }
    for row in matches:
        passage = words_of(texts[row.doc_id])[row.start_word : row.end_word]
        source = words_of(texts[row.source_doc_id])[
            row.source_start_word : row.source_end_word
        ]
        assert row.source_doc_id < row.doc_id and len(passage) >= size
        assert (
            passage == source or reference_edit_distance(passage, source) <= row.edits
        )
        assert 0 <= row.edits <= 0.2 * len(passage)
    return {doc_id for doc_id, _ in repeated}


def find_fuzzy_match_positions(text: str, source: str) -> set[int]:
    """Use full DP tables to find word positions in passages with at most 20% edits and 4 matching words at each end."""
    a = words_of(text)
    b = words_of(source)
    positions = set()
    seeds = {
        (i, j)
        for i in range(len(a) - 3)
        for j in range(len(b) - 3)
        if a[i : i + 4] == b[j : j + 4]
    }
    for start, source_start in (
        seed for seed in seeds if (seed[0] - 1, seed[1] - 1) not in seeds
    ):
        row = list(range(len(b) - source_start + 1))
        for length, x in enumerate(a[start:], 1):
            prev_row, row = row, [length]
            for j, y in enumerate(b[source_start:]):
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
                if (
                    length >= 50
                    and row[-1] <= 0.2 * length
                    and (start + length - 4, source_start + j - 3) in seeds
                ):
                    positions.update(range(start, start + length))
    return positions


def replace_words(passage: str, positions: Container[int]) -> str:
    return " ".join(
        f"other{pos}" if pos in positions else word
        for pos, word in enumerate(passage.split())
    )


def around(passage: str, seed: int) -> str:
    return f"{generate_text(30 + seed % 50, 10_000 + seed)} start{seed} {passage} end{seed} {generate_text(40, 20_000 + seed)}"


@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_edit_distance_matches_reference(a, b):
    assert chaining.edit_distance(a, b) == reference_edit_distance(a, b)


@given(
    st.sets(
        st.builds(Match, st.integers(0, 400), st.integers(0, 400), st.integers(1, 30)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_has_optimal_score(input_matches):
    def score_gap(before: Match, after: Match) -> float:
        gaps = [
            after.start - before.start - before.length,
            after.source_start - before.source_start - before.length,
        ]
        return -0.05 * sum(gaps) if min(gaps) >= 0 else float("-inf")

    matches, best_scores = sorted(input_matches), {}
    for match in matches:
        best_scores[match] = (
            match.length
            + 7
            + max(
                [
                    0,
                    *(
                        score + score_gap(before, match)
                        for before, score in best_scores.items()
                    ),
                ]
            )
        )
    chains = list(chaining.build_chains(matches, 8, max_gap=1000))
    score = sum(match.length + 7 for match in chains[0]) + sum(
        map(score_gap, chains[0], chains[0][1:])
    )
    assert abs(score - max(best_scores.values())) < 1e-6
    assert sorted(match for chain in chains for match in chain) == matches


def test_finds_all_exact_repeats_without_false_positives(spark, as_if_large):
    common_passage = generate_text(60, 1)
    lines = [generate_text(22, 100 + n) for n in range(3)]
    long_passage = generate_text(100_000, 2)
    passage_words = generate_text(52, 3).split()
    passages = [
        *[common_passage] * 150,
        *[generate_text(49, 4)] * 3,
        *(generate_text(50, 200 + n // 2) for n in range(60)),
        " ".join(passage_words[2:-1]),
        *[" ".join(passage_words)] * 2,
        *lines,
        *["\n".join(lines)] * 2,
        *(
            f"{generate_text(period, 300 + period)} " * (count // period)
            for period in range(1, 15)
            for count in (150, 400)
        ),
        f"{generate_text(70, 5)} {generate_text(70, 6)}",
        f"{generate_text(70, 6)} between {generate_text(70, 5)}",
        f"{generate_text(80, 7)} again {generate_text(80, 7)}",
        long_passage,
        long_passage[-600:],
    ]
    texts = [
        *(around(passage, n) for n, passage in enumerate(passages)),
        generate_text(50, 8),
        generate_text(50, 8),
        *EDGE_CASE_TEXTS * 2,
    ]
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id for row in matches} == assert_passages_match_reference(
        matches, texts
    )
    assert len(matches) < 2 * len(texts)


@pytest.mark.parametrize("rules", [PassageConfig(), PassageConfig(min_words=9)])
def test_covers_all_repeated_words_when_earliest_matches_are_partial(spark, rules):
    rng, size = random.Random(1), rules.min_words
    texts = [generate_text(4 * size, n) for n in range(20)]

    def sample_fragment() -> list[str]:
        if rng.random() < 0.2:
            return rng.choices(
                ["the", "of"], [30, 1], k=rng.randint(size // 2, 3 * size)
            )
        words = rng.choice(texts).split()
        return words[rng.randrange(len(words)) :][: rng.randint(size // 2, size + 10)]

    for _ in range(600):
        texts.append(
            " ".join(
                word for _ in range(rng.randint(1, 4)) for word in sample_fragment()
            )
        )
    rng.shuffle(texts)
    assert (
        len(
            assert_passages_match_reference(
                find_repeated_passages(documents(spark, texts), rules).collect(),
                texts,
                size,
            )
        )
        > 100
    )


def test_config_rejects_passages_too_short_for_a_seed():
    with pytest.raises(ValueError, match="two words in a row"):
        PassageConfig(min_words=4, max_edit_share=0.5)


def test_finds_edited_passages_with_high_coverage(spark):
    originals = [generate_text(200, n) for n in range(60)]
    passages = [
        *originals,
        *(apply_random_edits(passage, 10, n) for n, passage in enumerate(originals)),
    ]
    matches = find_repeated_passages(
        documents(spark, [around(passage, n) for n, passage in enumerate(passages)])
    ).collect()
    assert {(row.source_doc_id, row.doc_id) for row in matches} == {
        (n, n + 60) for n in range(60)
    }
    covered = {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }
    assert 0.95 * 200 * 60 < len(covered) < 1.02 * 200 * 60


def test_short_and_heavily_edited_passages_match_reference(spark):
    cases = [
        (size, percent) for size in (50, 55, 60, 80, 100) for percent in (5, 10, 15, 20)
    ] * 6
    texts = []
    for n, (size, percent) in enumerate(cases):
        passage = generate_text(size, n)
        step = -(-100 // percent)
        edited = (
            replace_words(passage, range(4, size, step))
            if n < 20
            else apply_random_edits(passage, size * percent // 100, n)
        )
        texts += [around(passage, 2 * n), around(edited, 2 * n + 1)]
    expected = {
        (n, pos)
        for n in range(1, len(texts), 2)
        for pos in find_fuzzy_match_positions(texts[n], texts[n - 1])
    }
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert_passages_match_reference(matches, texts)
    assert len({n for n, _ in expected}) > 80
    assert not expected - {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }


def test_finds_edited_passage_despite_earlier_partial_matches(spark, as_if_large):
    a, b = generate_text(30, 1), generate_text(30, 2)
    split_passages = [f"{a} {generate_text(40, 10 + n)} {b}" for n in range(3)]
    passages = [
        a,
        b,
        *split_passages,
        f"{a} {b}",
        replace_words(f"{a} {b}", range(30, 31)),
    ]
    texts = [around(passage, n) for n, passage in enumerate(passages)]
    assert to_multiset(find_repeated_passages(documents(spark, texts))) == to_multiset(
        [(6, 37, 97, 5, 36, 96, 1)]
    )


def test_finds_edited_passage_containing_only_boilerplate(spark):
    lines = [generate_text(30, n) for n in range(12)]
    joined = [f"{a} {b}" for a, b in zip(lines, lines[1:], strict=False)]
    passages = [
        *lines * 12,
        *joined,
        *(
            replace_words(passage, range(n, 60, 30 - n))
            for n, passage in enumerate(joined)
        ),
    ]
    texts = [around(passage, n) for n, passage in enumerate(passages)]
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert_passages_match_reference(matches, texts)
    assert {(row.source_doc_id, row.doc_id) for row in matches} == {
        (n, n + 11) for n in range(144, 155)
    }


def test_finds_short_passages_regardless_of_edit_positions(spark):
    rng, texts = random.Random(1), []
    cases = [(size, percent) for size in (50, 55, 60, 100) for percent in (4, 10, 20)]
    for n, (size, percent) in enumerate(cases * 40):
        edited = replace_words(
            generate_text(size, n), rng.sample(range(size), size * percent // 100)
        )
        texts += [around(generate_text(size, n), 2 * n), around(edited, 2 * n + 1)]
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert_passages_match_reference(matches, texts)
    assert all(row.source_doc_id == row.doc_id - 1 for row in matches)
    detection_counts = Counter(
        cases[doc_id // 2 % len(cases)] for doc_id in {row.doc_id for row in matches}
    )
    assert min(detection_counts[case] for case in cases) >= 39


def test_comparison_count_scales_linearly_with_document_count(spark, monkeypatch):
    counts = []

    def spy_with_excerpts(comparisons, *args, original=operator._with_excerpts):
        counts.append(comparisons.count())
        return original(comparisons, *args)

    def make_boilerplate_texts(prefix: str, suffix: str, count: int) -> list[str]:
        return [
            around(" ".join([prefix, *(f"{n}-{pos}" for pos in range(40)), suffix]), n)
            for n in range(count)
        ]

    monkeypatch.setattr(operator, "_with_excerpts", spy_with_excerpts)
    lines = generate_text(14, 1), generate_text(14, 2)
    for texts in (
        make_boilerplate_texts("at the end of", "on the other hand", 400),
        make_boilerplate_texts(*lines, 400),
        make_boilerplate_texts(*lines, 1600),
    ):
        assert find_repeated_passages(documents(spark, texts)).collect() == []
    assert counts[0] == 0 and counts[1] < 2 * 400 and counts[2] < 2 * 1600


def test_breaks_ties_by_min_id_and_searches_duplicate_ids_separately(spark):
    first = generate_text(60, 1)
    second = generate_text(60, 2)
    docs = documents(
        spark, [first, second, first, first, second], [-5, -5, 3, 2**62, 2**62]
    )
    assert to_multiset(find_repeated_passages(docs)) == to_multiset(
        (n, 0, 60, -5, 0, 60, 0) for n in (3, 2**62, 2**62)
    )


def test_drop_repeated_passages_keeps_first_occurrence(spark):
    passage = generate_text(70, 1)
    rows = [
        (2, f" so\n{passage} \n there"),
        (1, f"a {passage}"),
        (1, f"a {passage}"),
        (None, passage),
        (3, None),
    ]
    ids, texts = map(list, zip(*rows, strict=True))
    docs = documents(spark, texts, ids)
    cleaned = drop_repeated_passages(docs)
    assert cleaned.dtypes == docs.dtypes
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        [(2, " so\nthere"), *rows[1:]]
    )


@pytest.mark.parametrize("texts", [[], [None, "", "one"]])
def test_input_without_seeds_returns_no_passages(spark, texts):
    assert find_repeated_passages(documents(spark, texts)).collect() == []
