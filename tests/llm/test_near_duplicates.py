from itertools import combinations

import numpy as np
import pytest

from fedstar.llm import hyperminhash
from fedstar.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fedstar.llm.texts import splitmix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import to_multiset, index_by_key, reference_connected_components


def reference_duplicate_groups(
    texts: list[str | None],
) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs and map each ID to (shingle count, minimum ID in its component, whether it is that minimum)."""
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    ids = list(range(len(texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return {
        n: (len(shingle_sets[n]), component_id, n == component_id)
        for n, (component_id, _) in reference_connected_components(ids, edges).items()
    }


def groups(docs, **likeness) -> dict:
    return index_by_key(
        find_near_duplicate_groups(docs, NearDuplicateConfig(**likeness)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_register_match_rate_estimates_jaccard_similarity(size):
    """Check the estimates for 200 pairs of sets with a Jaccard similarity of 0.6."""
    hashes = splitmix64(np.arange(200 * size * 5 // 4)).reshape(200, -1)
    offsets = np.arange(201) * size
    left, right = (
        hyperminhash.sketch(side.ravel(), offsets, 160)
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    estimates = hyperminhash.estimate_jaccard((left == right).mean(axis=1), size, size)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() < 0.05


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = hyperminhash.sketch(
        splitmix64(np.arange(400 * 2000)), np.arange(401) * 2000, 160
    )
    collision_rate = (registers[:200, None] == registers[None, 200:]).mean()
    assert collision_rate > 1e-4
    assert (
        abs(hyperminhash.estimate_jaccard(collision_rate, 2000, 2000))
        < collision_rate / 5
    )


def test_groups_match_all_pairs_reference(spark):
    base = generate_text(300, 1)
    words = generate_text(104, 2).split()
    sliding_windows = [
        " ".join(generate_text(400, 3).split()[start : start + 200])
        for start in range(0, 200, 20)
    ]
    threshold_cases = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    short_texts = [
        "Two words",
        "two\tWORDS\n",
        "words two",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    long_text = generate_text(120_000, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *threshold_cases,
        *sliding_windows,
        *(apply_random_edits(base, n % 15, n) for n in range(30)),
        long_text,
        apply_random_edits(long_text, 500, 5),
        long_text[: len(long_text) // 2] + generate_text(60_000, 6),
    ]
    assert groups(documents(spark, texts)) == reference_duplicate_groups(texts)


def test_large_candidate_groups_preserve_edges_across_blocks(spark, as_if_large):
    """Cover a large cluster, outlying variants that match only each other, and pages sharing a passage."""
    base = generate_text(100, 1)
    passage = generate_text(70, 2)
    variants = [apply_random_edits(base, n % 7, n) for n in range(160)]
    edited_variants = [
        apply_random_edits(text, 2, 1000 + n) for n, text in enumerate(variants[::3])
    ]
    pages = [f"{passage} {generate_text(12 + n % 25, 2000 + n)}" for n in range(90)]
    edited_pages = [
        apply_random_edits(text, 1, 3000 + n) for n, text in enumerate(pages[::4])
    ]
    texts = [*variants, *edited_variants, *pages, *edited_pages, *[base] * 200]
    assert groups(
        documents(spark, texts), block_shingles=3000
    ) == reference_duplicate_groups(texts)


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(60, seed) for seed in range(3))
    docs = documents(spark, [a, a, a, b, c, c, "", ""], [None, 5, 5, None, 5, 7, 8, 8])
    result = find_near_duplicate_groups(docs).select("doc_id", "component_id", "kept")
    expected_kept = [(5, 5, True)] * 3 + [(None, None, True)] + [(8, 8, True)] * 2
    assert to_multiset(result) == to_multiset(
        [(None, 5, False), (7, 5, False), *expected_kept]
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(5, a), (None, b), (5, c), (8, ""), (8, "")]
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
