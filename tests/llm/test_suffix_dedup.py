import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fedstar.llm import suffix_dedup
from fedstar.llm.induced_sort import SuffixSorter
from fedstar.llm.queries import bytes_without_repeats
from fedstar.llm.suffix_dedup import SubstringDedupConfig, remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset


def assert_sorted(strings: list[bytes], sorter: SuffixSorter) -> None:
    suffixes, start = {}, 1
    for string in strings:
        suffixes |= {
            start + offset: string[offset : offset + sorter.depth]
            for offset in range(len(string))
        }
        start += len(string) + 1
    actual = [
        pair for batch in sorter.sort(strings) for pair in zip(*batch, strict=True)
    ]
    expected = sorted(suffixes.values(), reverse=True)
    assert [suffixes.pop(offset) for offset, _ in actual] == expected
    assert [lcp for _, lcp in actual] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]


def reference_substring_dedup(texts: list[str | None], size: int) -> list[tuple]:
    """Return each text's byte length, removed spans and remaining bytes by brute-force window counting."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[offset : offset + size]
        for text in encoded
        for offset in range(len(text) - size + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - size + 1):
            if window_counts[text[offset : offset + size]] > 1:
                removal_mask[offset : offset + size] = b"\1" * size
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                len(text),
                tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
                remaining,
            )
        )
    return results


def assert_matches_reference(
    spark, texts: list[str | None], rules: SubstringDedupConfig, ids: list | None = None
) -> None:
    actual = remove_repeated_substrings(documents(spark, texts, ids), rules).collect()
    expected = zip(
        ids or range(len(texts)),
        reference_substring_dedup(texts, rules.min_bytes),
        strict=True,
    )
    assert to_multiset(
        (row.doc_id, (row.n_bytes, tuple(row.removed), bytes(row.kept)))
        for row in actual
    ) == to_multiset(expected)


BYTE_STRING_STRATEGY = st.builds(
    bytes.__mul__,
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=25).map(bytes),
    st.integers(1, 6),
)


@given(
    st.lists(BYTE_STRING_STRATEGY, max_size=6),
    st.sampled_from([1, 4, 400]),
    st.sampled_from([8, 50, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort(strings, depth, batch_size):
    assert_sorted(
        strings + strings[:2], SuffixSorter(depth, "never used", 1 << 24, batch_size)
    )


def test_sorter_preserves_order_when_spilling_and_removes_spill_files(tmp_path):
    strings = [
        apply_random_edits(generate_text(150, n % 10), 3, n).encode() for n in range(40)
    ]
    sorter = SuffixSorter(400, tmp_path.as_uri(), memory_bytes=60_000, batch=1024)
    assert_sorted(strings, sorter)
    assert (
        sorter.pages.spilled_bytes > 200_000 and sorter.queues.spilled_bytes > 1_000_000
    )
    assert not any(tmp_path.iterdir())


def test_sorter_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_peak_bytes(num_texts: int) -> int:
        tracemalloc.start()
        sorter = SuffixSorter(400, tmp_path.as_uri(), memory_bytes=400_000, batch=4096)
        num_suffixes = sum(
            len(offsets)
            for offsets, _ in sorter.sort(
                generate_text(100, n).encode() for n in range(num_texts)
            )
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert num_suffixes > 500 * num_texts
        return peak

    assert measure_peak_bytes(800) < 2 * measure_peak_bytes(100)


@pytest.mark.parametrize("is_large", [False, True])
def test_substring_dedup_matches_reference(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    passage = generate_text(300, 1).replace("é", "e")
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{marker}{passage[:399]}{marker}" for marker in "12"),
        *(f"{marker}{passage[500:900]}{marker}" for marker in "12"),
        *(f"{prefix}{passage[1000:1398]}{suffix}" for prefix, suffix in ("éé", "ĩè")),
        passage[1400:1600],
        passage[1600:1800],
        passage[1400:1800],
        f"{generate_text(90, 3)} and again {generate_text(90, 3)}",
        "b" * 400,
        "c" * 401,
        *(
            (generate_text(80, period)[:period] * 900)[: 400 + period - shortfall]
            for period in (7, 150, 300)
            for shortfall in (0, 30)
        ),
        *(apply_random_edits(generate_text(400, 4), 2, n) for n in range(50)),
        *(
            f"{generate_text(30, 100 + n)} {generate_text(90, 5)} {generate_text(30, 200 + n)}"
            for n in range(50)
        ),
        long_text,
        apply_random_edits(long_text, 40, 1),
    ]
    assert_matches_reference(spark, texts, SubstringDedupConfig())


@pytest.mark.parametrize(
    "rules",
    [
        SubstringDedupConfig(1),
        SubstringDedupConfig(24, 5, sort_bytes=3000, memory_bytes=20_000),
    ],
)
def test_matches_reference_with_custom_min_bytes_and_tight_limits(spark, rules):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé", [12, 2, 1], k=rng.randrange(120)))
        for _ in range(150)
    ]
    assert_matches_reference(spark, [*texts, "xay"], rules)


def test_boilerplate_and_large_duplicate_group_do_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []

    def record_max_shard_size(distinct_df, rules, original_fn=suffix_dedup._sorted_out):
        max_shard_sizes.append(
            distinct_df.groupBy("shard")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
        return original_fn(distinct_df, rules)

    monkeypatch.setattr(suffix_dedup, "_sorted_out", record_max_shard_size)
    texts = [
        f"{generate_text(70, n)} {generate_text(50, 1000)} {generate_text(70, 2000 + n)} {generate_text(80, 3000)} {n}"
        for n in range(300)
    ]
    assert_matches_reference(
        spark,
        [*texts, *[generate_text(200, 4000)] * 300],
        SubstringDedupConfig(most_pieces=60),
    )
    assert max_shard_sizes and max(max_shard_sizes) <= 60


def test_duplicate_rows_count_as_repeats_and_null_id_rows_are_preserved(spark):
    texts = [
        generate_text(100, 1),
        generate_text(100, 1),
        generate_text(100, 2),
        generate_text(100, 3),
        f"so {generate_text(100, 3)}",
        None,
    ]
    assert_matches_reference(
        spark, texts, SubstringDedupConfig(), ids=[1, 1, 1, None, None, None]
    )


def test_texts_shorter_than_window_are_unchanged(spark):
    assert_matches_reference(spark, [None, "", "one", "one"], SubstringDedupConfig())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_returns_removal_counts_and_hash_of_remaining_bytes(spark, tables):
    docs = pq.read_table(tables / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, spans, remaining) in zip(
            docs["doc_id"], reference_substring_dedup(docs["text"], 400), strict=True
        )
    ]
    actual_df = bytes_without_repeats(spark, str(tables / "sf0.001"))
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert any(row[2] for row in expected) and to_multiset(actual_df) == to_multiset(
        expected
    )
