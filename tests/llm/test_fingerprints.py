import random

import pytest
from pyspark.sql import functions as F

from fedstar.llm.fingerprints import (
    FINGERPRINT_CELLS,
    compare_versions,
    hash_paragraphs,
    subtract_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, runs_python, words_of
from tests.support import to_multiset, make_df


def extract_paragraphs(text: str | None) -> set[str]:
    return {line for line in (text or "").split("\n") if words_of(line)}


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    sizes = [1, 2, 3, 5, 10, 20, 30, 50, 200] * 12
    pairs = [
        tuple(make_numbered_paragraphs(rng.sample(range(2 * size), size)) for _ in "ab")
        for size in sizes
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(5000, 26_000)),
        ),
        ("a\na\nb", "b\n\na"),
    ]
    old_texts, new_texts = map(list, zip(*pairs, strict=True))
    compared = compare_versions(
        make_df(spark, doc_id=list(range(len(pairs))), text=old_texts, new=new_texts),
        "new",
    )
    old_hashes = hash_paragraphs(F.col("text"))
    new_hashes = hash_paragraphs(F.col("new.text"))
    reference_columns = {
        "gone": F.array_except(old_hashes, new_hashes),
        "come": F.array_except(new_hashes, old_hashes),
    }
    rows = compared.withColumns(reference_columns).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        a = extract_paragraphs(row.text)
        b = extract_paragraphs(row.new.text)
        assert (sorted(row.new.removed), sorted(row.new.added)) == (
            sorted(row.gone),
            sorted(row.come),
        )
        assert (len(row.gone), len(row.come)) == (len(a - b), len(b - a))
        assert row.new.likeness == pytest.approx(
            len(a & b) / len(a | b) if a | b else 1
        )
        assert (row.fingerprint == row.new.fingerprint) == (a == b)
        assert len(row.fingerprint) < 50 * FINGERPRINT_CELLS
    assert len({row.new.cells for row in rows}) >= 3


def test_small_diff_in_long_text_is_decoded_from_fingerprints_alone(spark):
    versions = make_df(
        spark,
        doc_id=[1, 2],
        text=[make_numbered_paragraphs(range(5000))] * 2,
        new=[make_numbered_paragraphs(range(2, 5001)), "other"],
    )
    compared = compare_versions(versions, "new").orderBy("doc_id")
    small_diff, large_diff = compared.select(
        subtract_fingerprints(F.col("fingerprint"), F.col("new.fingerprint"))
    ).collect()
    assert (
        len(small_diff[0].removed),
        len(small_diff[0].added),
        small_diff[0].is_complete,
    ) == (2, 1, True)
    assert not large_diff[0].is_complete


def test_handles_null_duplicate_and_empty_input_without_python_udfs(spark):
    docs = documents(spark, ["a", "a", None], [1, 1, None]).withColumn(
        "all", F.lit("a")
    )
    compared = compare_versions(docs, "all")
    assert to_multiset(compared.select("doc_id", "all.likeness")) == to_multiset(
        [(1, 1.0), (1, 1.0), (None, 0.0)]
    )
    assert compare_versions(docs.limit(0), "all").collect() == []
    assert not runs_python(compared)
