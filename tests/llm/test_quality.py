from collections import Counter

import numpy as np
import pytest

from fedstar.llm import quality
from fedstar.llm.isolation_forest import IsolationForest, expected_path_length
from fedstar.llm.quality import drop_low_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    words_of,
)
from tests.support import to_multiset, index_by_key, make_df

BASE_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_outliers_have_highest_anomaly_scores():
    rng = np.random.default_rng(1)
    forest = IsolationForest(np.c_[rng.normal(size=(2000, 3)), np.zeros(2000)])
    inlier_scores = forest.anomaly(np.c_[rng.normal(size=(500, 3)), np.zeros(500)])
    assert forest.anomaly(
        np.array([[9.0, 9, 0, 0], [0, 0, -9, 0], [0, 0, 0, 1]])
    ).min() > np.quantile(inlier_scores, 0.99)


def test_path_lengths_match_recursive_reference():
    train_points, test_points = np.random.default_rng(1).normal(size=(2, 300, 4))
    rng = np.random.default_rng(0)

    def build_tree(points: np.ndarray, depth: int):
        if depth == 6 or len(points) <= 1:
            return lambda _: depth + expected_path_length(len(points))
        values = points[:, feature := rng.integers(4)]
        margin = max(np.ptp(values), 1e-3) / 2
        split = rng.uniform(values.min() - margin, values.max() + margin)
        left = build_tree(points[values <= split], depth + 1)
        right = build_tree(points[values > split], depth + 1)
        return lambda point: (right if point[feature] > split else left)(point)

    trees = [
        build_tree(rng.choice(train_points, 64, replace=False), 0) for _ in range(10)
    ]
    expected = [
        2 ** (-np.mean([tree(point) for tree in trees]) / expected_path_length(64))
        for point in test_points
    ]
    assert IsolationForest(train_points, trees=10, subsample=64).anomaly(
        test_points
    ) == pytest.approx(expected)


def test_threshold_minimises_classification_errors(spark):
    rng = np.random.default_rng(1)
    is_good = rng.random(500) < 0.7
    scores = (rng.integers(300, 600, 500) + 200 * ~is_good + 0.5) / 1000

    def count_errors(threshold: float) -> int:
        return ((scores < threshold) != is_good).sum()

    assert count_errors(
        quality._threshold(make_df(spark, anomaly=scores, label=is_good))
    ) == min(map(count_errors, scores))


def test_anomaly_score_equal_to_threshold_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(quality, "_threshold", lambda _: 0.5)
    scored = score_quality(
        documents(spark, [generate_text(60, 1)]), labels(spark, "quality", [])
    )
    assert to_multiset(scored.select("base_failed", "anomaly", "kept")) == to_multiset(
        [(False, 0.5, False)]
    )


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(spark):
    half_repeated = [
        f"{generate_text(25, 1)} {generate_text(25, 1)} {generate_text(suffix_length, 2)}"
        for suffix_length in (49, 50)
    ]
    multiline_text = "a b\n \na b\na b\r\n \n#*$%&|<> a b\na b"
    texts = [
        *EDGE_CASE_TEXTS,
        *half_repeated,
        multiline_text,
        "a a a a",
        "a a a",
        "a a a",
    ]
    texts += [generate_text(49, 3), generate_text(50, 3), generate_text(400_000, 4, 2)]
    scored = score_quality(documents(spark, texts), labels(spark, "quality", []))
    expected = {
        n: (*stats, not stats[-1])
        for n, stats in enumerate(map(plain_statistics, texts))
    }
    assert index_by_key(scored, "doc_id", *BASE_QUALITY_COLUMNS, "kept") == expected


def test_drops_low_quality_patterns_absent_from_labelled_data(spark, as_if_large):
    good = [generate_text(60 + 3 * n, n, 15) for n in range(150)]
    labelled_bad = [generate_text(100, n).replace(" ", "*** ") for n in range(10)]
    unlabelled_bad = [
        generate_text(100, 500).upper().replace(" ", "!! "),
        " | ".join(f"{n:012}" for n in range(80)),
        None,
    ]
    ids = [*range(163), None, 149]
    docs = documents(
        spark, [*good, *labelled_bad, *unlabelled_bad, good[0], good[149]], ids
    )
    label_rows = [
        *((n, 1) for n in range(100)),
        *((n, 0) for n in range(150, 160)),
        (None, 0),
        (5, None),
        (7, 1),
    ]
    filtered = drop_low_quality(docs, labels(spark, "quality", label_rows))
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered) == to_multiset(
        docs.where("doc_id < 150 OR doc_id IS NULL")
    )


def test_held_out_labels_are_predicted(spark, tables):
    docs, labels_df = (
        spark.read.parquet(str(tables / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    holdout = scored.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    assert holdout.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_drop_low_quality_handles_empty_input(spark):
    assert (
        drop_low_quality(
            documents(spark, []), labels(spark, "quality", [(1, 1)])
        ).collect()
        == []
    )
