import operator
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fedstar.llm import corpus, texts
from fedstar.llm.arrays import prefix_scan
from fedstar.sources.scratch import pin
from tests.llm.support import binary, documents, labels, words_of
from tests.support import to_multiset, index_by_key, make_df


@given(st.lists(st.text(" \t\naé𝄞\u00a0\0", max_size=12), min_size=2, max_size=6))
def test_split_words_respects_text_boundaries(input_texts):
    words = texts.split_words(binary(input_texts)[1:])
    decoded = [word.decode() for word in words.distinct.take(words.codes).to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, input_texts[1:]))
    assert (
        len(set(zip(decoded, words.hashes())))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


def test_text_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(texts, "_SLICE_BYTES", 10)
    input_texts = ["abcd", None, "efgh", "x" * 50, "", "ij"]
    slices = [
        text_slice.to_pylist()
        for text_slice in texts.iter_text_slices(pa.array(input_texts))
    ]
    assert slices == [[b"abcd", b"", b"efgh"], [b"x" * 50], [b"", b"ij"]]


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 1000)]
    totals = make_df(spark, values=arrays).select(
        prefix_scan(F.col("values"), operator.add)
    )
    assert [row[0] for row in totals.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_join_annotations_handles_saturated_filter_and_skewed_id(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", 2)
    ids = [None] * 400 + list(range(400))
    docs = documents(spark, [f"text {n % 200}" for n in range(800)], ids)
    annotations = pin(
        docs.where("text LIKE '%7'")
        .selectExpr(corpus.ROW_KEY, "upper(text) AS note")
        .distinct()
    )
    annotated = corpus.join_annotations(docs, annotations).select(
        "doc.doc_id", "doc.text", "note"
    )
    assert to_multiset(annotated) == to_multiset(
        docs.selectExpr("doc_id", "text", "IF(text LIKE '%7', upper(text), NULL)")
    )
    assert corpus.get_texts_by_key(docs, annotations).count() == annotations.count()


def test_top_k_matches_full_sort_with_many_ties(spark):
    df = spark.range(50_000).selectExpr(
        "greatest(id, 30000) AS key", "id DIV 49990 AS score"
    )
    sorted_rows = corpus.select_top_k(df, 50_000, "key", "score").collect()
    assert [row.score for row in sorted_rows[:11]] == [1] * 10 + [0]
    assert corpus.select_top_k(df, 30, "key", "score").collect() == sorted_rows[:30]
    assert corpus.select_top_k(df.where("key = 30000"), 30, "key").count() == 30


def test_null_and_conflicting_labels_are_ignored(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (None, 1), (4, None)]
    assert index_by_key(
        corpus.get_valid_labels(labels(spark, "toxic", rows), "toxic"),
        "doc_id",
        "label",
    ) == {1: True, 2: False}


def test_fetched_texts_are_shuffled_once(spark):
    docs = documents(spark, ["a", "a", "b", None], [1, 1, 2, None])
    fetched = corpus.get_texts_by_key(
        docs, pin(docs.where("text IS DISTINCT FROM 'b'").selectExpr(corpus.ROW_KEY))
    )
    exchanges = (
        fetched._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning(")[1:]
    )
    # Excluding the key filter, expect one shuffle for the texts and one for the requested keys.
    assert sum(not keys.startswith("_word") for keys in exchanges) == 2
    assert to_multiset(fetched.select("row_key.doc_id", "text")) == to_multiset(
        [(1, "a"), (None, None)]
    )
