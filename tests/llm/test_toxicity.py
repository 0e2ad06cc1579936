import random
import re
from collections import Counter

import pytest

from fedstar.llm import queries
from fedstar.llm.toxicity import CompressionDictionaries, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, binary, documents, labels, generate_text
from tests.support import index_by_key

# Made-up insults for the tests.
INSULTS = ["grumpkin", "wazzock", "blort", "snivelwort"]


def generate_toxic_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(num_words, seed).split()
    for _ in range(2 + num_words // 60):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


def test_window_compresses_better_with_dictionary_containing_its_word():
    dictionaries = CompressionDictionaries([b"snivelwort"], [b"pleasantries"], 1024)
    toxic, inflected, benign, unknown = dictionaries.savings(
        [b"snivelwort", b"snivelworts", b"pleasantries", b"qqq"]
    )
    assert min(toxic, inflected) >= 4 and benign <= -4 and unknown == 0


def test_section_savings_match_compressing_each_window_separately():
    dictionaries = CompressionDictionaries(
        [word.encode() for word in INSULTS], [b"pleasantries"], 1024, [b"grumpy"]
    )
    texts = [
        "",
        "...",
        "Wazzock!",
        f"Grumpy pleasantries, {generate_toxic_text(37, 1)}",
        generate_toxic_text(2500, 2),
    ]
    expected = []
    for words in (re.findall(r"\w+", text.lower()) for text in texts):
        window_savings = [
            dictionaries.savings([" ".join(words[offset : offset + 6]).encode()])[0]
            for offset in range(0, len(words), 5)
        ]
        expected.append([Counter() for _ in range(0, len(window_savings) or 1, 200)])
        for n, bytes_saved in enumerate(window_savings):
            expected[-1][n * len(expected[-1]) // len(window_savings)][bytes_saved] += 1
    actual = dictionaries.section_savings(binary(texts)).to_pylist()
    assert [
        [
            {bucket["saved"]: bucket["windows"] for bucket in section}
            for section in sections
        ]
        for sections in actual
    ] == expected
    assert min(expected[3][0]) < 0 < max(expected[3][0])


# Made-up insults whose parts are individually harmless.
@pytest.mark.parametrize(
    "parts",
    [("purple ", "turnip "), ("木", "瓜")],
    ids=["a phrase", "a script without spaces"],
)
def test_detects_toxic_phrases_made_of_benign_words(spark, parts):
    def make_text(n: int) -> str:
        rng = random.Random(n)
        tokens = (
            [f"{word} " for word in generate_text(120, n).split()]
            if " " in parts[0]
            else rng.choices("山水火土日月", k=120)
        )
        for fragment in (
            ["".join(parts)] * 3
            if n % 4 == 0
            else [part + tokens[0] for part in parts * 3]
        ):
            tokens.insert(rng.randrange(1, 120), fragment)
        return "".join(tokens)

    labels_df = labels(spark, "toxic", [(n, int(n % 4 == 0)) for n in range(120)])
    scores = index_by_key(
        score_toxicity(documents(spark, list(map(make_text, range(200)))), labels_df),
        "doc_id",
        "score",
    )
    flagged_ids = {doc_id for doc_id, score in scores.items() if score >= 0.3}
    assert flagged_ids >= set(range(0, 200, 4)) and len(flagged_ids) <= 52


def test_unlabelled_document_scores_depend_only_on_text(spark, as_if_large):
    texts = [
        (
            generate_toxic_text(50 + 5 * n, n)
            if n % 5 == 0
            else generate_text(50 + 5 * n, n)
        )
        for n in range(200)
    ]
    text_with_toxic_suffix = (
        f"{generate_text(100_000, 1)} {generate_toxic_text(400, 2).upper()}!"
    )
    extra_texts = [
        text_with_toxic_suffix,
        generate_text(100_000, 3),
        texts[0],
        texts[1],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        [*texts, *extra_texts, texts[0], texts[0]],
        [*range(200 + len(extra_texts)), None, 0],
    )
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(150)),
        (None, 1),
        (3, None),
        (0, 1),
        (9999, 1),
    ]
    scored_df = score_toxicity(docs_df, labels(spark, "toxic", label_rows))
    scores = index_by_key(scored_df.distinct(), "doc_id", "score")
    assert scored_df.count() == docs_df.count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == {
        *range(0, 200, 5),
        200,
        202,
        None,
    }
    assert (scores[202], scores[203]) == (scores[0], scores[1])


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(0, 0), (1, 0)], 1 / 6), ([(0, 1)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, expected
):
    scored_df = score_toxicity(
        documents(spark, [generate_text(30, 1), None, "x"]),
        labels(spark, "toxic", known),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 3)


def test_held_out_f1_score_exceeds_threshold(spark, tables):
    input_dir = tables / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(input_dir)).where("held_out")
    evaluation_df = scored_df.join(
        spark.read.parquet(str(input_dir / "labels.parquet")), "doc_id"
    )
    assert (
        evaluation_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.85
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_toxicity(
            documents(spark, []), labels(spark, "toxic", [(1, 1), (2, 0)])
        ).collect()
        == []
    )
