"""All conversations in these tests are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from fedstar.llm.chat import (
    CONTROL_STRINGS,
    WindowConfig,
    compute_conversation_digests,
    escape_control_strings,
    format_conversations,
    extract_loss_text,
    parse_turns,
    unescape_control_strings,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df


def windows(spark, vocabulary, rows: list[tuple], **rules) -> list:
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumns(
        {name: F.lit("clash") for name in ("section", "head", "is_context")}
    )
    formatted_df = format_conversations(turns_df, vocabulary, WindowConfig(**rules))
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "loss": extract_loss_text(F.col("text"), F.col("loss_spans")),
    }
    return (
        formatted_df.withColumns(parsed_columns)
        .orderBy("conv_id", "section", "part")
        .collect()
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    fragments = [
        "",
        "\\",
        "<",
        "|",
        "\n",
        "$1",
        "<|end|>\n",
        "<|turn|>",
        *CONTROL_STRINGS,
    ]
    texts_df = make_df(
        spark, text=["".join(triple) for triple in product(fragments, repeat=3)]
    )
    for text, escaped, unescaped in texts_df.select(
        "text",
        escape_control_strings(F.col("text")),
        unescape_control_strings(escape_control_strings(F.col("text"))),
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_short_conversation_fits_in_one_window(spark, vocabulary):
    (window,) = windows(
        spark, vocabulary, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "hi")]
    )
    assert (
        window.text
        == "<|turn|>user<|text|>hi<|end|>\n<|turn|>assistant<|text|>é<\\/s><|end|>\n"
    )
    assert (window.loss_spans, window.loss, window.n_repeated) == (
        [(55, 61)],
        "é</s>",
        0,
    )


def test_long_conversation_splits_within_budget_with_loss_once_per_assistant_turn(
    spark, vocabulary, tokenizer, as_if_large
):
    system_turn = ("system", "Be brief.")
    turns = [
        system_turn,
        *(
            ("user" if n % 2 else "assistant", f"{n} {generate_text(n * 7 % 15, n)}")
            for n in range(1, 400)
        ),
    ]
    rows = [(1, 1000 * n, *turn) for n, turn in enumerate(turns)]
    actual = windows(
        spark, vocabulary, rows, budget=200, history_tokens=70, section_turns=32
    )

    def count_tokens(selected_turns: list[tuple]) -> int:
        return sum(
            len(tokenizer.encode(f"<|turn|>{role}<|text|>{text}<|end|>\n").ids)
            for role, text in selected_turns
        )

    offset = 0
    for window in actual:
        repeated_turns, new_turns = (
            window.turns[: window.n_repeated],
            window.turns[window.n_repeated :],
        )
        history = next(
            candidate
            for n in (2, 1, 0)
            if count_tokens(candidate := turns[max(offset - n, 1) : offset]) <= 70
        )
        assert repeated_turns == ([system_turn, *history] if offset else [])
        assert new_turns == turns[offset : offset + len(new_turns)]
        assert window.loss == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        assert window.n_tokens == len(tokenizer.encode(window.text).ids) <= 200
        offset += len(new_turns)
        assert (
            offset == len(turns)
            or window.n_tokens + count_tokens([turns[offset]]) > 200
        )
    assert offset == len(turns)


def reference_windows(
    turns: list[tuple], token_counts: list[int], rules: WindowConfig
) -> list[tuple]:
    """Compute each window's turns and repeated-turn count in one sequential pass over the conversation."""
    result, system_indices = [], []
    for n, (role, _) in enumerate(turns):
        if (
            not result
            or sum(token_counts[k] for k in [*result[-1][0], n]) > rules.budget
        ):
            history = [
                k
                for k in range(max(n - rules.history_turns, 0), n)
                if k not in system_indices
            ]
            history_budget = min(
                rules.history_tokens,
                rules.budget - sum(token_counts[k] for k in [*system_indices, n]),
            )
            while history and sum(token_counts[k] for k in history) > history_budget:
                history.pop(0)
            result.append((system_indices + history, len(system_indices + history)))
        result[-1][0].append(n)
        system_indices = system_indices or [n] * (role == "system")
    return [([turns[n] for n in window], n_repeated) for window, n_repeated in result]


@pytest.mark.parametrize(
    "rules",
    [
        dict(budget=8192),
        dict(budget=150, history_turns=4, section_turns=3),
        dict(budget=150, section_turns=10_000),
    ],
)
def test_windows_match_sequential_reference_regardless_of_section_size(
    spark, vocabulary, tokenizer, rules
):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, (num_turns, system_weight) in enumerate(
        [(3000, 1), (257, 0), (40, 30)]
    ):
        roles = rng.choices(
            ["user", "assistant", "system"], [100, 100, system_weight], k=num_turns
        )
        turns = [
            (role, generate_text(rng.choice([0, 1, 1, 2, 5, 40]), n))
            for n, role in enumerate(roles)
        ]
        token_counts = [
            len(tokenizer.encode(f"<|turn|>{role}<|text|>{text}<|end|>\n").ids)
            for role, text in turns
        ]
        rows += [(conv_id, n, *turn) for n, turn in enumerate(turns)]
        expected += reference_windows(turns, token_counts, WindowConfig(**rules))
    assert [
        (window.turns, window.n_repeated)
        for window in windows(spark, vocabulary, rows, **rules)
    ] == expected


def test_window_digests_match_source_digests(spark, vocabulary):
    turns = [
        ("assistant" if n % 2 else "user", f"</s>[INST] {generate_text(30, n)}")
        for n in range(60)
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)],
        ["conv_id", "turn", "role", "text"],
    )
    (actual,) = compute_conversation_digests(
        format_conversations(turns_df, vocabulary)
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    assert actual[:5] == (
        1,
        60,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert actual.n_windows > 1


def test_preserves_edge_case_rows_in_deterministic_order(spark, vocabulary):
    long_text = generate_text(100_000, 1)
    rows = [
        *((1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, -5, None, "first"),
        (2, 7, "<|text|>", "<"),
        (None, 0, "assistant", "nobody's"),
        (3, 0, "system", "rules"),
        (3, 1, "assistant", long_text),
        *[(4, 0, "assistant", "again")] * 1500,
    ]
    turns, loss_texts = {}, {}
    for window in windows(spark, vocabulary, rows):
        turns.setdefault(window.conv_id, []).extend(window.turns[window.n_repeated :])
        loss_texts[window.conv_id] = loss_texts.get(window.conv_id, "") + window.loss
    assert turns == {
        None: [("assistant", "nobody's")],
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        2: [
            ("", "first"),
            ("user", "a"),
            ("user", "b"),
            ("user", "b"),
            ("<|text|>", "<"),
            ("user", "last"),
        ],
        3: [("system", "rules"), ("assistant", long_text)],
        4: [("assistant", "again")] * 1500,
    }
    assert loss_texts == {
        None: "nobody's",
        1: "".join(filter(None, EDGE_CASE_TEXTS)),
        2: "",
        3: long_text,
        4: "again" * 1500,
    }


def test_empty_input_returns_no_windows(spark, vocabulary):
    assert windows(spark, vocabulary, []) == []
