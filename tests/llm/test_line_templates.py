import random
import re
from collections import Counter, defaultdict

from fedstar.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from fedstar.sources import scratch
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, runs_python
from tests.support import to_multiset, index_by_key

NAMES = [
    "Ana",
    "Bo",
    "Cy",
    "Dee",
    "Eli",
    "Fay",
    "Ana",
    "Ana",
    "Ana",
    "Ana",
    "Gus",
    "Hal",
]


def test_variable_fields_become_wildcards(spark):
    texts = [
        "\n".join(
            [
                f"Posted by {name} in the {generate_text(1, 50 + n)} section of our site",
                generate_text(20, n),
                f"Page {n} of 12",
                f"Write  to {name}@example.org now",
                f"Posted by {generate_text(8, 100 + n)}",
                f"{n} {n + 1} {n * 7} total",
                "Only four have this" if n < 4 else "",
            ]
        )
        for n, name in enumerate(NAMES)
    ]
    templates = {
        0: "Posted by <*> in the <*> section of our site",
        2: "Page <*> of <*>",
        3: "Write to <*> now",
    }
    expected = [
        (n, line, template, 12)
        for n in range(12)
        for line, template in templates.items()
    ]
    assert to_multiset(find_recurring_lines(documents(spark, texts))) == to_multiset(
        expected
    )


def test_wildcard_limit_scales_with_line_length(spark):
    templates = [
        "Posted by <*> <*> and edited by <*> <*> for the news desk of our site",
        "Photo of <*> taken near the <*> river by <*> and sent to <*> for the <*> archive",
        "Thanks to <*> from the <*> club and <*> from the <*> school for <*> lessons in <*> this week",
    ]
    over_limit_template = "Signed by <*> <*> and <*> <*> on our behalf"

    def fill_template(template: str, name: str) -> str:
        return " ".join(
            name + "x" * pos if token == "<*>" else token
            for pos, token in enumerate(template.split())
        )

    names = sorted(set(NAMES))
    texts = [
        "\n".join(
            fill_template(template, name)
            for template in [*templates, over_limit_template]
        )
        for name in names
    ]
    expected = [
        (n, line, template, len(names))
        for n in range(len(names))
        for line, template in enumerate(templates)
    ]
    assert to_multiset(find_recurring_lines(documents(spark, texts))) == to_multiset(
        expected
    )


def test_exact_duplicate_lines_are_dropped_by_document_frequency(spark, as_if_large):
    boilerplate = [
        generate_text(size, 1000 + size) for size in (1, 2, 3, 4, 7, 12, 40, 3000)
    ]
    texts = [
        "\n".join(
            [
                boilerplate[0],
                generate_text(30, n, 10),
                " ",
                *(line for k, line in enumerate(boilerplate, 2) if n % (k * k) == 0),
            ]
        )
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_text(30, 999, 10)] * 150,
        boilerplate[0],
        "\n".join([boilerplate[1], "x"] * 20_000),
    ]
    doc_freq = Counter(
        line
        for text in set(texts)
        if text
        for line in set(text.split("\n"))
        if line.strip()
    )
    expected = [
        text and "\n".join(line for line in text.split("\n") if doc_freq[line] < 5)
        for text in texts
    ]
    docs = documents(spark, texts)
    cleaned = drop_recurring_lines(docs)
    assert index_by_key(cleaned, "doc_id", "text") == dict(enumerate(expected))
    assert (
        cleaned.dtypes == docs.dtypes
        and cleaned.where("NOT n_chars <=> length(text)").isEmpty()
    )
    assert to_multiset(cleaned.drop("text", "n_chars")) == to_multiset(
        docs.drop("text", "n_chars")
    )
    assert not runs_python(cleaned)


def reference_recurring_lines(texts: list[str]) -> list[tuple]:
    """Return the lines to drop by counting every token per leaf (lines with the same length and first two tokens)."""

    def mask_variables(words: list[str]) -> tuple[str, ...]:
        tokens = ["<*>" if re.search("[0-9@/]", word) else word for word in words]
        return tuple(words if 2 * tokens.count("<*>") > len(words) else tokens)

    def get_token_keys(tokens: tuple[str, ...]) -> list[tuple]:
        return [
            (len(tokens), tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    lines = {
        (n, k): mask_variables(line.split())
        for n, text in enumerate(texts)
        for k, line in enumerate(text.split("\n"))
    }
    distinct_lines = {(texts[n], tokens) for (n, _), tokens in lines.items()}
    support = Counter(
        key for _, tokens in distinct_lines for key in get_token_keys(tokens)
    )
    templates = {}
    texts_by_template = defaultdict(set)
    for (n, k), tokens in lines.items():
        baseline_support = sorted(support[key] for key in get_token_keys(tokens))[
            len(tokens) * 30 // 100
        ]
        templates[n, k] = " ".join(
            "<*>" if 2 * support[key] < baseline_support else key[-1]
            for key in get_token_keys(tokens)
        )
        texts_by_template[templates[n, k]].add(texts[n])
    return [
        (*line, template, len(texts_by_template[template]))
        for line, template in templates.items()
        if len(texts_by_template[template]) >= 5
    ]


def test_templates_with_random_fields_match_reference(spark):
    rng = random.Random(1)
    templates = [generate_text(size, 500 + size).split() for size in range(5, 35)]
    field_positions = [
        rng.sample(range(2, len(template)), rng.randint(0, len(template) // 2))
        for template in templates
    ]

    def fill_template(k: int) -> str:
        values = (
            rng.choice([f"{rng.randrange(99)}", "".join(rng.choices("XYZ", k=9))])
            for _ in templates[k]
        )
        return " ".join(
            next(values) if pos in field_positions[k] else word
            for pos, word in enumerate(templates[k])
        )

    texts = [
        "\n".join([generate_text(12, n), *map(fill_template, rng.sample(range(30), 4))])
        for n in range(150)
    ]
    expected = reference_recurring_lines(texts)
    assert 100 < len(expected) < 600 and to_multiset(
        find_recurring_lines(documents(spark, texts))
    ) == to_multiset(expected)


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [
        (3, "menu\nc"),
        (1, "menu\na"),
        (1, "menu\na"),
        (2, "b\nmenu\nfoot"),
        (None, "foot"),
    ]
    ids, texts = map(list, zip(*rows, strict=True))
    cleaned = drop_recurring_lines(
        documents(spark, texts, ids), TemplateConfig(min_texts=2, keep_first=True)
    )
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        [(3, "c"), *rows[1:3], (2, "b"), (None, "foot")]
    )


def test_drop_recurring_lines_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_only_lines_in_frequent_leaves_are_written_to_scratch(spark, monkeypatch):
    stored_lines = set()

    def spy_write_parquet(df, *args, original=scratch.write_parquet):
        if "line" in df.columns:
            stored_lines.update(row.line for row in df.select("line").collect())
        original(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    texts = [f"{generate_text(20 + n, n)}\nAll rights are reserved" for n in range(6)]
    assert to_multiset(find_recurring_lines(documents(spark, texts))) == to_multiset(
        (n, 1, "All rights are reserved", 6) for n in range(6)
    )
    assert stored_lines == {1}


def test_whitespace_is_ignored_with_zero_field_percent(spark):
    texts = [
        "1st of all",
        " 2/3  of all ",
        "\ta@b\vof\fall\r",
        "<*> of all",
        " <*> of   all",
        "one of all",
    ]
    result = find_recurring_lines(
        documents(spark, texts), TemplateConfig(field_percent=0)
    )
    assert to_multiset(result) == to_multiset((n, 0, "<*> of all", 5) for n in range(5))
