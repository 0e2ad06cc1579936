"""All credentials in this module are fake test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fedstar.llm.secret_scan import (
    DEFAULT_SECRET_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from fedstar.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query
from fedstar.sources.scratch import pin
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, runs_python
from tests.support import to_multiset, index_by_key

SAMPLE_SECRETS = [
    'Api_Key\' : "made-up"',
    "AKIA" + "X" * 16,
    "0f" * 12,
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xx",
    "ftp://nobody:nothing@example.org",
]


def plain_secrets(text: str | None, rules=DEFAULT_SECRET_RULES) -> list[tuple]:
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def satisfies(text: str, term: TrigramQuery | str) -> bool:
    if isinstance(term, str):
        return term.encode() in text.encode().lower()
    return (all if term.operator == "AND" else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+") == TrigramQuery(
        "AND", frozenset({"aki", "kia"})
    )
    assert build_trigram_query(r"abc.*(?:xyz){2,}\b").trigrams() == {
        "abc",
        "xyz",
        "yzx",
        "zxy",
    }
    or_query = build_trigram_query("api_?key|token")
    assert all(satisfies(text, or_query) for text in ("APIKEY", "api_key", "token"))
    assert not satisfies("api key tok", or_query)
    assert {
        build_trigram_query(pattern)
        for pattern in ("[0-9a-f]{24,}", "abc|x", "(abc)?", "(abc)*", "é{5}")
    } == {MATCH_ALL}


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_SECRET_RULES),
        r"a(bc|d+e)[fg]{2,3}h?ij",
        r"(?i)x[^y]zzz\d(a|bb|)c",
    ],
)
@settings(max_examples=20)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )


def test_spans_match_full_regex_scan(spark, as_if_large):
    rng = random.Random(1)
    near_misses = ["token", "token: ", "SECRET=", "pass", "wd = ", "abcde"]
    near_misses += ["AKIA" + "X" * 15, "a" * 23, "toKen=abcdefg"]
    parts = [*SAMPLE_SECRETS, *near_misses, " ", " ", "\n", "𝄞é", "'"]
    texts = [
        *SAMPLE_SECRETS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 12)) for n in range(600)),
    ]
    texts += [
        f"{generate_text(200_000, 1)} passwd=made-up",
        "é token=abcdef " * 20_000,
        "token: token: abcdefg",
    ]
    result = find_secrets(documents(spark, texts))
    assert index_by_key(result, "doc_id", "secrets") == dict(
        enumerate(map(plain_secrets, texts))
    )
    assert [plain_secrets(text)[0][0] for text in SAMPLE_SECRETS] == [
        rule.kind for rule in DEFAULT_SECRET_RULES
    ]
    assert not runs_python(result)


def test_precomputed_index_prefilters_candidates_for_new_rules(spark):
    docs = documents(spark, ["my PIN-1234", "my PIN-5678", "9999"])
    rules = [SecretRule("pin", r"PIN-\d+"), SecretRule("digits", r"\d{4}")]
    partial_index = pin(build_trigram_index(docs.where("doc_id != 1")))
    assert index_by_key(
        find_secrets(docs, rules, partial_index), "doc_id", "secrets.kind"
    ) == {
        0: ["pin", "digits"],
        1: ["digits"],
        2: ["digits"],
    }
    assert find_secrets(docs, rules[1:]).where("size(secrets) = 1").count() == 3


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (1, f"é token = '{'ab' * 20}' 𝄞 {'AKIA' + 'X' * 16}"),
        (None, "passwd=made-up!"),
    ]
    rows += [(2, None), (3, ""), (3, "")]
    ids, texts = map(list, zip(*rows, strict=True))
    docs = documents(spark, texts, ids)
    redacted = redact_secrets(docs, mark="#")
    assert redacted.dtypes == docs.dtypes and not runs_python(redacted)
    expected = [
        (1, "é #' 𝄞 #", 8),
        (None, "#!", 2),
        (2, None, None),
        (3, "", 0),
        (3, "", 0),
    ]
    assert to_multiset(redacted.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_redact_secrets_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
