"""Detect and redact credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query, which is evaluated against each document's postings.
The regex runs only on documents that satisfy the query. A rule with no required trigram runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.arrays import let, record, prefix_scan
from fedstar.llm.corpus import ROW_KEY, join_annotations, replace_text
from fedstar.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query
from fedstar.operators.grouping import aggregate_by
from fedstar.sources.scratch import pin


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    `pattern` must behave identically in Java and Python, and must never match the empty string. Matches are leftmost
    and non-overlapping. A match is dropped if its capture `group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Three generic patterns, followed by the published formats of common credentials.
DEFAULT_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

# Index texts in overlapping blocks, so exploding by position does not copy the full text into every row.
_BLOCK_BYTES = 1024
_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with a (`trigram`, `row_key`) row for each distinct trigram in each document.

    Indexes the given `trigrams`, or all by default. Persist the full index to rescan a corpus with different rules.
    """

    def split_into_blocks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_BLOCK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, _BLOCK_BYTES + 2)
        )

    keyed_df = docs.selectExpr(ROW_KEY, "text")
    blocks_df = keyed_df.select(
        "row_key",
        F.explode(let(F.lower("text").cast("binary"), split_into_blocks)).alias(
            "block"
        ),
    )
    positions_df = blocks_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(block) - 2, 1))) AS at"
    )
    trigrams_df = positions_df.selectExpr(
        "string(substring(block, at, 3)) AS trigram", "row_key"
    )
    if trigrams is None:
        return trigrams_df.where("is_valid_utf8(trigram)").distinct()
    # An integer IN list compiles to a jump table. Hash collisions are harmless: no query uses the extra trigrams.
    hashes = [F.hash(F.lit(trigram)) for trigram in trigrams]
    return trigrams_df.where(F.hash("trigram").isin(hashes)).distinct()


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) sorted by start, then rule order.

    A span covers the full match, in zero-based code points with an exclusive end. Spans of different kinds may overlap.
    Pass precomputed `postings` for these documents to avoid rebuilding the index.

    Null or empty text has no secrets. Duplicate rows and null ids are preserved, and texts are not truncated.
    Empty input returns an empty DataFrame.
    """
    secrets_expr = (
        "transform(spans, span -> struct(span.kind, span.start, span.end)) AS secrets"
    )
    return _scan_candidates(docs, rules, postings).selectExpr(
        "doc.doc_id", secrets_expr
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with `mark`, merging overlapping or adjacent spans and keeping all rows and columns.

    Null text stays null. If there is an `n_chars` column, it is updated to the new length.
    """

    def redact_text(characters: Column, running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            gap_text = F.array_join(
                F.slice(characters, previous_end + 1, span["start"] - previous_end), ""
            )
            return F.when(
                (index == 0) | (span["start"] > previous_end),
                F.concat(gap_text, F.lit(mark)),
            )

        suffix = F.substr("doc.text", F.element_at(running_max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform("spans", build_segment), ""), suffix)

    redacted = let(
        record(
            characters=F.split("doc.text", ""),
            reached=prefix_scan(F.col("spans.end"), F.greatest),
        ),
        lambda inputs: redact_text(inputs["characters"], inputs["reached"]),
    )
    return replace_text(
        _scan_candidates(docs, rules),
        F.when(F.size("spans") > 0, redacted).otherwise(F.col("doc.text")),
    )


def _build_trigram_filter(trigrams: Column, term: TrigramQuery | str) -> Column:
    if isinstance(term, str):
        return F.array_contains(trigrams, term)
    combine = operator.and_ if term.operator == "AND" else operator.or_
    return reduce(
        combine, (_build_trigram_filter(trigrams, subterm) for subterm in term.terms)
    )


def _scan_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None = None
) -> DataFrame:
    """Run each rule on its candidate documents and return every `doc` with its match `spans`."""
    queries = {
        rule_index: query
        for rule_index, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = (
        build_trigram_index(docs, query_trigrams)
        if postings is None
        else postings.where(F.col("trigram").isin(query_trigrams))
    )
    doc_trigrams_df = aggregate_by(
        postings, ["row_key"], trigrams="collect_set(trigram)"
    )
    candidate_rules = F.array(
        *(
            F.when(_build_trigram_filter(F.col("trigrams"), query), rule_index)
            for rule_index, query in queries.items()
        )
    )
    candidates_df = doc_trigrams_df.select(
        "row_key",
        F.array_compact(candidate_rules.cast("array<int>")).alias("candidate_for"),
    )
    annotated_df = join_annotations(
        docs, pin(candidates_df.where("size(candidate_for) > 0"))
    )

    def find_rule_spans(rule_index: int) -> Column:
        is_candidate = (
            F.array_contains("candidate_for", rule_index).eqNullSafe(True)
            if rule_index in queries
            else F.lit(True)
        )
        return F.when(
            is_candidate & F.col("doc.text").rlike(rules[rule_index].pattern),
            _find_match_spans(F.col("doc.text"), rules[rule_index], rule_index),
        )

    spans_by_rule = F.array_compact(
        F.array(*map(find_rule_spans, range(len(rules)))).cast(
            f"array<{_SPANS_SCHEMA}>"
        )
    )
    return annotated_df.select(
        "doc", F.sort_array(F.flatten(spans_by_rule)).alias("spans")
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans where a rule matches.

    Spark does not report match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def build_spans(lengths: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = record(
                start=end - lengths["match"][index],
                rule=F.lit(rule_index),
                end=end,
                kind=F.lit(rule.kind),
            )
            return F.when(lengths["group"][index] >= rule.min_length, span)

        end_deltas = F.transform(
            lengths["match"], lambda length, index: lengths["before"][index] + length
        )
        return F.array_compact(
            F.transform(prefix_scan(end_deltas, operator.add), build_span)
        )

    match_lengths, group_lengths = (
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    return let(
        record(
            before=get_lengths(F.split(text, rule.pattern)),
            match=match_lengths,
            group=group_lengths,
        ),
        build_spans,
    )
