"""Remove boilerplate lines with a log-template tree, using only built-in Spark functions.

Based on He, Zhu, Zheng and Lyu (2017), "Drain". Obvious variables (tokens with a digit, `@` or `/`) are masked, and
a fixed-depth tree routes each line to a leaf by its token count and then its leading tokens. Within a leaf, a
token is a variable field if it is far rarer at its position than the line's other tokens are at theirs, so
"Posted by Ana in Sports today" and "Posted by Bo in Sports today" share a template. Frequency counts replace
the paper's incremental merging, so the result does not depend on line order.

Counting every token in the corpus would be the largest shuffle. However, lines that differ in at most f fields match
in at least one of f + 1 slices, so only lines with a slice that is frequent in their leaf are candidates. A leaf with
too few lines has no such slice, so its lines are filtered out before tokenisation.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.arrays import let, remove_positions
from fedstar.llm.corpus import (
    ROW_KEY,
    join_annotations,
    prefilter_by_keys,
    get_texts_by_key,
    replace_text,
)
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join
from fedstar.sources.scratch import Materialiser, pin, temporary_pins

FIELD_PLACEHOLDER = "<*>"

# Listed explicitly, because Java regex matches a class of single characters much faster than one with a range.
_VARIABLE_CHARS = "0123456789@/"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template extraction and boilerplate detection.

    Attributes:
        min_texts: Minimum number of distinct texts a template must appear in to count as recurring. Exact duplicates
            of a document count once, so a mirrored page is not mistaken for boilerplate.
        depth: Number of leading tokens that the tree branches on. They are never generalised.
        field_percent: Maximum percentage of a line's tokens to generalise, in addition to the masked ones.
        keep_first: Whether the document with the smallest id keeps its lines, so that no text is lost entirely.
    """

    min_texts: int = 5
    depth: int = 2
    field_percent: int = 30
    keep_first: bool = False

    @property
    def fields(self) -> str:
        """SQL expression for the maximum number of variable fields in a line, given its `tokens`."""
        return f"int(bigint(size(tokens)) * {self.field_percent} DIV 100)"


def find_recurring_lines(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the lines to drop: `doc_id`, zero-based `line` number, `template`, and its text count `n_texts`."""
    return _find_recurring_lines(docs, rules).select(
        "row_key.doc_id", "line", "template", "n_texts"
    )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove lines with a recurring template from each text, preserving all rows and columns.

    Lines are split on `\\n`. Blank lines are kept, null texts stay null, and boilerplate-only texts become empty.
    Duplicate rows get the same result, and a null id sorts first. Lines and texts are never truncated.
    If present, `n_chars` is set to the new length. Empty input gives empty output.
    """
    lines_to_drop = pin(
        aggregate_by(
            _find_recurring_lines(docs, rules),
            ["row_key"],
            dropped="collect_list(line)",
        )
    )
    cleaned_text = F.array_join(
        remove_positions(F.split("doc.text", "\n"), F.col("dropped")), "\n"
    )
    return replace_text(
        join_annotations(docs, lines_to_drop),
        F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(cleaned_text),
    )


def _mask_variables(line: Column) -> Column:
    """Normalise whitespace and mask obvious variables, unless they make up most of the tokens, as in a table row."""
    normalised = F.regexp_replace(F.concat(F.lit(" "), line), r"\s+", " ")
    is_mostly_variables = 2 * F.regexp_count(
        line, F.lit(rf"[{_VARIABLE_CHARS}]\S*")
    ) > F.regexp_count(line, F.lit(r"\S+"))
    masked = F.regexp_replace(
        normalised, f" [^ {_VARIABLE_CHARS}]*+[^ ]+", f" {FIELD_PLACEHOLDER}"
    )
    # Fast path: most lines have no variables and no whitespace other than single spaces, so they need no rewriting.
    is_plain = line.rlike(rf"\A[^{_VARIABLE_CHARS}\t\x0B\f\r]*+\z") & ~line.contains(
        "  "
    )
    return F.trim(
        F.when(is_plain, line).when(is_mostly_variables, normalised).otherwise(masked)
    )


def _find_recurring_lines(docs: DataFrame, rules: TemplateConfig) -> DataFrame:
    with temporary_pins(docs.sparkSession) as materialise:
        candidates = materialise(_find_candidate_lines(docs, rules, materialise))
        lines = materialise(
            skew_aware_join(
                candidates,
                materialise(_extract_templates(docs, candidates, rules, materialise)),
                ["shape"],
                "inner",
            )
        )
        template_counts = aggregate_by(
            lines,
            ["template"],
            n_texts="count(DISTINCT row_key.version)",
            first="min(row_key)",
        )
        recurring = skew_aware_join(
            lines,
            materialise(template_counts.where(f"n_texts >= {rules.min_texts}")),
            ["template"],
            "inner",
        )
        return pin(
            recurring.where("row_key != first") if rules.keep_first else recurring
        )


def _find_candidate_lines(
    docs: DataFrame, rules: TemplateConfig, materialise: Materialiser
) -> DataFrame:
    """Return `row_key`, `line` and `shape` (a hash of its tokens) for each line that may have a recurring template."""
    exploded = docs.selectExpr(ROW_KEY, "text").selectExpr(
        "row_key", r"posexplode(split(text, '\n')) AS (line, content)"
    )
    masked = exploded.where(F.col("content").rlike(r"\S")).withColumn(
        "content", _mask_variables(F.col("content"))
    )
    space_count_expr = "octet_length(content) - octet_length(replace(content, ' '))"
    lines = masked.selectExpr(
        "*",
        f"xxhash64({space_count_expr}, substring_index(content, ' ', {rules.depth})) AS leaf",
    )
    frequent_leaves = materialise(
        aggregate_by(lines, ["leaf"], lines="count(*)").where(
            f"lines >= {rules.min_texts}"
        )
    )
    slices = materialise(
        _hash_line_slices(prefilter_by_keys(lines, frequent_leaves, "leaf"), rules)
    )
    frequent_slices = materialise(
        aggregate_by(slices, ["slice"], lines="count(*)").where(
            f"lines >= {rules.min_texts}"
        )
    )
    matched = skew_aware_join(
        materialise(prefilter_by_keys(slices, frequent_slices, "slice")),
        frequent_slices,
        ["slice"],
        "left_semi",
    )
    return matched.drop("slice").distinct()


def _hash_line_slices(lines: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Return one row per slice of each masked line, with `row_key`, `line`, `shape` and the `slice` hash."""
    tokenised = lines.selectExpr(
        "row_key",
        "line",
        "leaf",
        "xxhash64(content) AS shape",
        "split(content, ' ') AS tokens",
    )
    if not rules.field_percent:
        return tokenised.selectExpr("row_key", "line", "shape", "shape AS slice")
    tail_length_expr = f"bigint(greatest(size(tokens) - {rules.depth}, 0))"
    slices = tokenised.selectExpr(
        "*", f"{tail_length_expr} AS rest", f"{rules.fields} + 1 AS parts"
    ).selectExpr("*", "explode(sequence(0, parts - 1)) AS n")
    # Slice lengths differ by at most one token. With a fixed width, trailing slices would be empty
    # and therefore frequent in any large leaf.
    start_expr, end_expr = (
        f"{rules.depth} + int({n} * rest DIV parts)" for n in ("n", "(n + 1)")
    )
    with_bounds = slices.selectExpr("*", f"{start_expr} AS start", f"{end_expr} AS end")
    # Unroll the few token lookups per slice so that Spark uses codegen; a lambda over them would be interpreted.
    token_exprs = (
        f"IF(start + {k} < end, tokens[start + {k}], NULL)"
        for k in range(math.ceil(100 / rules.field_percent))
    )
    return with_bounds.selectExpr(
        "row_key",
        "line",
        "shape",
        f"xxhash64(leaf, n, {', '.join(token_exprs)}) AS slice",
    )


def _extract_templates(
    docs: DataFrame,
    candidates: DataFrame,
    rules: TemplateConfig,
    materialise: Materialiser,
) -> DataFrame:
    """Extract the `template` of each `shape` from one example line with that shape."""
    shapes = aggregate_by(
        candidates,
        ["shape"],
        texts="count(DISTINCT row_key.version)",
        at="min(struct(row_key, line))",
    )
    examples_by_doc = materialise(
        aggregate_by(
            shapes,
            ["at.row_key"],
            examples="collect_list(struct(shape, texts, at.line))",
        )
    )
    example_docs = (
        get_texts_by_key(docs, examples_by_doc)
        .join(examples_by_doc, "row_key")
        .selectExpr("examples", r"split(text, '\n') AS lines")
    )
    example_expr = "one -> struct(one.shape, one.texts, lines[one.line] AS content)"
    examples = example_docs.selectExpr(f"inline(transform(examples, {example_expr}))")
    tokenised = examples.withColumn(
        "tokens", F.split(_mask_variables(F.col("content")), " ")
    ).selectExpr(
        "shape",
        "texts",
        "tokens",
        f"xxhash64(size(tokens), slice(tokens, 1, {rules.depth})) AS leaf",
    )
    tokenised = materialise(tokenised)

    tokens = tokenised.selectExpr(
        "shape", "texts", "leaf", "posexplode(tokens) AS (position, token)"
    )
    tokens = tokens.selectExpr(
        "shape", "texts", "position", "xxhash64(leaf, position, token) AS slot"
    )
    token_support = skew_aware_join(
        tokens,
        materialise(aggregate_by(tokens, ["slot"], support="sum(texts)")),
        ["slot"],
    )
    support_by_shape = aggregate_by(
        token_support,
        ["shape"],
        supports="sort_array(collect_list(struct(position, support))).support",
    )
    # Only the rarest tokens can be variable fields. The lowest support among the other tokens sets their threshold.
    with_threshold = support_by_shape.join(tokenised, "shape").selectExpr(
        "*", f"sort_array(supports)[{rules.fields}] AS bar"
    )
    template_expr = f"zip_with(tokens, supports, (token, support) -> IF(2 * support < bar, '{FIELD_PLACEHOLDER}', token))"
    return materialise(with_threshold).selectExpr(
        "shape", f"array_join({template_expr}, ' ') AS template"
    )
