"""Substring matching between two sets of strings without a cross join."""

from pyspark.sql import DataFrame

from fedstar.operators.joins import lookup

# A string's anchor (its join key) is its first 16, 4 or 1 characters, using the longest width that fits.
_ANCHOR_WIDTHS = (16, 4, 1)


def _find_substring_matches(substrings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a (part, whole) pair for each occurrence of a substring in a text.

    Wherever a substring's anchor occurs in a text, a candidate of that substring's length is extracted and
    looked up in `substrings`. Anchors are deduplicated first, so a text yields at most one candidate per
    position and length, however many substrings share a prefix.
    """
    width_cases = " ".join(f"WHEN length(part) >= {n} THEN {n}" for n in _ANCHOR_WIDTHS)
    anchors = substrings.selectExpr(
        f"left(part, CASE {width_cases} END) AS anchor", "length(part) AS size"
    ).distinct()
    ngrams = (
        texts.selectExpr("whole", f"explode(array{_ANCHOR_WIDTHS}) AS width")
        .where("width <= length(whole)")
        .selectExpr("*", "explode(sequence(1, length(whole) - width + 1)) AS start")
        .selectExpr("whole", "start", "substr(whole, start, width) AS anchor")
    )
    candidates = lookup(ngrams, anchors, ["anchor"], "inner").selectExpr(
        "substr(whole, start, size) AS part", "whole"
    )
    return lookup(candidates, substrings, ["part"], "left_semi")


def find_containment_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the (left, right) pairs where either string contains the other, once per occurrence.

    Each input has one column of distinct non-empty strings, and the result keeps both column names. Matching
    is literal and case-sensitive.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left_in_right = _find_substring_matches(left.toDF("part"), right.toDF("whole"))
    right_in_left = _find_substring_matches(right.toDF("part"), left.toDF("whole"))
    return left_in_right.union(right_in_left.selectExpr("whole", "part")).toDF(
        left_col, right_col
    )
