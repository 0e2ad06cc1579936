"""Build a query for the trigrams a text must contain to match a regular expression.

Based on Cox (2012), "Regular expression matching with a trigram index". Trigrams are lower-case ASCII. Unsupported
syntax is treated as matching anything, which makes a query less selective but never causes a false negative.
"""

from collections.abc import Iterable
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

# Subpatterns that match more strings than this are not expanded into an exact set.
_MAX_EXACT_STRINGS = 16


class TrigramQuery(NamedTuple):
    """A boolean `AND` or `OR` query whose terms are trigrams or nested queries."""

    operator: str
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery("AND", frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every matching text, or `MATCH_ALL` if the pattern requires no trigram."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        "AND",
        frozenset().union(*(q.terms if q.operator == "AND" else {q} for q in queries)),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery("OR", alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _as_query(matched: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(matched, TrigramQuery):
        return matched
    return _any_of(
        TrigramQuery("AND", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in matched
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a sequence of regex nodes matches if few, otherwise a query all matches satisfy."""
    required, exact_strings = [], {""}
    for matched in (_part(*node) for node in nodes):
        if isinstance(matched, TrigramQuery):
            required += [exact_strings, matched]
            exact_strings = {""}
        elif len(exact_strings) * len(matched) > _MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = matched
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, matched)
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _part(opcode: int, value) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return _expand_char_class([(opcode, value)])
        case syntax.IN:
            return _expand_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if max_count <= 3:
                return _analyse_alternation(
                    [
                        _analyse_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyse_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyse_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _expand_char_class(members: list[tuple]) -> set[str] | TrigramQuery:
    """Expand a small ASCII character class. Larger ones, such as hex digits, are unselective and yield `MATCH_ALL`."""
    ranges = [
        {syntax.LITERAL: (value, value), syntax.RANGE: value}.get(opcode)
        for opcode, value in members
    ]
    if not all(bounds and bounds[1] < 0x80 for bounds in ranges):
        return MATCH_ALL
    chars = {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL
