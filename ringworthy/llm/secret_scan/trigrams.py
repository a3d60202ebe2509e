"""Compile a regex into a query over the trigrams that any matching text must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce
false positives but never false negatives, so unsupported syntax is treated as matching any text.
Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 64
# Syntax that Java and Python interpret differently: nested character classes, class intersection,
# vertical whitespace, and the Unicode case and comments flags.
_JAVA_ONLY_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\\[v0]|\(\?[a-zA-Z-]*[uUx]"
)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else {q} for q in queries)
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _build_any_string_query(strings: Iterable[str]) -> Query:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in strings
    )
    return _combine_queries(
        AnyOf, (_combine_queries(AllOf, trigrams) for trigrams in trigram_lists)
    )


def _get_alternatives(opcode: object, value: object) -> list | None:
    """Return the alternative sequences of a group or alternation, or None for other elements."""
    if opcode is syntax.SUBPATTERN:
        return [value[-1]]
    if opcode is syntax.ATOMIC_GROUP:
        return [value]
    return value[1] if opcode is syntax.BRANCH else None


def _is_repeat(opcode: object) -> bool:
    return opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _bounded_union(sets: list[set[str] | None], limit: int) -> set[str] | None:
    merged = None if None in sets else set().union(*sets)
    return merged if merged and len(merged) <= limit else None


def _expand_element(opcode: object, value: object) -> set[str] | None:
    """Return all strings a pattern element can match, or None if too many or unsupported."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        codes = range(value[0], min(value[1], value[0] + _MAX_CHAR_CLASS_SIZE) + 1)
        return _bounded_union(
            [_expand_element(syntax.LITERAL, code) for code in codes],
            _MAX_CHAR_CLASS_SIZE,
        )
    if opcode is syntax.IN:
        return _bounded_union(
            [_expand_element(*member) for member in value], _MAX_CHAR_CLASS_SIZE
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    alternatives = _get_alternatives(opcode, value)
    if _is_repeat(opcode) and value[1] <= 3:
        alternatives = [
            list(value[2]) * count for count in range(value[0], value[1] + 1)
        ]
    return _bounded_union(
        [_expand_sequence(alt) for alt in alternatives or []], _MAX_STRINGS
    )


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    strings = {""}
    for element in sequence:
        suffixes = _expand_element(*element)
        if suffixes is None or len(strings) * len(suffixes) > _MAX_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _build_sequence_query(sequence: Iterable) -> Query:
    """Split the sequence into runs that expand within ``_MAX_STRINGS``, and AND their queries."""
    clauses, strings = [], {""}
    for opcode, value in sequence:
        suffixes = _expand_element(opcode, value)
        if suffixes is not None and len(strings) * len(suffixes) <= _MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in suffixes}
            continue
        clauses.append(_build_any_string_query(strings))
        strings = suffixes or {""}
        if alternatives := _get_alternatives(opcode, value):
            clauses.append(
                _combine_queries(AnyOf, map(_build_sequence_query, alternatives))
            )
        elif _is_repeat(opcode) and value[0] > 0:
            clauses.append(_build_sequence_query(list(value[2]) * min(value[0], 3)))
    return _combine_queries(AllOf, [*clauses, _build_any_string_query(strings)])


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )
