"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

Trigrams are lowercase, as in the index. A query may produce false positives but never false
negatives: any unsupported construct is assumed to match everything.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Subpatterns that can match more strings than this are not enumerated.
MAX_STRINGS = 12

StringSet = frozenset[str]


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(needs_all=True, terms=())
_EMPTY_STRING: StringSet = frozenset({""})


def required_trigrams(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    Patterns are parsed with Python's regex parser, so Java-only syntax falls back to `MATCH_ALL`.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> StringSet | Query:
    """Return all strings the concatenated nodes match, or a trigram query if there are too many."""
    conjuncts: list[Query] = []
    suffixes = _EMPTY_STRING
    for part in (part for node in nodes for part in _parts(*node)):
        if isinstance(part, Query):
            conjuncts += [_as_query(suffixes), part]
            suffixes = _EMPTY_STRING
            continue
        if len(suffixes) * len(part) > MAX_STRINGS:
            conjuncts.append(_as_query(suffixes))
            truncated = frozenset(suffix[-2:] for suffix in suffixes)
            suffixes = (
                truncated
                if len(truncated) * len(part) <= MAX_STRINGS
                else _EMPTY_STRING
            )
        suffixes = frozenset(suffix + string for suffix in suffixes for string in part)
    return _all_of([*conjuncts, _as_query(suffixes)]) if conjuncts else suffixes


def _parts(opcode: int, argument: object) -> Iterator[StringSet | Query]:
    """Yield the consecutive string sets or queries that describe one parsed regex node."""
    match opcode, argument:
        case syntax.LITERAL, code:
            yield _expand_character_class([(syntax.LITERAL, code)])
        case syntax.IN, members:
            yield _expand_character_class(members)
        case (syntax.SUBPATTERN, (_, _, _, nodes)) | (syntax.ATOMIC_GROUP, nodes):
            yield _analyze_sequence(nodes)
        case syntax.BRANCH, (_, branches):
            yield _merge_alternatives([_analyze_sequence(nodes) for nodes in branches])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            nodes,
        ):
            yield from _expand_repeat(_analyze_sequence(nodes), min_count, max_count)
        case syntax.AT, _:
            yield _EMPTY_STRING
        case _:
            yield MATCH_ALL


def _expand_repeat(
    part: StringSet | Query, min_count: int, max_count: int
) -> list[StringSet | Query]:
    if (min_count, max_count) == (0, 1):
        return [_merge_alternatives([_EMPTY_STRING, part])]
    required_parts = [part] * min(min_count, 3)
    return (
        required_parts
        if max_count == len(required_parts)
        else [*required_parts, MATCH_ALL]
    )


def _expand_character_class(members: list[tuple]) -> StringSet | Query:
    """Return the lowercased members of a small, printable ASCII class, otherwise `MATCH_ALL`."""
    if len(members) > 1 and (syntax.LITERAL, ord("[")) in members:
        raise re.error(
            "Java reads a bracket inside a class as the start of another class"
        )
    codes: set[int] = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if low < ord(" ") or high > ord("~"):
            return MATCH_ALL
        codes.update(range(low, high + 1))
    characters = frozenset(chr(code).lower() for code in codes)
    return characters if len(characters) <= MAX_STRINGS else MATCH_ALL


def _merge_alternatives(parts: list[StringSet | Query]) -> StringSet | Query:
    if not any(isinstance(part, Query) for part in parts):
        strings = frozenset().union(*parts)
        if len(strings) <= MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, parts))


def _as_query(part: StringSet | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(part)
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return _combine_terms(True, [term for term in terms if term != MATCH_ALL])


def _any_of(queries: Iterable[Query]) -> Query:
    terms = list(queries)
    return MATCH_ALL if MATCH_ALL in terms else _combine_terms(False, terms)


def _combine_terms(needs_all: bool, terms: list[Query | str]) -> Query:
    match tuple(dict.fromkeys(terms)):
        case (Query() as subquery,):
            return subquery
        case unique_terms:
            return Query(needs_all, unique_terms)
