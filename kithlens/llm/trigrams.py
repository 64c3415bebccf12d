"""A trigram inverted index and Boolean queries for finding candidate matches of a regular expression.

The index contains the three-byte sequences of each lowercased text. A query is a necessary condition
on those trigrams for the expression to match, regardless of case, so it can return false positives
but never false negatives. The index is built and searched using only built-in Spark functions.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subexpressions that match more strings than this are not expanded into literals.
MAX_STRINGS = 12

# Process text in windows of this many bytes to avoid allocating a full-length array for very long texts.
_WINDOW_BYTES = 4096

# Syntax that Java and Python parse differently: nested classes, intersections, \v, octals, and the x and u flags.
_AMBIGUOUS = re.compile(r"\[(?:\\.|[^\]])*\[|&&|\\[v0]|\(\?[a-z]*[xu]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["str | Query"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        return set().union(
            *[{term} if isinstance(term, str) else term.trigrams for term in self.terms]
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate for whether a text's `trigrams` array satisfies the query."""
        predicates = [
            F.array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        ]
        return reduce(
            and_ if self.needs_all else or_, predicates, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for `pattern`, or return `MATCH_ALL` if no trigram is required or the syntax is unsupported."""
    if _AMBIGUOUS.search(pattern):
        return MATCH_ALL
    try:
        return _analyse(regex_syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def trigram_postings(
    documents: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index as distinct (trigram, doc_id) rows, with trigrams stored as bytes.

    Store the full index to try many rules on one corpus. For a single scan, pass its rules' trigrams as
    `allowlist` to drop all others before the shuffle. Texts shorter than three bytes produce no rows.
    """
    lowercased = documents.filter(F.octet_length("text") >= 3).select(
        "doc_id", F.lower("text").cast("binary").alias("text")
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.length("text"), F.lit(_WINDOW_BYTES))
    ).alias("start")
    windows = lowercased.select("*", starts).select(
        "doc_id", F.substring("text", "start", _WINDOW_BYTES + 2).alias("text")
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.least(F.length("text"), F.lit(_WINDOW_BYTES)))
    ).alias("place")
    trigrams = windows.select("*", positions).select(
        F.substring("text", "place", 3).alias("trigram"), "doc_id"
    )
    return trigrams.filter(
        F.length("trigram") == 3 if allowlist is None else _trigram_in(allowlist)
    ).distinct()


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return (doc_id, names) for documents that match at least one named query. No query may be `MATCH_ALL`.

    A single aggregation intersects and unions the posting lists for all queries. It groups by document,
    so very common trigrams do not become hot keys.
    """
    filtered = postings.filter(
        _trigram_in(set().union(*[query.trigrams for query in queries.values()]))
    )
    doc_trigrams = filtered.groupBy("doc_id").agg(
        F.collect_set(F.col("trigram").cast("string")).alias("present")
    )
    names = F.array(
        *[
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        ]
    )
    return doc_trigrams.select("doc_id", F.array_compact(names).alias("names")).filter(
        F.size("names") > 0
    )


def _trigram_in(trigrams: Collection[str]) -> Column:
    # Cast to string because Spark's `isin` uses a hash set for strings but a tree set for binary values.
    return F.col("trigram").cast("string").isin(sorted(trigrams))


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *[query.terms if query.needs_all else {query} for query in queries]
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _query_for_any_string(strings: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _analyse(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the lowercased strings a regex node sequence matches (None if not enumerable) and its trigram query."""
    literals, required_queries = {""}, []
    for opcode, args in nodes:
        strings, query = _analyse_node(opcode.name, args)
        if strings is not None and len(literals) * len(strings) <= MAX_STRINGS:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            required_queries += [_query_for_any_string(literals), query]
            literals = strings or {""}
    return None if required_queries else literals, _all_of(
        [*required_queries, _query_for_any_string(literals)]
    )


def _analyse_node(opcode: str, args) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case "LITERAL" | "RANGE":
            low, high = args if opcode == "RANGE" else (args, args)
            return (
                {chr(code).lower() for code in range(low, high + 1)}
                if high < 128
                else None
            ), MATCH_ALL
        case "IN" | "BRANCH":
            alternatives = [[member] for member in args] if opcode == "IN" else args[1]
            strings, queries = zip(*map(_analyse, alternatives))
            is_enumerable = (
                None not in strings and len(set().union(*strings)) <= MAX_STRINGS
            )
            return set().union(*strings) if is_enumerable else None, _any_of(queries)
        case "SUBPATTERN":
            return _analyse(args[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = args
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_node("BRANCH", (None, [body, []]))
            strings, query = _analyse(list(body) * min(min_repeats, 3))
            return strings if min_repeats == max_repeats <= 3 else None, query
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}, MATCH_ALL
    return None, MATCH_ALL
