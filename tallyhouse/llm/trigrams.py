"""A trigram inverted index, with Boolean queries that prefilter candidate documents for a regex (Cox, 2012).

Postings are 64-bit bitmaps, each covering a block of consecutive document ids. Queries are evaluated per block with
bitwise AND and OR, so even a trigram that occurs in every document does not cause skew.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_case

_BLOCK_BITS = 6
# A subpattern is expanded to its exact matches only if it matches at most this many distinct strings.
_MAX_EXACT_STRINGS = 8
_PRINTABLE = range(ord(" "), ord("~") + 1)
# Nested or intersected character classes and verbose mode, which Java and Python parse differently.
_NON_PORTABLE_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*(?:\[|&&)|\(\?[a-z]*x")


class Query(NamedTuple):
    """An AND or OR of terms, each a lower-case trigram or a subquery. An empty AND is always true."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> Iterator[str]:
        for term in self.terms:
            yield from [term] if isinstance(term, str) else term.trigrams()


MATCH_ALL = Query(True, ())


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return Query(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(False, alternatives)


def _contains_any_query(literals: set[str]) -> Query:
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(literals)
    )


class _RegexInfo(NamedTuple):
    """The trigram query for a subpattern, plus the set of strings it can match if that is known and small."""

    query: Query = MATCH_ALL
    spellings: set[str] | None = None


def _analyse_literals(literals: set[str]) -> _RegexInfo:
    return _RegexInfo(
        _contains_any_query(literals),
        literals if len(literals) <= _MAX_EXACT_STRINGS else None,
    )


def _analyse_sequence(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    """Concatenate the literals of adjacent parts while the set stays small, to capture trigrams that span parts."""
    required, literals = [], {""}
    for part in parts:
        if part.spellings and len(literals) * len(part.spellings) <= _MAX_EXACT_STRINGS:
            literals = {
                prefix + suffix for prefix in literals for suffix in part.spellings
            }
        else:
            required += _contains_any_query(literals), part.query
            literals = part.spellings or {""}
    return (
        _RegexInfo(_all_of([*required, _contains_any_query(literals)]))
        if required
        else _analyse_literals(literals)
    )


def _analyse_alternation(alternatives: Sequence[_RegexInfo]) -> _RegexInfo:
    if all(alternative.spellings for alternative in alternatives):
        return _analyse_literals(
            set().union(*(alternative.spellings for alternative in alternatives))
        )
    return _RegexInfo(_any_of(alternative.query for alternative in alternatives))


def _analyse_node(node: tuple) -> _RegexInfo:
    """Analyse a node of Python's regex parse tree. Unsupported nodes safely fall back to matching anything."""
    match node[0].name, node[1]:
        case "LITERAL", code if code in _PRINTABLE:
            return _analyse_literals({chr(code).lower()})
        case "RANGE", (low, high) if low in _PRINTABLE and high in _PRINTABLE:
            return _analyse_literals(
                {chr(code).lower() for code in range(low, high + 1)}
            )
        case "IN", members:
            return _analyse_alternation(list(map(_analyse_node, members)))
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(map(_analyse_node, branch)) for branch in branches]
            )
        case "SUBPATTERN", (*_, body):
            return _analyse_sequence(map(_analyse_node, body))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            body_info = _analyse_sequence(map(_analyse_node, body))
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([_analyse_literals({""}), body_info])
            return _analyse_sequence(
                [body_info] * min(min_count, 3)
                + [_RegexInfo()] * (max_count > min(min_count, 3))
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _analyse_literals({""})
    return _RegexInfo()


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies. Return MATCH_ALL if no required trigram can be derived."""
    if _NON_PORTABLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        tree = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _analyse_sequence(map(_analyse_node, tree)).query


def _block_id(doc_id: Column) -> Column:
    return F.shiftright(doc_id.cast("long"), _BLOCK_BITS)


def _bit_offset(doc_id: Column) -> Column:
    return F.pmod(doc_id.cast("long"), F.lit(1 << _BLOCK_BITS)).cast("int")


def trigram_index(
    docs: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Build postings (`trigram`, `block`, `bits`) from the lower-cased text of rows with a non-null `doc_id`.

    Without a `vocabulary`, every printable ASCII trigram is indexed, so the index can be stored and reused. With one,
    only its trigrams are indexed, which is much cheaper when the queries are known in advance.
    """
    lower_text = F.col("folded")
    if vocabulary is None:
        trigrams = F.array_distinct(
            F.regexp_extract_all(lower_text, F.lit("(?=([ -~]{3}))"), 1)
        )
    else:
        trigrams = F.filter(
            F.lit(sorted(set(vocabulary))).cast("array<string>"),
            lambda t: lower_text.contains(t),
        )
    doc_id = F.col("doc_id")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_offset(doc_id))
    return (
        docs.filter(doc_id.isNotNull())
        .select("doc_id", lower_case("text").alias("folded"))
        .select("doc_id", F.explode(trigrams).alias("trigram"))
        .groupBy("trigram", _block_id(doc_id).alias("block"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )


def _evaluate(term: Query | str, postings: Column) -> Column:
    if isinstance(term, str):
        return F.coalesce(postings[term], F.lit(0))
    bitmaps = (_evaluate(subterm, postings) for subterm in term.terms)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if term.needs_all else left.bitwiseOR(right)
        ),
        bitmaps,
    )


def candidate_bitmaps(
    index: DataFrame, queries: Sequence[Query], n_slots: int
) -> DataFrame:
    """Evaluate the queries into at most `n_slots` rows of `maps`, one bitmap per query. No query may be MATCH_ALL.

    Blocks that share a `slot` are merged, which can add false positives but never false negatives.
    """
    query_trigrams = sorted(
        {trigram for query in queries for trigram in query.trigrams()}
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "postings"
    )
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    bitmaps = F.array(
        *(F.bit_or(_evaluate(query, F.col("postings"))) for query in queries)
    )
    slots = blocks.groupBy(F.pmod("block", F.lit(n_slots)).alias("slot")).agg(
        bitmaps.alias("maps")
    )
    return slots.filter(F.exists("maps", lambda bitmap: bitmap != 0))


def slot_id(doc_id: Column, n_slots: int) -> Column:
    return F.pmod(_block_id(doc_id), F.lit(n_slots))


def is_in_bitmap(doc_id: Column, bitmap: Column) -> Column:
    """Return whether the document's bit is set in its slot's bitmap, or null if the bitmap is null."""
    return F.getbit(bitmap, _bit_offset(doc_id)) == 1
