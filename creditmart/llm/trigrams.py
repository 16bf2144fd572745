"""Trigram inverted index and regex-to-trigram query compilation (Cox, 2012)."""

import itertools
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    regexp_extract_all,
    shiftright,
    size,
    when,
)

# A subpattern that expands to more literals than this is treated as a wildcard.
MAX_EXPANSIONS = 16

# The analysis uses Python's regex parser, which interprets these constructs differently from Java.
JAVA_ONLY_SYNTAX = re.compile(r"&&|\[[^\]]*(?<!\\)\[|\\[v0]|\(\?[a-zA-Z]*[uUx]")


class Query(NamedTuple):
    """Boolean query requiring `all` or `any` of its `parts` (trigrams or subqueries)."""

    needs: Literal["all", "any"]
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *([p] if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query("all", ())


def trigram_query(pattern: str) -> Query:
    """Compile `pattern` to a prefilter query on lowercased text, falling back to `MATCH_ALL`."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_to_query(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build posting lists as rows of `trigram`, `block` and `bits`, a bitmap of 64 consecutive IDs.

    A full index supports any future rule. Indexing only the given `trigrams` is much cheaper.
    """
    text = col("text")
    if trigrams is None:
        ngrams = array_distinct(regexp_extract_all(text, lit(r"(?=(\p{ASCII}{3}))")))
    else:
        ngrams = F.filter(
            lit(sorted(trigrams)).cast("array<string>"), lambda g: text.contains(g)
        )
    # Exploding a one-element array stops the optimizer from lowercasing the text once per trigram.
    lowercased = docs.select("doc_id", explode(array(lower("text"))).alias("text"))
    return (
        lowercased.filter(col("doc_id").isNotNull())
        .select("doc_id", explode(ngrams).alias("trigram"))
        .groupBy("trigram", get_block_id(col("doc_id")).alias("block"))
        .agg(bit_or(expr("shiftleft(1L, int(doc_id & 63))")).alias("bits"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching `block` with `hits`, a map from query name to document bitmap."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bits = [
        bit_or(when(col("trigram") == g, col("bits")).otherwise(0)) for g in trigrams
    ]
    blocks = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(array(*bits).alias("postings"))
    )

    def evaluate(query: Query | str) -> Column:
        if isinstance(query, str):
            return col("postings")[trigrams.index(query)]
        if query.needs == "all":
            return reduce(lambda acc, x: acc.bitwiseAND(x), map(evaluate, query.parts))
        return reduce(lambda acc, x: acc.bitwiseOR(x), map(evaluate, query.parts))

    hits = map_from_arrays(
        lit(list(queries)).cast("array<string>"),
        array(*map(evaluate, queries.values())).cast("array<long>"),
    )
    matches = blocks.select(
        "block", map_filter(hits, lambda _, bits: bits != 0).alias("hits")
    )
    return matches.filter(size("hits") > 0)


def get_block_id(doc_id: Column) -> Column:
    """Return the ID of the index block containing a document."""
    return shiftright(doc_id.cast("long"), 6)


def is_in_bitmap(doc_id: Column, bitmap: Column) -> Column:
    """Check whether a document's bit is set in its block's `bitmap`."""
    return bit_get(bitmap, doc_id.bitwiseAND(63).cast("int")) == 1


def _sequence_to_query(nodes: Iterable[tuple]) -> Query:
    """Expand runs of nodes into literals, up to `MAX_EXPANSIONS` each, and AND their queries."""
    clauses, run = [], {""}
    for node in nodes:
        literals = _expand_sequence([node])
        if literals and len(run) * len(literals) <= MAX_EXPANSIONS:
            run = {prefix + suffix for prefix in run for suffix in literals}
        else:
            clauses += [
                _literals_to_query(run),
                MATCH_ALL if literals else _node_to_query(*node),
            ]
            run = literals or {""}
    return _and_query([*clauses, _literals_to_query(run)])


def _node_to_query(opcode, value) -> Query:
    if opcode is regex_syntax.SUBPATTERN:
        return _sequence_to_query(value[-1])
    if opcode is regex_syntax.BRANCH:
        return _or_query(map(_sequence_to_query, value[-1]))
    if opcode.name.endswith("_REPEAT") and value[0] > 0:
        return _sequence_to_query(list(value[-1]) * min(value[0], 3))
    return MATCH_ALL


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    """Return the lowercased literals matched by `nodes`, or None if too many or non-ASCII."""
    options = [_expand_node(*node) for node in nodes]
    if None in options:
        return None
    expansions = list(itertools.islice(itertools.product(*options), MAX_EXPANSIONS + 1))
    return set(map("".join, expansions)) if len(expansions) <= MAX_EXPANSIONS else None


def _expand_node(opcode, value) -> set[str] | None:
    if opcode is regex_syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (regex_syntax.AT, regex_syntax.ASSERT, regex_syntax.ASSERT_NOT):
        return {""}
    if opcode is regex_syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is regex_syntax.IN:
        alternatives = [[member] for member in value]
    elif opcode is regex_syntax.BRANCH:
        alternatives = value[-1]
    elif opcode.name.endswith("_REPEAT") and value[1] <= 3:
        alternatives = [
            list(value[-1]) * count for count in range(value[0], value[1] + 1)
        ]
    else:
        return None
    expansions = list(map(_expand_sequence, alternatives))
    return None if None in expansions else set().union(*expansions)


def _literals_to_query(literals: Iterable[str]) -> Query:
    """OR the minimal trigram covers of `literals`. Extra trigrams add little selectivity."""

    def build_cover_query(text: str) -> Query:
        starts = [*range(0, len(text) - 3, 3), len(text) - 3] if len(text) >= 3 else []
        return _and_query(text[start : start + 3] for start in starts)

    return _or_query(map(build_cover_query, sorted(literals)))


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(
        "all", tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query("any", parts)
