"""Detect and redact secrets in documents.

Each rule's pattern is compiled to a Boolean trigram query. The postings of an inverted index are
intersected to find candidate documents, and the regex runs only on those. A rule with no required
trigram runs on every document. The scan uses only column expressions and joins.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.arrays import let, prefix_sums
from ringworthy.llm.common.documents import document_key, to_keyed_rows, text_or_empty
from ringworthy.llm.secret_scan.rules import RULES, Rule
from ringworthy.llm.secret_scan.trigrams import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from ringworthy.runtime.scratch import materialize


def _build_trie_pattern(strings: Collection[str]) -> str:
    """Build a regex for equal-length ASCII strings that tests each shared prefix only once."""
    if not any(strings):
        return ""
    branches = (
        rf"\x{ord(first_char):02x}"
        + _build_trie_pattern([string[1:] for string in group])
        for first_char, group in groupby(sorted(strings), operator.itemgetter(0))
    )
    return f"(?:{'|'.join(branches)})"


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with a (``trigram``, ``key``) row per distinct trigram in a document.

    If ``trigrams`` is given, only those are indexed. A stored full index works with any rule set.
    """
    pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_pattern(trigrams) or "(?!)"
    )
    matches = F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    lowercased = F.array_distinct(
        F.transform(F.array_distinct(matches), lambda x: F.lower(x))
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return keyed_docs.select(F.explode(lowercased).alias("trigram"), "key")


def _matches_query(trigrams: Column, query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    combine = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(combine, (_matches_query(trigrams, part) for part in query.parts))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each candidate document ``key`` with the indices of the ``rules`` it may match.

    Postings are grouped by document rather than trigram, so frequent trigrams do not create hot
    keys and group size is bounded by the number of queried trigrams.
    """
    queries = {
        rule_idx: build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    queries = {
        rule_idx: query for rule_idx, query in queries.items() if query != MATCH_ALL
    }
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    candidate_rules = (
        F.when(_matches_query(F.col("held"), query), rule_idx)
        for rule_idx, query in queries.items()
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("held"))
        .select(
            "key",
            F.array_compact(F.array(*candidate_rules))
            .cast("array<int>")
            .alias("rules"),
        )
        .filter(F.size("rules") > 0)
    )


def _find_rule_matches(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return a rule's match spans. End offsets are prefix sums of the gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        def build_finding(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_idx).alias("rule"),
                end.alias("end"),
            )

        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        findings = F.zip_with(matches, prefix_sums(lengths), build_finding)
        if rule.min_length:
            secrets = F.regexp_extract_all(text, pattern, rule.secret_group)
            findings = F.array_compact(
                F.zip_with(
                    findings,
                    secrets,
                    lambda f, s: F.when(F.length(s) >= rule.min_length, f),
                )
            )
        return F.when(F.size(matches) > 0, findings).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each input record as a ``row`` struct, with its detected ``secrets``."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_trigram_index(docs, set().union(*map(trigrams_in, queries)))
    text = text_or_empty("row.text")
    kinds = F.lit([rule.kind for rule in rules])

    def apply_rule(rule_idx: int) -> Column:
        is_candidate = (
            F.lit(True)
            if queries[rule_idx] == MATCH_ALL
            else F.array_contains("rules", rule_idx)
        )
        return F.when(
            is_candidate, _find_rule_matches(text, rules[rule_idx], rule_idx)
        ).otherwise(F.array())

    def label_finding(finding: Column) -> Column:
        kind = kinds[finding["rule"]].alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    secrets = F.transform(
        F.sort_array(F.concat(*map(apply_rule, range(len(rules))))), label_finding
    )
    docs_with_rules = to_keyed_rows(docs).join(
        materialize(candidates(index, rules)), "key", "left"
    )
    return docs_with_rules.select("row", secrets.alias("secrets"))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``kind``, ``start`` and exclusive ``end``).

    Offsets are zero-based, in code points. Findings are ordered by start, then by rule, and those
    from different rules may overlap. ``index`` is the output of ``build_trigram_index`` for the
    same documents. If omitted, an index is built for just the trigrams that the rules query.

    Null or empty text has no secrets. IDs are passed through, duplicate rows are preserved, text
    is never truncated, and empty input produces empty output.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping findings."""
    text = F.col("row.text")
    secrets = F.col("secrets")

    def redact(characters: Column) -> Column:
        # With starts and ends sorted independently, an end before the next start marks a gap
        # that no finding covers.
        gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(secrets["end"]))
        gap_ends = F.concat(secrets["start"], F.array(F.size(characters)))

        def extract_gap(start: Column, end: Column) -> Column:
            gap_text = F.array_join(F.slice(characters, start + 1, end - start), "")
            return F.when(start <= end, gap_text)

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    redacted_text = F.when(
        F.size(secrets) > 0, let(F.split(text, ""), redact)
    ).otherwise(text)
    redacted_docs = _scan_documents(docs, rules, None).select(
        F.col("row").withField("text", redacted_text).alias("row")
    )
    return redacted_docs.select("row.*")
