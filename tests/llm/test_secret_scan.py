"""Tests for secret scanning and redaction. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringworthy.llm import queries
from ringworthy.llm.secret_scan.rules import RULES, Rule
from ringworthy.llm.secret_scan.scan import (
    candidates,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from ringworthy.llm.secret_scan.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
)
from tests.llm.corpus import sort_rows, has_no_python_udfs, table

TEXT_FRAGMENTS = [
    *(
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "secret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
    ),
    *("AKIA", "TEST1234TEST5678", "0123456789ab", "abc", "toKen=", "ghp_" + "x" * 36),
    *(
        "xoxb-0000000000",
        "Bearer " + "z" * 20,
        "db://user:made-up@host",
        "sk_live_" + "0" * 16,
    ),
    *(
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA",
        " eyJ00000000.eyJ00000000.x",
        "AIza" + "_" * 35,
    ),
]


def generate_random_texts(count: int) -> list[tuple]:
    rng = random.Random(8)
    return [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25))) for n in range(count)]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def scan_secrets_brute_force(text: str, rules) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("(abc|xy[01])+.*z") == AnyOf(
        frozenset({"abc", "xy0", "xy1"})
    )
    assert not matches_query(
        build_trigram_query(RULES[0].pattern), "a broken sword, a passing sector"
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abcd)?e", r"\p{L}abc", "[a[b]]cde", "(?iu)kkk", "ab"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "ca", "[ab]", "[a-z]", "[^a]", ".", r"\d", "é"]),
    lambda subpattern: st.one_of(
        st.tuples(subpattern, subpattern, subpattern).map("".join),
        st.tuples(subpattern, subpattern).map(
            lambda branches: f"({branches[0]}|{branches[1]})"
        ),
        st.tuples(
            subpattern, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"])
        ).map(lambda repeat: f"(?:{repeat[0]}){repeat[1]}"),
    ),
    max_leaves=10,
)


@settings(deadline=None, database=None, max_examples=200)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_scan_matches_brute_force_with_and_without_prebuilt_index(spark):
    rows = generate_random_texts(400)
    docs_df = table(spark, rows)
    expected = [
        (doc_id, scan_secrets_brute_force(text, RULES)) for doc_id, text in rows
    ]
    assert {kind for _, findings in expected for kind, *_ in findings} == {
        rule.kind for rule in RULES
    }
    for index in (None, build_trigram_index(docs_df)):
        result_df = find_secrets(docs_df, index=index)
        assert has_no_python_udfs(result_df) and sorted(result_df.collect()) == expected


def test_trigram_index_prunes_candidates(spark):
    docs_df = table(
        spark, [(1, "an AKIA key"), (2, "only aki"), (3, "KIA and aki"), (4, "Token=")]
    )
    actual = {
        row.key.doc_id: row.rules
        for row in candidates(build_trigram_index(docs_df), RULES).collect()
    }
    assert actual == {1: [1], 3: [1], 4: [0]}


def test_handles_edge_case_rows(spark):
    long_text = "😀 token=abcdef " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, "clean"),
        (None, "token=token = abcdefg"),
    ]
    expected = [
        (doc_id, scan_secrets_brute_force(text or "", RULES)) for doc_id, text in rows
    ]
    actual = [
        (doc_id, [*map(tuple, spans)])
        for doc_id, spans in find_secrets(table(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert find_secrets(table(spark, [])).count() == 0
    assert find_secrets(table(spark, [(1, "a12")]), [Rule("n", r"\d+")]).first()[1] == [
        ("n", 1, 3)
    ]


def test_redaction_merges_overlapping_findings(spark):
    key = "0123456789ab" * 2
    docs_df = table(
        spark, [(1, f"😀 token={key}x and {key}"), (2, None), (3, f"{key}.")]
    )
    redacted_df = redact_secrets(docs_df, placeholder="#")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "😀 # and #",
        None,
        "#.",
    ]


def test_secrets_query_counts_and_hashes_base_rule_findings(spark, tmp_path):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = [
        Rule("assign", f"(?i){assignment_pattern}", 2, 6),
        Rule("access", "AKIA[A-Z0-9]+", 0, 20),
        Rule("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = [*generate_random_texts(300), (300, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for row, (_, text) in zip(
        sorted(queries.secrets(spark, str(tmp_path)).collect()), rows
    ):
        findings = scan_secrets_brute_force(text or "", base_rules)
        spans = [":".join(map(str, span)) for span in findings]
        assert row[1:4] == tuple(
            sum(kind == rule.kind for kind, *_ in findings) for rule in base_rules
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
