from __future__ import annotations

import random

import duckdb

from ringworthy.llm import queries
from ringworthy.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import sort_rows, has_no_python_udfs, table


def deduplicate_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    seen_windows, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices) - 2):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + 3]
            )
            if window in seen_windows:
                removed_indices.update(nonblank_indices[start : start + 3])
            seen_windows.add(window)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        deduped_rows.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return deduped_rows


def test_merges_overlapping_windows_and_preserves_short_repeats(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\n a\r\nb\n\nc\nd\ny\nd\ne"), (3, "c\nd\ne")]
    result_df = remove_repeated_lines(table(spark, rows))
    assert has_no_python_udfs(result_df)
    assert sort_rows(result_df.select("doc_id", "text", "removed_spans").collect()) == [
        (1, "a\nb\nc\nd\ne", []),
        (2, "x\ny\nd\ne", [(1, 6)]),
        (3, "", [(0, 3)]),
    ]


def test_random_lines_match_brute_force(spark):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "é", " a ", "", "\t", "ab"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(150)
    ]
    result_df = remove_repeated_lines(table(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        deduplicate_lines_brute_force(rows)
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
        (3, ""),
        (4, long_text),
        (4, long_text),
    ]
    docs_df = table(spark, [*rows, (5, f"own\n{long_text}")])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [row for row in rows if row[0] != 1] + [(5, "own")]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert deduped_df.select("key", "row", "spans").distinct().collect() == [
        ("unrelated",) * 3
    ]
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_repeated_lines_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.REPEATED_LINES_SQL).fetchall()
    assert any(removed for *_, removed in expected)
    assert sorted(queries.repeated_lines(spark, sample_dir).collect()) == sorted(
        expected
    )
