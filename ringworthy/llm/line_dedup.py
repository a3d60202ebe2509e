"""Deduplicate multi-line passages across a corpus.

Every sliding window of consecutive lines is hashed. The first occurrence of a window is kept, and
the lines covered by later occurrences are merged into spans and removed. A single repeated line,
such as a heading, is therefore preserved. Only hashes are aggregated; the texts are shuffled once,
to join them with their spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.arrays import let, find_indexes, split_into_runs, total
from ringworthy.llm.common.documents import (
    WORD_PATTERN,
    document_key,
    salted_join,
    join_findings,
)
from ringworthy.runtime.scratch import materialize

WINDOW_LINES = 3

_WHITESPACE_CHARS = " \t\r\f\v"
_HASH_COLUMNS = ["high_bits", "low_bits"]


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))


def _hash_windows(text: Column, window_lines: int) -> Column:
    """Return the position and 128-bit hash of each window, ignoring blank lines."""

    def hash_all_windows(nonblank_lines: Column) -> Column:
        def hash_window(_: Column, position: Column) -> Column:
            lines = F.slice(nonblank_lines, position + 1, window_lines)
            hash_parts = (
                F.xxhash64(F.lit(name), lines).alias(name) for name in _HASH_COLUMNS
            )
            return F.struct(position.alias("position"), *hash_parts)

        num_windows = F.greatest(F.size(nonblank_lines) - window_lines + 1, F.lit(0))
        return F.transform(F.slice(nonblank_lines, 1, num_windows), hash_window)

    lines = F.transform(F.split(text, "\n"), _trim_line)
    return let(F.array_remove(lines, ""), hash_all_windows)


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the sorted positions of duplicate windows (``repeats``) for each affected ``key``."""
    windows = materialize(
        docs.select(document_key().alias("key"), "text")
        .select("key", F.inline(_hash_windows(F.col("text"), window_lines)))
        .select(*_HASH_COLUMNS, F.struct("key", "position").alias("place"))
    )
    duplicate_hashes = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min("place").alias("first_place"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    return (
        salted_join(windows, duplicate_hashes, _HASH_COLUMNS, "place")
        .filter(F.col("place") != F.col("first_place"))
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.sort_array(F.collect_set("place.position")).alias("repeats"))
    )


def _merge_windows_into_spans(
    lines: Column, positions: Column, window_lines: int
) -> Column:
    """Merge overlapping or adjacent windows into spans of original line numbers."""
    runs = split_into_runs(positions, lambda prev, curr: curr - prev > window_lines)

    def build_spans(nonblank_indexes: Column) -> Column:
        def build_span(run: Column) -> Column:
            last_index = nonblank_indexes[F.element_at(run, -1) + window_lines - 1]
            return F.struct(
                nonblank_indexes[run[0]].alias("start"), (last_index + 1).alias("end")
            )

        return F.transform(runs, build_span)

    return let(find_indexes(lines, lambda line, _: _trim_line(line) != ""), build_spans)


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.size(lines)))
    retained_segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_segments), "\n")


def _remove_duplicate_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``row`` with its text deduplicated, along with the removed ``spans``."""
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    text, spans = F.col("row.text"), F.col("spans")
    lines = F.split(text, "\n")
    duplicate_spans = _merge_windows_into_spans(lines, F.col("repeats"), window_lines)
    docs_with_spans = join_findings(
        docs, _find_duplicate_windows(docs, window_lines)
    ).select(
        "row",
        F.when(F.isnull("repeats"), F.array())
        .otherwise(duplicate_spans)
        .alias("spans"),
    )
    deduplicated_text = F.when(
        F.size(spans) > 0,
        let(lines, lambda bound_lines: _remove_spans(bound_lines, spans)),
    )
    return docs_with_spans.withColumn(
        "row", F.col("row").withField("text", deduplicated_text.otherwise(text))
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping every row.

    Adds ``removed_spans`` (zero-based ``start`` and exclusive ``end`` line numbers) and their total
    length ``removed_lines``, replacing any columns with these names. Other columns pass through.

    Lines are trimmed before comparison. Blank lines are excluded from windows and removed only when
    inside a span. Occurrences are ordered by ``doc_id`` (nulls first), then by line number; a hash
    breaks ties between texts with the same ID. Exact duplicate rows count as one document and get
    the same result. Null texts and texts with fewer than ``window_lines`` lines are unchanged, and
    fully duplicated texts become empty. There is no limit on text length. Empty input produces
    empty output.
    """
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    row = F.col("row").withField("removed_lines", total(lengths))
    row = row.withField("removed_spans", F.col("spans"))
    return (
        _remove_duplicate_spans(docs, window_lines)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    should_keep = (F.size("spans") == 0) | F.col("row.text").rlike(WORD_PATTERN)
    # Use explode because a filter would be pushed down and evaluate the span removal twice.
    rows = F.explode(F.when(should_keep, F.array("row")))
    return (
        _remove_duplicate_spans(docs, window_lines)
        .select(rows.alias("row"))
        .select("row.*")
    )
