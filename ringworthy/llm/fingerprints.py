"""Merkle tree fingerprints: equal roots mean equal texts, and differing branches locate the edits.

A text is split losslessly into sections, then paragraphs, then sentences. Every node stores the
``length`` of its text in code points and a SHA-256 ``hash``. Sentences are the leaves; all other
nodes have ``children`` and derive their hash from the child hashes.

A paragraph includes its trailing line breaks. A section ends at a blank line, before a heading, and
after about one in eight paragraphs, selected by hash. Boundaries are content-defined, so an
insertion changes only the branches it touches. Trees are built with column expressions and need
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.arrays import let, prefix_sums, split_into_runs, total
from ringworthy.llm.common.documents import text_or_empty

LEVELS = ("section", "paragraph", "sentence")

_PARAGRAPH_PATTERN = r"(?s)(?=.)[^\n]*+\n?+(?:[ \t\r]*+\n)*+"
_SENTENCE_PATTERN = r"(?s)(?=.)[^.!?。！？]*+[.!?。！？]*+\s*+"
_SECTION_BOUNDARY_DIGITS = ("0", "1")


def _build_parent_node(level: str, children: Column) -> Column:
    """Build an inner node. Prefixing the hash input with ``level`` prevents collisions with leaves."""

    def build_node(child_nodes: Column) -> Column:
        return F.struct(
            F.sha2(F.concat_ws(":", F.lit(level), child_nodes["hash"]), 256).alias(
                "hash"
            ),
            total(child_nodes["length"]).alias("length"),
            child_nodes.alias("children"),
        )

    return let(children, build_node)


def _build_sentence_node(text: Column) -> Column:
    return F.struct(
        F.sha2(F.concat(F.lit("sentence:"), text), 256).alias("hash"),
        F.length(text).cast("long").alias("length"),
    )


def _build_paragraph_node(text: Column) -> Column:
    sentences = F.transform(
        F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), _build_sentence_node
    )
    first_line = F.substring_index(text, "\n", 1)
    return F.struct(
        _build_parent_node("paragraph", sentences).alias("node"),
        text.startswith("#").alias("is_heading"),
        (F.octet_length(text) > F.octet_length(first_line) + 1).alias(
            "ends_in_blank_line"
        ),
    )


def _is_section_boundary(earlier: Column, later: Column) -> Column:
    is_hash_boundary = F.substring(earlier["node"]["hash"], 1, 1).isin(
        *_SECTION_BOUNDARY_DIGITS
    )
    return earlier["ends_in_blank_line"] | later["is_heading"] | is_hash_boundary


def build_merkle_tree(text: Column | str) -> Column:
    """Return the root node for a text. Null is treated as empty text, which has no children."""
    paragraphs = F.regexp_extract_all(text_or_empty(text), F.lit(_PARAGRAPH_PATTERN), 0)
    sections = split_into_runs(
        F.transform(paragraphs, _build_paragraph_node), _is_section_boundary
    )
    return _build_parent_node(
        "text",
        F.transform(sections, lambda run: _build_parent_node("section", run["node"])),
    )


def _expand_children(branches: Column) -> Column:
    """Replace each branch with its children. A branch is a ``node`` and its ``start`` offset."""

    def expand_branch(branch: Column) -> Column:
        def with_offset(child: Column, end: Column) -> Column:
            start = branch["start"] + end - child["length"]
            return F.struct(start.alias("start"), child.alias("node"))

        children = branch["node"]["children"]
        return F.zip_with(children, prefix_sums(children["length"]), with_offset)

    return F.flatten(F.transform(branches, expand_branch))


def _filter_unmatched_branches(sides: Column) -> Column:
    """Pair equal hashes across two branch arrays in order and return the unmatched branches."""

    def tag_branches(side: int) -> Column:
        def build_tag(branch: Column, index: Column) -> Column:
            node_hash = branch["node"]["hash"].alias("hash")
            return F.struct(node_hash, F.lit(side).alias("side"), index.alias("at"))

        return F.transform(sides[side], build_tag)

    def get_unmatched_tags(group: Column) -> Column:
        def slice_unmatched(right_count: Column) -> Column:
            left_count = F.size(group) - right_count
            start = F.when(left_count > right_count, right_count).otherwise(
                2 * left_count
            )
            return F.slice(group, start + 1, F.abs(left_count - right_count))

        return F.when(F.size(group) == 1, group).otherwise(
            let(total(group["side"]), slice_unmatched)
        )

    def split_by_side(tags: Column) -> Column:
        def select_branches(branches: Column, side: Column) -> Column:
            indices = F.sort_array(
                F.filter(tags, lambda tag: tag["side"] == side)["at"]
            )
            return F.transform(indices, lambda index: branches[index])

        return F.transform(sides, select_branches)

    sorted_tags = F.sort_array(F.concat(tag_branches(0), tag_branches(1)))
    hash_groups = split_into_runs(
        sorted_tags, lambda earlier, later: earlier["hash"] != later["hash"]
    )
    has_common_hash = F.arrays_overlap(
        sides[0]["node"]["hash"], sides[1]["node"]["hash"]
    )
    unmatched = let(
        F.flatten(F.transform(hash_groups, get_unmatched_tags)), split_by_side
    )
    return F.when(has_common_hash, unmatched).otherwise(sides)


def _merge_spans(branches: Column) -> Column:
    def get_end(branch: Column) -> Column:
        return branch["start"] + branch["node"]["length"]

    def to_span(run: Column) -> Column:
        return F.struct(
            run[0]["start"].alias("start"), get_end(F.element_at(run, -1)).alias("end")
        )

    return F.transform(
        split_into_runs(
            branches, lambda earlier, later: get_end(earlier) < later["start"]
        ),
        to_span,
    )


def with_edits(
    df: DataFrame, old_tree: Column, new_tree: Column, output_col: str
) -> DataFrame:
    """Diff two trees and add ``output_col``, a struct of ``removed``, ``added`` and ``likeness``.

    ``removed`` holds the spans found only in the old text and ``added`` those only in the new text,
    as ``start`` and exclusive ``end`` offsets in code points. ``likeness`` is the fraction of both
    texts outside these spans, or 1 for two empty texts. Moving a passage changes the root hash but
    does not count as an edit.
    """
    start = F.lit(0).cast("long").alias("start")
    sides = F.col(output_col)
    roots = [
        F.array(F.struct(start, tree.alias("node"))) for tree in (old_tree, new_tree)
    ]
    df = df.withColumn(output_col, F.array(*roots))
    for _ in LEVELS:
        df = df.withColumn(output_col, F.transform(sides, _expand_children))
        df = df.withColumn(output_col, let(sides, _filter_unmatched_branches))
    changed_length = total(F.flatten(sides)["node"]["length"])
    total_length = F.greatest(old_tree["length"] + new_tree["length"], F.lit(1))
    edits = F.struct(
        _merge_spans(sides[0]).alias("removed"),
        _merge_spans(sides[1]).alias("added"),
        (1 - changed_length / total_length).alias("likeness"),
    )
    return df.withColumn(output_col, edits)


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``tree`` per row, including duplicates and null IDs.

    The fingerprint is the root hash. It covers the full text regardless of length, and is the same
    for null and empty texts. Empty input produces an empty result.
    """
    trees_df = docs_df.select("doc_id", build_merkle_tree("text").alias("tree"))
    return trees_df.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` without needing the original texts.

    Returns ``doc_id``, ``change`` (added, removed or edited) and the ``with_edits`` fields for each
    ID whose root hash differs. A missing document is treated as empty. Rows with a null ID are
    dropped, and duplicate IDs are deduplicated by keeping the lowest fingerprint.
    """

    def deduplicate(snapshot_df: DataFrame, output_col: str) -> DataFrame:
        non_null_df = snapshot_df.filter(F.isnotnull("doc_id"))
        return non_null_df.groupBy("doc_id").agg(
            F.min_by("tree", "fingerprint").alias(output_col)
        )

    joined_df = deduplicate(old_df, "old").join(
        deduplicate(new_df, "new"), "doc_id", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("edited")
    )
    empty_tree = build_merkle_tree(F.lit(""))
    changed_df = joined_df.filter(
        ~F.col("old.hash").eqNullSafe(F.col("new.hash"))
    ).select(
        "doc_id",
        change_type.alias("change"),
        *(F.coalesce(version, empty_tree).alias(version) for version in ("old", "new")),
    )
    edits_df = with_edits(changed_df, F.col("old"), F.col("new"), "edits")
    return edits_df.select("doc_id", "change", "edits.*")
