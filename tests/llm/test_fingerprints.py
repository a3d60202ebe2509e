from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ringworthy.llm.fingerprints import fingerprint_documents, locate_edits
from tests.llm.corpus import generate_text, has_no_python_udfs, table


def digest(*parts: str) -> str:
    return sha256(":".join(parts).encode()).hexdigest()


def recompute_node_hash(
    node, text: str, levels=("text", "section", "paragraph", "sentence")
) -> str:
    """Recompute and verify a Merkle tree node's hash from the text spans its children cover."""
    assert node.length == len(text)
    child_hashes, start = [], 0
    for child in node.children if levels[1:] else []:
        child_hashes.append(
            recompute_node_hash(child, text[start : start + child.length], levels[1:])
        )
        start += child.length
    assert node.hash == digest(levels[0], *(child_hashes if levels[1:] else [text]))
    return node.hash


def edits(spark, old_rows: list[tuple], new_rows: list[tuple]) -> dict:
    versions = (
        fingerprint_documents(table(spark, rows)) for rows in (old_rows, new_rows)
    )
    return {row.doc_id: row for row in locate_edits(*versions).collect()}


def test_merkle_trees_cover_text_and_root_hashes_are_unique_per_text(spark):
    rng = random.Random(2)
    fragments = ["a", "b", ". ", "!", "\n", "\n\n", "\r\n", " ", "# ", "😀", "。"]
    texts = [None, "", *("".join(rng.choices(fragments, k=n % 12)) for n in range(300))]
    result = fingerprint_documents(
        table(spark, [*enumerate(texts), (2, texts[2]), (None, "")])
    )
    rows = result.collect()
    assert has_no_python_udfs(result) and len(rows) == len(texts) + 2
    pairs = {(texts[row.doc_id or 0] or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({root_hash for _, root_hash in pairs})
    for row in rows:
        assert row.fingerprint == recompute_node_hash(
            row.tree, texts[row.doc_id or 0] or ""
        )


def test_splits_sections_on_blank_lines_and_headings(spark):
    tree = (
        fingerprint_documents(table(spark, [(1, "One. Two.\n\nThree.\n# Four")]))
        .first()
        .tree
    )
    assert [section.length for section in tree.children] == [11, 7, 6]
    assert [leaf.length for leaf in tree.children[0].children[0].children] == [5, 6]


def test_locates_edits_at_sentence_level(spark):
    base_text = "Aa. Bb. Cc.\nDd.\n\nEe. Ff.\n"
    old_rows = [(n, base_text) for n in (1, 2, 3, 4, 4, 5)] + [
        (7, "Ha. Ha. Ha. "),
        (8, None),
        (None, "x"),
    ]
    new_rows = [
        (1, base_text),
        (2, base_text.replace("Bb", "😀x😀")),
        (3, "New.\n" + base_text),
        (4, "Ee. Ff.\nAa. Bb. Cc.\nDd.\n\n"),
        (6, "Hello."),
        (7, "Ha. "),
        (8, ""),
    ]
    actual = {
        doc_id: (row.change, row.removed, row.added)
        for doc_id, row in edits(spark, old_rows, new_rows).items()
    }
    assert actual == {
        2: ("edited", [(4, 8)], [(4, 9)]),
        3: ("edited", [], [(0, 5)]),
        4: ("edited", [], []),
        5: ("removed", [(0, 25)], []),
        6: ("added", [], [(0, 6)]),
        7: ("edited", [(4, 12)], []),
    }


def test_locates_single_edit_in_long_document(spark):
    lines = [f"{generate_text(n, 6)} {n}.\n" for n in range(20_000)]
    old_text = "".join(lines)
    new_text = "".join([*lines[:7000], "Changed.\n", *lines[7001:]])
    start = len("".join(lines[:7000]))
    (row,) = edits(spark, [(1, old_text)], [(1, new_text)]).values()
    assert (row.removed, row.added) == (
        [(start, start + len(lines[7000]))],
        [(start, start + 9)],
    )
    assert row.likeness == pytest.approx(
        1 - (len(lines[7000]) + 9) / (len(old_text) + len(new_text))
    )


def test_empty_input_returns_no_edits(spark):
    assert edits(spark, [], []) == {}
