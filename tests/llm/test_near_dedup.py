from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ringworthy.llm import queries
from ringworthy.llm.near_dedup.components import connected_components
from ringworthy.llm.near_dedup.covering import build_covering_masks, find_hamming_edges
from ringworthy.llm.near_dedup.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import sort_rows, generate_text, table

UINT64_MODULUS = 2**64


def simhash(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def find_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                differing_bits = {
                    n: (value ^ fingerprints[node]) % UINT64_MODULUS
                    for n, value in fingerprints.items()
                }
                stack += [
                    n
                    for n, bits in differing_bits.items()
                    if bits.bit_count() <= radius
                ]
    return component_ids


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and min(map(int.bit_count, masks)) >= 32
    for positions in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in positions) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 256), (2, 8), (3, 60)])
def test_dense_clusters_match_brute_force_across_bucket_sizes(
    spark, radius, bucket_size
):
    rng = random.Random(3)
    fingerprints = set()
    for _ in range(4):
        centre, flippable_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 15)]
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7))
            )
            fingerprints.add((centre ^ flip_mask) - UINT64_MODULUS // 2)
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = dict(
        connected_components(
            find_hamming_edges(fingerprints_df, radius, bucket_size)
        ).collect()
    )
    expected = find_connected_components(
        {value: value for value in fingerprints}, radius
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_long_path_and_large_star_graphs_each_form_one_component(spark):
    path = random.Random(4).sample(range(3000), 3000)
    edges = [*zip(path, path[1:]), *((9000, leaf) for leaf in range(5000, 9000))]
    random.Random(5).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "one long, other long")
    actual = connected_components(edges_df, links_per_task=2500).collect()
    expected = dict.fromkeys(range(1, 3000), 0) | dict.fromkeys(range(5001, 9001), 5000)
    assert sorted(actual) == list(expected.items())


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: simhash(row.text) for row in docs}
    component_ids = find_connected_components(fingerprints, 2)
    assert any(doc_id != root for doc_id, root in component_ids.items())
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.near_copies(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\x0bWORDS"),
        (5, "two words"),
        (6, "É\xa0x"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, f"{long_text} more"),
        (None, "has no id"),
        (None, "two words"),
    ]
    docs_df = table(spark, rows)
    actual = [
        (doc_id, fingerprint % UINT64_MODULUS, group)
        for doc_id, fingerprint, group in group_near_duplicates(docs_df).collect()
    ]
    expected_groups = [1, 1, 1, 4, 4, 6, 7, 7, 7, None, 4]
    expected = [
        (doc_id, simhash(text), group)
        for (doc_id, text), group in zip(rows, expected_groups)
    ]
    assert sort_rows(actual) == sort_rows(expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], rows[5], rows[6], *rows[-2:]]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
