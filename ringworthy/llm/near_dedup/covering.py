"""Connect 64-bit fingerprints within a Hamming radius, with no false negatives.

Implements covering locality-sensitive hashing (Pagh, 2016). Each bit position is assigned a
non-zero vector of ``radius + 1`` bits. Each such vector also defines a hash table, whose mask keeps
the positions that have an odd dot product with it. For any ``radius`` positions, some table is
orthogonal to all their vectors. That table masks those positions out, so fingerprints that differ
only there collide in it.

Oversized buckets are never truncated or collected. Their members agree on the bits the mask keeps,
so the scheme is applied recursively to the remaining bits until every bucket fits the size limit.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.literals import typed_literal
from ringworthy.llm.common import ragged
from ringworthy.llm.common.batches import Batches, map_batches
from ringworthy.llm.near_dedup.components import EDGE_SCHEMA, build_star_edges
from ringworthy.runtime.scratch import materialize

FINGERPRINT_BITS = 64
BUCKET_SIZE = 256

_MAX_COMPARISONS_PER_BATCH = 1 << 21
_BUCKET_COLUMNS = ["mask", "masked"]


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that keep ``fixed_bits``, such that some mask clears any ``radius`` others."""
    # Unit vectors come first, so that every mask gains a bit even when few free bits remain.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        1 << position
        for position in range(FINGERPRINT_BITS)
        if not fixed_bits >> position & 1
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        fixed_bits
        | sum(
            bit
            for bit, vector in assignments
            if (vector & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    ]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def _refine_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    refined_masks = F.map_from_arrays(
        typed_literal(masks, "array<long>"),
        typed_literal(
            [
                list(
                    map(
                        _to_signed_int64,
                        build_covering_masks(radius, mask % 2**FINGERPRINT_BITS),
                    )
                )
                for mask in masks
            ],
            "array<array<long>>",
        ),
    )
    exploded = members.select(
        "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(batches: Batches, radius: int) -> Batches:
    """Compare all pairs in each bucket and yield a spanning forest of those within ``radius``."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for rows in ragged.slice_by_size(sizes**2, _MAX_COMPARISONS_PER_BATCH):
            members = batch["members"][rows].flatten().to_numpy()
            next_indexes = np.arange(1, len(members) + 1)
            pair_counts = np.repeat(np.cumsum(sizes[rows]), sizes[rows]) - next_indexes
            src = np.repeat(members, pair_counts)
            dst = members[ragged.concat_ranges(next_indexes, pair_counts)]
            within_radius = np.bitwise_count((src ^ dst).view(np.uint64)) <= radius
            yield build_star_edges(src[within_radius], dst[within_radius])


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges transitively connecting distinct ``fingerprint`` values within ``radius`` bits.

    ``bucket_size`` caps the number of fingerprints compared pairwise in a bucket. It does not
    affect the resulting components.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size at least 2 to that power"
        )
    oversized = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    is_small = F.col("count") <= bucket_size
    buckets = []
    while masks:
        entries = _refine_buckets(oversized, masks, radius)
        if buckets:
            entries = entries.distinct()
        sizes = materialize(
            entries.groupBy(*_BUCKET_COLUMNS).count().filter(F.col("count") > 1)
        )
        collisions = materialize(entries.join(sizes, _BUCKET_COLUMNS))
        small_buckets = collisions.filter(is_small).groupBy(*_BUCKET_COLUMNS)
        buckets.append(
            small_buckets.agg(F.collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        oversized = collisions.filter(~is_small)
        masks = [
            row.mask
            for row in sizes.filter(~is_small).select("mask").distinct().collect()
        ]
    find_edges = partial(_find_spanning_edges, radius=radius)
    return map_batches(reduce(DataFrame.union, buckets), find_edges, EDGE_SCHEMA)
