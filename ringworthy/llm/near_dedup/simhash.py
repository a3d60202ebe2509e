"""SimHash fingerprinting, near-duplicate grouping and deduplication."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringworthy.llm.common.batches import map_text_batches
from ringworthy.llm.common.documents import (
    to_keyed_texts,
    join_one_row_per_key,
    salted_join,
)
from ringworthy.llm.near_dedup.components import connected_components
from ringworthy.llm.near_dedup.covering import (
    FINGERPRINT_BITS,
    BUCKET_SIZE,
    find_hamming_edges,
)
from ringworthy.operators.keys import estimate_hot_keys, salted_left_join
from ringworthy.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` (as a long) for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in the XXH64 hash of more than half the shingles. A text shorter than one shingle is
    treated as a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in encoded_texts),
                np.int64,
            )
        ]

    return map_text_batches(
        docs.select("doc_id", "text"), fingerprint_batch, "fingerprint long"
    )


def _with_component_root(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the edge search.
    """
    fingerprints_df = materialize(fingerprints_df)
    join_key = ["fingerprint"]
    edges_df = find_hamming_edges(
        fingerprints_df.select(join_key).distinct(), max_distance, bucket_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    labeled_df = salted_left_join(
        fingerprints_df,
        roots_df,
        join_key,
        "doc_id",
        estimate_hot_keys(fingerprints_df, join_key),
    )
    return labeled_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _get_component_ids(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``compute_fingerprints`` output plus ``component_id``, the group's minimum ``doc_id``.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, and each
    connected component is a group. Null and blank texts form one group. Duplicate rows are
    preserved. Rows with a null ID are linked as usual; a group with only null IDs has a null
    ``component_id``. Texts are never truncated, and empty input gives empty output.
    """
    labeled_df = materialize(
        _with_component_root(
            compute_fingerprints(docs, shingle_words), max_distance, bucket_size
        )
    )
    return salted_join(
        labeled_df, _get_component_ids(labeled_df), ["root"], "doc_id"
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` group.

    The row with the lowest ID is kept, with nulls ordered first. Ties on ID are broken by text
    hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    labeled_df = _with_component_root(
        compute_fingerprints(to_keyed_texts(docs), shingle_words),
        max_distance,
        bucket_size,
    )
    retained_keys_df = _get_component_ids(labeled_df).select(
        F.col("component_id").alias("key")
    )
    return join_one_row_per_key(docs, retained_keys_df).select("row.*")
