"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Words are counted first and assigned IDs, with lower IDs for frequent words. The highest-order
n-grams are then counted from the texts. Each lower order is derived from the one above it: a
distinct n-gram adds one to the continuation count of its suffix, and its own count to the totals of
its context. Each order takes one shuffle and produces one table. No pruning is applied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.llm.common import ragged, words
from ringworthy.llm.common.batches import (
    Batches,
    map_batches,
    chunk_batches,
    sanitize_text,
)
from ringworthy.llm.perplexity.hash_arrays import HashTable, HashTableReader
from ringworthy.llm.perplexity.tallies import (
    BLOCK_SCHEMA,
    NgramCounts,
    partition_counts,
    reduce_shards,
    compute_ngram_keys,
    downcast,
)
from ringworthy.runtime import scratch
from ringworthy.runtime.files import Folder

ORDER = 3
SHARD_TEXT_BYTES = 6 << 20
# ID 0 is reserved for out-of-vocabulary words.
START_TOKEN_ID = 1

_FIRST_WORD_ID = 2
_MIN_CHUNK_BYTES = 3 << 20
_END_TOKEN_HASH = np.uint64(0)
# A corpus has far fewer distinct words than n-grams.
_NGRAM_SHARDS_PER_WORD_SHARD = 4
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_COUNTS_OF_COUNTS = ["ones", "twos", "threes", "fours"]
_MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class NgramModel:
    """A stored n-gram language model.

    ``vocabulary`` holds each word's count and ID. ``grams`` has one table per order, starting with
    unigrams. Each holds an n-gram's count and, below the highest order, its context statistics: the
    total count of its successors, and how many words follow it once, twice and three or more times.
    ``root`` holds the same statistics for the empty context. Workers process text in chunks of
    ``piece_bytes``, large enough to amortize the cost of accessing every shard.
    """

    vocabulary: HashTable
    grams: Sequence[HashTable]
    discounts: Sequence[Sequence[float]]
    root: Sequence[int]
    tokens: int
    piece_bytes: int

    @property
    def distinct_tokens(self) -> int:
        return sum(self.root[1:])


def _hash_tokens(texts: pa.Array) -> words.RaggedArray:
    """Return each text's token hashes with the end token appended."""
    hashes, offsets = words.tokens(texts)
    with_end_tokens = np.insert(hashes, offsets[1:], _END_TOKEN_HASH)
    return words.RaggedArray(with_end_tokens, offsets + np.arange(len(offsets)))


class EncodedTokens(NamedTuple):
    """Dictionary-encoded tokens.

    ``counts`` and ``numbers`` hold each distinct token's corpus count and ID. ``distinct`` maps
    every token occurrence to its index in those arrays.
    """

    counts: np.ndarray
    numbers: np.ndarray
    distinct: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """Encodes batches of text with one vocabulary lookup per distinct token."""

    def __init__(self, table: HashTable) -> None:
        self._reader = HashTableReader(table, lambda count, token_id: (count, token_id))

    def __call__(self, texts: pa.Array) -> EncodedTokens:
        hashes, offsets = _hash_tokens(texts)
        codes, hashes = pd.factorize(hashes)
        counts, token_ids = self._reader[compute_ngram_keys([hashes])]
        return EncodedTokens(counts, downcast(token_ids), codes, offsets)


def pad_with_start_tokens(
    tokens: np.ndarray, start_token: int, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text.

    Return the padded array and the positions of the original tokens within it.
    """
    positions = np.arange(len(tokens)) + (order - 1) * (
        ragged.segment_ids(np.diff(offsets)) + 1
    )
    padded = np.full(
        len(tokens) + (order - 1) * (len(offsets) - 1), start_token, tokens.dtype
    )
    padded[positions] = tokens
    return padded, positions


def _count_words(batches: Batches, shards: int, piece_bytes: int) -> Batches:
    def count_chunk(chunk: pa.RecordBatch) -> NgramCounts:
        hashes, counts = ragged.distinct(_hash_tokens(chunk["text"]).values)
        return NgramCounts([hashes], [downcast(counts)])

    return partition_counts(
        map(count_chunk, chunk_batches(batches, piece_bytes)), shards
    )


def _assign_word_ids(
    table: HashTable, shard: int, keys: np.ndarray, tally: NgramCounts
) -> Batches:
    """Assign word IDs by descending frequency and write the vocabulary shard.

    IDs are interleaved across shards, so they are globally unique and low for frequent words.
    """
    (counts,) = tally.counts
    ranks = np.empty(len(keys), np.int64)
    ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(keys))
    table.write(
        shard, keys, [counts, downcast(_FIRST_WORD_ID + ranks * table.shards + shard)]
    )
    return []


def _count_ngrams(
    batches: Batches, vocabulary: HashTable, order: int, shards: int, piece_bytes: int
) -> Batches:
    encode = Vocabulary(vocabulary)

    def count_chunk(chunk: pa.RecordBatch) -> NgramCounts:
        encoded = encode(chunk["text"])
        padded, positions = pad_with_start_tokens(
            encoded.numbers[encoded.distinct], START_TOKEN_ID, encoded.offsets, order
        )
        ids = [padded[positions - lag] for lag in reversed(range(order))]
        return NgramCounts(ids, [np.ones(len(positions), np.uint8)])

    return partition_counts(
        map(count_chunk, chunk_batches(batches, piece_bytes)), shards
    )


def _write_and_emit_lower_order(
    table: HashTable,
    shorter: HashTable | None,
    shard: int,
    keys: np.ndarray,
    tally: NgramCounts,
) -> Iterator[pa.RecordBatch]:
    table.write(shard, keys, tally.counts)
    if shorter:
        count = tally.counts[0]
        zeros = np.zeros(len(keys), np.uint8)
        count_indicators = [
            mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)
        ]
        # Start tokens occur only as contexts. Their count is 0, so they add no continuation count.
        suffixes = NgramCounts(
            tally.ids[1:], [(count > 0).view(np.uint8), zeros, zeros, zeros, zeros]
        )
        contexts = NgramCounts(tally.ids[:-1], [zeros, count, *count_indicators])
        for part in (suffixes, contexts):
            yield from partition_counts([part], shorter.shards)


def _collect_ngram_stats(
    spark: SparkSession, ngram_tables: Sequence[HashTable]
) -> list[dict[str, int]]:
    """Return each order's ``total`` count, number of n-grams ``seen`` and counts of counts 1-4."""
    names = ["total", "seen", *_COUNTS_OF_COUNTS]

    def summarize_shards(batches: Batches) -> Batches:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for level, table in enumerate(ngram_tables):
                if shard_id in table.filled:
                    shard = table.open(shard_id)
                    counts, keys_per_row = shard.rows[:, 0].astype(
                        np.int64
                    ), np.bincount(shard.codes)
                    metrics = [counts, counts > 0, *(counts == n for n in (1, 2, 3, 4))]
                    sums = {
                        name: [keys_per_row @ metric]
                        for name, metric in zip(names, metrics)
                    }
                    yield pa.record_batch({"level": [level], **sums})

    shard_ids_df = spark.range(max(table.shards for table in ngram_tables))
    shard_stats_df = map_batches(
        shard_ids_df,
        summarize_shards,
        ", ".join(f"{name} long" for name in ["level", *names]),
    )
    rows = (
        shard_stats_df.groupBy("level")
        .agg(*(F.sum(name).alias(name) for name in names))
        .collect()
    )
    stats_by_level = {row.level: row.asDict() for row in rows}
    return [
        stats_by_level.get(level, dict.fromkeys(names, 0))
        for level in range(len(ngram_tables))
    ]


def discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate an order's three discounts from the number of n-grams with counts of 1 to 4."""
    n = counts_of_counts
    if not all(n):
        return _DEFAULT_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    estimates = [
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _tables_from_manifest(folder: Folder, manifest: dict) -> list[HashTable]:
    """Return the vocabulary table followed by the n-gram tables, lowest order first."""
    order = manifest["order"]
    shards = manifest["shards"]
    tag = manifest["tag"]
    word_shards = math.ceil(shards / _NGRAM_SHARDS_PER_WORD_SHARD)
    tables = [HashTable(folder.uri, f"words-{tag}", word_shards, width=2)]
    for length in range(1, order + 1):
        table_shards = word_shards if length == 1 else shards
        width = 1 if length == order else 5
        tables.append(
            HashTable(folder.uri, f"{length}-grams-{tag}", table_shards, width)
        )
    return tables


def _publish_table(spark: SparkSession, folder: Folder, table: HashTable) -> HashTable:
    table.publish(spark)
    return table.as_written(folder)


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def load_model(spark: SparkSession, path: str) -> NgramModel:
    """Load the model from the last completed ``train_model`` run at ``path``."""
    folder = Folder(spark, path)
    if (manifest := folder.read_json(_MANIFEST_FILE)) is None:
        raise FileNotFoundError(f"no finished model at {path}")
    vocabulary, *ngram_tables = (
        _publish_table(spark, folder, table)
        for table in _tables_from_manifest(folder, manifest)
    )
    return NgramModel(vocabulary, ngram_tables, **manifest["learnt"])


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    path: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Train a model on ``text`` and write it to the shared folder ``path`` or to scratch space.

    Text is split on ASCII whitespace, only A-Z are lowercased, and an end token is appended. A null
    or empty text contributes just the end token. Texts are never truncated, and duplicate rows are
    counted each time. Empty input gives an empty vocabulary.

    One shard is created per ``shard_text_bytes`` of text, and a task needs about twenty times that
    much memory. The setting does not affect the model; for a large corpus, raise it as far as
    memory allows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text())
    folder = Folder(spark, path or scratch.create_folder(spark))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    piece_bytes = max(_MIN_CHUNK_BYTES, shard_text_bytes // 2)
    min_shards = min(
        spark.sparkContext.defaultParallelism, 1 + text_bytes // piece_bytes
    )
    shards = max(min_shards, math.ceil(text_bytes / shard_text_bytes))
    manifest = {"order": order, "shards": shards, "tag": uuid4().hex}
    vocabulary, *ngram_tables = _tables_from_manifest(folder, manifest)
    for table in (vocabulary, *ngram_tables):
        folder.create(table.name)

    count_fn = partial(_count_words, shards=vocabulary.shards, piece_bytes=piece_bytes)
    blocks_df = map_batches(texts_df, count_fn, BLOCK_SCHEMA)
    _force_evaluation(
        reduce_shards(
            blocks_df, vocabulary.shards, partial(_assign_word_ids, vocabulary)
        )
    )
    vocabulary = _publish_table(spark, folder, vocabulary)

    count_fn = partial(
        _count_ngrams, vocabulary=vocabulary, order=order, piece_bytes=piece_bytes
    )
    blocks_df = map_batches(
        texts_df, partial(count_fn, shards=ngram_tables[-1].shards), BLOCK_SCHEMA
    )
    for table, lower_order_table in reversed(
        list(zip(ngram_tables, [None, *ngram_tables]))
    ):
        blocks_df = reduce_shards(
            blocks_df,
            table.shards,
            partial(_write_and_emit_lower_order, table, lower_order_table),
        )
    _force_evaluation(blocks_df)
    ngram_tables = [_publish_table(spark, folder, table) for table in ngram_tables]

    ngram_stats = _collect_ngram_stats(spark, ngram_tables)
    unigram_stats = ngram_stats[0]
    ones = unigram_stats["ones"]
    twos = unigram_stats["twos"]
    model_params = {
        "discounts": [
            discounts([stats[name] for name in _COUNTS_OF_COUNTS])
            for stats in ngram_stats
        ],
        "root": [
            unigram_stats["total"],
            ones,
            twos,
            unigram_stats["seen"] - ones - twos,
        ],
        "tokens": ngram_stats[-1]["total"],
        "piece_bytes": piece_bytes,
    }
    folder.write_json(_MANIFEST_FILE, manifest | {"learnt": model_params})
    return NgramModel(vocabulary, ngram_tables, **model_params)
