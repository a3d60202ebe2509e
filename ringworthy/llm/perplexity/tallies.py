"""Distributed aggregation of n-gram counts.

A corpus has nearly as many distinct trigrams as words, so one Spark row per trigram would be
several times the size of the text. Tasks therefore pre-aggregate their counts and shuffle one
compressed columnar block per shard. Partitioning is by the hash of the full n-gram, so neither
frequent n-grams nor frequent contexts cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ringworthy.llm.common import ragged
from ringworthy.llm.common.words import mix64
from ringworthy.llm.perplexity.hash_arrays import shard_offsets

BLOCK_SCHEMA = (
    "shard int, rows int, ids array<array<binary>>, counts array<array<binary>>"
)

_BYTE_PLANES_TYPE = pa.list_(pa.list_(pa.binary()))
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "rows": pa.int32(),
        "ids": _BYTE_PLANES_TYPE,
        "counts": _BYTE_PLANES_TYPE,
    }
)
_MAX_BUFFERED_ROWS = 800_000


class NgramCounts(NamedTuple):
    """Unsigned integer columns holding each n-gram's token ``ids`` and its ``counts``."""

    ids: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    @property
    def rows(self) -> int:
        return len(self.ids[0])


def extended(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one token to each."""
    return mix64(keys + ids)


def compute_ngram_keys(ids: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(extended, ids, np.uint64(0))


def downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def merge_counts(
    partial_counts: Sequence[NgramCounts],
) -> tuple[np.ndarray, NgramCounts]:
    """Sum counts by n-gram, returning the sorted distinct keys and their aggregated rows."""
    ids = [
        np.concatenate(column) for column in zip(*(part.ids for part in partial_counts))
    ]
    counts = (
        np.concatenate(column)
        for column in zip(*(part.counts for part in partial_counts))
    )
    keys = compute_ngram_keys(ids)
    order = np.argsort(keys)
    starts = ragged.run_offsets(keys[order])[:-1]
    unique_indices = order[starts]
    totals = [
        downcast(np.add.reduceat(column[order], starts, dtype=np.uint64))
        for column in counts
    ]
    return keys[unique_indices], NgramCounts(
        [column[unique_indices] for column in ids], totals
    )


def _pack_byte_planes(
    values: np.ndarray, compress: Callable[[bytes], bytes]
) -> list[bytes]:
    """Compress each byte plane separately, lowest byte first, as planes compress differently."""
    width = (int(values.max()).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return [compress(plane.tobytes()) for plane in planes[:width]]


def _unpack_byte_planes(
    planes: list[bytes], num_rows: int, decompress: Callable[[bytes], bytes]
) -> np.ndarray:
    values = np.zeros(num_rows, np.min_scalar_type(256 ** len(planes) - 1))
    for target, plane in zip(values.view(np.uint8).reshape(num_rows, -1).T, planes):
        target[:] = np.frombuffer(decompress(plane), np.uint8)
    return values


def _blocks(keys: np.ndarray, ngram_counts: NgramCounts, shards: int) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    offsets = shard_offsets(keys, shards)
    blocks = []
    for shard in np.flatnonzero(np.diff(offsets)):
        rows = offsets[shard] + np.argsort(
            ngram_counts.ids[0][offsets[shard] : offsets[shard + 1]]
        )
        first_ids, *other_ids = (column[rows] for column in ngram_counts.ids)
        deltas = np.diff(first_ids, prepend=first_ids.dtype.type(0))
        ids = [_pack_byte_planes(column, compress) for column in (deltas, *other_ids)]
        counts = [
            _pack_byte_planes(column[rows], compress) for column in ngram_counts.counts
        ]
        blocks.append({"shard": shard, "rows": len(rows), "ids": ids, "counts": counts})
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _decode_blocks(blocks: pa.Table) -> Iterator[NgramCounts]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in blocks.to_batches(max_chunksize=1024):
        for block in batch.to_pylist():
            deltas, *other_ids = (
                _unpack_byte_planes(planes, block["rows"], decompress)
                for planes in block["ids"]
            )
            counts = [
                _unpack_byte_planes(planes, block["rows"], decompress)
                for planes in block["counts"]
            ]
            yield NgramCounts(
                [downcast(np.cumsum(deltas, dtype=np.uint64)), *other_ids], counts
            )


def partition_counts(
    partial_counts: Iterable[NgramCounts], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts in a bounded buffer and yield per-shard ``BLOCK_SCHEMA`` blocks."""
    buffer = []
    for part in partial_counts:
        buffer.append(part)
        if sum(buffered.rows for buffered in buffer) >= _MAX_BUFFERED_ROWS:
            keys, merged = merge_counts(buffer)
            buffer = [merged]
            if 2 * merged.rows >= _MAX_BUFFERED_ROWS:
                yield _blocks(keys, buffer.pop(), shards)
    if buffer:
        yield _blocks(*merge_counts(buffer), shards)


def reduce_shards(
    blocks_df: DataFrame,
    shards: int,
    finalize: Callable[[int, np.ndarray, NgramCounts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Aggregate each shard's blocks and call ``finalize`` with its ID, keys and totals.

    ``finalize`` may emit further blocks using ``partition_counts``.
    """

    def reduce_shard(shard_blocks: pa.Table) -> pa.Table:
        buffer, pending_rows = [], 0
        for part in _decode_blocks(shard_blocks):
            buffer.append(part)
            pending_rows += part.rows
            if pending_rows >= max(2 * _MAX_BUFFERED_ROWS, buffer[0].rows):
                buffer = [merge_counts(buffer)[1]]
                pending_rows = 0
        return pa.Table.from_batches(
            finalize(shard_blocks["shard"][0].as_py(), *merge_counts(buffer)),
            _BLOCK_ARROW_SCHEMA,
        )

    return (
        blocks_df.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(reduce_shard, BLOCK_SCHEMA)
    )
