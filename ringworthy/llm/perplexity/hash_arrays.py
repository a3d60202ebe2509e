"""Hash tables from 64-bit keys to rows of counts, stored as sorted, memory-mapped arrays.

The key space is range-partitioned evenly into shards, one Arrow file each, and each shard into
buckets. The shard and bucket imply a key's leading bits, so only the next 32 (the tail) are stored,
and a lookup reads a single bucket. Count rows have low cardinality, so they are dictionary-encoded.
An n-gram takes about six bytes, and the false positive rate is below one in a hundred million.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlparse
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ringworthy.llm.common.words import mix64
from ringworthy.runtime.files import Folder

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_TAIL_BITS = 32
_FILE_SUFFIX = ".arrow"


def _keys_to_addresses(keys: np.ndarray, shards: int) -> np.ndarray:
    """Scale keys down to addresses made of shard, bucket and tail bits, preserving sort order."""
    return keys // np.uint64(-(-(1 << 64 - _TAIL_BITS - _BUCKET_BITS) // shards))


def _address_shard_offsets(addresses: np.ndarray, shards: int) -> np.ndarray:
    shard_ids = addresses >> _TAIL_BITS + _BUCKET_BITS
    return np.searchsorted(shard_ids, np.arange(shards + 1, dtype=np.uint64))


def shard_offsets(sorted_keys: np.ndarray, shards: int) -> np.ndarray:
    return _address_shard_offsets(_keys_to_addresses(sorted_keys, shards), shards)


def _split_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (addresses >> _TAIL_BITS).astype(np.intp) & _BUCKETS - 1, addresses.astype(
        np.uint32
    )


class Shard:
    """A memory-mapped shard. ``rows`` holds distinct count rows; ``codes`` maps keys to them."""

    def __init__(self, path: str, width: int) -> None:
        with pa.memory_map(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = (column.values.to_numpy() for column in batch.columns)
        self._offsets, self._tails, self.codes, rows = arrays
        self.rows = rows.reshape(-1, width)

    def find(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each address's bucket and return the indices and codes of the matches."""
        buckets, tails = _split_addresses(addresses)
        first = self._offsets[buckets].astype(np.intp)
        last = self._offsets[buckets + 1].astype(np.intp) - 1
        positions = np.minimum(first, last)
        for power in reversed(range(int((last - positions).max()).bit_length())):
            probe = np.minimum(positions + (1 << power), last)
            positions += (probe - positions) * (self._tails[probe] <= tails)
        matches = np.flatnonzero((first <= last) & (self._tails[positions] == tails))
        return matches, self.codes[positions[matches]].astype(np.intp)


@dataclass(frozen=True)
class HashTable:
    """A sharded table stored at ``uri``/``name``. ``filled`` holds the non-empty shard IDs."""

    uri: str
    name: str
    shards: int
    width: int
    filled: frozenset[int] = frozenset()

    def write(
        self, shard: int, sorted_keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from a task. Retries are idempotent; readers never see a partial file."""
        buckets, tails = _split_addresses(_keys_to_addresses(sorted_keys, self.shards))
        offsets = np.searchsorted(buckets, np.arange(_BUCKETS + 1)).astype(np.uint32)
        codes, unique_hashes = pd.factorize(
            reduce(lambda acc, column: mix64(acc + column), columns, np.uint64(0))
        )
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[codes] = np.arange(len(codes))
        rows = np.column_stack([column[unique_indices] for column in columns]).ravel()
        codes = codes.astype(np.min_scalar_type(len(unique_hashes)))
        arrays = {"offsets": offsets, "tails": tails, "codes": codes, "rows": rows}
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        fs, folder = FileSystem.from_uri(
            f"{self.uri}/{self.name}".replace("s3a:", "s3:", 1)
        )
        temp_path = f"{folder}/_{uuid4().hex}"
        with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{shard}{_FILE_SUFFIX}")

    def as_written(self, folder: Folder) -> HashTable:
        names = (
            name for name in folder.children(self.name) if name.endswith(_FILE_SUFFIX)
        )
        shard_ids = frozenset(int(name.removesuffix(_FILE_SUFFIX)) for name in names)
        return HashTable(self.uri, self.name, self.shards, self.width, shard_ids)

    def publish(self, spark: SparkSession) -> None:
        """Distribute the table to executors, unless it can be memory-mapped in place."""
        if urlparse(self.uri).scheme != "file":
            spark.sparkContext.addFile(f"{self.uri}/{self.name}", recursive=True)

    def open(self, shard: int) -> Shard:
        parsed_uri = urlparse(self.uri)
        root = (
            unquote(parsed_uri.path)
            if parsed_uri.scheme == "file"
            else SparkFiles.getRootDirectory()
        )
        return Shard(f"{root}/{self.name}/{shard}{_FILE_SUFFIX}", self.width)


class HashTableReader:
    """Looks up keys in a table, memory-mapping each shard lazily.

    ``transform`` converts count columns to output columns. It is evaluated once per distinct row
    of a shard rather than once per key.
    """

    def __init__(
        self, table: HashTable, transform: Callable[..., Sequence[np.ndarray]]
    ) -> None:
        self._table = table
        self._derive = transform
        self._mapped: dict[int, tuple[Shard, Sequence[np.ndarray]]] = {}

    def _shard(self, shard_id: int) -> tuple[Shard, Sequence[np.ndarray]]:
        if shard_id not in self._mapped:
            shard = self._table.open(shard_id)
            self._mapped[shard_id] = shard, self._derive(*shard.rows.T.astype(np.int64))
        return self._mapped[shard_id]

    def __getitem__(self, keys: np.ndarray) -> list[np.ndarray]:
        """Return output columns, using zero counts for missing keys. Reads files sequentially."""
        table = self._table
        addresses = _keys_to_addresses(keys, self._table.shards)
        # Replacing each tail with the key's index and sorting is several times faster than argsort.
        sort_keys = addresses >> _TAIL_BITS << _TAIL_BITS | np.arange(
            len(keys), dtype=np.uint64
        )
        order = np.sort(sort_keys).astype(np.uint32).astype(np.intp)
        addresses = addresses[order]
        offsets = _address_shard_offsets(addresses, table.shards)
        defaults = self._derive(*np.zeros((table.width, 1), np.int64))
        results = [np.repeat(value, len(keys)) for value in defaults]
        for shard_id in table.filled.intersection(
            np.flatnonzero(np.diff(offsets)).tolist()
        ):
            (shard, columns), shard_slice = self._shard(shard_id), slice(
                *offsets[shard_id : shard_id + 2]
            )
            matches, codes = shard.find(addresses[shard_slice])
            positions = order[shard_slice][matches]
            for result, column in zip(results, columns):
                result[positions] = column[codes]
        return results
