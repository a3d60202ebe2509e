"""Aggregations and joins that tolerate heavily skewed keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.runtime.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.001
MAX_BROADCAST_BYTES = 8 << 20
_MAX_SALTED_KEYS = 128
# A hot key is split into salt buckets of at most a quarter of an average partition, but no smaller
# than the sample can reliably estimate.
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SAMPLES_PER_BUCKET = 10
_MIN_ROWS_PER_BUCKET = 10_000
# Four keys per 64-bit word give the Bloom filter a false positive rate of about 1%.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_WORDS = 1 << 20


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def latest(rows: DataFrame, key_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per input partition before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        rows.groupBy(*key_cols)
        .agg(latest_record.alias("winner"))
        .select(*key_cols, "winner.*")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Supports inner and left-sided join types."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def join_with_salted_nulls(
    rows: DataFrame, lookup: DataFrame, key_col: str, row_id: str
) -> DataFrame:
    """Left-join ``lookup``, salting null join keys to spread them across all partitions."""
    salt = F.when(F.isnull(key_col), F.xxhash64(row_id)).otherwise(F.xxhash64(key_col))
    salted_lookup = lookup.withColumn("_salt", F.xxhash64(key_col))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key_col, "_salt"], "left")
        .drop("_salt")
    )


def with_bloom_filter_match(
    rows: DataFrame,
    lookup: DataFrame,
    key_col: str,
    output_col: str,
    max_words: int = _BLOOM_MAX_WORDS,
) -> DataFrame:
    """Add a boolean ``output_col`` that flags rows whose id in ``key_col`` may be in ``lookup``.

    An exact join then only needs to shuffle flagged rows. The ids are broadcast as a size-capped
    Bloom filter, so a very large lookup gives more false positives but never false negatives.
    Flagged rows fall between the min and max id, so a scan for them skips files outside that range.
    """
    num_ids, min_id, max_id = (
        lookup.agg(F.count("*"), F.min(key_col), F.max(key_col)).fillna(0).first()
    )
    in_range = F.isnotnull(key_col) & F.col(key_col).between(min_id, max_id)
    num_words = min(num_ids // _BLOOM_KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(F.col(key_col).cast("long"))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    all_bits_set = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.select(*rows.columns, (in_range & all_bits_set).alias(output_col))


def with_each(
    rows: DataFrame,
    settings: DataFrame,
    row_id: str,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Cross-join ``rows`` with ``settings``, such as rules or scenarios to evaluate on each row.

    Settings are broadcast if their measured size is small. Otherwise the rows are hashed evenly
    into buckets and the settings are replicated to each through the shuffle, where they can spill.
    """
    (size_bytes,) = settings.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    can_broadcast = (size_bytes or 0) <= broadcast_bytes
    num_buckets = 1 if can_broadcast else get_shuffle_partitions(rows.sparkSession)
    replicated = settings.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucketed = rows.withColumn("_lane", F.pmod(F.hash(row_id), F.lit(num_buckets)))
    return bucketed.join(
        replicated.hint("broadcast" if can_broadcast else "merge"), "_lane"
    ).drop("_lane")


def find_hot_keys_by_size(
    rows: DataFrame,
    key_cols: Sequence[str],
    weight: Column,
    min_bucket_size: int = _MIN_ROWS_PER_BUCKET,
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Each row counts as ``weight`` rows. The result affects how ``salted_left_join`` distributes its
    work, never its output; skew beyond the largest keys is left to adaptive query execution.
    """
    key_totals = rows.rollup(F.xxhash64(*key_cols)).agg(F.sum(weight).alias("size"))
    sizes = dict(key_totals.orderBy(F.desc("size")).take(1 + _MAX_SALTED_KEYS))
    num_buckets = (
        get_shuffle_partitions(rows.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    bucket_size = max((sizes.pop(None, 0) or 0) / num_buckets, min_bucket_size)
    return {
        key_hash: math.ceil(size / bucket_size)
        for key_hash, size in sizes.items()
        if size > bucket_size
    }


def estimate_hot_keys(
    rows: DataFrame, key_cols: Sequence[str], share: float = SAMPLE_FRACTION
) -> dict[int, int]:
    """Estimate hot keys by running ``find_hot_keys_by_size`` on a sample of fraction ``share``."""
    sample = rows.select(*key_cols).sample(fraction=share, seed=0)
    return find_hot_keys_by_size(sample, key_cols, F.lit(1), _MIN_SAMPLES_PER_BUCKET)


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    row_id: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Left-join ``lookup``, which has one or two rows per key, salting ``hot_keys`` in ``rows``.

    Only the few ``lookup`` rows with a hot key are replicated. The join is null-safe, and the key
    columns must have the same types on both sides.
    """
    if not hot_keys:
        return join_null_safe(rows, lookup, key_cols, "left")
    buckets_by_hash = F.create_map(
        *(F.lit(n).cast("long") for item in hot_keys.items() for n in item)
    )
    num_buckets = F.coalesce(
        F.try_element_at(buckets_by_hash, F.xxhash64(*key_cols)), F.lit(1)
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(
        salted_rows, replicated_lookup, [*key_cols, "_salt"], "left"
    ).drop("_salt")
