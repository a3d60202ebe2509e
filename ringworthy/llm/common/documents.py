"""Document keys and helpers for joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.operators.keys import estimate_hot_keys, salted_left_join
from ringworthy.runtime.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def document_key(*cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text`` and any extra ``cols``.

    The key is never null, sorts by id with nulls first, and avoids skew from null ids.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text", *cols).alias("digest")
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with its ``document_key`` aliased as ``doc_id``."""
    return docs.select(document_key().alias("doc_id"), "text")


def to_keyed_rows(docs: DataFrame, *cols: str) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return docs.select(document_key(*cols).alias("key"), F.struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings`` to ``to_keyed_rows(docs)`` on ``key``.

    Findings grow with the corpus, so they are never broadcast. They are the build side of a
    shuffle hash join, which avoids sorting the texts.
    """
    return to_keyed_rows(docs).join(
        materialize(findings).hint("shuffle_hash"), "key", "left"
    )


def join_one_row_per_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Deduplicate the keyed rows of ``docs`` and inner-join them to ``selected`` on ``key``."""
    # An implicit cast in the join would invalidate the partitioning and shuffle the texts again.
    key = F.col("key").cast(selected.schema["key"].dataType)
    return (
        to_keyed_rows(docs)
        .withColumn("key", key)
        .dropDuplicates(["key"])
        .join(selected, "key")
    )


def exclude_keys(docs: DataFrame, keys: DataFrame, *cols: str) -> DataFrame:
    """Anti-join ``docs`` against the single-column DataFrame ``keys`` on ``document_key``.

    The keys are materialized first so Spark knows their size and, if they are small enough, can
    broadcast them instead of shuffling the texts.
    """
    excluded_keys = materialize(keys.toDF("key").distinct())
    return (
        to_keyed_rows(docs, *cols)
        .join(excluded_keys, "key", "left_anti")
        .select("row.*")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, salting the hot keys in ``df``.

    ``df`` is scanned twice, so it should be materialized. The join is null-safe.
    """
    return salted_left_join(
        df, materialize(lookup), keys, salt_by, estimate_hot_keys(df, keys)
    )
