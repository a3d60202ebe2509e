"""Sample and repeat documents so that each source reaches its target word count.

Word counts are aggregated by membership pattern, and ``flow`` allocates each pattern's words to
sources. ``copies`` converts these allocations into copy counts per document size. Documents with
the same pattern and size are then put in a seeded random order, repeated once per epoch, and each
source is assigned a contiguous range of that sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ringworthy.functions.draws import uniform
from ringworthy.llm.common.documents import (
    WORD_PATTERN,
    document_key,
    join_one_row_per_key,
    text_or_empty,
)
from ringworthy.llm.mixing.copies import Stratum, allocate_copies
from ringworthy.llm.mixing.flow import (
    SourcePattern,
    allocate_capped_shares,
    min_cost_flow,
)
from ringworthy.operators.keys import (
    estimate_hot_keys,
    join_null_safe,
    salted_left_join,
)
from ringworthy.operators.ranking import with_row_numbers
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.workers import ship_library

Source = str | None

_STRATUM_COLUMNS = ["pattern", "size"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``plan_mix``.

    ``draws`` has one row per document: ``key``, ``doc_id``, ``size`` in words, its weighted
    ``sources``, ``taken_for`` (the source of each copy, by epoch) and ``taken`` (words sampled).
    ``quotas`` has one row per ``source``: ``weight``, ``source_size``, ``target`` and ``routed``
    (words allocated), which is below target only if other sources compete for the same documents.
    """

    draws: DataFrame
    quotas: DataFrame


def _table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with size statistics, so Spark broadcasts it only if it is small."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_source_memberships(
    docs: DataFrame, source_names: Sequence[Source]
) -> DataFrame:
    """Return one row per document with its word count (``size``) and source IDs (``pattern``)."""
    is_array = isinstance(docs.select("source").schema[0].dataType, ArrayType)
    source_lookup = _table(
        docs.sparkSession, enumerate(source_names), "number int, source string"
    )
    doc_sizes = docs.select(
        document_key().alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (F.col("source") if is_array else F.array("source"))
        .cast("array<string>")
        .alias("listed"),
    )
    doc_sources = doc_sizes.select(
        "key", "size", F.posexplode_outer("listed").alias("place", "source")
    )
    source_ids = F.collect_set(F.when(F.isnotnull("place"), F.col("number")))
    return (
        join_null_safe(doc_sources, source_lookup, ["source"], "left")
        .groupBy("key", "size")
        .agg(F.sort_array(source_ids).alias("pattern"))
    )


def _allocate_copy_ranges(
    memberships: DataFrame,
    flows: Mapping[SourcePattern, Mapping[int, int]],
    source_names: Sequence[Source],
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return ``sources`` and their cumulative copy counts (``ends``) for each pattern and size.

    A task holds one row per distinct size in a pattern. Documents totalling n words have fewer than
    sqrt(2n) + 1 distinct sizes.
    """

    def add_range_ends(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending")])
        strata = list(
            map(Stratum, *(table[name].to_pylist() for name in Stratum._fields))
        )
        allocations = allocate_copies(strata, table["routed"][0].as_py(), max_epochs)
        ends = pa.array(
            [list(accumulate(copies)) for copies in allocations], pa.list_(pa.int64())
        )
        return table.select([*_STRATUM_COLUMNS, "sources"]).append_column("ends", ends)

    pattern_flows = _table(
        memberships.sparkSession,
        (
            (pattern, [source_names[i] for i in source_words], [*source_words.values()])
            for pattern, source_words in flows.items()
        ),
        "pattern array<int>, sources array<string>, routed array<long>",
    )
    ship_library(memberships.sparkSession)
    stratum_counts = (
        memberships.groupBy(_STRATUM_COLUMNS).count().join(pattern_flows, "pattern")
    )
    strata_with_draws = stratum_counts.withColumn(
        "draw", uniform(seed, "copies", *_STRATUM_COLUMNS)
    )
    schema = "pattern array<int>, size long, sources array<string>, ends array<long>"
    return strata_with_draws.groupBy("pattern").applyInArrow(add_range_ends, schema)


def _assign_epoch_sources(max_epochs: int) -> Column:
    def get_epoch_source(epoch: Column) -> Column:
        position = epoch * F.col("peers") + F.col("place")
        source_index = F.size(F.filter("ends", lambda end: end < position))
        return F.slice("sources", source_index + 1, 1)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), get_epoch_source)
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources according to ``weights``.

    Each document is sampled at most ``max_epochs`` times in total, and any share a source cannot
    supply is redistributed to the others. The result is deterministic for a given ``seed``,
    regardless of row order or partitioning.

    The ``source`` column holds a name or an array of names. Null is a valid name; a null array
    means no sources. Rows with the same ID and text count as one document belonging to all their
    sources. Documents with no words or no weighted source appear in the plan but are not sampled.
    Long documents are never split. Empty input produces no draws. Only one total per observed
    combination of weighted sources is collected to the driver.
    """
    if budget < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "budget and weights must not be negative, and max_epochs at least 1"
        )
    spark = docs.sparkSession
    source_names = list(weights)
    memberships = materialize(_get_source_memberships(docs, source_names))
    totals = memberships.groupBy("pattern").agg(F.sum("size")).collect()
    pattern_sizes = {tuple(pattern): size for pattern, size in totals}

    source_sizes = [0] * len(source_names)
    allocated_words = [0] * len(source_names)
    for pattern, size in pattern_sizes.items():
        for source_id in pattern:
            source_sizes[source_id] += size
    caps = [max_epochs * size for size in source_sizes]
    targets = allocate_capped_shares(
        budget * sum(pattern_sizes.values()), list(weights.values()), caps
    )
    flows = min_cost_flow(
        pattern_sizes, [round(target) for target in targets], max_epochs
    )
    for source_words in flows.values():
        for source_id, word_count in source_words.items():
            allocated_words[source_id] += word_count

    copy_ranges = materialize(
        _allocate_copy_ranges(memberships, flows, source_names, max_epochs, seed)
    )
    hashed_docs = memberships.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    ranked_docs = with_row_numbers(
        hashed_docs, ["draw", "key"], "place", by=_STRATUM_COLUMNS, size="peers"
    )
    draws = (
        salted_left_join(
            ranked_docs,
            copy_ranges,
            _STRATUM_COLUMNS,
            "key",
            estimate_hot_keys(memberships, _STRATUM_COLUMNS),
        )
        .select(
            "key",
            "key.doc_id",
            "size",
            "sources",
            _assign_epoch_sources(max_epochs).alias("taken_for"),
        )
        .withColumn("taken", F.col("size") * F.size("taken_for"))
    )
    quotas = _table(
        spark,
        zip(
            source_names,
            map(float, weights.values()),
            source_sizes,
            targets,
            allocated_words,
        ),
        "source string, weight double, source_size long, target double, routed long",
    )
    return MixPlan(draws, quotas)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of ``docs`` for each copy sampled in ``plan``.

    Adds ``epoch`` (starting at 1) and ``taken_for`` (the assigned source), replacing any columns
    with these names. Rows with the same ID and text are deduplicated, keeping an arbitrary one.
    """
    sampled = plan.draws.where(F.col("taken") > 0).select("key", "taken_for")
    copies = join_one_row_per_key(docs, sampled).select(
        "row", F.posexplode("taken_for").alias("earlier", "source")
    )
    row = F.col("row").withField("epoch", F.col("earlier") + 1)
    return copies.select(
        row.withField("taken_for", F.col("source")).alias("row")
    ).select("row.*")
