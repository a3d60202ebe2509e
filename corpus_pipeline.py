"""Build a training mix from raw documents in five sequential stages.

Each stage takes the Spark session, the previous stage's full output and the input table directory.
All but the last preserve the input columns. See each operator for how it handles null text,
duplicate rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.llm.decontamination.leaks import drop_leaks
from ringworthy.llm.language.fusion import filter_identified_documents
from ringworthy.llm.language.profiles import fit_profiles
from ringworthy.llm.line_dedup import drop_repeated_lines
from ringworthy.llm.mixing.selection import apply_mix
from ringworthy.llm.near_dedup.simhash import drop_near_duplicates
from ringworthy.llm.queries import benchmark_items, read_table, plan_standard_mix
from ringworthy.runtime.scratch import released_afterwards
from ringworthy.sources.warehouse import Warehouse


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Drops documents whose text is null, has no letters or is in an unknown language. A null or
    incorrect ``lang`` alone does not cause a document to be dropped.
    """
    return filter_identified_documents(docs, fit_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 3+ lines, drop documents left blank and recompute ``n_chars``."""
    n_chars = F.length("text").cast(docs.select("n_chars").schema[0].dataType)
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy in the standard mix, with its ``epoch``. Skips zero-word texts."""
    return apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result by stage name and reading it back.

    Each stage's intermediate data is cleaned up before the next stage starts.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with released_afterwards():
            docs = warehouse.write(name, stage(spark, docs, sf_dir))
    return docs
