"""Run the operators with their default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.llm.decontamination.leaks import split_into_continuations, find_leaks
from ringworthy.llm.fingerprints import fingerprint_documents
from ringworthy.llm.language.fusion import (
    extract_document_evidence,
    predict_language,
    extract_page_evidence,
)
from ringworthy.llm.language.profiles import fit_profiles
from ringworthy.llm.licenses.scan import scan_licenses
from ringworthy.llm.line_dedup import remove_repeated_lines
from ringworthy.llm.mixing.selection import MixPlan, plan_mix
from ringworthy.llm.near_dedup.simhash import group_near_duplicates
from ringworthy.llm.perplexity.scoring import score_texts
from ringworthy.llm.perplexity.training import train_model
from ringworthy.llm.quality.classifier import fit_quality_model, grade_documents
from ringworthy.llm.secret_scan.rules import BASIC_RULES
from ringworthy.llm.secret_scan.scan import find_secrets
from ringworthy.operators.keys import join_null_safe

TOXIC, POOR, GOOD = 0, 1, 2

_MIX_WEIGHTS = (3, 1, 2)
_MIX_BUDGET = 1.5
_MIX_EPOCHS = 2
_FOLDS, _HELD_OUT_FOLD = 5, 1

# Reference implementation of ``repeated_lines`` in DuckDB SQL.
REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS content FROM lines),
windows AS (
    SELECT doc_id, line_no, content,
        lead(content, 1) OVER in_order AS second_line, lead(content, 2) OVER in_order AS third_line
    FROM trimmed WHERE content <> ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)
),
repeats AS (
    SELECT doc_id, line_no, third_line IS NOT NULL AND row_number() OVER alike > 1 AS is_later
    FROM windows
    WINDOW alike AS (PARTITION BY content, second_line, third_line ORDER BY doc_id, line_no)
),
covered AS (
    SELECT doc_id, line_no,
        bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS is_covered
    FROM repeats
),
judged AS (
    SELECT doc_id, line_no, line,
        coalesce(
            last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no)
            AND last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY -line_no),
            false
        ) AS is_cut
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
)
SELECT doc_id,
    coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT is_cut),
        CASE WHEN count(line) > 0 THEN '' END
    ) AS text,
    count(*) FILTER (WHERE is_cut) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_into_continuations(read_table(spark, data_dir, "benchmark"))


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert label flags to grades, ranking toxic below poor. Null flags may give a null grade."""
    quality_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5 times the corpus word count and at most two epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    sources = [row.source for row in docs.select("source").distinct().collect()]
    sources.sort(key=lambda source: (source is None, source))
    return plan_mix(
        docs, dict(zip(sources, cycle(_MIX_WEIGHTS))), _MIX_BUDGET, _MIX_EPOCHS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item and the amount of overlap."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and page, using profiles fitted on document labels.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return predict_language(evidence, fit_profiles(docs), ids=("doc_id", "page_id"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as kind:start:end. Findings of the three basic kinds are also
    counted, and ``base_sha256`` is a digest of their spans for comparing scans.
    """
    basic_kinds = [rule.kind for rule in BASIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus.

    The ``held_out`` 20%, selected by a checksum of the ID, measures how well the model generalises.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )
    model = train_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and count lines removed per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).drop("removed_spans")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence, falling back to its directory's if it has a ``path``."""
    docs = read_table(spark, data_dir, "documents")
    path = F.col("path") if "path" in docs.columns else F.lit(None).cast("string")
    return scan_licenses(docs.withColumn("path", path))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree for each document, to be stored and compared with later versions."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix samples per document, with its source's target."""
    mix = plan_standard_mix(read_table(spark, data_dir, "documents"))
    draws = mix.draws.withColumn("source", F.col("sources")[0])
    return join_null_safe(draws, mix.quotas, ["source"], "inner").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.size("taken_for").alias("copies"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as toxic (0), poor (1) or good (2), and select those likely to be good."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, min_grade=GOOD)
