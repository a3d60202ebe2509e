"""Match licence notices in files to licence templates using TF-IDF cosine similarity.

A header can appear anywhere in a file, so the full text is searched for sentences containing a
legal keyword. Each is scored on its own, with the next sentence, and as part of a block of nearby
keyword sentences. Licence files are also scored in full. Vectors are stored as (term, weight) rows,
and dot products are computed by joining on the term. Notices are deduplicated before matching.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringworthy.functions.literals import explode_records
from ringworthy.llm.common.arrays import let, find_indexes, split_into_runs
from ringworthy.llm.common.documents import salted_join
from ringworthy.llm.licenses.templates import PROPRIETARY
from ringworthy.runtime.scratch import materialize

Templates = Mapping[str, Sequence[str]]

_LEGAL_KEYWORD_PATTERN = (
    r"(?i)[cdlprw](?:(?<=l)(?:icen[sc]|iab[il])|(?<=c)(?:opyright|reative commons|c[ -]by|c0)"
    r"|(?<=r)(?:ights|edistribut)|(?<=p)(?:ermission|ublic domain)|(?<=w)arrant|(?<=d)amage"
    r"|(?<=[gm]p)l(?![a-uw-z]))"
)
_SENTENCE_END_PATTERN = r"\n\s*|[.!?]\s+"
_TERM_PATTERN = r"[a-z]+|\d+(?:\.[1-9]\d*)?"
_SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    r"\bv\.? ?(?=\d)": "version ",
    r"(?<=\d)\.0\b": "",
}
_BLOCK_GAP = 6
_SIMILARITY_EXPONENT = 4


def notices(text: Column, is_license_file: Column) -> Column:
    """Extract the distinct candidate licence notices from ``text``."""

    def extract_candidates(sentences: Column) -> Column:
        def join_sentences(start: Column, count: Column | int) -> Column:
            return F.array_join(F.slice(sentences, start + 1, count), " ")

        def build_passages(keyword_indexes: Column) -> Column:
            blocks = split_into_runs(
                keyword_indexes, lambda prev, curr: curr - prev > _BLOCK_GAP
            )
            return F.concat(
                F.transform(keyword_indexes, lambda index: sentences[index]),
                F.transform(keyword_indexes, lambda index: join_sentences(index, 2)),
                F.transform(
                    blocks,
                    lambda run: join_sentences(run[0], F.array_max(run) - run[0] + 1),
                ),
            )

        return let(
            find_indexes(
                sentences, lambda sentence, _: sentence.rlike(_LEGAL_KEYWORD_PATTERN)
            ),
            build_passages,
        )

    candidates = F.when(
        text.rlike(_LEGAL_KEYWORD_PATTERN),
        let(F.split(text, _SENTENCE_END_PATTERN), extract_candidates),
    )
    full_text = F.array(F.when(is_license_file, text))
    return F.array_distinct(
        F.array_compact(F.concat(candidates.otherwise(F.array()), full_text))
    )


def _compute_term_frequencies(texts: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``id_columns``, ``term`` and the log-scaled term frequency ``tf``."""
    normalized = F.lower("text")
    for pattern, replacement in _SPELLING_NORMALIZATIONS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    terms = F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0)
    term_counts = (
        texts.select(*id_columns, F.explode(terms).alias("term"))
        .groupBy(*id_columns, "term")
        .count()
    )
    return term_counts.select(*id_columns, "term", (1 + F.log("count")).alias("tf"))


def _idf(document_frequency: Column, num_templates: int) -> Column:
    return 1 + F.log((1 + num_templates) / (1 + document_frequency))


def _build_template_index(
    spark: SparkSession, template_records: list[dict]
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` with L2-normalized weights."""
    templates = spark.range(1, numPartitions=1).select(
        explode_records(template_records, "template int, license string, text string")
    )
    idf = _idf(F.count("*").over(Window.partitionBy("term")), len(template_records))
    term_stats = _compute_term_frequencies(templates, "template", "license").withColumn(
        "idf", idf
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        term_stats.withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _find_best_templates(
    distinct_notices: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return ``license``, ``cosine`` and ``evidence`` of the best match for each ``notice``.

    Matches below ``min_cosine`` are dropped. ``evidence`` is the number of shared terms, so it is
    higher for a full licence text than for a brief mention.
    """
    license_texts = [
        (spdx_id, text)
        for spdx_id, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    template_records = [
        {"template": template_id, "license": spdx_id, "text": text}
        for template_id, (spdx_id, text) in enumerate(license_texts)
    ]
    index = F.broadcast(
        _build_template_index(distinct_notices.sparkSession, template_records)
    )
    notice_weight = F.col("tf") * F.coalesce(
        "idf", _idf(F.lit(0), len(template_records))
    )
    terms = (
        _compute_term_frequencies(distinct_notices, "notice")
        .join(index, "term", "left")
        .select("notice", "postings", notice_weight.alias("own"))
        .withColumn(
            "norm", F.sqrt(F.sum(F.col("own") ** 2).over(Window.partitionBy("notice")))
        )
    )
    scored = (
        terms.select("notice", "norm", "own", F.inline("postings"))
        .groupBy("notice", "template", "license")
        .agg(
            F.round(F.sum(F.col("own") / F.col("norm") * F.col("weight")), 6).alias(
                "cosine"
            ),
            F.count("*").alias("evidence"),
        )
        .filter(F.col("cosine") >= min_cosine)
    )
    sort_key = F.struct(-F.col("cosine"), "license", -F.col("evidence"))
    best_match = F.min_by(F.struct("license", "cosine", "evidence"), sort_key)
    return (
        scored.groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def match_notices(
    files: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return ``license``, ``cosine`` and ``mentioned`` for each ``file`` with a matching notice.

    Licences are ranked by shared term count, weighted by similarity to penalize weak matches. A
    bare "All rights reserved" is chosen only if nothing else matches. ``mentioned`` lists every
    matched licence. Only the templates, which are defined in code, are broadcast.
    """
    file_notices = files.select("file", F.explode("notices").alias("text"))
    file_notices = file_notices.withColumn("notice", F.unhex(F.md5("text")))
    distinct_notices = file_notices.select("notice", "text").dropDuplicates(["notice"])
    best_matches = _find_best_templates(distinct_notices, templates, min_cosine)
    score = F.col("evidence") * F.col("cosine") ** _SIMILARITY_EXPONENT
    sort_key = F.struct(F.col("license") == PROPRIETARY, -score, "license")
    return (
        salted_join(
            materialize(file_notices.drop("text")), best_matches, ["notice"], "file"
        )
        .filter(F.isnotnull("license"))
        .groupBy("file")
        .agg(
            F.min_by(F.struct("license", "cosine"), sort_key).alias("best"),
            F.sort_array(F.collect_set("license")).alias("mentioned"),
        )
        .select("file", "best.*", "mentioned")
    )
