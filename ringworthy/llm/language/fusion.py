"""Combine all language signals for a row using Bayes' rule.

    P(language | row)  is proportional to
        P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood dominates for long texts. The other signals disambiguate short ones.

The host prior is estimated from the input rows. Each text casts a soft vote, and votes are summed
by host, domain and suffix. Each level's distribution is smoothed towards its parent's, so a new
host backs off to its domain. To avoid double counting, each level excludes the votes of the child
whose prior is being computed, and a host excludes those of the row itself (leave-one-out).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.arrays import let
from ringworthy.llm.common.documents import document_key, salted_join, exclude_keys
from ringworthy.llm.language import markup
from ringworthy.llm.language.profiles import (
    UNKNOWN,
    LanguageProfiles,
    compute_log_likelihoods,
)
from ringworthy.runtime.scratch import materialize


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and acceptance criteria for language identification.

    ``declared`` and ``suffix`` are likelihood ratios for the indicated language against any other.
    ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of rows.
    A row is accepted if it reaches ``min_confidence`` and its language is in ``wanted``, or is any
    known language when ``wanted`` is None.
    """

    declared: float = 30.0
    suffix: float = 8.0
    smoothing: float = 5.0
    min_confidence: float = 0.65
    wanted: tuple[str, ...] | None = None


def extract_page_evidence(pages_df: DataFrame) -> DataFrame:
    """Extract the inputs to ``predict_language`` from ``page_id``, ``url`` and ``html``."""
    return pages_df.select(
        "page_id",
        markup.extract_visible_text("html").alias("text"),
        markup.declared_language("html").alias("declared"),
        markup.extract_host("url").alias("host"),
    )


def extract_document_evidence(docs_df: DataFrame) -> DataFrame:
    """Extract evidence from plain documents: ``lang`` as ``declared`` and ``source`` as ``host``."""
    signal_cols = F.col("lang").alias("declared"), F.col("source").alias("host")
    return docs_df.select("doc_id", "text", *signal_cols)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return let(
            _array_sum(array), lambda total: F.transform(array, lambda x: x / total)
        )

    return let(values, divide_by_sum)


def _softmax(logs: Column) -> Column:
    odds = let(
        F.array_max(logs),
        lambda max_log: F.transform(logs, lambda x: F.exp(x - max_log)),
    )
    return _normalize(odds)


def _sum_votes(num_classes: int) -> Column:
    sums = (
        F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(num_classes)
    )
    return F.array(*sums).alias("votes")


def _prior(smoothing: float) -> Column:
    """Compute a leave-one-out prior from the parent's votes, smoothed towards the parent's prior."""
    sibling_votes = F.zip_with(
        "parent_votes", "votes", lambda parent, child: F.abs(parent - child)
    )
    return _normalize(
        F.zip_with(
            sibling_votes, "parent_prior", lambda votes, p: votes + smoothing * p
        )
    )


def _with_host_priors(
    votes_df: DataFrame, num_classes: int, smoothing: float
) -> DataFrame:
    """Add ``prior`` to materialized rows of ``id``, ``votes`` and ``parent`` (the host)."""

    def roll_up_votes(child_df: DataFrame, parent_key: Column) -> DataFrame:
        totals_df = child_df.groupBy(F.col("parent").alias("id")).agg(
            _sum_votes(num_classes)
        )
        return materialize(totals_df.withColumn("parent", parent_key))

    hosts_df = roll_up_votes(votes_df, F.substring_index("id", ".", -2))
    domains_df = roll_up_votes(hosts_df, F.substring_index("id", ".", -1))
    suffixes_df = roll_up_votes(domains_df, F.lit(""))
    root_cols = {
        "parent_votes": F.lit(suffixes_df.agg(_sum_votes(num_classes)).first().votes),
        "parent_prior": F.lit([1 / num_classes] * num_classes),
    }
    level_df = suffixes_df.withColumns(root_cols)
    for child_df in (domains_df, hosts_df, votes_df):
        parent_df = level_df.select("id", "votes", _prior(smoothing)).toDF(
            "parent", *root_cols
        )
        level_df = salted_join(child_df, parent_df, ["parent"], "id")
    return level_df.withColumn("prior", _prior(smoothing))


def predict_language(
    evidence_df: DataFrame,
    profiles: LanguageProfiles,
    ids: Sequence[str] = ("doc_id",),
    trust: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict each row's language from its ``text``, ``declared`` and ``host`` columns.

    Returns the ``ids`` columns, ``language``, ``confidence``, ``accepted`` and the prediction from
    each individual signal: ``text_language``, ``declared_language``, ``suffix_language`` and
    ``host_language``. A text that matches no profile is labelled ``und`` and rejected.

    A text that is null, empty or has no letters casts no vote, gets a null language and is
    rejected. Null or unknown declarations and suffixes are ignored, and null hosts are grouped as
    one host. Ties are broken alphabetically by language code. IDs are passed through, and duplicate
    rows each vote and appear in the output. Long texts are not truncated. Empty input produces an
    empty result.
    """
    classes = F.lit([*profiles.languages, UNKNOWN])
    signals_df = evidence_df.select(
        F.struct(*ids).alias("id"),
        markup.parse_language_code("declared").alias("declared_language"),
        markup.suffix_language(F.regexp_extract("host", r"\.(\w+)$", 1)).alias(
            "suffix_language"
        ),
        F.col("host").alias("parent"),
        "text",
    )
    log_likelihoods = F.col("log_likelihoods")
    has_letters = F.col("has_letters")
    votes = F.transform(
        _softmax(log_likelihoods), lambda p: p * has_letters.cast("int")
    )
    votes_df = materialize(
        compute_log_likelihoods(signals_df, profiles).withColumn("votes", votes)
    )

    def log_posterior(code: Column, index: Column) -> Column:
        declared_score = F.when(
            F.col("declared_language") == code, math.log(trust.declared)
        )
        suffix_score = F.when(F.col("suffix_language") == code, math.log(trust.suffix))
        log_prior = F.log(F.col("prior")[index])
        return (
            log_likelihoods[index]
            + declared_score.otherwise(0)
            + suffix_score.otherwise(0)
            + log_prior
        )

    def get_top_language(scores_col: str) -> Column:
        return F.element_at(
            classes, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    posterior_df = _with_host_priors(
        votes_df, len(profiles.languages) + 1, trust.smoothing
    ).withColumn("posterior", let(F.transform(classes, log_posterior), _softmax))
    language = F.when(has_letters, get_top_language("posterior"))
    confidence = F.when(has_letters, F.round(F.array_max("posterior"), 6))
    allowed_languages = profiles.languages if trust.wanted is None else trust.wanted
    is_accepted = (
        has_letters
        & language.isin(list(allowed_languages))
        & (confidence >= trust.min_confidence)
    )
    return posterior_df.select(
        "id.*",
        language.alias("language"),
        confidence.alias("confidence"),
        is_accepted.alias("accepted"),
        F.when(has_letters, get_top_language("log_likelihoods")).alias("text_language"),
        "declared_language",
        "suffix_language",
        get_top_language("prior").alias("host_language"),
    )


def filter_identified_documents(
    docs_df: DataFrame, profiles: LanguageProfiles, trust: FusionConfig = FusionConfig()
) -> DataFrame:
    """Keep the documents accepted by ``predict_language``, preserving all columns.

    Predictions use the signals from ``extract_document_evidence``.
    """
    signal_cols = ("lang", "source")
    keyed_df = docs_df.select(
        document_key(*signal_cols).alias("doc_id"), "text", *signal_cols
    )
    predictions_df = predict_language(
        extract_document_evidence(keyed_df), profiles, trust=trust
    )
    return exclude_keys(
        docs_df,
        predictions_df.filter(~F.col("accepted")).select("doc_id"),
        *signal_cols,
    )
