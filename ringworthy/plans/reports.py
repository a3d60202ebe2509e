"""Summary reports computed directly from the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import reports
from ringworthy.settings import DEFAULTS, Settings


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three main extracts without loading them into the warehouse."""
    return reports.table_counts(Bank(spark, data_dir).main_extracts)


def feature_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feature table's row count and three feature means as a sanity check."""
    return reports.feature_summary(Bank(spark, data_dir, settings).features)


def segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize customer counts and holdings by segment."""
    return reports.segment_summary(Bank(spark, data_dir, settings).segments)


def reason_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer count, deposits at stake and mean score for each reason."""
    return reports.reason_summary(Bank(spark, data_dir, settings).targets)


def list_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the target list's coverage of the customer base and its total deposits."""
    return reports.compute_list_coverage(
        Bank(spark, data_dir, settings).segments, settings.targeting
    )


def branch_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up customers, targets and deposits by branch and segment, with subtotals and a total."""
    segments = Bank(spark, data_dir, settings).segments
    return cast_decimals_to_double(
        reports.build_branch_scorecard(segments, settings.targeting)
    )


def reason_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report reasons overridden by a more urgent reason, with the associated deposits."""
    segments = Bank(spark, data_dir, settings).segments
    return cast_decimals_to_double(
        reports.compute_reason_overlap(segments, settings.targeting)
    )
