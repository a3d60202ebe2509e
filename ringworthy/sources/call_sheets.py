"""Read and write call sheets as CSV files partitioned by branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.sources.warehouse import Warehouse

FOLDER = "call_sheets"

_SCHEMA = (
    "branch string, sheet_no bigint, branch_rank bigint, customer_id bigint, reason string, "
    "priority_score double, deposit_balance decimal(26,2), rationale string, branch_folder string"
)
_NO_BRANCH = "none"
_ROWS_PER_FILE = 100_000
# Use spreadsheet-compatible quoting, and preserve whitespace and line breaks within values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _folder_name() -> Column:
    """Build a path-safe branch name, with a hash suffix to avoid slug collisions."""
    slug = F.regexp_replace(F.lower("branch"), "[^a-z0-9]+", "-").substr(1, 40)
    unique_slug = F.concat(slug, F.lit("_"), F.md5("branch").substr(1, 16))
    return F.coalesce(unique_slug, F.lit(_NO_BRANCH))


def write(warehouse: Warehouse, sheets: DataFrame) -> None:
    """Overwrite the export. Large branches are split across tasks, with files in rank order."""
    (
        sheets.withColumn("branch_folder", _folder_name())
        .repartitionByRange("branch_folder", "branch_rank")
        .sortWithinPartitions("branch_folder", "branch_rank")
        .write.partitionBy("branch_folder")
        .options(
            partitionOverwriteMode="static",
            maxRecordsPerFile=_ROWS_PER_FILE,
            **_CSV_OPTIONS,
        )
        .csv(warehouse.path(FOLDER), mode="overwrite")
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the export. CSV conflates null and '' branches, so the partition disambiguates them."""
    reader = warehouse.spark.read.schema(_SCHEMA).options(
        mode="FAILFAST", **_CSV_OPTIONS
    )
    branch = F.when(
        F.col("branch_folder") != _NO_BRANCH, F.coalesce("branch", F.lit(""))
    )
    return (
        reader.csv(warehouse.path(FOLDER))
        .withColumn("branch", branch)
        .drop("branch_folder")
    )
