"""Detect each file's licence, falling back to the nearest directory with a licence file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common.documents import salted_join, text_or_empty
from ringworthy.llm.licenses.notices import Templates, match_notices, notices
from ringworthy.llm.licenses.templates import TEMPLATES
from ringworthy.runtime.scratch import materialize

MIN_COSINE = 0.7
# SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(?:[\w.-]+[-_.])?(?:(?:un)?licen[sc]e|copying)"
    r"(?:-[\w.-]+)?(?:\.(?:txt|md|rst|html|lesser|lib))?$"
)


def _parts(path: Column) -> Column:
    return F.filter(F.split(path, r"[/\\]"), lambda part: ~part.isin("", "."))


def _find_directory_licenses(files: DataFrame) -> DataFrame:
    """Return the best-matching licence file (``grant``) in each directory (``ancestor``)."""
    license_info = F.struct(
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"), "cosine", "path"
    )
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "license")
    return (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min_by(license_info, sort_key).alias("grant"))
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest ``grant`` for each ``directory`` with a licence file in or above it."""
    directories = files.select("directory").filter(F.isnotnull("directory")).distinct()
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    directory_ancestors = materialize(
        directories.select("directory", F.explode(ancestors).alias("ancestor"))
    )
    return (
        salted_join(
            directory_ancestors,
            _find_directory_licenses(files),
            ["ancestor"],
            "directory",
        )
        .filter(F.isnotnull("grant"))
        .groupBy("directory")
        .agg(F.max_by("grant", F.size("ancestor")).alias("grant"))
    )


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Resolve the applicable licence for each row of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, its ``basis`` (license_file, header or inherited),
    the ``cosine`` similarity of the match, the ``license_path`` of the declaring file, and all
    licences ``mentioned`` in the text. If no licence is found, ``license``, ``basis``, ``cosine``
    and ``license_path`` are null. A licence file that matches no template is reported as
    ``NOASSERTION`` and still overrides licences in parent directories.

    A file with null or empty text can only inherit a licence; one with a null path can only declare
    its own. Ties are broken alphabetically by licence, or by path among licence files. Duplicate
    rows are preserved, IDs are only passed through, and texts are never truncated. Empty input
    produces empty output.
    """
    parts = _parts(F.col("path"))
    is_license_file = text_or_empty(F.try_element_at(parts, F.lit(-1))).rlike(
        _LICENSE_FILE_PATTERN
    )
    parsed_files = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            notices(F.col("text"), is_license_file).alias("notices"),
        )
    )
    matches = match_notices(parsed_files, templates, min_cosine)
    file_licenses = materialize(
        parsed_files.drop("notices").join(matches, "file", "left")
    )

    def build_result(
        basis: str, spdx_id: Column, cosine_column: str, path_column: str
    ) -> Column:
        return F.struct(
            spdx_id.alias("license"),
            F.lit(basis).alias("basis"),
            F.col(cosine_column).alias("cosine"),
            F.col(path_column).alias("license_path"),
        )

    declared_license = F.coalesce("license", F.lit(UNRECOGNISED))
    inherited_result = build_result(
        "inherited", F.col("grant.license"), "grant.cosine", "grant.path"
    )
    result = (
        F.when(
            F.col("is_license_file"),
            build_result("license_file", declared_license, "cosine", "path"),
        )
        .when(
            F.isnotnull("license"),
            build_result("header", declared_license, "cosine", "path"),
        )
        .when(F.isnotnull("grant"), inherited_result)
    )
    return (
        salted_join(
            file_licenses,
            _resolve_inherited_licenses(file_licenses),
            ["directory"],
            "file",
        )
        .withColumns(
            {"verdict": result, "mentioned": F.coalesce("mentioned", F.array())}
        )
        .select("doc_id", "path", "verdict.*", "mentioned")
    )
