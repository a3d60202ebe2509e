"""Read extracts using their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.runtime.files import Folder
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources.schemas import Extract

_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class SchemaError(ValueError):
    """An extract is missing a required column or has a column type mismatch."""


def get_extract_path(data_dir: str, extract: Extract) -> str:
    """Return the path to an extract's Parquet file or directory."""
    return f"{data_dir}/{extract.name}.parquet"


def read(spark: SparkSession, data_dir: str, extract: Extract) -> DataFrame:
    """Read an extract after validating its schema.

    Applying the declared schema alone would fill missing columns with nulls and only surface type
    mismatches mid-job, so the stored schema is checked first.
    """
    path = get_extract_path(data_dir, extract)
    actual_types = dict(spark.read.parquet(path).dtypes)
    errors = []
    for field in extract.schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and field.name not in extract.optional:
            errors.append(f"{field.name} is missing")
        elif actual_types.get(field.name, expected_type) != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return spark.read.schema(extract.schema).parquet(path)


def _list_files(spark: SparkSession, data_dir: str, extract: Extract) -> DataFrame:
    return spark.read.format("binaryFile").load(get_extract_path(data_dir, extract))


def fingerprint(spark: SparkSession, data_dir: str, extract: Extract) -> str:
    """Fingerprint an extract's file metadata to detect changes without opening any files."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    summary = _list_files(spark, data_dir, extract).agg(
        F.count("*"), F.sum("length"), digest
    )
    return "/".join(map(str, summary.first()))


def fingerprints(spark: SparkSession, data_dir: str, *wanted: Extract) -> list[str]:
    return run_concurrently(
        spark, *(partial(fingerprint, spark, data_dir, extract) for extract in wanted)
    )


def get_file_versions(
    spark: SparkSession, data_dir: str, extract: Extract
) -> dict[str, str]:
    """Map each file path in an extract to a version based on its size and modification time."""
    version = F.concat_ws("/", "length", F.unix_micros("modificationTime"))
    return dict(_list_files(spark, data_dir, extract).select("path", version).collect())


def read_files(
    spark: SparkSession, data_dir: str, extract: Extract, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of an extract's files, given paths from ``get_file_versions``."""
    reader = spark.read.schema(extract.schema)
    root = get_extract_path(data_dir, extract)
    if not paths:
        return reader.parquet(root).limit(0)
    if Folder(spark, root).is_folder():
        reader = reader.option("basePath", root)
    return reader.parquet(*(_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths))
