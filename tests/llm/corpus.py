"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "th the ing ed wh sh ly ough ight ness".split(),
    "de": "sch ung keit ein ach pf zu ä ß ie".split(),
    "fr": "eau oi que ç è ment eux elle ré ou".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row spans repeats place position fingerprint root mask count secrets rules trigram file
    notices directory license size pattern draw taken id votes parent prior language score grade
    features digest item tree old new edits epoch removed_lines has_text
""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, adding a dummy column for each conflicting name not in the schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    dummy_columns = {
        name: F.lit("unrelated")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    }
    return df.coalesce(3).withColumns(dummy_columns)


def generate_words(seed: object, count: int, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int, language: str = "en") -> str:
    return " ".join(generate_words(seed, count, language))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
