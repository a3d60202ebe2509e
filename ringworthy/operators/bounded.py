"""Single entry point for collecting small tables, such as rules or class names, for use in plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooManyRowsError(ValueError):
    """Raised when a table that is expected to be small exceeds its row limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return rows
