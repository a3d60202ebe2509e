"""Helpers for writing small bank datasets and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ringworthy import DEFAULTS
from ringworthy.sources import schemas
from ringworthy.statements import load_statement

EXTRACTS = {e.name: e for e in vars(schemas).values() if isinstance(e, schemas.Extract)}


def ago(days: int) -> date:
    return DEFAULTS.as_of - timedelta(days=days)


def customer(customer_id: int, **other: object) -> dict:
    """Build a long-tenured customer row. ``other`` overrides the defaults."""
    return {"customer_id": customer_id, "joined_date": date(2020, 1, 1)} | other


def make_account(account_id: int, balance: str, **other: object) -> dict:
    """Build an open checking account whose owner has the same id. ``other`` overrides the defaults."""
    return {
        "account_id": account_id,
        "customer_id": account_id,
        "account_type": "checking",
        "current_balance": Decimal(balance),
        "status": "open",
    } | other


def make_transaction(
    txn_id: int, age: int, amount: str = "-50", **other: object
) -> dict:
    """Build a transaction for customer 1, posted at noon that day. ``other`` overrides the defaults."""
    return {
        "txn_id": txn_id,
        "account_id": 1,
        "customer_id": 1,
        "txn_date": ago(age),
        "category": "card_purchase",
        "amount": Decimal(amount),
        "channel": "mobile",
        "posted_at": datetime.combine(ago(age), time(12)),
    } | other


def write_extract(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(EXTRACTS[name].schema)), path
    )


def write_bank_extracts(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every extract as Parquet, leaving those not given in ``tables`` empty."""
    for name in {*EXTRACTS, *tables}:
        write_extract(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def query_duckdb_rows(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of extracts and return the column names and rows."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def query_duckdb_pandas(data_dir: str, query: str) -> pd.DataFrame:
    columns, rows = query_duckdb_rows(data_dir, query)
    return pd.DataFrame(rows, columns=columns)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-11, abs_tol=1e-10)
    return type(value) is type(expected) and value == expected


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in value and type, in any order, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    columns, expected = query_duckdb_rows(data_dir, load_statement(name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet part file under ``folder`` to its modification time."""
    part_files = Path(folder).rglob("part-*.parquet")
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns for file in part_files
    }
