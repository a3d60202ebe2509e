"""Exact monetary arithmetic and ratios that are deterministic under any partitioning.

Large sums split integer cents into high and low 64-bit parts, which Spark adds faster than wide
decimals and which support totals up to 9e23. Rounded ratios use integer division, so an exact tie
never rounds to the wrong side of a threshold.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(26, 2)

_SPLIT_BASE = 10**7


def to_column(value: Column | str | int | date) -> Column:
    """Coerce to a Column, treating strings as column names and other scalars as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return (to_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return (to_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY_TOTAL)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = to_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def split_high_low(cents: Column | str) -> tuple[Column, Column]:
    """Split integer cents into high and low parts that can each be summed without overflow."""
    value = to_column(cents)
    return F.call_function("div", value, F.lit(_SPLIT_BASE)), (
        value % _SPLIT_BASE
    ).cast("long")


def combine_high_low(high: Column, low: Column) -> Column:
    return (high * F.lit(Decimal(_SPLIT_BASE)) + low).cast(
        DecimalType(MONEY_TOTAL.precision)
    )


def total_cents(value: Column | str, where: Column | None = None) -> Column:
    """Sum integer cents like ``total``, returning a decimal to avoid 64-bit overflow."""
    return combine_high_low(*(total(part, where) for part in split_high_low(value)))


def ratio(
    numerator: Column | str, denominator: Column | str | int, places: int
) -> Column:
    """Divide integers or decimals exactly, round half away from zero and return a double.

    The denominator must not be negative. Returns null if the denominator is zero or null.
    """
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    scale = 10**places
    bias = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled = F.call_function(
        "div", numerator * (2 * scale) + bias, F.nullifzero(denominator) * 2
    )
    return scaled / scale


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to one decimal place."""
    return ratio(to_column(numerator) * 100, denominator, 1)


def to_millions(amount: Column | str) -> Column:
    """Convert an amount to millions, rounded to two decimal places."""
    return ratio(amount, 1_000_000, 2)


def mean_of_rounded(value: str, places: int) -> Column:
    """Return the exact mean of doubles already rounded to ``places``, at the same precision."""
    scale = 10**places
    return ratio(
        F.sum(F.rint(F.col(value) * scale).cast("long")), F.count(value) * scale, places
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call this only after all arithmetic on them is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_cols})
