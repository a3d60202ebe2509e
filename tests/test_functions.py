from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ringworthy.functions import dates
from ringworthy.functions.exact import to_cents, from_cents, ratio
from ringworthy.functions.literals import typed_literal
from ringworthy.operators.ledger import date_bucket_index
from tests.helpers import ago, collect_rows


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**places


@pytest.mark.parametrize("places", [0, 1, 3])
def test_ratio_rounds_the_exact_quotient(spark, places):
    pairs_df = spark.range(-250, 250).withColumn(
        "by", F.explode(F.lit([0, 1, 3, 8, 16, 400, 2000]))
    )
    for numerator, denominator, actual in collect_rows(
        pairs_df.withColumn("found", ratio("id", "by", places))
    ):
        assert actual == (
            round_half_away_from_zero(Fraction(numerator, denominator), places)
            if denominator
            else None
        )


def test_money_arithmetic_is_exact_at_max_decimal_value(spark):
    max_amount = Decimal("9999999999999999.99")
    amount = F.lit(max_amount)
    result_df = spark.range(1).select(
        from_cents(to_cents(amount)), ratio(from_cents(to_cents(amount)), amount * 8, 3)
    )
    assert collect_rows(result_df) == [(max_amount, 0.125)]


def test_tenure_counts_month_boundaries_not_whole_months(spark):
    def months_between(start: date, end: date):
        return dates.calendar_months_between(F.lit(start), F.lit(end))

    result_df = spark.range(1).select(
        months_between(date(2026, 5, 31), date(2026, 11, 30)),
        months_between(date(2025, 12, 31), date(2026, 1, 1)),
        months_between(date(2026, 10, 1), date(2026, 9, 30)),
    )
    assert collect_rows(result_df) == [(6, 1, -1)]


def test_month_ends_do_not_exceed_as_of_date():
    assert dates.month_ends(date(2024, 2, 29), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert dates.month_ends(date(2024, 2, 28), 2) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
    ]
    assert dates.month_starts(date(2024, 1, 15), 2) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_date_bucket_index_counts_distinct_earlier_cutoffs(spark):
    cutoffs = [ago(10), ago(3), ago(4), ago(10)]
    dates_df = spark.range(0, 15).select(
        F.date_sub(F.lit(ago(0)), F.col("id").cast("int")).alias("d")
    )
    for day, bucket_index in collect_rows(
        dates_df.withColumn("passed", date_bucket_index("d", cutoffs))
    ):
        assert bucket_index == sum(cutoff < day for cutoff in set(cutoffs))


def test_typed_literal_is_constant_folded(spark):
    result_df = spark.range(1).select(
        typed_literal([{"a": "it's"}], "array<struct<a: string>>").alias("c")
    )
    assert "from_json" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_rows(result_df) == [([{"a": "it's"}],)]
