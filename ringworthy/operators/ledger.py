"""Additive ledger facts and the per-customer measures aggregated from them.

A *fact* holds a customer's total, digital and salary transaction counts for a date, along with
inflow and outflow in cents. A single transaction is a fact, as is any sum of facts. The batch,
backfill, incremental and streaming jobs all compute measures with the expressions below, so the
time windows are defined in one place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ringworthy.functions.exact import to_cents, to_column, from_cents, total_cents
from ringworthy.functions.literals import typed_literal
from ringworthy.functions.reuse import built_once
from ringworthy.runtime.session import estimate_task_count
from ringworthy.settings import Settings

# Channels classed as digital, and the transaction category for salary payments.
DIGITAL_CHANNELS = ("mobile", "online")
SALARY_CATEGORY = "salary"

FACT_SOURCE_COLUMNS = ("customer_id", "txn_date", "category", "amount", "channel")
FACT_COLUMNS = ("txns", "digital", "salary", "inflow", "outflow")
COUNT_MEASURES = (
    "txn_total",
    "txn_digital",
    "txn_recent",
    "txn_prior",
    "salary_credits_recent",
    "salary_credits_prior",
)
MONEY_MEASURES = ("inflow_recent", "inflow_prior", "outflow_recent", "net_flow_12m")
SUMMED_MEASURES = (*COUNT_MEASURES, *MONEY_MEASURES)

_CENTS_COLUMNS = ("inflow", "outflow", *MONEY_MEASURES)


def is_digital() -> Column:
    return F.col("channel").isin(*DIGITAL_CHANNELS)


def is_salary() -> Column:
    return F.col("category") == SALARY_CATEGORY


def filter_through_date(transactions: DataFrame, day: date) -> DataFrame:
    """Keep transactions dated on or before ``day``, dropping those with a null date."""
    return transactions.filter(F.col("txn_date") <= day)


@built_once
def _fact_columns() -> tuple[Column, ...]:
    amount = to_cents("amount")
    return (
        F.lit(1).alias("txns"),
        F.when(is_digital(), 1).otherwise(0).alias("digital"),
        F.when(is_salary(), 1).otherwise(0).alias("salary"),
        F.greatest(amount, F.lit(0)).alias("inflow"),
        F.greatest(-amount, F.lit(0)).alias("outflow"),
    )


def build_facts(transactions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build one fact per transaction with a non-null customer id. Null amounts count as zero."""
    customer_txns = transactions.filter("customer_id IS NOT NULL")
    return customer_txns.select(
        "customer_id", "txn_date", *_fact_columns(), *extra_cols
    )


@built_once
def summed_facts() -> tuple[Column, ...]:
    """Return aggregate expressions that sum each fact column."""
    return tuple(sum_columns({name: F.col(name) for name in FACT_COLUMNS}))


def group_by_customer_day(
    ledger_facts: DataFrame, num_partitions: int, *extra_keys: str
) -> GroupedData:
    """Repartition and group the dated facts by customer, day and ``extra_keys``.

    Few rows share a customer and day, so partial aggregation before the shuffle would save little
    and would hold nearly a whole input split in memory.
    """
    key_cols = ["customer_id", "txn_date", *extra_keys]
    return (
        ledger_facts.filter(F.isnotnull("txn_date"))
        .repartition(num_partitions, *key_cols)
        .groupBy(key_cols)
    )


def aggregate_daily_facts(
    transactions: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate facts per customer and active day. Omitting ``num_partitions`` triggers a count.

    Even the busiest customer has at most one row per day, so a per-customer window is safe from
    skew over daily facts, unlike one over raw transactions.
    """
    num_partitions = num_partitions or estimate_task_count(
        transactions.sparkSession, transactions.count()
    )
    return group_by_customer_day(build_facts(transactions), num_partitions).agg(
        *summed_facts()
    )


def rolling_sum(fact_col: str, start_offset: int, end_offset: int) -> Column:
    """Sum ``fact_col`` per customer over an inclusive range of day offsets from ``txn_date``.

    Subtracts two cumulative sums: Spark updates those incrementally, but recomputes a sliding
    frame for every row.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))

    def cumulative_sum(offset: int) -> Column:
        frame = customer_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(fact_col).over(frame), F.lit(0))

    return cumulative_sum(end_offset) - cumulative_sum(start_offset - 1)


def date_bucket_index(day: Column | str, boundaries: Iterable[date]) -> Column:
    """Return the number of distinct ``boundaries`` before ``day``, using a single array lookup."""
    boundaries = sorted(set(boundaries))
    span_days = (boundaries[-1] - boundaries[0]).days + 1
    bucket_indices = [
        bisect_left(boundaries, boundaries[0] + timedelta(days=offset))
        for offset in range(span_days + 1)
    ]
    offset = F.least(
        F.greatest(F.datediff(day, F.lit(boundaries[0])), F.lit(0)), F.lit(span_days)
    )
    return F.get(typed_literal(bucket_indices, "array<int>"), offset)


def get_window_boundaries(as_of: date, window_days: int) -> list[date]:
    """Return the end dates of the recent window, the prior window and the period before both."""
    return [as_of - timedelta(days=i * window_days) for i in range(3)]


def compact_facts(
    ledger_facts: DataFrame, boundaries: Iterable[date], *extra_keys: str
) -> DataFrame:
    """Pre-aggregate dated facts by customer, date bucket and ``extra_keys``.

    Each aggregated fact takes the latest date in its group. Measures over windows aligned to
    ``boundaries`` are unchanged, but each customer is reduced to about one fact per boundary.
    """
    return (
        ledger_facts.filter(F.col("txn_date").isNotNull())
        .groupBy(
            "customer_id",
            date_bucket_index("txn_date", boundaries).alias("era"),
            *extra_keys,
        )
        .agg(F.max("txn_date").alias("txn_date"), *summed_facts())
        .drop("era")
    )


@built_once
def contributions(
    settings: Settings, day: str = "txn_date", as_of: str | None = None
) -> dict[str, Column]:
    """Return a fact's contribution to each summed measure, with amounts in cents.

    ``day`` names the fact's date column. *Recent* covers ages below one window, including future
    dates, and *prior* covers the preceding window. Facts with a null date fall in no window.
    If given, the ``as_of`` column overrides ``settings.as_of`` per row.
    """
    age_days = F.datediff(to_column(as_of or settings.as_of), day)
    window_days = settings.window_days
    is_recent = age_days < window_days
    is_prior = (age_days >= window_days) & (age_days < 2 * window_days)
    txns, digital, salary, inflow, outflow = map(F.col, FACT_COLUMNS)

    def value_or_zero(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0)

    return {
        "txn_total": txns,
        "txn_digital": digital,
        "txn_recent": value_or_zero(is_recent, txns),
        "txn_prior": value_or_zero(is_prior, txns),
        "salary_credits_recent": value_or_zero(is_recent, salary),
        "salary_credits_prior": value_or_zero(is_prior, salary),
        "inflow_recent": value_or_zero(is_recent, inflow),
        "inflow_prior": value_or_zero(is_prior, inflow),
        "outflow_recent": value_or_zero(is_recent, outflow),
        "net_flow_12m": value_or_zero(
            age_days < settings.net_flow_days, inflow - outflow
        ),
    }


def sum_columns(exprs: dict[str, Column]) -> list[Column]:
    """Build aliased sum expressions to aggregate facts, or ``contributions`` into measures."""
    return [
        (total_cents(expr) if name in _CENTS_COLUMNS else F.sum(expr)).alias(name)
        for name, expr in exprs.items()
    ]


@built_once
def _measure_columns(settings: Settings) -> tuple[Column, ...]:
    return F.max("txn_date").alias("last_txn_date"), *sum_columns(
        contributions(settings)
    )


def aggregate_measures(ledger_facts: DataFrame, settings: Settings) -> DataFrame:
    return ledger_facts.groupBy("customer_id").agg(*_measure_columns(settings))


def measures(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Compute all ledger measures per customer in a single batch or streaming aggregation."""
    return aggregate_measures(build_facts(transactions), settings)


@built_once
def _finalise_measure(measure: str) -> Column:
    return (
        from_cents(F.zeroifnull(measure))
        if measure in MONEY_MEASURES
        else F.zeroifnull(measure)
    )


def finalise_measures(df: DataFrame) -> DataFrame:
    """Fill null measures with 0 and convert monetary measures from cents to currency units."""
    measure_cols = [name for name in df.columns if name in SUMMED_MEASURES]
    return df.withColumns({name: _finalise_measure(name) for name in measure_cols})


def with_default_measures(customers: DataFrame) -> DataFrame:
    """Add the ``measures`` columns with the defaults for a customer with no transactions."""
    zero_measures = {name: F.lit(0).cast("long") for name in SUMMED_MEASURES}
    return customers.withColumns(
        zero_measures | {"last_txn_date": F.lit(None).cast("date")}
    )
