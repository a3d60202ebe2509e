"""Incremental updates to the feature table using only newly posted transactions."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.operators import features, ledger
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import Settings
from ringworthy.sources.warehouse import MissingTableError, Warehouse


@dataclass(frozen=True)
class LoadSource:
    """Source metadata for a load. ``files`` maps each input path to its version.

    If ``posted_by`` is set, the load includes only rows posted by that date and leaves the rest
    for later loads. ``starts_afresh`` marks a full refresh that supersedes all earlier loads.
    """

    files: Mapping[str, str] = field(default_factory=dict)
    posted_by: date | None = None
    starts_afresh: bool = False


class IncrementalFeatureStore:
    """A feature table that ingests the ledger in named incremental loads.

    The state consists of each customer's running ledger measures and the daily aggregates that
    have not yet expired from every window. A load adds its rows to the measures, then adjusts for
    stored days that cross a window boundary as the as-of date advances. No other days are read,
    so the cost of a load is independent of the length of the ledger.

    Each load writes only to its own folder and is committed by writing its record, so a failure
    leaves the previous state in effect.
    """

    def __init__(self, warehouse: Warehouse, name: str = "rolling_features") -> None:
        self._warehouse = warehouse
        self._name = name

    def _table(self, load_id: int, table: str) -> str:
        return f"{self._name}/{load_id:06d}/{table}"

    def loads(self) -> list[dict]:
        """Return the number, name, as-of date, windows and source of each active load, in order."""
        records, load_id = [], 0
        while record := self._warehouse.recall(self._table(load_id, "load")):
            records = [record] if record["starts_afresh"] else [*records, record]
            load_id += 1
        return records

    def as_of(self) -> date:
        """Return the table's as-of date, or ``date.min`` if no load has been applied."""
        return max(
            (date.fromisoformat(load["as_of"]) for load in self.loads()),
            default=date.min,
        )

    def files_taken(self) -> dict[str, tuple[str, date | None]]:
        """Map each ingested path to its version and the ``posted_by`` of its latest load."""
        return {
            path: (version, load["posted_by"] and date.fromisoformat(load["posted_by"]))
            for load in self.loads()
            for path, version in load["files"].items()
        }

    def read(self) -> DataFrame:
        """Read the features as of the last applied load."""
        if not (applied := self.loads()):
            raise MissingTableError(f"no load has been applied to {self._name}")
        return self._warehouse.read(
            self._table(applied[-1]["number"], "customer_features")
        )

    def apply(
        self,
        name: str,
        new_rows: DataFrame,
        customers: DataFrame,
        accounts: DataFrame,
        settings: Settings,
        source: LoadSource = LoadSource(),
    ) -> None:
        """Add a load's ledger rows and advance to ``settings.as_of``. No-op if already applied."""
        applied = self.loads()
        windows = [settings.window_days, settings.net_flow_days]
        if any(load["name"] == name for load in applied):
            return
        load_id = applied[-1]["number"] + 1 if applied else 0
        partial_measures = [
            _compute_contributions(ledger.build_facts(new_rows), settings)
        ]
        if applied and not source.starts_afresh:
            last_as_of = date.fromisoformat(applied[-1]["as_of"])
            if settings.as_of < last_as_of or windows != applied[-1]["windows"]:
                raise ValueError(
                    "a load can neither move the as-of date back nor change a window"
                )
            partial_measures.append(
                self._warehouse.read(self._table(load_id - 1, "measures"))
            )
            partial_measures += _compute_expiry_deltas(
                self._days(applied), last_as_of, settings
            )

        def write_table(table: str, df: DataFrame) -> DataFrame:
            return self._warehouse.write(self._table(load_id, table), df)

        def write_features() -> None:
            measures = write_table(
                "measures", _merge_partial_measures(partial_measures)
            )
            holdings = features.with_holdings(customers, accounts)
            write_table(
                "customer_features",
                features.with_activity_features(holdings, measures, settings),
            )

        spark = self._warehouse.spark
        run_concurrently(
            spark,
            write_features,
            lambda: write_table("days", _get_unexpired_daily_facts(new_rows, settings)),
        )
        record = {
            "number": load_id,
            "name": name,
            "as_of": settings.as_of.isoformat(),
            "windows": windows,
            "files": source.files,
            "posted_by": source.posted_by and source.posted_by.isoformat(),
            "starts_afresh": source.starts_afresh,
        }
        self._warehouse.remember(self._table(load_id, "load"), record)

    def _days(self, loads: list[dict]) -> DataFrame:
        tables = [self._table(load["number"], "days") for load in loads]
        reader = self._warehouse.spark.read.schema(
            self._warehouse.read(tables[-1]).schema
        )
        return reader.parquet(*map(self._warehouse.path, tables))


def _get_window_expiry_ages(settings: Settings) -> list[timedelta]:
    """Return the age at which a transaction expires from each window."""
    ages = (settings.window_days, 2 * settings.window_days, settings.net_flow_days)
    return [timedelta(days=age) for age in ages]


def _get_unexpired_daily_facts(
    transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Return daily facts not yet expired from every window, sorted by date for data skipping."""
    unexpired = transactions.filter(
        F.col("txn_date") > settings.as_of - max(_get_window_expiry_ages(settings))
    )
    return ledger.aggregate_daily_facts(unexpired).sortWithinPartitions("txn_date")


def _compute_contributions(facts: DataFrame, settings: Settings) -> DataFrame:
    contributions = facts.withColumns(ledger.contributions(settings))
    return contributions.withColumnRenamed("txn_date", "last_txn_date").drop(
        *ledger.FACT_COLUMNS
    )


def _compute_expiry_deltas(
    daily_facts: DataFrame, last_as_of: date, settings: Settings
) -> list[DataFrame]:
    """Return current and negated previous contributions for days that cross a window boundary."""
    txn_date = F.col("txn_date")
    boundary_predicates = [
        (txn_date > last_as_of - age) & (txn_date <= settings.as_of - age)
        for age in _get_window_expiry_ages(settings)
    ]
    expiring = daily_facts.filter(reduce(operator.or_, boundary_predicates))
    negated = expiring.withColumns(
        {name: F.negative(name) for name in ledger.FACT_COLUMNS}
    )
    return [
        _compute_contributions(expiring, settings),
        _compute_contributions(negated, settings.on(last_as_of)),
    ]


def _merge_partial_measures(partial_measures: list[DataFrame]) -> DataFrame:
    sums = ledger.sum_columns({name: F.col(name) for name in ledger.SUMMED_MEASURES})
    by_customer = reduce(DataFrame.unionByName, partial_measures).groupBy("customer_id")
    return by_customer.agg(F.max("last_txn_date").alias("last_txn_date"), *sums)
