"""Jobs that synthesize, downsample or renumber bank data to produce shareable datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import sampling, stand_ins
from ringworthy.operators.ranking import with_row_numbers
from ringworthy.settings import DEFAULTS, Settings


def random_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate a random join date, birth year and branch for each customer."""
    return stand_ins.generate_customer_attributes(
        Bank(spark, data_dir).customers, settings.seed
    )


def weighted_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each transaction a category and channel by weighted random sampling."""
    key_cols = ["txn_id"]
    assign = sampling.weighted_assignment
    return (
        Bank(spark, data_dir)
        .transactions.select(key_cols)
        .distinct()
        .transform(
            assign,
            key_cols,
            "drawn_category",
            stand_ins.CATEGORY_WEIGHTS,
            settings.seed,
        )
        .transform(
            assign, key_cols, "drawn_channel", stand_ins.CHANNEL_WEIGHTS, settings.seed
        )
    )


def class_range_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample an amount for each transaction from the range for its actual category."""
    txns = Bank(spark, data_dir).transactions.select("txn_id", "category").distinct()
    sampled = sampling.class_range_values(
        txns,
        ["txn_id"],
        "drawn_amount",
        txns.category,
        stand_ins.AMOUNT_RANGES,
        settings.seed,
    )
    return cast_decimals_to_double(sampled)


def sampled_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate random products and opening dates for each customer."""
    products = stand_ins.products(Bank(spark, data_dir).customers, settings.seed)
    return products.select("customer_id", "account_type", "opened_date")


def stratified_thinning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample the ledger, stratified by customer label and transaction age."""
    bank = Bank(spark, data_dir)
    return stand_ins.downsample_ledger(bank.transactions, bank.customers, settings)


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers from 1 to the ledger, ordered by date and account."""
    output_cols = ["txn_id", "account_id", "customer_id", "txn_date", "amount"]
    txns = Bank(spark, data_dir).transactions.select(output_cols)
    order_by = [txns.txn_date.asc_nulls_last(), "account_id", "txn_id"]
    return cast_decimals_to_double(
        with_row_numbers(txns, order_by, "seq_no", drop_copies=True).select(
            "seq_no", *output_cols
        )
    )
