"""Synthetic values and samples that replace real rows in shareable copies of the data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions import draws
from ringworthy.functions.dates import days_between
from ringworthy.functions.literals import map_lookup
from ringworthy.operators import sampling
from ringworthy.operators.features import LABEL
from ringworthy.operators.keys import estimate_hot_keys, salted_left_join
from ringworthy.settings import DEFAULTS, Settings

# Synthetic customers: distributions of joining date, birth year and branch.
CUSTOMER_ATTRIBUTES = {
    "joined_date": draws.rounded_uniform_date(date(2015, 1, 1), 3800),
    "birth_year": draws.rounded_uniform_int(1955, 2005),
    "branch": draws.weighted_choice(
        {"A": 0.1, "B": 0.2, "C": 0.2, "D": 0.2, "E": 0.2, None: 0.1}
    ),
}

# Synthetic accounts: probability of holding each product, and maximum days from joining to opening.
HOLDING_PROBABILITIES = {
    "checking": 1.0,
    "savings": 0.38,
    "credit_card": 0.31,
    "loan": 0.14,
}
OPENING_LAG_DAYS = {"checking": 0, "savings": 500, "credit_card": 900, "loan": 1200}

# Synthetic transactions: category and channel weights, and the amount range of each category.
CATEGORY_WEIGHTS = {
    "salary": 0.18,
    "transfer_in": 0.10,
    "card_purchase": 0.34,
    "bill_pay": 0.18,
    "atm_withdrawal": 0.15,
    "fee": 0.05,
}
CHANNEL_WEIGHTS = {
    "mobile": 0.46,
    "online": 0.22,
    "card": 0.16,
    "atm": 0.10,
    "branch": 0.06,
}
AMOUNT_RANGES = {
    "salary": (1800, 6000),
    "transfer_in": (100, 2600),
    "card_purchase": (-390, -10),
    "bill_pay": (-640, -40),
    "atm_withdrawal": (-320, -20),
    "fee": (-35, -3),
}

# The daily activity probability is rate * (intercept + slope * age), where age runs from 0 today to
# 1 at the start of the history. Dormant customers rarely transact in the last INACTIVE_DAYS days.
ACTIVITY_TRENDS = {
    "dormant": (0.22, 1, 0),
    "attriting": (0.32, 0.25, 1),
    "growing": (0.18, 1.45, -1),
    "stable": (0.26, 1, 0),
}
INACTIVE_DAYS = 130
INACTIVE_TXN_PROBABILITY = 0.002


def activity_probability(history_days: int) -> Column:
    """Return the activity probability by label and ``day_offset``; unknown labels use stable's."""
    profile = F.col(LABEL)
    age_days = F.col("day_offset")
    trends = {
        name: rate * (intercept + slope * age_days / history_days)
        for name, (rate, intercept, slope) in ACTIVITY_TRENDS.items()
    }
    probability = F.when(
        (age_days < INACTIVE_DAYS) & (profile == "dormant"), INACTIVE_TXN_PROBABILITY
    )
    for name, trend in trends.items():
        probability = probability.when(profile == name, trend)
    return probability.otherwise(trends["stable"])


def generate_customer_attributes(
    customers: DataFrame, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Generate a random joining date, birth year and branch for each customer ID."""
    keys = ["customer_id"]
    return sampling.random_attributes(
        customers.select(keys), keys, CUSTOMER_ATTRIBUTES, seed
    )


def products(customers: DataFrame, seed: int = DEFAULTS.seed) -> DataFrame:
    """Return one row per customer and sampled ``account_type``, with a random ``opened_date``."""
    accounts = sampling.sampled_fanout(
        customers, ["customer_id"], "account_type", HOLDING_PROBABILITIES, seed
    )
    max_lag_days = map_lookup(F.col("account_type"), OPENING_LAG_DAYS, "int")
    draw = draws.uniform(seed, "opened_date", "customer_id", "account_type")
    lag_days = draws.uniform_int(0, max_lag_days)(draw).cast("int")
    return accounts.withColumn("opened_date", F.date_add("joined_date", lag_days))


def downsample_ledger(
    transactions: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample the real transactions, keeping each with its ``activity_probability``."""
    age_days = days_between("txn_date", F.lit(settings.as_of))
    day_offset = F.least(
        F.greatest(age_days, F.lit(0)), F.lit(settings.history_days - 1)
    )
    txns = transactions.select("txn_id", "customer_id", day_offset.alias("day_offset"))
    # Pre-sample at the maximum probability to avoid shuffling rows that could never be kept.
    max_probability = max(
        rate * max(intercept, intercept + slope)
        for rate, intercept, slope in ACTIVITY_TRENDS.values()
    )
    candidates = sampling.stratified_thinning(
        txns, ["txn_id"], max_probability, settings.seed
    )
    join_keys = ["customer_id"]
    labels = customers.select(*join_keys, LABEL)
    return (
        salted_left_join(
            candidates.distinct(),
            labels,
            join_keys,
            "txn_id",
            estimate_hot_keys(transactions, join_keys),
        )
        .withColumn("keep_chance", activity_probability(settings.history_days))
        .transform(
            sampling.stratified_thinning,
            ["txn_id"],
            F.col("keep_chance"),
            settings.seed,
        )
        .select("txn_id", "customer_id", LABEL, "day_offset", "keep_chance")
    )
