"""Customer behaviour over time: cash flow, cadence, dormancy, retention and product affinity.

Each operator aggregates the ledger to customer-day grain, or coarser, before applying a window.
Window partition size is then bounded by the date range, not by the customer's transaction count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.dates import days_between, month_end
from ringworthy.functions.exact import (
    to_cents,
    combine_high_low,
    split_high_low,
    from_cents,
    ratio,
    total,
    total_cents,
)
from ringworthy.functions.literals import typed_literal, explode_values
from ringworthy.operators import ledger
from ringworthy.operators.features import is_open
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import estimate_task_count
from ringworthy.settings import DEFAULTS, Settings


def monthly_cash_flow(
    customers: DataFrame, transactions: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute cash flow and running net flow per customer for each of the consecutive ``months``."""
    first_month = F.lit(months[0])
    in_period = F.col("txn_date") >= first_month
    # Earlier rows are bucketed into the first month, where they only affect the running net flow.
    month = F.greatest(F.trunc("txn_date", "month"), first_month)
    active_months = (
        ledger.build_facts(
            ledger.filter_through_date(transactions, month_end(months[-1]))
        )
        .groupBy("customer_id", month.alias("month_start"))
        .agg(
            total("txns", in_period).alias("txns"),
            total_cents("inflow", in_period).alias("inflow"),
            total_cents("outflow", in_period).alias("outflow"),
            total_cents(F.col("inflow") - F.col("outflow")).alias("net"),
        )
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("is_customer"))
    # Explode the months after repartitioning, so each customer is shuffled as a single row.
    all_months = F.when(
        F.col("is_customer"), typed_literal(list(months), "array<date>")
    )
    max_rows = max(customers.count() * len(months), transactions.count())
    running_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        known_customers.unionByName(active_months, allowMissingColumns=True)
        .repartition(
            estimate_task_count(customers.sparkSession, max_rows), "customer_id"
        )
        .withColumn(
            "month_start", F.explode(all_months.otherwise(F.array("month_start")))
        )
        .groupBy("customer_id", "month_start")
        .agg(
            total("txns").alias("txn_count"),
            from_cents(total("inflow")).alias("inflow"),
            from_cents(total("outflow")).alias("outflow"),
            total("net").alias("net"),
            F.bool_or("is_customer").alias("is_customer"),
        )
        .filter("is_customer")
        .withColumn("running_net", from_cents(F.sum("net").over(running_window)))
        .drop("net", "is_customer")
    )


def rolling_activity(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recent and prior activity as of each day on which a customer was active."""
    days = settings.window_days
    recent_range = (1 - days, 0)
    prior_range = (1 - 2 * days, -days)
    inflow_parts = dict(zip(("inflow_high", "inflow_low"), split_high_low("inflow")))
    num_partitions = estimate_task_count(
        transactions.sparkSession, transactions.count()
    )

    def sum_inflow(start: int, end: int) -> Column:
        return from_cents(
            combine_high_low(
                *(ledger.rolling_sum(part, start, end) for part in inflow_parts)
            )
        )

    return (
        ledger.group_by_customer_day(ledger.build_facts(transactions), num_partitions)
        .agg(*ledger.sum_columns({"txns": F.col("txns"), **inflow_parts}))
        .repartition(num_partitions, "customer_id")
        .select(
            "customer_id",
            "txn_date",
            ledger.rolling_sum("txns", *recent_range).alias("txn_recent"),
            ledger.rolling_sum("txns", *prior_range).alias("txn_prior"),
            sum_inflow(*recent_range).alias("inflow_recent"),
            sum_inflow(*prior_range).alias("inflow_prior"),
        )
        .withColumn("activity_ratio", ratio("txn_recent", "txn_prior", 3))
    )


def category_channel_trends(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's recent and prior activity by category and by channel, ranked by decline."""
    _, prior_end, before_prior = ledger.get_window_boundaries(
        settings.as_of, settings.window_days
    )
    is_recent = F.col("txn_date") > prior_end
    net = F.col("inflow") - F.col("outflow")
    facets = ["category", "channel"]
    decline_window = Window.partitionBy("customer_id", "facet").orderBy(
        F.col("txn_recent") - F.col("txn_prior"), F.asc_nulls_last("facet_value")
    )
    return (
        ledger.build_facts(
            transactions.filter(F.col("txn_date") > before_prior), *facets
        )
        .unpivot(
            ["customer_id", "txn_date", "inflow", "outflow"],
            facets,
            "facet",
            "facet_value",
        )
        .groupBy("customer_id", "facet", "facet_value")
        .agg(
            F.count_if(is_recent).alias("txn_recent"),
            F.count_if(~is_recent).alias("txn_prior"),
            from_cents(total_cents(net, is_recent)).alias("net_recent"),
            from_cents(total_cents(net, ~is_recent)).alias("net_prior"),
        )
        .withColumn("decline_rank", F.row_number().over(decline_window).cast("long"))
    )


def deposit_trend(snapshots: DataFrame) -> DataFrame:
    """Compute each customer's least-squares deposit trend and maximum drawdown across snapshots."""
    balance = to_cents("current_balance")
    running_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    deposit_totals = (
        snapshots.groupBy("customer_id", "snapshot_date")
        .agg(total_cents(balance, is_open() & (balance > 0)).alias("deposits"))
        .withColumn("fall", F.max("deposits").over(running_window) - F.col("deposits"))
    )
    # Use exact sums so that constant deposits have a slope of exactly 0.
    x = F.unix_date("snapshot_date").cast("long")
    y = from_cents("deposits")
    n = F.count("*")
    scaled_covariance = (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")
    scaled_variance = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    return deposit_totals.groupBy("customer_id").agg(
        n.alias("snapshots"),
        from_cents(F.min_by("deposits", "snapshot_date")).alias("first_deposits"),
        from_cents(F.max_by("deposits", "snapshot_date")).alias("last_deposits"),
        F.try_divide(scaled_covariance, scaled_variance).alias("slope_per_day"),
        from_cents(F.max("fall")).alias("largest_fall"),
    )


def pay_days(transactions: DataFrame, as_of: date) -> DataFrame:
    """Count salary ``credits`` per customer and pay day, through ``as_of``."""
    salaries = ledger.filter_through_date(transactions, as_of).filter(
        ledger.is_salary()
    )
    return (
        salaries.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "txn_date")
        .agg(F.count("*").alias("credits"))
    )


def salary_cadence(
    transactions: DataFrame, as_of: date, min_pay_days: int = 3
) -> DataFrame:
    """Compute each customer's median gap between pay days and flag pay overdue after twice that."""
    previous_pay_date = F.lag("txn_date").over(
        Window.partitionBy("customer_id").orderBy("txn_date")
    )
    return (
        pay_days(transactions, as_of)
        .withColumn("gap", F.datediff("txn_date", previous_pay_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("pay_days"),
            F.max("txn_date").alias("last_pay_date"),
            F.median("gap").alias("median_gap_days"),
        )
        .filter(F.col("pay_days") >= min_pay_days)
        .withColumn("days_since_pay", days_between("last_pay_date", F.lit(as_of)))
        .withColumn(
            "is_overdue", F.col("days_since_pay") > 2 * F.col("median_gap_days")
        )
    )


def salary_alerts(
    customer_pay_days: DataFrame, settings: Settings = DEFAULTS, min_credits: int = 2
) -> DataFrame:
    """Find ``pay_days`` that end a run of salary credits and precede a full window without any."""
    days = settings.window_days
    customer_window = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
    alert_date = F.col("alert_date")
    resumed_on = F.col("resumed_on")
    return customer_pay_days.select(
        "customer_id",
        F.col("txn_date").alias("last_salary_date"),
        F.date_add("txn_date", days).alias("alert_date"),
        ledger.rolling_sum("credits", 1 - days, 0).alias("prior_credits"),
        F.lead("txn_date").over(customer_window).alias("resumed_on"),
    ).filter(
        (F.col("prior_credits") >= min_credits)
        & (alert_date <= settings.as_of)
        & (resumed_on.isNull() | (resumed_on > alert_date))
    )


def compute_activity_spans(transactions: DataFrame, max_gap_days: int) -> DataFrame:
    """Compute the active date range, transaction count and net flow per customer and date bucket.

    Buckets are ``max_gap_days`` wide, so a span cannot contain a longer inactivity gap.
    """
    date_bucket = F.floor(F.unix_date("txn_date") / max(max_gap_days, 1))
    return (
        ledger.build_facts(transactions.filter(F.col("txn_date").isNotNull()))
        .groupBy("customer_id", date_bucket.alias("block"))
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.sum("txns").alias("txn_count"),
            from_cents(total_cents(F.col("inflow") - F.col("outflow"))).alias(
                "net_flow"
            ),
        )
        .drop("block")
    )


def activity_episodes(spans: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's spans that overlap or are at most ``max_gap_days`` apart.

    Episodes have the same columns as spans, so stored episodes can be merged with new spans.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", F.datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("episode", F.count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("net_flow").alias("net_flow"),
        )
        .drop("episode")
    )


def dormancy_spells(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's dormancy periods, with the reactivation date if there is one."""
    as_of = settings.as_of
    days = settings.thresholds.dormant_days
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    dormant_from = F.col("dormant_from")
    returned_on = F.col("returned_on")
    dormant_until = F.coalesce(returned_on, F.lit(as_of))
    return (
        compute_activity_spans(ledger.filter_through_date(transactions, as_of), days)
        .select(
            "customer_id",
            F.col("last_date").alias("last_active_date"),
            F.date_add("last_date", days).alias("dormant_from"),
            F.lead("first_date").over(customer_window).alias("returned_on"),
        )
        .filter(
            (dormant_from <= as_of)
            & (returned_on.isNull() | (returned_on > dormant_from))
        )
        .withColumn("days_dormant", days_between(dormant_from, dormant_until))
    )


def reactivation_curve(spells: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a dormancy spell exceeds each duration.

    The unpartitioned windows process one row per duration in days, bounded by the date range.
    """
    returned = F.col("returned")
    censored = F.col("censored")
    at_risk_window = Window.orderBy(F.desc("days_dormant"))
    survival = F.product(1 - returned / F.col("at_risk")).over(
        Window.orderBy("days_dormant")
    )
    return (
        spells.groupBy("days_dormant")
        .agg(
            F.count("returned_on").alias("returned"),
            F.count_if(F.col("returned_on").isNull()).alias("censored"),
        )
        .withColumn("at_risk", F.sum(returned + censored).over(at_risk_window))
        .select(
            "days_dormant",
            "at_risk",
            returned,
            censored,
            survival.alias("still_dormant"),
        )
    )


def cohort_retention(
    customers: DataFrame, transactions: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Count active and salaried customers per quarterly signup cohort in each of ``months``."""
    signups = customers.select(
        "customer_id", F.trunc("joined_date", "month").alias("joined_in")
    )
    signup_counts = (
        signups.groupBy("joined_in")
        .agg(F.count("*").alias("customers"))
        .withColumn("month_start", explode_values(months, "date"))
    )
    active_months = (
        transactions.filter(F.col("txn_date").between(months[0], month_end(months[-1])))
        .groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.bool_or(ledger.is_salary()).alias("salaried"))
        .join(signups, "customer_id")
    )
    return (
        signup_counts.unionByName(active_months, allowMissingColumns=True)
        .filter(F.col("joined_in") <= F.col("month_start"))
        .groupBy(F.trunc("joined_in", "quarter").alias("cohort_start"), "month_start")
        .agg(
            F.sum("customers").alias("customers"),
            F.count("customer_id").alias("active"),
            F.count_if("salaried").alias("salaried"),
        )
        .withColumn("active_share", F.col("active") / F.col("customers"))
    )


def product_affinity(accounts: DataFrame) -> DataFrame:
    """Compute confidence and lift for offering each product to holders of each other product.

    Customers are first counted by basket (the set of products they hold). Later steps only process
    these baskets, whose size and count are bounded by the number of products.
    """
    baskets = materialize(
        accounts.filter(is_open() & F.col("account_type").isNotNull())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("account_type")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )
    basket_items = baskets.withColumn("held_product", F.explode("basket"))
    all_products = basket_items.agg(F.collect_set("held_product")).scalar()
    is_same_product = F.col("held_product") == F.col("offered_product")
    offered_holders = F.max(F.when(is_same_product, F.col("holders"))).over(
        Window.partitionBy("offered_product")
    )
    offered_support = offered_holders / baskets.agg(F.sum("customers")).scalar()
    holds_both = F.array_contains("basket", F.col("offered_product"))
    return (
        basket_items.withColumn("product_range", all_products)
        .withColumn("offered_product", F.explode("product_range"))
        .groupBy("held_product", "offered_product")
        .agg(
            F.sum("customers").alias("holders"),
            total("customers", holds_both).alias("both_held"),
        )
        .withColumn("prospects", F.col("holders") - F.col("both_held"))
        .withColumn("confidence", F.col("both_held") / F.col("holders"))
        .withColumn("lift", F.col("confidence") / offered_support)
        .filter(~is_same_product)
    )


def build_daily_calendar(
    accounts: DataFrame, transactions: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Build a date spine of transaction counts per account for the ``days`` days through ``as_of``.

    Only active days are shuffled. Each is then exploded to fill the adjacent inactive days, so the
    full date spine is generated in the final stage and never shuffled.
    """
    daily_counts = (
        transactions.filter(
            F.col("txn_date").between(as_of - timedelta(days=days - 1), as_of)
        )
        .groupBy(
            "account_id", F.datediff(F.lit(as_of), "txn_date").alias("active_offset")
        )
        .agg(F.count("*").alias("txns"))
    )
    account_window = Window.partitionBy("account_id").orderBy("active_offset")
    active_offset = F.col("active_offset")
    offset = F.col("offset")
    fill_from = F.when(F.row_number().over(account_window) == 1, 0).otherwise(
        active_offset
    )
    fill_to = F.lead(active_offset, default=days).over(account_window) - 1
    return (
        accounts.join(daily_counts, "account_id", "left")
        .withColumn("offsets", F.sequence(fill_from, fill_to))
        .withColumn("offset", F.explode("offsets"))
        .select(
            *accounts.columns,
            offset.cast("long").alias("day_offset"),
            F.date_sub(F.lit(as_of), offset).alias("spine_date"),
            F.when(offset == active_offset, F.col("txns"))
            .otherwise(0)
            .alias("txn_count"),
        )
    )
