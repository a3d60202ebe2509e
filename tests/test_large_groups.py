"""Tests that skew-handling operators match the results of a standard window or join."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.operators import keys, ranking
from ringworthy.operators.bounded import TooManyRowsError, collect_at_most
from ringworthy.plans import features
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return skewed rows: half share one key, a sixth have a null key, and many values tie."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, "hot").when(
        row_id % 3 > 0, (row_id % 41).cast("string")
    )
    value = F.pmod(F.xxhash64(row_id), F.lit(5))
    return spark.range(0, 6000, numPartitions=5).withColumns(
        {"group": group, "value": value}
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers(skewed, by):
    order_by = [F.desc("value"), "id"]
    expected_df = skewed.select(
        "*",
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)),
        F.count("*").over(Window.partitionBy(*by)),
    )
    actual_df = ranking.with_row_numbers(skewed, order_by, "number", by, size="size")
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    numbered_df = ranking.with_row_numbers(skewed, ["value", "id"], "number", ["group"])
    assert (
        numbered_df.filter("group = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals(skewed, by):
    expected_df = skewed.select(
        "*",
        F.sum("value").over(Window.partitionBy(*by).orderBy(F.desc("id"))),
        F.sum("value").over(Window.partitionBy(*by)),
    )
    actual_df = ranking.with_running_totals(skewed, [F.desc("id")], ["value"], by)
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("merge_limit", [10, 10_000])
def test_first_rows_above_and_below_merge_limit(skewed, merge_limit):
    actual_df = ranking.first_rows(skewed, ["value", "id"], 1500, merge_limit)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(skewed.orderBy("value", "id").limit(1500))
    )


def test_salted_left_join_preserves_results_for_hot_and_null_keys(skewed):
    lookup_df = (
        skewed.groupBy("group").agg(F.min("id").alias("first")).filter("first % 7 != 1")
    )
    hot_keys = keys.estimate_hot_keys(skewed, ["group"], share=1.0)
    assert sorted(hot_keys.values()) == [2, 6]
    assert keys.estimate_hot_keys(skewed, ["group"]) == {}
    min_id_by_group = dict(collect_rows(lookup_df))
    expected = [(*row, min_id_by_group.get(row[1])) for row in collect_rows(skewed)]
    assert_same_rows(
        collect_rows(
            keys.salted_left_join(skewed, lookup_df, ["group"], "id", hot_keys)
        ),
        expected,
    )


def test_salted_join_spreads_null_keys_across_partitions(spark):
    left_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = keys.join_with_salted_nulls(left_df, lookup_df, "key", "id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(lookup_df, "key", "left"))
    )
    key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert len({partition for key, partition in key_partitions if key is None}) > 1


@pytest.mark.parametrize(("most_words", "most_marked"), [(1000, 700), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives(spark, most_words, most_marked):
    probe_df = spark.range(-5000, 5000)
    lookup_df = spark.range(-5000, 5000, 20).selectExpr("int(id) AS id")
    match_flags = dict(
        collect_rows(
            keys.with_bloom_filter_match(probe_df, lookup_df, "id", "maybe", most_words)
        )
    )
    assert len(match_flags) == 10_000
    assert all(match_flags[key] for key in range(-5000, 5000, 20))
    assert sum(match_flags.values()) <= most_marked


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_settings_are_broadcast_only_within_size_limit(spark, limit, join):
    joined_df = keys.with_each(
        spark.range(50), spark.range(7).toDF("setting"), "id", limit
    )
    assert join in get_executed_plan(joined_df)
    assert sorted(collect_rows(joined_df)) == [
        (row_id, setting) for row_id in range(50) for setting in range(7)
    ]


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        (features.activity_windows, ["GreaterThan(txn_date,2026-04-03)"]),
        (features.trend_ratios, ["GreaterThan(txn_date,2026-04-03)"]),
        (features.cash_flows, ["GreaterThan(txn_date,2025-09-30)"]),
        (
            features.salary_credits,
            ["GreaterThan(txn_date,2026-04-03)", "EqualTo(category,salary)"],
        ),
    ],
)
def test_fixed_lookback_features_push_down_filters(spark, awkward_dir, job, filters):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert all(predicate in plan for predicate in filters)


def test_collect_at_most_returns_all_rows_or_raises(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooManyRowsError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")
