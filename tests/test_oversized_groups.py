"""Splitting a skewed user or order group across tasks does not change the results."""

import pytest
from pyspark.sql import functions as F
from basketcast.operators.groups import (
    GROUP_LIMIT_SETTING,
    SplitGroupStrategy,
    WholeGroupStrategy,
    apply_by_group,
)
from basketcast.operators.history import build_purchase_history
from basketcast.operators.intervals import purchase_interval_stats
from basketcast.sources.inputs import Inputs
from tests.comparing import assert_same_rows, final_plan

OPERATIONS = {
    "totals": lambda strategy, df: strategy.totals(
        df, ["key", "part"], n="count(*)", top="max(value)"
    ),
    "running_total": lambda strategy, df: strategy.running_total(
        df, ["key"], "place", "place", "total"
    ),
    "row_number": lambda strategy, df: strategy.row_number(
        df, ["key", "part"], [F.desc("place")], "n"
    ),
    "previous": lambda strategy, df: strategy.previous(
        df, ["key", "part"], ["place"], "value", "before"
    ),
    "median": lambda strategy, df: df.groupBy("key", "part").agg(
        strategy.median("value").alias("median")
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame skewed on key 0, with many duplicate rows and with nulls in `part` and `value`."""
    return (
        spark.range(600)
        .selectExpr(
            "IF(id < 500, 0, id % 7) AS key",
            "nullif(id % 3, 0) AS part",
            "greatest(id % 90, 40) AS place",
        )
        .selectExpr("*", "nullif(place % 5, 2) AS value")
    )


@pytest.mark.parametrize("operation", OPERATIONS)
def test_split_group_strategy_matches_whole_group_strategy(rows, operation):
    transform = OPERATIONS[operation]
    assert_same_rows(
        transform(SplitGroupStrategy(), rows),
        transform(WholeGroupStrategy("key"), rows),
    )


@pytest.mark.parametrize("oversized", [0, 1, 1500])
def test_only_oversized_groups_are_split(spark, configure, oversized):
    configure({GROUP_LIMIT_SETTING: 1})
    input_df = spark.range(2000).union(spark.range(oversized))
    result_df = apply_by_group(
        input_df,
        "id",
        lambda df, strategy: df.withColumn("whole", F.lit(strategy.fits_one_task)),
    )
    assert result_df.count() == 2000 + oversized
    assert result_df.filter(f"whole = (id < {oversized})").isEmpty()


def test_computes_interval_stats_for_long_series_within_group_limit(spark):
    orders_df = spark.range(1, 60_001).selectExpr(
        "id AS order_id", "1L AS user_id", "int(id) AS order_number"
    )
    timeline_df = orders_df.selectExpr(
        "*",
        "IF(order_id < 60000, 'prior', 'test') AS eval_set",
        "2D * order_id AS cum_days",
    )
    stats = purchase_interval_stats(
        timeline_df, orders_df.selectExpr("order_id", "7L AS product_id")
    ).first()
    assert (len(stats.periods), stats["last"], stats["median"], stats["mean"]) == (
        59_999,
        2,
        2,
        2,
    )


def test_aqe_applies_skew_join_to_skewed_order(spark, hand_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    inputs = Inputs(spark, hand_dir)
    lines_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 101, id) AS order_id",
        "id AS product_id",
        "1 AS add_to_cart_order",
        "0 AS reordered",
    )
    assert "SortMergeJoin(skew=true) [order_id" in final_plan(
        build_purchase_history(inputs.orders, lines_df, inputs.products)
    )
