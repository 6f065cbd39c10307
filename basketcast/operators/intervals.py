"""Repurchase intervals: the days between a user's consecutive purchases of a product.

A user-product pair's timeline has one event per order number at which the user bought the product or has a
target order. Target orders are included regardless of their contents, so the last interval does not leak the label.

Every `timeline` argument is the order table with `cum_days`, from `history.with_elapsed_days`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns, sorted_median
from basketcast.operators.groups import GroupStrategy
from basketcast.operators.history import (
    PAIR_KEYS,
    apply_by_user,
    join_order_lines,
    target_orders,
    with_elapsed_days,
)
from basketcast.sources.scratch import materialize

INTERVAL_FEATURES = ["last", "prev1", "prev2", "median", "mean"]

# Aggregated over a pair's purchases: only products bought in a prior order can be candidates.
BOUGHT_BEFORE = {"bought_before": "any(eval_set = 'prior')"}

_TIMELINE_COLUMNS = ["order_number", "cum_days"]

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 400


def purchase_interval_stats(timeline: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `periods` and the `INTERVAL_FEATURES` for every user-product pair purchased in a prior order."""

    def compute_stats(timeline: DataFrame, groups: GroupStrategy) -> DataFrame:
        purchases = groups.gather(join_order_lines(timeline, lines))
        pairs = aggregate_with_intervals(
            purchases, timeline, groups, aliased_columns(**BOUGHT_BEFORE)
        )
        return pairs.filter("bought_before").select(
            *PAIR_KEYS, "periods", *INTERVAL_FEATURES
        )

    return apply_by_user(timeline, lines, compute_stats)


def aggregate_with_intervals(
    purchases: DataFrame,
    timeline: DataFrame,
    groups: GroupStrategy,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate purchases to one row per user-product pair, with the given `aggregates` and the pair's intervals.

    `periods` lists the intervals, oldest first. `last`, `prev1` and `prev2` are the three most recent,
    and `median` and `mean` exclude the most recent.
    """
    if groups.fits_one_task:
        return _intervals_from_lists(purchases, timeline, aggregates)
    purchases = materialize(purchases)
    return (
        purchases.groupBy(*PAIR_KEYS)
        .agg(*aggregates)
        .join(_intervals_from_rows(purchases, timeline, groups), PAIR_KEYS)
    )


def interval_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of each product's repurchase intervals across all users."""

    def compute_intervals(orders: DataFrame, groups: GroupStrategy) -> DataFrame:
        purchases = groups.gather(
            join_order_lines(with_elapsed_days(orders, groups), lines)
        )
        return _with_interval_days(
            purchases.select(*PAIR_KEYS, *_TIMELINE_COLUMNS).distinct(), groups
        ).filter("days IS NOT NULL")

    quantiles = F.percentile_approx("days", [0.25, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        apply_by_user(orders, lines, compute_intervals)
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                n_intervals="count(*)",
                p25=quantiles[0],
                p50=quantiles[1],
                p90=quantiles[2],
            )
        )
    )


def _intervals_from_lists(
    purchases: DataFrame, timeline: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute intervals for users that fit in one task, collecting timelines in the same pass as the other aggregates.

    Elapsed days are non-decreasing in order number, so the two arrays align when sorted independently.
    """
    order_numbers_expr = "collect_list(order_number)"
    days_expr = "collect_list(cum_days)"
    targets = (
        target_orders(timeline)
        .groupBy("user_id")
        .agg(*aliased_columns(target_numbers=order_numbers_expr, target_days=days_expr))
    )
    day_diffs_expr = "transform(slice(days, 2, size(days)), (day, n) -> day - days[n])"
    return (
        purchases.groupBy(*PAIR_KEYS)
        .agg(*aggregates, *aliased_columns(numbers=order_numbers_expr, days=days_expr))
        .join(targets, "user_id", "left")
        .withColumn(
            "numbers",
            F.expr("sort_array(concat(numbers, nvl(target_numbers, array())))"),
        )
        .withColumn(
            "days", F.expr("sort_array(concat(days, nvl(target_days, array())))")
        )
        .withColumn(
            "periods",
            F.expr(
                f"filter({day_diffs_expr}, (step, n) -> numbers[n] < numbers[n + 1])"
            ),
        )
        .withColumn(
            "older",
            F.expr("sort_array(slice(periods, 1, greatest(size(periods) - 1, 0)))"),
        )
        .select(
            "*",
            *aliased_columns(
                last="try_element_at(periods, -1)",
                prev1="try_element_at(periods, -2)",
                prev2="try_element_at(periods, -3)",
                median=sorted_median("older"),
                mean="try_divide(aggregate(older, 0D, (total, period) -> total + period), size(older))",
            ),
        )
        .drop("numbers", "days", "target_numbers", "target_days", "older")
    )


def _intervals_from_rows(
    purchases: DataFrame, timeline: DataFrame, groups: GroupStrategy
) -> DataFrame:
    """Compute intervals for oversized users with one row per event. No array is built unless `periods` is selected."""
    target_events = (
        target_orders(timeline).select("user_id", *_TIMELINE_COLUMNS).distinct()
    )
    targets = purchases.select(*PAIR_KEYS).distinct().join(target_events, "user_id")
    events = _with_interval_days(
        purchases.select(*PAIR_KEYS, *_TIMELINE_COLUMNS)
        .unionByName(targets)
        .distinct(),
        groups,
    )
    return (
        groups.row_number(events, PAIR_KEYS, [F.desc("order_number")], "recency")
        .withColumn("older", F.expr("IF(recency > 1, days, NULL)"))
        .groupBy(*PAIR_KEYS)
        .agg(
            *aliased_columns(
                periods="sort_array(collect_list(IF(days IS NULL, NULL, struct(order_number, days)))).days",
                last="max(IF(recency = 1, days, NULL))",
                prev1="max(IF(recency = 2, days, NULL))",
                prev2="max(IF(recency = 3, days, NULL))",
                median=groups.median("older"),
                mean="avg(older)",
            )
        )
    )


def _with_interval_days(events: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Add `days` since the pair's previous event, or null for its first event."""
    events = groups.previous(events, PAIR_KEYS, ["order_number"], "cum_days", "days")
    return events.withColumn("days", F.expr("cum_days - days"))
