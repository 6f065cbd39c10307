"""Data quality checks for the inputs of the feature and basket jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.functions.probabilities import is_probability
from basketcast.operators.groups import GroupStrategy, apply_by_group
from basketcast.operators.history import (
    LINE_KEYS,
    PAIR_KEYS,
    is_target,
    apply_by_user,
    join_order_lines,
)

LINE_ERROR_FLAGS = [
    "unknown_order",
    "wrong_set",
    "unknown_product",
    "shared_position",
    "position_gap",
]


def find_invalid_order_sequences(orders: DataFrame) -> DataFrame:
    """Return users with an invalid order sequence.

    A valid sequence is numbered consecutively from 1, has a null `days_since_prior_order` on the first
    order and no other, and ends with its only target order.
    """
    per_order_number = orders.groupBy("user_id", "order_number").agg(
        *aliased_columns(
            orders="count(*)",
            targets=F.count_if(is_target()),
            gaps="count_if((order_number = 1) = (days_since_prior_order IS NOT NULL))",
        )
    )
    per_user = per_order_number.groupBy("user_id").agg(
        *aliased_columns(
            n_orders="sum(orders)",
            repeated_numbers="sum(orders) - count(*)",
            missing_numbers="max(order_number) - count(*)",
            wrong_gaps="sum(gaps)",
            n_targets="sum(targets)",
            early_targets="sum(targets) - max_by(targets, order_number)",
        )
    )
    return per_user.filter(
        "n_targets != 1 OR greatest(repeated_numbers, missing_numbers, wrong_gaps, early_targets) > 0"
    )


def sourced_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Union the prior and train order lines, tagging each row with its `source`."""
    prior = prior_lines.withColumn("source", F.lit("prior"))
    return prior.unionByName(train_lines.withColumn("source", F.lit("train")))


def check_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate `sourced_lines` rows, adding a `copies` count, `LINE_ERROR_FLAGS` and a `faulty` flag."""
    cart_keys = ["order_id", "source"]

    def with_position_stats(lines: DataFrame, strategy: GroupStrategy) -> DataFrame:
        distinct_lines = (
            strategy.gather(lines)
            .groupBy(*lines.columns)
            .agg(*aliased_columns(copies="count(*)"))
        )
        distinct_lines = strategy.previous(
            distinct_lines,
            cart_keys,
            ["add_to_cart_order"],
            "add_to_cart_order",
            "previous",
        )
        return strategy.totals(
            distinct_lines,
            [*cart_keys, "add_to_cart_order"],
            products_here="count(*)",
            position_before="min(nvl(previous, 0))",
        )

    return (
        apply_by_group(lines, "order_id", with_position_stats)
        .join(orders.select("order_id", "eval_set"), "order_id", "left")
        .join(
            products.select("product_id", *aliased_columns(in_catalog="true")),
            "product_id",
            "left",
        )
        .select(
            *lines.columns,
            "copies",
            *aliased_columns(
                unknown_order="eval_set IS NULL",
                wrong_set="nvl(eval_set != source, false)",
                unknown_product="in_catalog IS NULL",
                shared_position="products_here > 1",
                position_gap="position_before < add_to_cart_order - 1",
            ),
        )
        .withColumn("faulty", F.expr(" OR ".join(["copies > 1", *LINE_ERROR_FLAGS])))
    )


def find_invalid_reorder_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return distinct `sourced_lines` rows whose `reordered` contradicts the user's earlier `prior` lines."""

    def find_mismatches(orders: DataFrame, strategy: GroupStrategy) -> DataFrame:
        purchases = strategy.gather(join_order_lines(orders, lines))
        return (
            strategy.totals(
                purchases,
                PAIR_KEYS,
                first_order_number="min(IF(source = 'prior', order_number, NULL))",
            )
            .filter("reordered != IF(first_order_number < order_number, 1, 0)")
            .select(
                "source",
                *LINE_KEYS,
                "user_id",
                "order_number",
                "reordered",
                "first_order_number",
            )
            .distinct()
        )

    return apply_by_user(orders, lines, find_mismatches)


def check_score_completeness(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count duplicate, invalid, missing and extra scores per order, expecting exactly one valid score per candidate."""
    actual = scores.select(
        *LINE_KEYS,
        *aliased_columns(copies="1", invalid=~is_probability(), wanted="false"),
    )
    expected = candidates.select(
        *LINE_KEYS, *aliased_columns(copies="0", invalid="false", wanted="true")
    )
    return (
        actual.unionByName(expected)
        .groupBy(*LINE_KEYS)
        .agg(
            *aliased_columns(
                copies="sum(copies)", invalid="any(invalid)", wanted="any(wanted)"
            )
        )
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                n_candidates="count_if(wanted)",
                n_scored="count_if(copies > 0)",
                n_repeated="sum(greatest(copies - 1, 0))",
                n_invalid="count_if(invalid)",
                n_missing="count_if(copies = 0)",
                n_extra="count_if(NOT wanted)",
            )
        )
        .withColumn("ok", F.expr("n_repeated + n_invalid + n_missing + n_extra = 0"))
    )
