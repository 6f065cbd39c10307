"""Enrich order lines with order, user and product catalog data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.operators.groups import (
    GroupStrategy,
    apply_by_group,
    prepare_for_skew_join,
)

PAIR_KEYS = ["user_id", "product_id"]
LINE_KEYS = ["order_id", "product_id"]
CATEGORY_LEVELS = ("aisle", "department")
ORDER_FEATURES = [
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]


def filter_by_eval_set(df: DataFrame, *eval_sets: str) -> DataFrame:
    """Filter to the given eval sets: past (`prior`), labelled (`train`) or unlabelled (`test`) orders."""
    return df.filter(F.col("eval_set").isin(*eval_sets))


def is_target() -> Column:
    """Return a predicate matching the orders whose contents are to be predicted."""
    return F.expr("eval_set IN ('train', 'test')")


def target_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_target())


def order_features(orders: DataFrame) -> DataFrame:
    """Select each order's per-user sequence number and timing features."""
    return orders.select("order_id", *ORDER_FEATURES)


def order_sizes(lines: DataFrame) -> DataFrame:
    """Count the lines per order, including duplicates."""
    return lines.groupBy("order_id").agg(*aliased_columns(order_size="count(*)"))


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner-join lines to their orders, keeping duplicates."""
    return lines.join(orders, "order_id")


def with_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `aisle_id` and `department_id`, which are null for products missing from the catalog."""
    return df.join(
        products.select("product_id", "aisle_id", "department_id"), "product_id", "left"
    )


def explode_levels(
    df: DataFrame,
    levels: tuple[str, ...] = CATEGORY_LEVELS,
    output_col: str = "category_id",
) -> DataFrame:
    """Explode each row into one row per `level` with a non-null `<level>_id`, storing that id in `output_col`."""
    level_structs = ", ".join(
        f"struct('{level}' AS level, {level}_id AS {output_col})" for level in levels
    )
    return df.selectExpr("*", f"inline(array({level_structs}))").filter(
        f"{output_col} IS NOT NULL"
    )


def with_cart_positions(df: DataFrame) -> DataFrame:
    """Add each line's position counted from the end of the cart, and as a fraction of `order_size`."""
    return df.select(
        "*",
        *aliased_columns(
            add_to_cart_order_inverted="order_size - add_to_cart_order",
            add_to_cart_order_relative="add_to_cart_order / order_size",
        ),
    )


def build_purchase_history(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every line with its order, categories and cart position. Unmatched lookups yield nulls."""
    order_details = order_sizes(lines).join(orders, "order_id", "left")
    enriched = with_catalog(
        lines.join(prepare_for_skew_join(order_details), "order_id"), products
    )
    return with_cart_positions(
        enriched.select(
            *lines.columns,
            *orders.drop("order_id").columns,
            "aisle_id",
            "department_id",
            "order_size",
        )
    )


def apply_by_user(
    orders: DataFrame,
    lines: DataFrame,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Run `apply_by_group` on orders grouped by user, sizing each group by its order count plus its line count.

    Pass materialized `pair_totals` as `totals` to avoid scanning `lines` for those sizes.
    """
    if totals is None:
        totals = orders.join(order_sizes(lines), "order_id").withColumnRenamed(
            "order_size", "n_lines"
        )
    line_weights = totals.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "n_lines AS weight"
    )
    return apply_by_group(
        orders,
        "user_id",
        transform,
        line_weights.union(orders.selectExpr("user_id", "1")),
    )


def purchases_with_order_size(
    orders: DataFrame, lines: DataFrame, groups: GroupStrategy
) -> DataFrame:
    """Join lines to their orders, repartition for per-user processing, and add `order_size`."""
    return groups.totals(
        groups.gather(join_order_lines(orders, lines)),
        ["user_id", "order_id"],
        order_size="count(*)",
    )


def with_elapsed_days(orders: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Add `cum_days`, the user's running total of `days_since_prior_order` by order number. Nulls count as 0."""
    gap_expr = "coalesce(days_since_prior_order, 0D)"
    return groups.running_total(
        groups.gather(orders), ["user_id"], "order_number", gap_expr, "cum_days"
    )


def order_timeline(orders: DataFrame) -> DataFrame:
    """Build the timeline of all orders by applying `with_elapsed_days` per user."""
    timeline = apply_by_group(orders, "user_id", with_elapsed_days)
    return timeline.select(
        "order_id", "user_id", "eval_set", "order_number", "cum_days"
    )


def cumulative_days(orders: DataFrame) -> DataFrame:
    """Return each order's elapsed days and whether it has its user's highest order number."""

    def build_timeline(orders: DataFrame, groups: GroupStrategy) -> DataFrame:
        timeline = groups.totals(
            with_elapsed_days(orders, groups), ["user_id"], greatest="max(order_number)"
        )
        return timeline.select(
            "order_id",
            "user_id",
            "order_number",
            "cum_days",
            *aliased_columns(is_last="order_number = greatest"),
        )

    return apply_by_group(orders, "user_id", build_timeline)


def last_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with each user's highest order number, including ties.

    Spark also applies the rank filter before the shuffle, so each task emits only its local last orders.
    """
    recency_rank = F.expr(
        "rank() OVER (PARTITION BY user_id ORDER BY order_number DESC)"
    )
    return (
        orders.withColumn("recency", recency_rank).filter("recency = 1").drop("recency")
    )
