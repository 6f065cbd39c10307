"""Statistics per user, and per user and category.

Feature set A uses all of a user's orders, including the target order. Feature set B uses prior orders only.
"""

from pyspark.sql import DataFrame

from basketcast.functions.columns import aliased_columns
from basketcast.operators.groups import GroupStrategy
from basketcast.operators.history import (
    PAIR_KEYS,
    filter_by_eval_set,
    explode_levels,
    apply_by_user,
    join_order_lines,
    with_catalog,
)

_ORDER_FREQUENCY_AGGS = {
    "user_nb_orders": "count(*)",
    "user_average_days_between_orders": "avg(days_since_prior_order)",
    "user_std_days_between_orders": "stddev_samp(days_since_prior_order)",
    "user_sum_days_between_orders": "nvl(sum(days_since_prior_order), 0D)",
    "user_average_dows": "avg(order_dow)",
    "user_std_dow": "stddev_samp(order_dow)",
    "user_average_hour_of_day": "avg(order_hour_of_day)",
    "user_std_hour_of_day": "stddev_samp(order_hour_of_day)",
}
# collect_set avoids the extra shuffle of a distinct count, and each set holds at most one entry per category.
_PURCHASE_DIVERSITY_AGGS = {
    "user_total_items": "sum(n_lines)",
    "user_total_distinct_items": "count(*)",
    "user_nb_aisles": "bigint(size(collect_set(aisle_id)))",
    "user_nb_department": "bigint(size(collect_set(department_id)))",
}
USER_FEATURES = [
    *_ORDER_FREQUENCY_AGGS,
    *_PURCHASE_DIVERSITY_AGGS,
    "user_average_basket",
]

# Aggregates over a user's purchases in one category. The standard deviation of a single purchase is reported as 0.
USER_CATEGORY_AGGS = {
    "reorders": "sum(reordered)",
    "mean_add_to_cart": "avg(add_to_cart_order)",
    "std_add_to_cart": "stddev_samp(add_to_cart_order)",
    "last_add_to_cart": "max_by(add_to_cart_order, struct(order_number, order_id, add_to_cart_order))",
    "nb_orders": "count(DISTINCT order_id)",
}

# Aggregates over a user's `pair_counts`, and the ratios derived from them and `past_order_stats`.
PURCHASE_TOTALS = {
    "user_total_products": "sum(up_orders)",
    "user_distinct_products": "count(*)",
    "user_reorders": "sum(reordered_sum)",
}
PURCHASE_RATIOS = {
    "user_reorder_ratio": "user_reorders / user_total_products",
    "user_average_basket": "user_total_products / user_orders",
}


def pair_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count purchases and reorders per user and product."""
    return (
        join_order_lines(orders, lines)
        .groupBy(*PAIR_KEYS)
        .agg(*aliased_columns(up_orders="count(*)", reordered_sum="sum(reordered)"))
    )


def user_features(
    orders: DataFrame, totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `USER_FEATURES` for every user in `pair_totals`: order frequency, basket size and purchase diversity."""
    frequency = orders.groupBy("user_id").agg(*aliased_columns(**_ORDER_FREQUENCY_AGGS))
    diversity = (
        with_catalog(totals, products)
        .groupBy("user_id")
        .agg(*aliased_columns(**_PURCHASE_DIVERSITY_AGGS))
    )
    return frequency.join(diversity, "user_id").select(
        "*", *aliased_columns(user_average_basket="user_total_items / user_nb_orders")
    )


def past_order_stats(orders: DataFrame) -> DataFrame:
    """Compute each user's number of `prior` orders and statistics on the days between them."""
    return (
        filter_by_eval_set(orders, "prior")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                user_orders="max(order_number)",
                user_order_starts_at="nvl(sum(days_since_prior_order), 0D)",
                user_mean_days_since_prior="avg(days_since_prior_order)",
                user_median_days_since_prior="median(days_since_prior_order)",
            )
        )
    )


def user_history_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute order history and reorder statistics for every user with both a `prior` order and a purchase."""
    totals = (
        pair_counts(orders, lines)
        .groupBy("user_id")
        .agg(*aliased_columns(**PURCHASE_TOTALS))
    )
    return (
        past_order_stats(orders)
        .join(totals, "user_id")
        .select("*", *aliased_columns(**PURCHASE_RATIOS))
        .drop("user_reorders")
    )


def user_category_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count distinct products and reorders per user in every aisle and department they purchased from."""
    return (
        explode_levels(with_catalog(pair_counts(orders, lines), products))
        .groupBy("level", "user_id", "category_id")
        .agg(*aliased_columns(n_products="count(*)", n_reordered="sum(reordered_sum)"))
    )


def user_category_profile(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `USER_CATEGORY_AGGS` per user in every aisle and department they purchased from."""

    def aggregate_by_category(orders: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return (
            explode_levels(
                strategy.gather(with_catalog(join_order_lines(orders, lines), products))
            )
            .groupBy("level", "user_id", "category_id")
            .agg(*aliased_columns(**USER_CATEGORY_AGGS))
            .fillna(0.0, ["std_add_to_cart"])
        )

    return apply_by_user(orders, lines, aggregate_by_category)
