"""Feature matrices A and B: one row per order and candidate product, with its label and features.

Sets A and B use some of the same column names for different formulas, so they are never mixed.
No feature is computed from the lines of a labelled order.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.operators.candidates import with_labels, with_last_order_labels
from basketcast.operators.groups import broadcast_if_small, prepare_for_skew_join
from basketcast.operators.history import (
    LINE_KEYS,
    ORDER_FEATURES,
    PAIR_KEYS,
    order_features,
    target_orders,
)
from basketcast.operators.intervals import INTERVAL_FEATURES
from basketcast.operators.pair_habits import PAIR_FEATURES, pair_features
from basketcast.operators.pair_history import repurchase_features
from basketcast.operators.products import (
    PRODUCT_FEATURES,
    pair_totals,
    product_features,
    product_reorder_stats,
)
from basketcast.operators.users import USER_FEATURES, user_features
from basketcast.operators.vectors import VECTOR_FEATURES, with_vector_features
from basketcast.session import run_concurrently
from basketcast.sources.scratch import materialize

FEATURES_A = [*PRODUCT_FEATURES, *USER_FEATURES, *PAIR_FEATURES, *ORDER_FEATURES]

# The scalar features of set B, under their published names and in the order that models expect them.
SCALAR_FEATURES_B = [
    "user_product_reordered_ratio",
    "reordered_sum",
    "add_to_cart_order_inverted_mean",
    "add_to_cart_order_relative_mean",
    "reorder_prob",
    "last",
    "prev1",
    "prev2",
    "median",
    "mean",
    "dep_reordered_ratio",
    "aisle_reordered_ratio",
    "aisle_products",
    "aisle_reordered",
    "dep_products",
    "dep_reordered",
    "prod_users_unq",
    "prod_users_unq_reordered",
    "order_number",
    "prod_add_to_card_mean",
    "days_since_prior_order",
    "order_dow",
    "order_hour_of_day",
    "reorder_ration",
    "user_orders",
    "user_order_starts_at",
    "user_mean_days_since_prior",
    "user_average_basket",
    "user_distinct_products",
    "user_reorder_ratio",
    "user_total_products",
    "prod_orders",
    "prod_reorders",
    "up_order_rate",
    "up_orders_since_last_order",
    "up_order_rate_since_first_order",
    "up_orders",
    "up_first_order",
    "up_last_order",
    "up_mean_cart_position",
    "days_since_prior_order_mean",
    "order_dow_mean",
    "order_hour_of_day_mean",
]
FEATURES_B = [*SCALAR_FEATURES_B, *VECTOR_FEATURES]

# Sentinel value for missing interval features in matrix B.
MISSING_INTERVAL = 9999.0

_CATEGORY_COLUMNS = ["aisle_id", "department_id"]


class MatrixError(RuntimeError):
    """Raised when building a matrix duplicates candidates or drops them unexpectedly."""


def join_feature_tables(
    df: DataFrame, feature_tables: Iterable[tuple[DataFrame, str | list[str]]]
) -> DataFrame:
    """Left-join each feature table to `df` on its own join key."""
    return reduce(
        lambda matrix, table_and_key: matrix.join(*table_and_key, "left"),
        feature_tables,
        df,
    )


def sort_partitions_by_product(matrix: DataFrame) -> DataFrame:
    """Sort each partition by product so that repeated product vectors compress well on write."""
    return matrix.sortWithinPartitions("product_id", "order_id")


def build_feature_matrix_a(
    orders: DataFrame,
    prior_lines: DataFrame,
    train_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return every labelled pair with its user's `cohort` and the 82 `FEATURES_A`. Rows with missing features are kept."""
    totals = materialize(pair_totals(orders, prior_lines))
    pairs, product_features_df = run_concurrently(
        orders.sparkSession,
        lambda: pair_features(orders, prior_lines, products, totals),
        lambda: broadcast_if_small(materialize(product_features(totals, products))),
    )
    # Join on `user_id` first, while the pairs are still partitioned by user.
    pairs = pairs.join(
        prepare_for_skew_join(user_features(orders, totals, products)),
        "user_id",
        "left",
    )
    matrix = with_last_order_labels(pairs, orders, train_lines).join(
        product_features_df, "product_id", "left"
    )
    return matrix.selectExpr(
        *LINE_KEYS, "user_id", "user_product_id", "cohort", "label", *FEATURES_A
    )


def build_feature_matrix_b(
    orders: DataFrame,
    prior_lines: DataFrame,
    products: DataFrame,
    train_lines: DataFrame | None = None,
    vectors: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the `SCALAR_FEATURES_B` for every candidate whose product has an aisle and a department.

    Passing `train_lines` adds `label`. Passing `vectors` adds the `VECTOR_FEATURES`, which are all null for
    products without a usable vector. Pass materialized `pair_totals` as `totals` to avoid recomputing them.
    """
    totals = materialize(pair_totals(orders, prior_lines)) if totals is None else totals
    pairs, product_features_df = run_concurrently(
        orders.sparkSession,
        lambda: build_pair_columns_b(orders, prior_lines, products, totals),
        lambda: _build_product_columns_b(totals, vectors),
    )
    candidates = pairs.join(target_orders(orders), "user_id")
    return _finalize_matrix_b(
        (
            candidates
            if train_lines is None
            else with_labels(candidates, train_lines, orders)
        ),
        product_features_df,
    )


def build_pair_columns_b(
    orders: DataFrame, prior_lines: DataFrame, products: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the user-product columns of matrix B, including the interval statistics."""
    pairs = repurchase_features(orders, prior_lines, products, totals)
    return pairs.select(
        *PAIR_KEYS,
        *_CATEGORY_COLUMNS,
        *(name for name in pairs.columns if name in SCALAR_FEATURES_B),
    )


def build_feature_matrix_b_from_stages(
    candidates: DataFrame,
    pairs: DataFrame,
    totals: DataFrame,
    vectors: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Build matrix B from stored labelled candidates and the stored outputs of `build_pair_columns_b` and `pair_totals`."""
    enriched = join_feature_tables(
        candidates,
        [(order_features(target_orders(orders)), "order_id"), (pairs, PAIR_KEYS)],
    )
    return _finalize_matrix_b(enriched, _build_product_columns_b(totals, vectors))


def reconcile_matrix_rows(
    matrix: DataFrame, candidates: DataFrame, products: DataFrame
) -> DataFrame:
    """Report per `eval_set` whether matrix B contains each candidate exactly once, counting missing rows by cause."""
    key_cols = ["eval_set", *LINE_KEYS]
    catalog = products.select(
        "product_id",
        *aliased_columns(
            has_categories="aisle_id IS NOT NULL AND department_id IS NOT NULL"
        ),
    )
    return (
        matrix.select(*key_cols, *aliased_columns(copies="1", wanted="false"))
        .unionByName(
            candidates.select(*key_cols, *aliased_columns(copies="0", wanted="true"))
        )
        .groupBy(*key_cols)
        .agg(*aliased_columns(copies="sum(copies)", wanted="any(wanted)"))
        .join(catalog, "product_id", "left")
        .groupBy("eval_set")
        .agg(
            *aliased_columns(
                n_candidates="count_if(wanted)",
                n_rows="sum(copies)",
                n_multiplied="sum(greatest(copies - 1, 0))",
                lost_unknown_product="count_if(copies = 0 AND has_categories IS NULL)",
                lost_no_category="count_if(copies = 0 AND NOT has_categories)",
                lost_other="count_if(copies = 0 AND has_categories)",
            )
        )
        .withColumn(
            "ok",
            F.expr(
                "n_multiplied + lost_unknown_product + lost_no_category + lost_other = 0"
            ),
        )
    )


def validate_matrix_rows(
    matrix: DataFrame, candidates: DataFrame, products: DataFrame
) -> None:
    """Raise `MatrixError` unless missing catalog data explains every discrepancy found by `reconcile_matrix_rows`."""
    valid_condition = "n_rows + lost_unknown_product + lost_no_category = n_candidates AND n_multiplied + lost_other = 0"
    if (
        mismatches := reconcile_matrix_rows(matrix, candidates, products)
        .filter(f"NOT ({valid_condition})")
        .collect()
    ):
        raise MatrixError(f"the matrix does not match its candidates: {mismatches}")


def profile_features(
    matrix: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    """Compute each feature's null count, min, max, mean and sample standard deviation per group in one pass."""
    values_sql = ", ".join(f"double(`{name}`)" for name in features)
    statistics = {
        "n_rows": "count(*)",
        "n_null": "count(*) - count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
    }
    names_sql = ", ".join(f"'{name}'" for name in features)
    return (
        matrix.selectExpr(
            group_col, f"posexplode(array({values_sql})) AS (place, value)"
        )
        .groupBy(group_col, "place")
        .agg(*aliased_columns(**statistics))
        .select(
            group_col,
            *aliased_columns(feature=f"array({names_sql})[place]"),
            *statistics,
        )
    )


def _build_product_columns_b(totals: DataFrame, vectors: DataFrame | None) -> DataFrame:
    """Build the per-product columns of matrix B, materialized so that their size is known."""
    stats = product_reorder_stats(totals)
    return broadcast_if_small(
        materialize(stats if vectors is None else with_vector_features(stats, vectors))
    )


def _finalize_matrix_b(df: DataFrame, product_features_df: DataFrame) -> DataFrame:
    matrix = (
        df.dropna(subset=_CATEGORY_COLUMNS)
        .join(product_features_df, "product_id")
        .fillna(MISSING_INTERVAL, INTERVAL_FEATURES)
    )
    available_cols = set(matrix.columns)
    output_cols = [
        *LINE_KEYS,
        "user_id",
        *_CATEGORY_COLUMNS,
        "eval_set",
        "label",
        *FEATURES_B,
    ]
    return matrix.selectExpr(
        *(f"`{name}`" for name in output_cols if name in available_cols)
    )
