"""Statistics per product, aisle and department.

Order lines are pre-aggregated into `pair_totals`, which reduces skew by distributing a popular product across
its buyers. User-product totals are then rolled up to products, and product totals to categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.operators.history import (
    CATEGORY_LEVELS,
    PAIR_KEYS,
    explode_levels,
    join_order_lines,
    with_catalog,
)
from basketcast.operators.intervals import BOUGHT_BEFORE
from basketcast.sources.scratch import materialize

_LEVELS = ("product", *CATEGORY_LEVELS)

# Maps each order timing column to the published column names of its mean and standard deviation.
_TIMING_FEATURES = {
    "days_since_prior_order": (
        "average_days_between_orders",
        "std_days_between_orders",
    ),
    "order_dow": ("avearage_dows", "std_dows"),
    "order_hour_of_day": ("avearage_hour_of_day", "std_hour_of_day"),
}

PRODUCT_FEATURES = [
    *(
        f"{level}_{name}"
        for level in _LEVELS
        for name in ("orders", "reorders", "reorder_rate")
    ),
    *(
        f"{level}_{name}"
        for names in _TIMING_FEATURES.values()
        for level in _LEVELS
        for name in names
    ),
    "nb_users",
    "nb_users_reordered",
    *(f"{level}_nb_product" for level in CATEGORY_LEVELS),
]

# Additive aggregates over order lines that roll up to any coarser level. Timings are whole numbers, so sums are exact.
_SUM_AGGS = {
    "n_lines": "count(*)",
    "n_reorders": "sum(reordered)",
    "position_sum": "sum(add_to_cart_order)",
    **{f"{column}_count": f"count({column})" for column in _TIMING_FEATURES},
    **{f"{column}_sum": f"sum(double({column}))" for column in _TIMING_FEATURES},
    **{
        f"{column}_squares": f"sum(double({column}) * {column})"
        for column in _TIMING_FEATURES
    },
}
_ROLLUP_AGGS = {name: f"sum({name})" for name in _SUM_AGGS}

# 2^14 HyperLogLog registers give a standard error below 1% using at most 16 KB per sketch.
_SKETCH_BITS = 14


def pair_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute totals and `bought_before` per user and product. Lines with no matching order have null user and timings.

    The result is stored once per run, so candidates, user and product features, and per-user sizes
    can be derived without rescanning the order lines.
    """
    return (
        lines.join(orders, "order_id", "left")
        .groupBy(*PAIR_KEYS)
        .agg(*aliased_columns(**_SUM_AGGS, **BOUGHT_BEFORE))
    )


def product_reorder_stats(totals: DataFrame) -> DataFrame:
    """Compute sales, buyer and repeat-buyer statistics for every product with at least one order line."""
    return _product_totals(totals).select(
        "product_id",
        *aliased_columns(
            prod_orders="n_lines",
            prod_reorders="n_reorders",
            reorder_ration="n_reorders / n_lines",
            prod_add_to_card_mean="position_sum / n_lines",
            prod_users_unq="buyers",
            prod_users_unq_reordered="repeat_buyers",
            reorder_prob="try_divide(repeat_buyers, buyers)",
        ),
    )


def product_features(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `PRODUCT_FEATURES` for every catalog product. Products with no purchases still get category features."""
    totals = materialize(with_catalog(_product_totals(totals), products))
    product_cols = aliased_columns(
        **_level_features("product"),
        nb_users="buyers",
        nb_users_reordered="repeat_buyers",
    )
    features = products.join(
        totals.select("product_id", *product_cols), "product_id", "left"
    )
    for level in CATEGORY_LEVELS:
        key = f"{level}_id"
        count_col = f"{level}_nb_product"
        category_totals = totals.groupBy(key).agg(
            *aliased_columns(**_ROLLUP_AGGS, **{count_col: "count(*)"})
        )
        features = features.join(
            category_totals.select(
                key, count_col, *aliased_columns(**_level_features(level))
            ),
            key,
            "left",
        )
    return features.selectExpr("product_id", *PRODUCT_FEATURES)


def category_report(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Report sales, exact buyer counts and the best-selling product for every aisle and department with sales."""
    per_product = lines.groupBy("product_id").agg(
        *aliased_columns(sold="count(*)", resold="sum(reordered)")
    )
    category_keys = ["level", "category_id"]
    sales = (
        explode_levels(with_catalog(per_product, products))
        .groupBy(*category_keys)
        .agg(
            *aliased_columns(
                n_lines="sum(sold)",
                n_reorders="sum(resold)",
                reorder_rate="sum(resold) / sum(sold)",
                n_products="count(*)",
                top_product_id="min_by(product_id, struct(-sold, product_id))",
            )
        )
    )
    buyers = (
        explode_levels(with_catalog(join_order_lines(orders, lines), products))
        .groupBy(*category_keys)
        .agg(*aliased_columns(n_buyers="count(DISTINCT user_id)"))
    )
    category_names = aisles.selectExpr(
        "'aisle' AS level", "aisle_id AS category_id", "aisle AS category_name"
    ).union(departments.selectExpr("'department'", "department_id", "department"))
    report = (
        sales.join(buyers, category_keys, "left")
        .fillna(0, ["n_buyers"])
        .join(category_names, category_keys, "left")
    )
    return report.select(
        *category_keys,
        "category_name",
        "n_lines",
        "n_reorders",
        "reorder_rate",
        "n_products",
        "n_buyers",
        "top_product_id",
    )


def approx_buyer_counts(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers and repeat buyers for every product, aisle and department.

    HyperLogLog sketches are built once per product, then merged for each category.
    """
    sketches = (
        join_order_lines(orders, lines)
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                sold="count(*)",
                everyone=f"hll_sketch_agg(user_id, {_SKETCH_BITS})",
                returning=f"hll_sketch_agg(IF(reordered = 1, user_id, NULL), {_SKETCH_BITS})",
            )
        )
    )
    return (
        explode_levels(with_catalog(sketches, products), _LEVELS, "entity_id")
        .groupBy("level", "entity_id")
        .agg(
            *aliased_columns(
                n_lines="sum(sold)",
                buyers=F.hll_sketch_estimate(F.hll_union_agg("everyone")),
                repeat_buyers=F.hll_sketch_estimate(F.hll_union_agg("returning")),
            )
        )
    )


def _product_totals(totals: DataFrame) -> DataFrame:
    """Roll up `_SUM_AGGS` and exact buyer counts per product. `pair_totals` has unique pairs, so no DISTINCT is needed."""
    buyer_aggs = aliased_columns(
        buyers="count(user_id)",
        repeat_buyers="count(IF(n_reorders > 0, user_id, NULL))",
    )
    return totals.groupBy("product_id").agg(
        *aliased_columns(**_ROLLUP_AGGS), *buyer_aggs
    )


def _level_features(level: str) -> dict[str, str]:
    """Return SQL expressions for the features derived from `_SUM_AGGS`, with names prefixed by `level`."""
    features = {
        "orders": "n_lines",
        "reorders": "n_reorders",
        "reorder_rate": "n_reorders / n_lines",
    }
    for column, (mean_col, stddev_col) in _TIMING_FEATURES.items():
        n = f"double({column}_count)"
        total = f"{column}_sum"
        sum_squares = f"{column}_squares"
        features[mean_col] = f"try_divide({total}, {n})"
        features[stddev_col] = (
            f"sqrt(try_divide(greatest({n} * {sum_squares} - {total} * {total}, 0), {n} * ({n} - 1)))"
        )
    return {f"{level}_{name}": sql for name, sql in features.items()}
