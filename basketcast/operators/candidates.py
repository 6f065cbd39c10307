"""Candidate generation (products a user could reorder), labelling, and the train/validation/test user split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import hash_bucket, aliased_columns, pair_key
from basketcast.operators.groups import SplitGroupStrategy, prepare_for_skew_join
from basketcast.operators.history import (
    LINE_KEYS,
    PAIR_KEYS,
    filter_by_eval_set,
    last_orders,
    join_order_lines,
    target_orders,
)
from basketcast.sources.scratch import materialize

USER_SPLIT_SEED = 42
HOLDOUT_PERCENT = 10

# Maximum size of the per-user array of labelled purchases, which is scanned once per candidate.
_MAX_LISTED_LABELS = 5000


def holdout_cohort(key: str, seed: int, percent: int = HOLDOUT_PERCENT) -> Column:
    """Deterministically assign about `percent`% of keys to `valid` and the rest to `train`."""
    return F.when(hash_bucket(key, seed, 100) < percent, "valid").otherwise("train")


def assign_user_cohorts(
    orders: DataFrame,
    train_lines: DataFrame,
    percent: int = HOLDOUT_PERCENT,
    seed: int = USER_SPLIT_SEED,
) -> DataFrame:
    """Assign each user a `cohort`: `train` or `valid` if they have any labelled order line, otherwise `test`."""
    labelled_orders = (
        train_lines.select("order_id").distinct().withColumn("labelled", F.lit(True))
    )
    users = (
        orders.join(labelled_orders, "order_id", "left")
        .groupBy("user_id")
        .agg(*aliased_columns(labelled="any(labelled)"))
    )
    cohort = F.when(
        F.col("labelled"), holdout_cohort("user_id", seed, percent)
    ).otherwise("test")
    return users.select("user_id", cohort.alias("cohort"))


def get_purchased_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs purchased in `orders`."""
    return join_order_lines(orders, lines).select(*PAIR_KEYS).distinct()


def get_prior_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs purchased in `prior` orders."""
    return get_purchased_pairs(filter_by_eval_set(orders, "prior"), lines)


def generate_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each target order with every product its user bought before. New products are never candidates."""
    return join_target_orders(get_prior_products(orders, lines), orders)


def join_target_orders(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each user-product pair to all of that user's target orders."""
    return pairs.join(target_orders(orders), "user_id").select(
        *LINE_KEYS, "user_id", "eval_set"
    )


def with_labels(
    df: DataFrame, train_lines: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Add `label` to candidates: 1 if the `train` order contains the product, 0 if not, and null for `test` orders.

    If `orders` is given, labels are joined by user, which avoids a shuffle when `df` is partitioned by user.
    """
    if orders is None:
        df = df.join(
            train_lines.select(*LINE_KEYS).distinct().withColumn("label", F.lit(1)),
            LINE_KEYS,
            "left",
        )
    else:
        df = _join_labels_by_user(
            df,
            join_order_lines(filter_by_eval_set(orders, "train"), train_lines),
            LINE_KEYS,
        )
    return df.withColumn("label", F.expr("IF(eval_set = 'train', nvl(label, 0), NULL)"))


def build_labelled_candidates(
    orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Generate and label the candidates that form the rows of feature set B."""
    return with_labels(generate_candidates(orders, prior_lines), train_lines)


def with_last_order_labels(
    pairs: DataFrame, orders: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Join user-product pairs to the user's last orders, adding `cohort` and `label`.

    The label indicates whether any of the user's labelled orders contains the product. It is null in the `test` cohort.
    """
    latest_orders = last_orders(orders).join(
        assign_user_cohorts(orders, train_lines), "user_id"
    )
    df = _join_labels_by_user(
        pairs.join(prepare_for_skew_join(latest_orders), "user_id"),
        get_purchased_pairs(orders, train_lines),
        ["product_id"],
    )
    return df.withColumn("label", F.expr("IF(cohort = 'test', NULL, nvl(label, 0))"))


def build_labelled_pairs(
    orders: DataFrame, totals: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Build the rows of feature set A: each pair in `pair_totals` with the user's last order and its label."""
    pairs = with_last_order_labels(totals.select(*PAIR_KEYS), orders, train_lines)
    return pairs.select(
        pair_key().alias("user_product_id"), *PAIR_KEYS, "order_id", "label"
    )


def with_chunks(df: DataFrame, num_chunks: int) -> DataFrame:
    """Add `chunk` by splitting the sorted order ids into equal-sized ranges. The remainder goes to the last chunk."""
    if num_chunks < 1:
        raise ValueError(f"chunks must be at least 1, not {num_chunks}")
    df = materialize(df)
    order_ids = materialize(df.select("order_id").distinct())
    chunk_size = max(order_ids.count() // num_chunks, 1)
    boundary_orders = (
        SplitGroupStrategy()
        .row_number(order_ids, [], ["order_id"], "place")
        .filter(
            F.col("place").isin(
                [chunk * chunk_size + 1 for chunk in range(1, num_chunks)]
            )
        )
    )
    boundaries = F.lit([row.order_id for row in boundary_orders.collect()]).cast(
        "array<bigint>"
    )
    return df.withColumn(
        "chunk",
        F.size(F.filter(boundaries, lambda boundary: boundary <= F.col("order_id"))),
    )


def candidate_coverage(
    orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Compute candidate recall per order number: the share of labelled purchases that are candidates."""
    orders = filter_by_eval_set(orders, "prior", "train")
    candidates = generate_candidates(orders, prior_lines).select(
        *LINE_KEYS, *aliased_columns(offered="true", bought="false")
    )
    purchases = train_lines.select(
        *LINE_KEYS, *aliased_columns(offered="false", bought="true")
    )
    order_counts = (
        candidates.unionByName(purchases)
        .groupBy(*LINE_KEYS)
        .agg(*aliased_columns(offered="any(offered)", bought="any(bought)"))
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                offers="count_if(offered)",
                items="count_if(bought)",
                hits="count_if(offered AND bought)",
            )
        )
        .filter("items > 0")
    )
    return (
        order_counts.join(filter_by_eval_set(orders, "train"), "order_id")
        .groupBy("order_number")
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                n_candidates="sum(offers)",
                n_bought="sum(items)",
                n_hits="sum(hits)",
                n_none_orders="count_if(hits = 0)",
                coverage="sum(hits) / sum(items)",
                label_rate="try_divide(sum(hits), sum(offers))",
            )
        )
    )


def _join_labels_by_user(df: DataFrame, bought: DataFrame, key: list[str]) -> DataFrame:
    """Add `label`: 1 if the row matches `bought` on `user_id` and `key`, otherwise null.

    Joining on more than `user_id` would reshuffle `df`, so each user's purchases are collected into a small
    array. Falls back to a join on the full key if any array would exceed `_MAX_LISTED_LABELS`.
    """
    bought = materialize(bought.select("user_id", *key).dropna())
    if (
        not bought.groupBy("user_id")
        .count()
        .filter(f"count > {_MAX_LISTED_LABELS}")
        .isEmpty()
    ):
        return df.join(
            bought.distinct().withColumn("label", F.lit(1)), ["user_id", *key], "left"
        )
    user_purchases = bought.groupBy("user_id").agg(
        F.collect_list(F.struct(*key)).alias("bought")
    )
    label = F.when(F.array_contains("bought", F.struct(*key)), 1)
    return (
        df.join(prepare_for_skew_join(user_purchases), "user_id", "left")
        .withColumn("label", label)
        .drop("bought")
    )
