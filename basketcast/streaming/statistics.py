"""Running statistics per product, user and user-product pair. The state per key is bounded in size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.operators.history import (
    PAIR_KEYS,
    order_timeline,
    join_order_lines,
    with_catalog,
)
from basketcast.session import shuffle_partitions
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.scratch import materialize
from basketcast.sources.workspace import Workspace
from basketcast.streaming.live_table import LiveTable, append_rows, upsert_changes

# Each user-product state row covers this many order numbers. Longer histories are split across several spans.
ORDERS_PER_SPAN = 256


def maintain_product_stats(
    lines: DataFrame,
    products: DataFrame,
    output: Workspace,
    interval: str | None = None,
) -> LiveTable:
    """Maintain `product_stats` from a stream of order lines: sales, reorder rate and mean cart position per product."""
    agg_exprs = {
        "prod_orders": "count(*)",
        "prod_reorders": "sum(reordered)",
        "reorder_rate": "sum(reordered) / count(*)",
        "mean_cart_position": "sum(add_to_cart_order) / count(*)",
    }

    def enrich_with_catalog(updates_df: DataFrame, batch_name: str) -> DataFrame:
        return with_catalog(updates_df, products).select(
            "product_id", "aisle_id", "department_id", *agg_exprs
        )

    product_stats = lines.groupBy("product_id").agg(*aliased_columns(**agg_exprs))
    return upsert_changes(
        product_stats,
        output,
        "product_stats",
        ["product_id"],
        interval,
        enrich_with_catalog,
    )


def maintain_user_profiles(
    orders: DataFrame, output: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain `user_profiles`: order gap statistics and the latest order per user. Input may arrive out of order."""
    latest_order_expr = "max(struct(order_number, order_id, eval_set))"
    profiles = orders.groupBy("user_id").agg(
        *aliased_columns(
            n_orders="count(*)",
            sum_gap="nvl(sum(days_since_prior_order), 0D)",
            mean_gap="avg(days_since_prior_order)",
            std_gap="stddev_samp(days_since_prior_order)",
            last_order_id=f"{latest_order_expr}.order_id",
            last_order_number=f"{latest_order_expr}.order_number",
            last_eval_set=f"{latest_order_expr}.eval_set",
        )
    )
    return upsert_changes(profiles, output, "user_profiles", ["user_id"], interval)


def maintain_pair_state(
    lines: DataFrame,
    orders: DataFrame,
    output: Workspace,
    interval: str | None = None,
    span: int = ORDERS_PER_SPAN,
) -> LiveTable:
    """Maintain `pair_state` from streamed order lines: purchases, last order and latest interval per user and product.

    `orders` is snapshotted when the stream first starts. Lines with no matching order go to `unknown_order_lines`.
    """
    spark = output.spark
    output.resume("pair_state_settings", span=span)
    saved_timeline = output.stage(
        "elapsed_days", lambda: order_timeline(orders).drop("eval_set")
    )
    timeline = _cache_for_join(saved_timeline, "order_id")
    multi_span_users = (
        saved_timeline.filter(f"order_number >= {span}").select("user_id").distinct()
    )
    has_multi_span_users = not multi_span_users.isEmpty()
    span_table = KeyedTable(spark, output.path("pair_spans"), [*PAIR_KEYS, "span"])

    def finalize_pair_state(updates_df: DataFrame, batch_name: str) -> DataFrame:
        if has_multi_span_users:
            updates_df = materialize(updates_df)
            partial_stats = updates_df.join(multi_span_users, "user_id", "left_semi")
            span_table.upsert(partial_stats, batch_name)
            merged_stats = _merge_spans(span_table.lookup(partial_stats, on=PAIR_KEYS))
            updates_df = (
                updates_df.join(multi_span_users, "user_id", "left_anti")
                .drop("span")
                .unionByName(merged_stats)
            )
        return updates_df.selectExpr(
            *PAIR_KEYS,
            "up_orders",
            "up_first_order",
            "latest.order_number AS up_last_order",
            "latest.order_id AS up_last_order_id",
            "newest[0].cum_days - get(newest, 1).cum_days AS last_interval",
        )

    span_stats = (
        join_order_lines(timeline, lines)
        .groupBy(*PAIR_KEYS, F.expr(f"order_number DIV {span} AS span"))
        .agg(
            *aliased_columns(
                up_orders="count(*)",
                up_first_order="min(order_number)",
                latest="max(struct(order_number, order_id))",
                newest=_latest_two_expr("collect_set(struct(order_number, cum_days))"),
            )
        )
    )
    pair_state = upsert_changes(
        span_stats, output, "pair_state", PAIR_KEYS, interval, finalize_pair_state
    )
    unmatched_lines = append_rows(
        lines.join(timeline, "order_id", "left_anti"),
        output,
        "unknown_order_lines",
        interval,
    )
    return LiveTable(
        [*pair_state.queries, *unmatched_lines.queries],
        pair_state.read,
        cached=[timeline],
    )


def _cache_for_join(df: DataFrame, join_key: str) -> DataFrame:
    """Cache a static table partitioned and sorted by `join_key`, so micro-batches do not shuffle or sort it again."""
    cached_df = (
        df.repartition(shuffle_partitions(df.sparkSession), join_key)
        .sortWithinPartitions(join_key)
        .persist()
    )
    # Spark only uses a cache's partitioning and sort order once it is materialized.
    cached_df.count()
    return cached_df


def _merge_spans(span_stats: DataFrame) -> DataFrame:
    return span_stats.groupBy(*PAIR_KEYS).agg(
        *aliased_columns(
            up_orders="sum(up_orders)",
            up_first_order="min(up_first_order)",
            latest="max(latest)",
            newest=_latest_two_expr("flatten(collect_list(newest))"),
        )
    )


def _latest_two_expr(array_expr: str) -> str:
    return f"slice(sort_array({array_expr}, false), 1, 2)"
