"""Incremental basket assembly and F1-optimal basket selection. Each input record is stored as a separate row."""

from pyspark.sql import DataFrame

from basketcast.functions.columns import aliased_columns
from basketcast.operators.f1_baskets import BASKET_COLUMNS, optimal_baskets
from basketcast.operators.scores import filter_valid_predictions
from basketcast.operators.sequences import cart_list
from basketcast.sources.scratch import materialize
from basketcast.sources.workspace import Workspace
from basketcast.streaming.live_table import LiveTable, recompute_groups


def assemble_baskets(
    orders: DataFrame, lines: DataFrame, output: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain `baskets`: one row per order seen in both streams, with its products in cart order.

    The streams are unioned and grouped by order because a stream-stream join cannot update a basket.
    """

    def aggregate_baskets(df: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            user_id="max(user_id)",
            order_number="max(order_number)",
            products=cart_list(),
            n_reordered="sum(reordered)",
        )
        return (
            df.groupBy("order_id")
            .agg(*agg_exprs)
            .filter("user_id IS NOT NULL AND n_reordered IS NOT NULL")
        )

    combined_df = lines.unionByName(
        orders.select("order_id", "user_id", "order_number"), allowMissingColumns=True
    )
    return recompute_groups(
        combined_df, output, "baskets", "order_id", interval, aggregate_baskets
    )


def maintain_f1_baskets(
    scores: DataFrame, output: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain `f1_baskets`: the basket that maximizes expected F1 per order, recomputed as its scores arrive.

    An oversized order is split across tasks, exactly as in the batch job.
    """

    def select_baskets(df: DataFrame) -> DataFrame:
        return optimal_baskets(materialize(df)).select(*BASKET_COLUMNS)

    return recompute_groups(
        filter_valid_predictions(scores),
        output,
        "f1_baskets",
        "order_id",
        interval,
        select_baskets,
    )
