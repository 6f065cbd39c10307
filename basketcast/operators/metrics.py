"""Evaluation metrics for predicted probabilities and baskets. `scored` always has `prediction` and `label` columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.functions.probabilities import (
    BINS_PER_LOGIT,
    clip_probability,
    log_loss,
    logit,
)
from basketcast.sources.scratch import materialize

LABEL_COUNT_AGGS = {
    "n_positive": "count_if(label = 1)",
    "n_negative": "count_if(label = 0)",
}
AUC_TOLERANCE = 0.001

_TOTAL_AGGS = {name: f"sum({name})" for name in (*LABEL_COUNT_AGGS, "loss_sum")}
_PAIR_COUNT_EXPR = "double(n_positive) * n_negative"
_METRIC_EXPRS = {
    "n_scores": "n_positive + n_negative",
    "log_loss": "loss_sum / (n_positive + n_negative)",
    "auc": f"try_divide(wins, {_PAIR_COUNT_EXPR})",
}


def model_names(spark: SparkSession, models: Iterable[str]) -> DataFrame:
    return spark.sql("SELECT explode(:models) AS model", args={"models": list(models)})


def fill_missing_models(metrics_df: DataFrame, models: Iterable[str]) -> DataFrame:
    """Add a row with zero counts and null metrics for each model that has no labelled scores."""
    count_cols = [column for column in metrics_df.columns if column.startswith("n_")]
    return (
        model_names(metrics_df.sparkSession, models)
        .join(metrics_df, "model", "left")
        .fillna(0, count_cols)
    )


def mean_log_loss(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean log loss of the clipped predictions in each group."""
    loss = F.avg(log_loss(clip_probability("prediction")))
    return scored.groupBy(*by).agg(
        *aliased_columns(
            n_scores="count(*)",
            n_positive=LABEL_COUNT_AGGS["n_positive"],
            log_loss=loss,
        )
    )


def exact_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute label counts, `log_loss` and exact ROC AUC (`auc`) per group.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    Distinct predictions are range-partitioned. Pairs within a partition are counted by its task,
    and pairs across partitions are derived from the partition totals.
    """
    partition_totals = (
        _aggregate_by_value(scored, by, F.col("prediction"))
        .repartitionByRange(*by, "value")
        .withColumn("slice", F.spark_partition_id())
        .withColumn("wins", _concordant_pairs([*by, "slice"], "value", tie=0.5))
        .groupBy(*by, "slice")
        .agg(*aliased_columns(**_TOTAL_AGGS, wins="sum(wins)"))
    )
    return (
        partition_totals.withColumn(
            "wins", F.col("wins") + _concordant_pairs(by, "slice", tie=0.0)
        )
        .groupBy(*by)
        .agg(*aliased_columns(**_TOTAL_AGGS, wins="sum(wins)"))
        .select(*by, *LABEL_COUNT_AGGS, *aliased_columns(**_METRIC_EXPRS))
    )


def binned_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate `exact_metrics` in one pass with bounded memory, estimating `auc` from a histogram.

    Only pairs in the same bin can be miscounted, which gives a guaranteed error bound, `auc_error`.
    """
    return metrics_from_histogram(
        _aggregate_by_value(
            scored, by, F.floor(logit(clip_probability("prediction")) * BINS_PER_LOGIT)
        ),
        by,
    )


def metrics_from_histogram(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `binned_metrics` from one row per bin `value`, with `LABEL_COUNT_AGGS`, `loss_sum` and `all_tied` columns."""
    return (
        histogram.withColumn("wins", _concordant_pairs(by, "value", tie=0.5))
        .groupBy(*by)
        .agg(
            *aliased_columns(
                **_TOTAL_AGGS,
                wins="sum(wins)",
                unsure=f"sum(IF(all_tied, 0, {_PAIR_COUNT_EXPR} / 2))",
            )
        )
        .select(
            *by,
            *LABEL_COUNT_AGGS,
            *aliased_columns(
                **_METRIC_EXPRS,
                auc_error=f"nvl(try_divide(unsure, {_PAIR_COUNT_EXPR}), 0)",
            ),
        )
    )


def estimated_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate `auc` per group from a histogram, falling back to exact AUC where the error bound exceeds `tolerance`."""
    columns = [*by, *LABEL_COUNT_AGGS, "auc"]
    estimates = materialize(binned_metrics(scored, by))
    exceeds_tolerance = F.col("auc_error") > tolerance
    fallback_groups = estimates.filter(exceeds_tolerance)
    if fallback_groups.isEmpty():
        return estimates.select(*columns)
    join_condition = reduce(
        and_, (scored[key].eqNullSafe(fallback_groups[key]) for key in by), F.lit(True)
    )
    exact_results = exact_metrics(
        scored.join(fallback_groups, join_condition, "left_semi"), by
    )
    return (
        estimates.filter(~exceeds_tolerance)
        .select(*columns)
        .union(exact_results.select(*columns))
    )


def calibration(scored: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean prediction and observed positive rate in equal-width prediction bins."""
    return scored.groupBy(
        *by,
        *aliased_columns(
            score_bin=f"least(int(floor(prediction * {bins})), {bins - 1})"
        ),
    ).agg(
        *aliased_columns(
            n_scores="count(*)",
            n_positive=LABEL_COUNT_AGGS["n_positive"],
            mean_prediction="avg(prediction)",
            observed_rate="avg(label)",
        )
    )


def basket_items(df: DataFrame, is_selected: Column) -> DataFrame:
    """Return each order's distinct selected products. An empty basket (None) gets one row with a null `product_id`."""
    empty_orders = (
        df.groupBy("order_id")
        .agg(F.bool_or(is_selected).alias("filled"))
        .filter("NOT filled")
        .select("order_id")
    )
    return (
        df.filter(is_selected)
        .select("order_id", "product_id")
        .distinct()
        .unionByName(empty_orders, allowMissingColumns=True)
    )


def order_f1(
    items: DataFrame, train_lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `f1`, `n_items` and `n_products` per labelled order from the output of `basket_items`.

    An order's ground truth is its reordered products, or None. True positives are counted with a join,
    so there is no limit on order size.
    """
    ground_truth = materialize(basket_items(train_lines, F.col("reordered") == 1))
    join_condition = F.expr("order_id = true_order AND product_id <=> true_product")
    return (
        items.join(
            ground_truth.toDF("true_order", "true_product"), join_condition, "left"
        )
        .groupBy(*by, "order_id")
        .agg(
            *aliased_columns(
                n_items="count(*)",
                n_products="count(product_id)",
                n_hits="count(true_order)",
            )
        )
        .join(
            ground_truth.groupBy("order_id").agg(*aliased_columns(n_true="count(*)")),
            "order_id",
        )
        .withColumn("f1", F.expr("2 * n_hits / (n_items + n_true)"))
    )


def realised_f1(
    items: DataFrame, train_lines: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the mean `order_f1`, mean basket size and number of baskets containing None per group."""
    aggregations = aliased_columns(
        n_orders="count(*)",
        mean_f1="avg(f1)",
        mean_products="avg(n_products)",
        n_none="sum(n_items - n_products)",
    )
    return order_f1(items, train_lines, by).groupBy(*by).agg(*aggregations)


def _aggregate_by_value(
    scored: DataFrame, by: Sequence[str], value: Column
) -> DataFrame:
    loss = F.sum(log_loss(clip_probability("prediction")))
    return scored.groupBy(*by, value.alias("value")).agg(
        *aliased_columns(
            **LABEL_COUNT_AGGS,
            loss_sum=loss,
            all_tied="min(prediction) = max(prediction)",
        )
    )


def _concordant_pairs(by: Sequence[str], sort_col: str, tie: float) -> Column:
    """Count pairs of a row's positives with negatives in preceding rows, plus same-row pairs weighted by `tie`."""
    cumulative_negatives = F.sum("n_negative").over(
        Window.partitionBy(*by).orderBy(sort_col)
    )
    return F.col("n_positive") * (
        cumulative_negatives - F.col("n_negative") * (1.0 - tie)
    )
