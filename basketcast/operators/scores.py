"""Score tables (`order_id`, `product_id`, `prediction`): cleaning, labelling, ranking and blending."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.functions.probabilities import is_probability
from basketcast.operators.groups import prepare_for_skew_join
from basketcast.operators.history import LINE_KEYS
from basketcast.sources.scratch import materialize

TOP_CANDIDATES = 80
SCORE_FLOOR = 0.01


class BlendResult(NamedTuple):
    """Output of `blend`. Every input key appears in exactly one of `scores` and `rejected`."""

    scores: DataFrame
    rejected: DataFrame


def score_ordering() -> list[Column]:
    """Return the sort columns for an order's scores: descending prediction, with ties broken by ascending product id."""
    return [F.desc("prediction"), F.asc_nulls_last("product_id")]


def filter_valid_predictions(scores: DataFrame) -> DataFrame:
    """Return rows whose prediction is a valid probability, without deduplicating."""
    return scores.filter(is_probability()).select(*LINE_KEYS, "prediction")


def filter_invalid_predictions(scores: DataFrame) -> DataFrame:
    """Return rows whose prediction is null, NaN or outside [0, 1]."""
    return scores.filter(~is_probability())


def deduplicate_valid_scores(scores: DataFrame) -> DataFrame:
    """Return rows with a valid prediction, dropping exact duplicates."""
    return filter_valid_predictions(scores).distinct()


def filter_labelled_orders(
    df: DataFrame, train_lines: DataFrame, labelled: bool = True
) -> DataFrame:
    """Keep rows of orders present in `train_lines`, or of all other orders if `labelled` is False."""
    labelled_order_ids = prepare_for_skew_join(
        train_lines.select("order_id").distinct()
    )
    return df.join(
        labelled_order_ids, "order_id", "left_semi" if labelled else "left_anti"
    )


def join_scores_with_labels(
    models: Mapping[str, DataFrame], train_lines: DataFrame
) -> DataFrame:
    """Return the `label` and each model's valid prediction for every scored or purchased product in a labelled order."""
    valid_scores = {
        name: filter_labelled_orders(filter_valid_predictions(scores), train_lines)
        for name, scores in models.items()
    }
    purchases = train_lines.select(*LINE_KEYS, *aliased_columns(prediction="1D"))
    return _pivot_predictions({**valid_scores, "label": purchases}).withColumn(
        "label", F.expr("int(label IS NOT NULL)")
    )


def labelled_scores(
    models: Mapping[str, DataFrame], train_lines: DataFrame
) -> DataFrame:
    """Return the valid scores of labelled orders in long format, with `model` and `label` columns."""
    model_structs = ", ".join(
        f"struct('{name}' AS model, {name} AS prediction)" for name in models
    )
    pivoted = join_scores_with_labels(models, train_lines)
    return pivoted.selectExpr(
        *LINE_KEYS, "label", f"inline(array({model_structs}))"
    ).filter("prediction IS NOT NULL")


def blend(
    models: Mapping[str, DataFrame], weights: Mapping[str, float] | None = None
) -> BlendResult:
    """Compute the weighted mean of the models' scores per key, using equal weights by default.

    Keys with a missing or invalid score from any model are rejected, with those models listed in `at_fault`.
    """
    weights = weights or dict.fromkeys(models, 1 / len(models))
    if (
        weights.keys() != models.keys()
        or min(weights.values()) < 0
        or abs(sum(weights.values()) - 1) > 1e-9
    ):
        raise ValueError(
            f"each of {list(models)} needs a weight of at least 0, and the weights must sum to 1"
        )
    valid_or_null = F.when(is_probability(), F.col("prediction"))
    cleaned_scores = {
        name: scores.withColumn("prediction", valid_or_null)
        for name, scores in models.items()
    }
    pivoted = materialize(_pivot_predictions(cleaned_scores))
    has_all_scores = " AND ".join(f"{name} IS NOT NULL" for name in models)
    weighted_mean = F.least(
        sum(F.col(name) * weight for name, weight in weights.items()), F.lit(1.0)
    )
    missing_models = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in models)
    )
    return BlendResult(
        scores=pivoted.filter(has_all_scores).select(
            *LINE_KEYS, weighted_mean.alias("prediction")
        ),
        rejected=pivoted.filter(f"NOT ({has_all_scores})").select(
            *LINE_KEYS, missing_models.alias("at_fault")
        ),
    )


def none_probability(scores: DataFrame) -> DataFrame:
    """Compute each order's expected item count and empty-basket probability from `deduplicate_valid_scores` output."""
    return scores.groupBy("order_id").agg(
        *aliased_columns(
            n_scores="count(*)",
            expected_items="sum(prediction)",
            p_none=F.product(F.expr("1 - prediction")),
        )
    )


def with_none_rows(scores: DataFrame) -> DataFrame:
    """Append one empty-basket row per order, with a null `product_id`, to `deduplicate_valid_scores` output.

    Its probability is rounded to 12 decimals so that floating-point multiplication order cannot change its rank.
    """
    none_rows = none_probability(scores).selectExpr(
        "order_id", "round(p_none, 12) AS prediction"
    )
    return scores.unionByName(none_rows, allowMissingColumns=True)


def top_candidates(
    scores: DataFrame, limit: int = TOP_CANDIDATES, floor: float = SCORE_FLOOR
) -> DataFrame:
    """Return each order's top `limit` rows of `deduplicate_valid_scores` above `floor`, ranked by `score_rank`.

    Spark also applies the rank filter before the shuffle, so each task emits at most `limit` rows per order.
    """
    rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy(*score_ordering())
    )
    return (
        scores.filter(F.col("prediction") > floor)
        .withColumn("score_rank", rank)
        .filter(f"score_rank <= {limit}")
    )


def _pivot_predictions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot to one row per key in any table and one prediction column per table, deduplicating in the same shuffle."""
    renamed_tables = (
        table.selectExpr(*LINE_KEYS, f"prediction AS {name}")
        for name, table in tables.items()
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_tables,
    )
    return unioned.groupBy(*LINE_KEYS).agg(
        *aliased_columns(**{name: f"max({name})" for name in tables})
    )
