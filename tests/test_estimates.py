"""Tests comparing sketches, sampled estimates and numerical fits with brute-force results."""

import math

import numpy as np
import pytest

from basketcast.models import corrections
from basketcast.operators import metrics
from basketcast.operators.groups import GROUP_LIMIT_SETTING
from basketcast.plans import baskets, evaluation, reports
from basketcast.plans.sql import expand_query, expected_sql
from tests.comparing import assert_same_rows, index_by_key, pairwise_auc, run_sql
from tests.tables import make_dataframe


def logits(predictions) -> np.ndarray:
    clipped = np.clip(np.asarray(predictions), 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_buyer_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = index_by_key(
        reports.approx_buyer_counts(spark, data_dir), "level", "entity_id"
    )
    purchases = run_sql(
        data_dir,
        expand_query("FROM ({_purchases}) LEFT JOIN products USING (product_id)"),
    ).to_pandas()
    for level in ("product", "aisle", "department"):
        for entity, rows in purchases.groupby(f"{level}_id"):
            estimate = estimates.pop((level, entity))
            assert estimate.n_lines == len(rows)
            assert estimate.buyers == pytest.approx(rows.user_id.nunique(), rel=0.03)
            assert estimate.repeat_buyers == pytest.approx(
                rows.user_id[rows.reordered == 1].nunique(), rel=0.03
            )
    assert not estimates


@pytest.mark.parametrize(
    ("tables", "limit"), [("odd_dir", 15), ("medium_dir", 100_000)]
)
def test_interval_quantiles_are_within_rank_error(
    spark, request, configure, tables, limit
):
    configure({GROUP_LIMIT_SETTING: limit})
    data_dir = request.getfixturevalue(tables)
    estimates = index_by_key(
        reports.approx_interval_quantiles(spark, data_dir), "product_id"
    )
    purchases = run_sql(
        data_dir, expand_query("FROM prior_lines JOIN ({_timeline}) USING (order_id)")
    ).to_pandas()
    purchases = purchases.drop_duplicates(
        ["user_id", "product_id", "order_number"]
    ).sort_values("order_number")
    purchases["days"] = purchases.groupby(["user_id", "product_id"]).cum_days.diff()
    for product, days in purchases.dropna(subset="days").groupby("product_id").days:
        estimate = estimates.pop(product)
        days = days.to_numpy()
        assert estimate.n_intervals == len(days)
        for quantile, value in (
            (0.25, estimate.p25),
            (0.5, estimate.p50),
            (0.9, estimate.p90),
        ):
            assert (days < value).mean() <= quantile + 0.005 and (
                days <= value
            ).mean() >= quantile - 0.005
    assert not estimates


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_estimated_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = index_by_key(evaluation.approx_roc_auc(spark, data_dir), "model")
    for exact in run_sql(data_dir, expected_sql("score_roc_auc")).to_pylist():
        assert estimates[exact["model"]].asDict() == pytest.approx(
            exact, abs=metrics.AUC_TOLERANCE
        )


def test_tightly_clustered_predictions_fall_back_to_exact_auc(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(1)
    probs = rng.random(2000).round(2)
    labels = (rng.random(2000) < probs).astype(int)
    rows = [
        (model, int(label), float(prediction))
        for model, predictions in (("spread", probs), (None, 0.3 + probs * 1e-9))
        for label, prediction in zip(labels, predictions)
    ]
    scored_df = make_dataframe(
        spark, rows, "model string, label int, prediction double"
    )
    assert (
        index_by_key(metrics.binned_metrics(scored_df, ["model"]), "model")[
            None
        ].auc_error
        == 0.5
    )
    auc_values = [
        row.auc for row in metrics.estimated_auc(scored_df, ["model"]).collect()
    ]
    assert auc_values == pytest.approx([pairwise_auc(labels, probs)] * 2, abs=1e-12)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_recalibration_minimizes_regularized_log_loss(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    calibrated_df = baskets.recalibrate_scores(spark, data_dir, output.root)
    fitted = corrections.Recalibration(**output.read_report("recalibration"))
    labelled = run_sql(
        data_dir, expand_query("FROM ({_labelled_scores}) WHERE model = 'main'")
    ).to_pandas()
    x = logits(labelled.prediction)
    errors = 1 / (1 + np.exp(-fitted.a * x - fitted.b)) - labelled.label
    assert [errors @ x + fitted.a, errors.sum() + fitted.b] == pytest.approx(
        [0, 0], abs=1e-8
    )
    scores = run_sql(data_dir, expected_sql("_scores"))
    expected = 1 / (1 + np.exp(-fitted.a * logits(scores["prediction"]) - fitted.b))
    assert_same_rows(
        calibrated_df,
        scores.drop_columns("prediction").append_column("calibrated", [expected]),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 1), (0.0, 0)] * 50, [(1.0, 0), (0.0, 1)] * 50, [(0.5, 1)]]
)
def test_recalibration_converges_on_degenerate_scores(spark, rows):
    a, b, _ = corrections.fit_recalibration(
        make_dataframe(spark, rows, "prediction double, label int")
    )
    x = logits([row[0] for row in rows])
    labels = np.array([row[1] for row in rows])
    errors = 1 / (1 + np.exp(-a * x - b)) - labels
    assert [errors @ x + a, errors.sum() + b] == pytest.approx([0, 0], abs=1e-8)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_blend_weight_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted = evaluation.fit_blend_weight(spark, data_dir).first()
    labelled = run_sql(data_dir, expected_sql("_labelled_scores")).to_pandas()
    paired_scores = labelled.pivot(
        index=["order_id", "product_id", "label"], columns="model", values="prediction"
    )
    paired_scores = paired_scores.dropna().clip(1e-6, 1 - 1e-6).reset_index()

    def compute_log_loss(weight: float) -> float:
        blend = (
            weight * paired_scores.main.to_numpy()
            + (1 - weight) * paired_scores.second.to_numpy()
        )
        return -np.log(np.where(paired_scores.label, blend, 1 - blend)).mean()

    assert (fitted.n_scores, fitted.even_log_loss) == (
        len(paired_scores),
        pytest.approx(compute_log_loss(0.5)),
    )
    assert fitted.log_loss == pytest.approx(compute_log_loss(fitted.main_weight))
    assert (
        fitted.log_loss <= min(map(compute_log_loss, np.linspace(0, 1, 2001))) + 1e-12
    )


@pytest.mark.parametrize(
    ("rows", "weight"),
    [
        ([(0.9, 0.2, 1), (0.1, 0.4, 0)], 1),
        ([(0.2, 0.9, 1), (0.5, None, 1)], 0),
        ([(0.3, 0.3, 1), (0.0, 1e-9, 0)], 0.5),
        ([(0.8, 0.2, 1)] * 2 + [(0.8, 0.2, 0)], 7 / 9),
        ([], None),
    ],
)
def test_blend_weight_edge_cases(spark, rows, weight):
    scored_df = make_dataframe(spark, rows, "one double, other double, label int")
    assert corrections.fit_blend_weight(
        scored_df, "one", "other"
    ).main_weight == pytest.approx(weight, abs=1e-9)
