"""Jobs that evaluate input scores and basket decision rules on labelled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.models import corrections
from basketcast.operators import metrics, threshold_baskets
from basketcast.operators.f1_baskets import optimal_basket_items
from basketcast.operators.history import with_catalog
from basketcast.operators.scores import labelled_scores, join_scores_with_labels
from basketcast.sources.inputs import Inputs
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.scratch import materialize

BETAS = (0.5, 1.0, 2.0)


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the main model's micro-averaged F1 at each of 50 thresholds, and flag the best."""
    sweep = threshold_baskets.threshold_sweep(
        _labelled_main_scores(Inputs(spark, input_dir)), ["main"]
    )
    return sweep.selectExpr(
        "i", "threshold", "tp", "fp", "fn", "f_beta AS f1", "is_best"
    )


def mean_order_f1(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the main model's mean per-order F1 at each of 50 thresholds."""
    inputs = Inputs(spark, input_dir)
    return threshold_baskets.mean_order_f1(inputs.main_scores, inputs.train_lines)


def best_f_beta_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the threshold that maximizes F-beta for each model and each beta in `BETAS`."""
    inputs = Inputs(spark, input_dir)
    return (
        threshold_baskets.threshold_sweep(
            _labelled_model_scores(inputs), inputs.models, BETAS
        )
        .filter("is_best")
        .drop("is_best")
    )


def score_log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's log loss, with predictions clipped away from 0 and 1."""
    inputs = Inputs(spark, input_dir)
    return metrics.fill_missing_models(
        metrics.mean_log_loss(_labelled_model_scores(inputs), ["model"]), inputs.models
    )


def score_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    inputs = Inputs(spark, input_dir)
    model_metrics = metrics.exact_metrics(_labelled_model_scores(inputs), ["model"])
    return metrics.fill_missing_models(
        model_metrics.select("model", "n_positive", "n_negative", "auc"), inputs.models
    )


def approx_roc_auc(
    spark: SparkSession, input_dir: str, tolerance: float = metrics.AUC_TOLERANCE
) -> DataFrame:
    """Estimate each model's ROC AUC from a histogram, to within `tolerance`."""
    inputs = Inputs(spark, input_dir)
    return metrics.fill_missing_models(
        metrics.estimated_auc(_labelled_model_scores(inputs), ["model"], tolerance),
        inputs.models,
    )


def department_score_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the main model's log loss and ROC AUC per department to identify where it underperforms."""
    inputs = Inputs(spark, input_dir)
    department_metrics = metrics.exact_metrics(
        with_catalog(_labelled_main_scores(inputs), inputs.products), ["department_id"]
    )
    return department_metrics.join(inputs.departments, "department_id", "left").select(
        "department_id", "department", "n_scores", "n_positive", "log_loss", "auc"
    )


def score_calibration(spark: SparkSession, input_dir: str, bins: int = 10) -> DataFrame:
    """Compare each model's probabilities with observed reorder rates. The expected-F1 rule requires calibrated scores."""
    return metrics.calibration(
        _labelled_model_scores(Inputs(spark, input_dir)), ["model"], bins
    )


def fit_blend_weight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the main model's weight that minimizes the log loss of the two-model blend."""
    inputs = Inputs(spark, input_dir)
    scored = join_scores_with_labels(inputs.models, inputs.train_lines)
    schema = "n_scores long, main_weight double, log_loss double, even_log_loss double"
    return create_small_dataframe(
        spark,
        [corrections.fit_blend_weight(scored, "main", "second")._asdict()],
        schema,
    )


def decision_rule_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the tuned-threshold and expected-F1 rules by the realised F1 of their baskets."""
    inputs = Inputs(spark, input_dir)
    scored = materialize(_labelled_main_scores(inputs))
    tuned = threshold_baskets.tune_threshold(scored)
    threshold_items = metrics.basket_items(
        scored, F.col("prediction") > tuned.threshold
    )
    expected_f1_items = optimal_basket_items(scored).withColumn(
        "rule", F.lit("expected_f1")
    )
    items = threshold_items.withColumn("rule", F.lit("threshold")).unionByName(
        expected_f1_items
    )
    return metrics.realised_f1(items, inputs.train_lines, ["rule"])


def _labelled_main_scores(inputs: Inputs) -> DataFrame:
    return labelled_scores({"main": inputs.main_scores}, inputs.train_lines)


def _labelled_model_scores(inputs: Inputs) -> DataFrame:
    return labelled_scores(inputs.models, inputs.train_lines)
