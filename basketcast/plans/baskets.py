"""From delivered scores to predicted baskets. A job that stores `baskets` writes headed CSV: `order_id,products`."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.models import corrections
from basketcast.operators import f1_baskets, scores, threshold_baskets
from basketcast.operators.f1_baskets import BASKET_COLUMNS
from basketcast.operators.history import LINE_KEYS
from basketcast.operators.scores import SCORE_FLOOR, TOP_CANDIDATES
from basketcast.operators.threshold_baskets import ORDER_RATE_THRESHOLD
from basketcast.sources.inputs import Inputs
from basketcast.sources.scratch import short_lived_scratch
from basketcast.sources.workspace import Workspace


@short_lived_scratch()
def blend_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    main_weight: float = 0.5,
) -> DataFrame:
    """Blend the two score tables into `blended_scores`, writing keys missing or invalid in either to `rejected_keys`."""
    blend = _blend_models(Inputs(spark, input_dir), main_weight)
    blended, _ = Workspace(spark, output_dir).save_all(
        blended_scores=blend.scores, rejected_keys=blend.rejected
    )
    return blended


@short_lived_scratch()
def recalibrate_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic calibration on the labelled orders, apply it to all valid scores and write `calibrated_scores`."""
    inputs = Inputs(spark, input_dir)
    output = Workspace(spark, output_dir)
    calibration = corrections.fit_recalibration(
        scores.labelled_scores({"main": inputs.main_scores}, inputs.train_lines)
    )
    output.report("recalibration", **calibration._asdict())
    calibrated = scores.deduplicate_valid_scores(inputs.main_scores).select(
        *LINE_KEYS, calibration.calibrated().alias("calibrated")
    )
    return output.save("calibrated_scores", calibrated)


def none_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many scored products each order will contain, and the probability that it contains none."""
    return scores.none_probability(
        scores.deduplicate_valid_scores(Inputs(spark, input_dir).main_scores)
    )


def top_candidates(
    spark: SparkSession,
    input_dir: str,
    limit: int = TOP_CANDIDATES,
    floor: float = SCORE_FLOOR,
) -> DataFrame:
    """Rank each order's products by score, and keep the top `limit` with a score above `floor`."""
    return scores.top_candidates(
        scores.deduplicate_valid_scores(Inputs(spark, input_dir).main_scores),
        limit,
        floor,
    )


def expected_f1_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the expected F1 of every candidate basket: each order's top k products, with and without None."""
    return f1_baskets.expected_f1_curve(Inputs(spark, input_dir).main_scores)


@short_lived_scratch()
def expected_f1_baskets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the basket that maximizes expected F1 for each order, and report the number of invalid score rows."""
    raw_scores = Inputs(spark, input_dir).main_scores
    output = Workspace(spark, output_dir)
    output.report(
        "left_out", invalid_rows=scores.filter_invalid_predictions(raw_scores).count()
    )
    return save_baskets(
        output, f1_baskets.optimal_baskets(raw_scores).select(*BASKET_COLUMNS)
    )


@short_lived_scratch()
def blended_baskets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    main_weight: float = 0.5,
) -> DataFrame:
    """Select baskets by expected F1 from the blend of both score tables, and report the number of rejected keys."""
    blend = _blend_models(Inputs(spark, input_dir), main_weight)
    output = Workspace(spark, output_dir)
    output.report("left_out", rejected_keys=blend.rejected.count())
    return save_baskets(
        output, f1_baskets.optimal_baskets(blend.scores).select(*BASKET_COLUMNS)
    )


def baskets_with_history_none(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select baskets by expected F1, estimating the probability of None from the user's historical no-reorder rate."""
    inputs = Inputs(spark, input_dir)
    none_probabilities = f1_baskets.historic_none_chances(
        inputs.orders, inputs.prior_lines
    )
    return f1_baskets.optimal_baskets(inputs.main_scores, none_probabilities).select(
        *BASKET_COLUMNS, "p_none"
    )


def capped_f1_baskets(
    spark: SparkSession,
    input_dir: str,
    limit: int = TOP_CANDIDATES,
    floor: float = SCORE_FLOOR,
) -> DataFrame:
    """Select baskets by expected F1 from each order's top `limit` candidates, counting None as a candidate."""
    return f1_baskets.capped_baskets(Inputs(spark, input_dir).main_scores, limit, floor)


def tuned_threshold_baskets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the threshold that maximizes F1 on labelled orders, and use it to predict baskets for unlabelled orders."""
    inputs = Inputs(spark, input_dir)
    output = Workspace(spark, output_dir)
    tuned = threshold_baskets.tune_threshold(
        scores.labelled_scores({"main": inputs.main_scores}, inputs.train_lines)
    )
    output.report("threshold", **tuned._asdict())
    baskets = threshold_baskets.threshold_baskets(
        scores.filter_valid_predictions(inputs.main_scores), tuned.threshold
    )
    unlabelled = scores.filter_labelled_orders(
        baskets, inputs.train_lines, labelled=False
    )
    return save_baskets(
        output, unlabelled.select("order_id", "threshold", "n_products", "products")
    )


def order_rate_baskets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = ORDER_RATE_THRESHOLD,
) -> DataFrame:
    """Predict baseline baskets without a model: products whose share of the user's past orders exceeds `threshold`."""
    inputs = Inputs(spark, input_dir)
    baskets = threshold_baskets.order_rate_baskets(
        inputs.orders, inputs.prior_lines, threshold
    )
    columns = ["order_id", "user_id", "eval_set", "n_products", "products"]
    return save_baskets(Workspace(spark, output_dir), baskets.select(*columns))


def save_baskets(output: Workspace, baskets: DataFrame) -> DataFrame:
    """Write all columns to `basket_details`, and only `order_id` and `products` to the `baskets` CSV."""
    details = output.save("basket_details", baskets)
    output.save_csv("baskets", details.select("order_id", "products"))
    return details


def _blend_models(inputs: Inputs, main_weight: float) -> scores.BlendResult:
    return scores.blend(inputs.models, {"main": main_weight, "second": 1 - main_weight})
