"""Validate the raw tables and delivered scores before features or baskets are built from them."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import quality
from basketcast.operators.candidates import generate_candidates
from basketcast.operators.history import LINE_KEYS
from basketcast.operators.scores import filter_invalid_predictions
from basketcast.sources import schemas
from basketcast.sources.inputs import Inputs
from basketcast.sources.scratch import materialize, short_lived_scratch
from basketcast.sources.workspace import Workspace


@short_lived_scratch()
def validate_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write users with invalid order sequences to `faulty_users`.

    Flags missing or duplicate order numbers, invalid intervals, and users without a single final target order.
    """
    report = quality.find_invalid_order_sequences(Inputs(spark, input_dir).orders)
    return Workspace(spark, output_dir).save("faulty_users", report)


@short_lived_scratch()
def validate_order_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine order lines with duplicate keys, unmatched foreign keys or invalid cart positions.

    Returns `line_quarantine`. Valid lines are stored as `checked_prior_lines` and `checked_train_lines`.
    """
    inputs = Inputs(spark, input_dir)
    lines = quality.sourced_lines(inputs.prior_lines, inputs.train_lines)
    checked = materialize(quality.check_lines(inputs.orders, lines, inputs.products))
    valid_lines = checked.filter("NOT faulty")
    quarantine, *_ = Workspace(spark, output_dir).save_all(
        line_quarantine=checked.filter("faulty").select(
            "source", *LINE_KEYS, "copies", *quality.LINE_ERROR_FLAGS
        ),
        checked_prior_lines=valid_lines.filter("source = 'prior'").select(
            *schemas.LINES.names
        ),
        checked_train_lines=valid_lines.filter("source = 'train'").select(
            *schemas.LINES.names
        ),
    )
    return quarantine


def audit_reorder_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lines whose `reordered` flag contradicts the user's purchase history."""
    inputs = Inputs(spark, input_dir)
    return quality.find_invalid_reorder_flags(
        inputs.orders, quality.sourced_lines(inputs.prior_lines, inputs.train_lines)
    )


def validate_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each order's missing, extra, duplicate and invalid scores; invalid rows go to `score_quarantine`."""
    inputs = Inputs(spark, input_dir)
    Workspace(spark, output_dir).save(
        "score_quarantine", filter_invalid_predictions(inputs.main_scores)
    )
    return quality.check_score_completeness(
        inputs.main_scores, generate_candidates(inputs.orders, inputs.prior_lines)
    )
