"""Descriptive reports on product sales, buyers and purchase frequency."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import candidates, intervals, products
from basketcast.plans.runs import sized_to_input
from basketcast.sources.inputs import Inputs
from basketcast.sources.scratch import materialize


@sized_to_input
def candidate_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the maximum recall any reorder model could reach on labelled orders, by history length."""
    inputs = Inputs(spark, input_dir)
    return materialize(
        candidates.candidate_coverage(
            inputs.orders, inputs.prior_lines, inputs.train_lines
        )
    )


@sized_to_input
def category_reorder_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the sales, reorder rate, buyers and best seller of every aisle and department."""
    inputs = Inputs(spark, input_dir)
    tables = (
        inputs.orders,
        inputs.prior_lines,
        inputs.products,
        inputs.aisles,
        inputs.departments,
    )
    return materialize(products.category_report(*tables))


def approx_buyer_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct buyers and repeat buyers per product, aisle and department with HyperLogLog sketches."""
    inputs = Inputs(spark, input_dir)
    return products.approx_buyer_counts(
        inputs.orders, inputs.prior_lines, inputs.products
    )


def approx_interval_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentiles of each product's repurchase interval, in days."""
    inputs = Inputs(spark, input_dir)
    return intervals.interval_quantiles(inputs.orders, inputs.prior_lines)
