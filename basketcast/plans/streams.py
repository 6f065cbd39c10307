"""Streaming jobs that incrementally update stored tables from a landing folder.

New files arrive in the subfolders `lines`, `orders` and `scores` (Parquet) or `line_files` (CSV) of
`landing_dir`. Static tables are read from `input_dir`. Without a trigger `interval`, a job processes all
available files and returns its table. Rerunning it on the same output folder resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from basketcast.sources import schemas
from basketcast.sources.deliveries import LINE_FILES
from basketcast.sources.inputs import Inputs
from basketcast.sources.workspace import Workspace
from basketcast.streaming import baskets, landing, statistics
from basketcast.streaming.live_table import file_stream_reader


def stream_line_deliveries(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest order-line CSV files, deduplicating valid lines and quarantining invalid records."""
    text_df = file_stream_reader(spark, "value string", files_per_batch).text(
        f"{landing_dir}/line_files", recursiveFileLookup=True
    )
    return landing.ingest_deliveries(
        text_df, LINE_FILES, Workspace(spark, output_dir), interval
    ).wait()


def stream_product_stats(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each product's sales and reorder rate as order lines arrive."""
    lines = file_stream_reader(spark, schemas.LINES, files_per_batch).parquet(
        f"{landing_dir}/lines"
    )
    products = Inputs(spark, input_dir).products
    return statistics.maintain_product_stats(
        lines, products, Workspace(spark, output_dir), interval
    ).wait()


def stream_user_profile(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each user's order frequency and latest order as orders arrive."""
    orders = file_stream_reader(spark, schemas.ORDERS, files_per_batch).parquet(
        f"{landing_dir}/orders"
    )
    return statistics.maintain_user_profiles(
        orders, Workspace(spark, output_dir), interval
    ).wait()


def stream_pair_state(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each user-product pair's purchase count, last order and latest interval as order lines arrive."""
    lines = file_stream_reader(spark, schemas.LINES, files_per_batch).parquet(
        f"{landing_dir}/lines"
    )
    orders = Inputs(spark, input_dir).orders
    return statistics.maintain_pair_state(
        lines, orders, Workspace(spark, output_dir), interval
    ).wait()


def stream_basket_assembly(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assemble baskets from separate streams of orders and lines, regardless of arrival order."""
    orders = file_stream_reader(spark, schemas.ORDERS, files_per_batch).parquet(
        f"{landing_dir}/orders"
    )
    lines = file_stream_reader(spark, schemas.LINES, files_per_batch).parquet(
        f"{landing_dir}/lines"
    )
    return baskets.assemble_baskets(
        orders, lines, Workspace(spark, output_dir), interval
    ).wait()


def stream_expected_f1_baskets(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each order's basket to maximize expected F1 as its scores arrive."""
    scores = file_stream_reader(spark, schemas.SCORES, files_per_batch).parquet(
        f"{landing_dir}/scores"
    )
    return baskets.maintain_f1_baskets(
        scores, Workspace(spark, output_dir), interval
    ).wait()
