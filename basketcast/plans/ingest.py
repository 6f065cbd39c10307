"""Load delivered CSV files and merge new data into stored tables.

Deliveries are CSV files in the subfolders `orders`, `lines` and `products`. If the input folder has no
such subfolder, the loaders fall back to the raw lines in its `csv_rows` table.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from basketcast.functions.columns import aliased_columns
from basketcast.operators import merges
from basketcast.operators.history import PAIR_KEYS
from basketcast.session import run_concurrently
from basketcast.sources import files
from basketcast.sources.deliveries import (
    LINE_FILES,
    ORDER_FILES,
    PRODUCT_FILES,
    DeliveryFormat,
    ParsedDelivery,
    filter_delivery_files,
    parse_delivery,
    read_delivery_folder,
)
from basketcast.sources.inputs import Inputs
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.schemas import TABLE_KEYS
from basketcast.sources.scratch import materialize_result, short_lived_scratch
from basketcast.sources.workspace import Workspace


def load_orders_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order CSV files into the typed table `orders`; invalid records go to `orders_quarantine`."""
    return _load(
        Inputs(spark, input_dir), Workspace(spark, output_dir), ORDER_FILES, "orders"
    )


def load_order_lines_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order-line CSV files into the typed table `lines`; invalid records go to `lines_quarantine`."""
    return _load(
        Inputs(spark, input_dir), Workspace(spark, output_dir), LINE_FILES, "lines"
    )


def load_catalog_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product CSV files into `catalog`, adding category names; invalid records go to `catalog_quarantine`."""
    inputs = Inputs(spark, input_dir)

    def add_category_names(products: DataFrame) -> DataFrame:
        joined = products.join(inputs.aisles, "aisle_id", "left").join(
            inputs.departments, "department_id", "left"
        )
        return joined.select(*products.columns, "aisle", "department")

    return _load(
        inputs,
        Workspace(spark, output_dir),
        PRODUCT_FILES,
        "catalog",
        add_category_names,
    )


@short_lived_scratch()
def merge_order_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late, corrected and new orders into the stored `order_table` and return each order's merge outcome.

    The first run initializes the table from the input orders. Later runs on the same output folder only
    merge, and add their invalid records to `order_table_quarantine`.
    """
    inputs = Inputs(spark, input_dir)
    output = Workspace(spark, output_dir)
    table = KeyedTable(spark, output.path("order_table"), ["order_id"])
    delivery = parse_delivery(_get_delivered_files(inputs, ORDER_FILES), ORDER_FILES)
    _quarantine_and_upsert(
        table, inputs.orders, delivery, output.path("order_table_quarantine")
    )
    return merges.get_order_merge_outcomes(table.read(), inputs.orders)


def csv_folder_ingest_run(
    spark: SparkSession, input_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV files into the stored orders, lines and catalog, and return a per-file audit.

    The first run copies the three tables from `input_dir` into the output folder, which any job can then
    use as its input. Each table is updated atomically, and reloading a file is idempotent. Invalid records
    go to `<table>_quarantine`. Inserted and updated row counts are relative to `input_dir`.
    """
    inputs = Inputs(spark, input_dir)
    output = Workspace(spark, output_dir)
    table_specs = [
        ("basket_orders", ORDER_FILES, inputs.orders),
        ("prior_lines", LINE_FILES, inputs.prior_lines),
        ("products", PRODUCT_FILES, inputs.products),
    ]

    def ingest_table(name: str, kind: DeliveryFormat, base_df: DataFrame) -> DataFrame:
        table = KeyedTable(spark, output.path(f"{name}.table"), TABLE_KEYS[name])
        lines = read_delivery_folder(spark, csv_dir, kind)
        delivery = parse_delivery(lines, kind)
        upserted = _quarantine_and_upsert(
            table, base_df, delivery, output.path(f"{name}_quarantine")
        )
        audit = merges.build_file_audit(
            lines, delivery, merges.with_merge_outcomes(upserted, base_df, table.keys)
        )
        table_name, table_rows = aliased_columns(
            table_name=f"'{name}'", table_rows=f"{table.read().count()}L"
        )
        return audit.select("file_name", table_name, *audit.columns[1:], table_rows)

    actions = (
        partial(materialize_result, partial(ingest_table, *spec))
        for spec in table_specs
    )
    return reduce(DataFrame.union, run_concurrently(spark, *actions))


@short_lived_scratch()
def merge_pair_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge completed labelled orders into the stored `pair_stats` without rereading old lines.

    The first run builds the table from the prior lines. Resubmitting a batch is idempotent.
    """
    inputs = Inputs(spark, input_dir)
    table = KeyedTable(
        spark, Workspace(spark, output_dir).path("pair_stats"), PAIR_KEYS
    )
    if not table.batches():
        merges.merge_pair_stats(
            table, inputs.orders, inputs.prior_lines, merges.INITIAL_BATCH
        )
    batch = merges.merge_pair_stats(table, inputs.orders, inputs.train_lines)
    return merges.get_pair_merge_outcomes(table.read(), batch)


@short_lived_scratch()
def _load(
    inputs: Inputs,
    output: Workspace,
    kind: DeliveryFormat,
    name: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    delivery = parse_delivery(_get_delivered_files(inputs, kind), kind)
    valid_df, _ = output.save_all(
        **{name: enrich(delivery.good), f"{name}_quarantine": delivery.bad}
    )
    return valid_df


def _get_delivered_files(inputs: Inputs, kind: DeliveryFormat) -> DataFrame:
    if files.exists(inputs.spark, f"{inputs.folder}/{kind.folder}"):
        return read_delivery_folder(inputs.spark, inputs.folder, kind)
    return filter_delivery_files(inputs.csv_rows, kind)


def _quarantine_and_upsert(
    table: KeyedTable, base_df: DataFrame, delivery: ParsedDelivery, quarantine_dir: str
) -> DataFrame:
    """Quarantine invalid records, upsert valid ones, and return the valid records deduplicated by key."""
    spark = base_df.sparkSession
    quarantine = KeyedTable(spark, quarantine_dir, ["file_name", "line_no"])
    run_concurrently(
        spark,
        lambda: merges.initialize_table(table, base_df),
        lambda: quarantine.upsert(
            delivery.bad, merges.compute_batch_fingerprint(delivery.bad)
        ),
    )
    return merges.upsert_records(table, delivery.good)
