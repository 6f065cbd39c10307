"""Tests for ingesting CSV files and merging them into stored tables. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from basketcast.operators import merges
from basketcast.operators.history import PAIR_KEYS
from basketcast.plans import baskets, ingest, validation
from basketcast.sources import schemas
from basketcast.sources.deliveries import (
    ORDER_FILES,
    number_lines,
    parse_delivery,
    text_lines,
)
from basketcast.sources.inputs import Inputs
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.workspace import Workspace
from tests.comparing import assert_same_rows, index_by_key
from tests.tables import (
    SAMPLE_TABLES,
    EDGE_CASE_FILES,
    csv_rows,
    make_dataframe,
    write_tables,
)


def write_files(data_dir: Path, files: dict[str, list[str | None]]) -> str:
    for name, lines in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_text(
            "".join(f"{line or ''}\n" for line in lines), encoding="utf-8"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.load_orders_csv, "orders"),
        (ingest.load_order_lines_csv, "lines"),
        (ingest.load_catalog_csv, "catalog"),
    ],
)
def test_loading_csv_files_matches_loading_csv_rows_table(
    spark, tmp_path, output, job, table
):
    expected_df = job(
        spark,
        write_tables(tmp_path / "rows", csv_rows=csv_rows(EDGE_CASE_FILES)),
        output.root,
    )
    write_tables(tmp_path / "files")
    files_output = Workspace(spark)
    assert_same_rows(
        job(spark, write_files(tmp_path / "files", EDGE_CASE_FILES), files_output.root),
        expected_df,
    )
    assert_same_rows(
        files_output.load(f"{table}_quarantine"), output.load(f"{table}_quarantine")
    )


def test_folder_ingest_is_idempotent_and_reports_every_file(spark, tmp_path, output):
    tables = {
        **SAMPLE_TABLES,
        "prior_lines": [
            *SAMPLE_TABLES["prior_lines"],
            (101, 11, 1, 0),
            (105, 10, 1, 0),
        ],
    }
    orders_header, lines_header = (
        ",".join(schema.names) for schema in (schemas.ORDERS, schemas.LINES)
    )
    csv_files = {
        "orders/1.csv": [
            orders_header,
            "105,1,prior,1,0,23,",
            "101,9,prior,2,0,8,7",
            "",
            "oops",
        ],
        "orders/2 é+%41.csv": [
            orders_header,
            "101,1,prior,2,0,8,9",
            "400,4,test,1,0,0,",
        ],
        "orders/3.csv": [],
        "lines/1.csv": [lines_header, "101,11,5,0", "400,30,1,0", "400,30,1,0"],
    }
    directories = (
        write_tables(tmp_path / "tables", **tables),
        write_files(tmp_path / "csv", csv_files),
        output.root,
    )
    for _ in range(2):
        assert sorted(ingest.csv_folder_ingest_run(spark, *directories).collect()) == [
            ("lines/1.csv", "prior_lines", 0, 1, 1, 1, 0, 15),
            ("orders/1.csv", "basket_orders", 1, 1, 0, 0, 1, 11),
            ("orders/2 é+%41.csv", "basket_orders", 0, 0, 1, 1, 0, 11),
            ("orders/3.csv", "basket_orders", 0, 0, 0, 0, 0, 11),
        ]
    stored = Inputs(spark, output.root)
    unchanged_lines = [line for line in tables["prior_lines"] if line[:2] != (101, 11)]
    assert sorted(stored.prior_lines.collect()) == sorted(
        [*unchanged_lines, (101, 11, 5, 0), (400, 30, 1, 0)]
    )
    assert (
        index_by_key(stored.orders, "order_id")[101].days_since_prior_order,
        stored.products.count(),
    ) == (9, 5)
    quarantine_df = KeyedTable(
        spark, output.path("basket_orders_quarantine"), []
    ).read()
    assert quarantine_df.collect() == [
        ("orders/1.csv", 5, "oops", "wrong number of fields")
    ]


@pytest.mark.parametrize(
    ("job", "table", "folder"),
    [
        (ingest.load_orders_csv, "orders", "orders/"),
        (ingest.load_order_lines_csv, "lines", "lines/"),
        (ingest.load_catalog_csv, "catalog", "products/"),
    ],
)
def test_every_record_is_loaded_or_quarantined_with_raw_text(
    spark, odd_dir, output, job, table, folder
):
    loaded = index_by_key(job(spark, odd_dir, output.root), "file_name", "line_no")
    quarantined = index_by_key(
        output.load(f"{table}_quarantine"), "file_name", "line_no"
    )
    records = {
        (name, n): line
        for name, n, line in csv_rows(EDGE_CASE_FILES)
        if name.startswith(folder) and n > 1 and line
    }
    assert sorted([*loaded, *quarantined]) == sorted(records)
    assert all(
        row.line == records[key] and row.reason for key, row in quarantined.items()
    )


def test_order_fields_are_mapped_by_header_and_parsed_strictly(spark, odd_dir, output):
    valid_rows = (
        ingest.load_orders_csv(spark, odd_dir, output.root)
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [
        (row.order_id, row.user_id, row.days_since_prior_order) for row in valid_rows
    ] == [
        (7, 1, None),
        (5_000_000_001, 1, 7.5),
        (7, 2, 2.0),
        (7, 3, None),
    ]
    reasons = {
        row.line: row.reason for row in output.load("orders_quarantine").collect()
    }
    assert reasons["8,1,Prior,1,0,9,"] == "invalid eval_set"
    assert reasons["13,1,prior,1,0,9"] == "wrong number of fields"
    assert reasons["15,1,prior,1,0,9,"] == "unusable header"


def test_product_names_are_unquoted_and_otherwise_unchanged(spark, odd_dir):
    catalog = index_by_key(ingest.load_catalog_csv(spark, odd_dir), "product_id")
    names = {product: row.product_name for product, row in catalog.items()}
    assert names == {
        1: 'pear, "ripe"',
        2: " back\\slash ",
        3: None,
        7: 'é",\u0085' * 3000,
    }
    assert (catalog[1].aisle, catalog[3].aisle, catalog[3].department) == (
        "fruit",
        None,
        "fresh",
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    for name, length in (("long", 1000), ("short", 3)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, length + 1))
        )
    lines_df = text_lines(spark.read.text(str(tmp_path)))
    assert lines_df.select("split").distinct().count() > 3
    numbered_rows = number_lines(lines_df).collect()
    assert len(numbered_rows) == 1003
    assert all(int(row.line) == row.line_no for row in numbered_rows)


@pytest.mark.parametrize("sequence", [(1, 2), (2, 1, 2)])
def test_incremental_merge_matches_batch_merge(spark, odd_dir, tmp_path, sequence):
    inputs = Inputs(spark, odd_dir)
    table = KeyedTable(spark, str(tmp_path), ["order_id"])
    merges.initialize_table(table, inputs.orders)
    for file_number in sequence:
        file_df = inputs.csv_rows.filter(f"file_name = 'orders/{file_number}.csv'")
        merges.upsert_records(table, parse_delivery(file_df, ORDER_FILES).good)
    assert_same_rows(
        merges.get_order_merge_outcomes(table.read(), inputs.orders),
        ingest.merge_order_deliveries(spark, odd_dir),
    )


def test_order_merge_change_detection_is_null_safe(spark, tmp_path):
    resent_files = {
        "orders/1.csv": [
            ",".join(schemas.ORDERS.names),
            "105,1,prior,1,0,23,",
            "101,1,prior,2,0,8,",
        ]
    }
    data_dir = write_tables(tmp_path, **SAMPLE_TABLES, csv_rows=csv_rows(resent_files))
    merged = index_by_key(ingest.merge_order_deliveries(spark, data_dir), "order_id")
    assert merged[105].outcome == "unchanged"
    assert (merged[101].outcome, merged[101].days_since_prior_order) == (
        "updated",
        None,
    )


@pytest.mark.parametrize(
    "job", [ingest.merge_order_deliveries, ingest.merge_pair_stats]
)
def test_merge_is_idempotent(spark, odd_dir, output, job):
    first_result = job(spark, odd_dir, output.root).toArrow()
    assert_same_rows(job(spark, odd_dir, output.root), first_result)


def test_incremental_batch_does_not_require_historical_lines(
    spark, hand_dir, tmp_path, output
):
    ingest.merge_pair_stats(spark, hand_dir, output.root)
    order = (110, 1, "train", 6, 0, 9, 2.0)
    next_batch_dir = write_tables(
        tmp_path / "later", basket_orders=[order], train_lines=[(110, 10, 4, 1)]
    )
    merged = index_by_key(
        ingest.merge_pair_stats(spark, next_batch_dir, output.root), *PAIR_KEYS
    )
    assert merged[1, 10][2:] == (6, 5, 1, 6, 2.0, "updated")
    assert merged[1, 30].outcome == "unchanged"


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    lines = SAMPLE_TABLES["prior_lines"]
    original_df, reversed_df, duplicated_df = (
        make_dataframe(spark, rows, schemas.LINES)
        for rows in (lines, lines[::-1], lines + lines[:2])
    )
    assert (
        merges.compute_batch_fingerprint(original_df)
        == merges.compute_batch_fingerprint(reversed_df)
        != merges.compute_batch_fingerprint(duplicated_df)
    )


def test_each_order_line_passes_validation_or_is_quarantined(spark, odd_dir, output):
    quarantine_df = validation.validate_order_lines(spark, odd_dir, output.root)
    for source in ("prior", "train"):
        lines_df = getattr(Inputs(spark, odd_dir), f"{source}_lines")
        valid_df = lines_df.join(
            quarantine_df.filter(f"source = '{source}'"),
            ["order_id", "product_id"],
            "left_anti",
        )
        assert_same_rows(output.load(f"checked_{source}_lines"), valid_df)


def test_invalid_or_missing_scores_are_rejected_with_source_model(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        main_scores=[(1, 1, 0.25), (1, 2, None), (1, 3, 0.5), (1, 4, -1.0)],
        second_scores=[(1, 2, 0.5), (1, 1, 0.75), (1, 1, 0.75), (2, 1, 0.5)],
    )
    assert baskets.blend_scores(
        spark, data_dir, output.root, main_weight=0.25
    ).collect() == [(1, 1, 0.625)]
    rejected = sorted(output.load("rejected_keys").collect())
    assert rejected == [
        (1, 2, "main"),
        (1, 3, "second"),
        (1, 4, "main,second"),
        (2, 1, "main"),
    ]
    validation.validate_scores(spark, data_dir, output.root)
    assert sorted(output.load("score_quarantine").collect()) == [
        (1, 2, None),
        (1, 4, -1.0),
    ]
